"""Alerts on shop orders that stay pending for too long."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import CANCELLED, COMPLETED, KNOWN_STATUSES, has_status
from orderlake.operators.joins import lookup
from orderlake.schemas import BIGINT, BOOLEAN, DATE, INT, TIMESTAMP, columns
from orderlake.sources.topics import SHOP_ORDER_KEY, decode_valid_messages
from orderlake.streaming.runner import (
    TRIGGER_NO,
    StreamTarget,
    TriggerContext,
    build_append_spec,
    build_upsert_spec,
    with_bucket,
)
from orderlake.support.literals import create_single_column_df
from orderlake.support.parallel import run_concurrently
from orderlake.support.scratch import cached

ALERTS = build_upsert_spec(
    "alerts",
    columns(
        order_id=BIGINT,
        order_date=DATE,
        pending_since=TIMESTAMP,
        settled_at=TIMESTAMP,
        bucket=INT,
    ),
    key=SHOP_ORDER_KEY,
    partition_by="bucket",
    sort_by=("order_id",),
)

# Pending and settlement events, timestamped in microseconds. A late message can move an order's first pending
# time before any earlier settlement, so the full history is kept in a table rather than one state entry per order.
EVENT = columns(order_id=BIGINT, order_date=DATE, at=BIGINT, settles=BOOLEAN)
EVENTS = build_append_spec(
    "events",
    columns(EVENT, bucket=INT),
    key=tuple(EVENT.names),
    partition_by="bucket",
    sort_by=("order_id",),
)

# A copy of the pending events, partitioned by week, for finding orders that have just passed their deadline.
WEEK_MICROSECONDS = timedelta(weeks=1) // timedelta(microseconds=1)
PENDING_EVENTS = build_append_spec(
    "waits",
    columns(EVENT, week=INT),
    key=tuple(EVENT.names),
    partition_by="week",
    sort_by=("at",),
)

# Single-row table holding the maximum publish time seen so far.
EVENT_TIME_CLOCK = build_upsert_spec(
    "clock", columns(clock_id=BIGINT, now=BIGINT), key=("clock_id",)
)


def track_overdue_orders(
    messages: DataFrame, target: StreamTarget, limit: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Maintain a table of orders not completed or cancelled within `limit` of their first pending event.

    Deadlines use the producer's event time. A late-arriving settlement that met the deadline retracts the alert.
    Each micro-batch re-evaluates only orders that have new events or have just passed their deadline.
    """
    alerts_table, (events_table, pending_table, clock_table) = target.table(
        ALERTS
    ), map(target.side_table, (EVENTS, PENDING_EVENTS, EVENT_TIME_CLOCK))
    timeout_us = limit // timedelta(microseconds=1)

    def update_alerts(
        new_events_df: DataFrame,
        trigger: TriggerContext,
        previous_time_us: int,
        current_time_us: int,
    ) -> None:
        start_us = previous_time_us - timeout_us
        end_us = current_time_us - timeout_us
        week_filter = F.col("week").between(
            start_us // WEEK_MICROSECONDS, end_us // WEEK_MICROSECONDS
        )
        newly_due_df = with_bucket(
            trigger.earlier(pending_table).where(
                week_filter & F.col("at").between(start_us, end_us)
            )
        )
        with (
            trigger.earlier_matching(
                events_table,
                new_events_df.union(newly_due_df.select(*new_events_df.columns)),
                SHOP_ORDER_KEY,
            ) as history_df,
            trigger.earlier_matching(
                alerts_table, new_events_df, SHOP_ORDER_KEY
            ) as existing_alerts_df,
        ):
            overdue_df = _find_overdue_orders(
                new_events_df.unionByName(history_df.drop(TRIGGER_NO)),
                current_time_us,
                timeout_us,
            )
            trigger.upsert(
                alerts_table,
                with_bucket(overdue_df),
                replacing=alerts_table.current(existing_alerts_df),
            )

    def process_batch(batch_df: DataFrame, trigger: TriggerContext) -> None:
        with cached(with_bucket(_to_events(batch_df).distinct())) as batch_events_df:
            max_event_time_us = batch_events_df.agg(F.max("at")).first()[0]
            if max_event_time_us is None:
                return
            previous_time_us = (
                trigger.earlier(clock_table)
                .agg(F.coalesce(F.max("now"), F.lit(max_event_time_us)))
                .first()[0]
            )
            new_events_df = batch_events_df.where(F.col("settles").isNotNull())
            current_time_us = max(previous_time_us, max_event_time_us)
            update_alerts(new_events_df, trigger, previous_time_us, current_time_us)
            week = (F.col("at") - F.pmod("at", WEEK_MICROSECONDS)) / WEEK_MICROSECONDS
            clock_df = create_single_column_df(
                batch_df.sparkSession, "now", [current_time_us]
            ).withColumn("clock_id", F.lit(0))
            run_concurrently(
                batch_df.sparkSession,
                lambda: trigger.append(events_table, new_events_df),
                lambda: trigger.append(
                    pending_table,
                    new_events_df.where(~F.col("settles")).withColumn(
                        "week", week.cast("int")
                    ),
                ),
                lambda: trigger.upsert(clock_table, clock_df),
            )

    target.run(messages, process_batch)
    return alerts_table.current().drop(TRIGGER_NO, "bucket")


def _to_events(messages: DataFrame) -> DataFrame:
    """Convert valid messages to events. Unknown statuses have a null `settles` and only advance event time."""
    is_settlement = F.when(
        has_status(*KNOWN_STATUSES), has_status(COMPLETED, CANCELLED)
    ).alias("settles")
    return decode_valid_messages(messages).select(
        *SHOP_ORDER_KEY, F.unix_micros("published_at").alias("at"), is_settlement
    )


def _find_overdue_orders(
    events_df: DataFrame, current_time_us: int, timeout_us: int
) -> DataFrame:
    """Return orders that missed their deadline as of `current_time_us`, given their full event history."""
    past_deadline_df = (
        events_df.where(~F.col("settles"))
        .groupBy(*SHOP_ORDER_KEY)
        .agg(F.min("at").alias("since"))
        .where(F.col("since") + timeout_us < current_time_us)
    )
    first_settled_at = F.min(
        F.when(F.col("settles") & (F.col("at") >= F.col("since")), F.col("at"))
    )
    return (
        lookup(events_df, past_deadline_df, SHOP_ORDER_KEY, "inner")
        .groupBy(*SHOP_ORDER_KEY, "since")
        .agg(first_settled_at.alias("until"))
        .where(F.col("until").isNull() | (F.col("until") > F.col("since") + timeout_us))
        .select(
            *SHOP_ORDER_KEY,
            F.timestamp_micros("since").alias("pending_since"),
            F.timestamp_micros("until").alias("settled_at"),
        )
    )
