"""Order topic metrics windowed by publish time. Late messages always count toward their event-time window."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum
from orderlake.functions.orders import amount_missing, amount_negative, city_missing
from orderlake.operators.cleaning import LENIENT
from orderlake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from orderlake.sources.topics import decode, decode_valid_messages
from orderlake.streaming.runner import (
    TRIGGER_NO,
    StreamTarget,
    TriggerContext,
    build_upsert_spec,
)
from orderlake.support.scratch import cached

HOURLY_CITY_REVENUE = build_upsert_spec(
    "city_hours",
    columns(
        window_start=TIMESTAMP,
        city=STRING,
        messages=BIGINT,
        revenue=DOUBLE,
        largest_amount=DOUBLE,
    ),
    key=("window_start", "city"),
    sort_by=("window_start", "city"),
)
QUALITY_WINDOWS = build_upsert_spec(
    "quality_windows",
    columns(
        window_start=TIMESTAMP,
        messages=BIGINT,
        unreadable=BIGINT,
        null_amount_count=BIGINT,
        negative_amount_count=BIGINT,
        null_city_count=BIGINT,
        passing=BIGINT,
        score=DOUBLE,
    ),
    key=("window_start",),
    sort_by=("window_start",),
)
SESSIONS = build_upsert_spec(
    "sessions",
    columns(
        partition_id=BIGINT,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        messages=BIGINT,
        min_offset=BIGINT,
        max_offset=BIGINT,
    ),
    key=("partition_id", "first_at"),
    sort_by=("first_at",),
)


def track_city_hours(messages: DataFrame, target: StreamTarget) -> DataFrame:
    """Maintain counts and revenue per city and UTC hour for messages that pass the lenient rules."""
    hourly_df = (
        decode_valid_messages(messages)
        .where(LENIENT.passes())
        .groupBy(F.window("published_at", "1 hour"), "city")
        .agg(
            F.count("*").alias("messages"),
            exact_sum(F.col("amount")).cast("double").alias("revenue"),
            F.max("amount").alias("largest_amount"),
        )
    )
    return target.maintain(
        hourly_df.withColumn("window_start", F.col("window.start")), HOURLY_CITY_REVENUE
    )


def track_quality(messages: DataFrame, target: StreamTarget) -> DataFrame:
    """Maintain data quality counts and the percentage of passing messages over a one-hour sliding window."""
    is_parsed = F.col("fault").isNull()
    metric_predicates = {
        "null_amount_count": amount_missing(),
        "negative_amount_count": amount_negative(),
        "null_city_count": city_missing(),
        "passing": LENIENT.passes(),
    }
    metrics_df = (
        decode(messages)
        .groupBy(F.window("published_at", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("messages"),
            F.count("fault").alias("unreadable"),
            *[
                F.count_if(is_parsed & predicate).alias(name)
                for name, predicate in metric_predicates.items()
            ],
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "score": 100 * F.col("passing") / F.col("messages"),
            }
        )
    )
    return target.maintain(metrics_df, QUALITY_WINDOWS)


def track_sessions(
    messages: DataFrame, target: StreamTarget, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Maintain a table of sessions per topic partition. A session ends after inactivity longer than `gap`.

    Late messages extend or merge existing sessions. Spark's built-in session windows would require a
    watermark that drops late data, and would send all of a partition's messages to one task.
    """
    sessions_table = target.table(SESSIONS)

    def process_batch(batch_df: DataFrame, trigger: TriggerContext) -> None:
        existing_df = sessions_table.current(trigger.earlier(sessions_table)).drop(
            TRIGGER_NO
        )
        with cached(
            _merge_sessions(
                existing_df.unionByName(_aggregate_time_slots(batch_df, gap)), gap
            )
        ) as merged_df:
            trigger.upsert(
                sessions_table,
                merged_df.exceptAll(existing_df),
                replacing=existing_df.exceptAll(merged_df),
            )

    target.run(messages.drop("payload"), process_batch)
    return sessions_table.current().drop(TRIGGER_NO)


def _aggregate_time_slots(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate messages by partition and tumbling window of length `gap`. Each group falls within one session."""
    time_window = F.window(
        "published_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    return (
        messages.groupBy("partition_id", time_window)
        .agg(
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
            F.count("*").alias("messages"),
            F.min("message_offset").alias("min_offset"),
            F.max("message_offset").alias("max_offset"),
        )
        .drop("window")
    )


def _merge_sessions(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge intervals that overlap or are at most `gap` apart. A partition has at most two per time slot."""
    window_spec = Window.partitionBy("partition_id").orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    inactivity_us = F.unix_micros("first_at") - F.unix_micros(previous_max_end)
    return (
        intervals_df.withColumn(
            "starts_anew", inactivity_us > gap // timedelta(microseconds=1)
        )
        .withColumn("session", F.count_if("starts_anew").over(window_spec))
        .groupBy("partition_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
            F.min("min_offset").alias("min_offset"),
            F.max("max_offset").alias("max_offset"),
        )
        .drop("session")
    )
