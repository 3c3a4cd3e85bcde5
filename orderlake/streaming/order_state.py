"""Track the latest state of each shop order and the daily revenue derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_label
from orderlake.functions.money import EXACT_TOTAL, exact_sum
from orderlake.operators.cleaning import LENIENT
from orderlake.operators.revenue import DAILY_METRIC_COLUMNS, revenue_metrics
from orderlake.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, columns
from orderlake.sources.topics import (
    PUBLICATION_ORDER,
    SHOP_ORDER_KEY,
    decode_valid_messages,
)
from orderlake.streaming.runner import StreamTarget, TriggerContext, build_upsert_spec
from orderlake.support.parallel import run_concurrently
from orderlake.support.scratch import cached
from orderlake.warehouse.layers import DAILY_REVENUE

ORDER_STATES = build_upsert_spec(
    "order_states",
    columns(
        order_id=BIGINT,
        order_date=DATE,
        city=STRING,
        amount=DOUBLE,
        status=STRING,
        first_seen=TIMESTAMP,
        updated_at=TIMESTAMP,
        messages=BIGINT,
        month=STRING,
    ),
    key=SHOP_ORDER_KEY,
    partition_by="month",
    sort_by=("order_date", "order_id"),
)

# Each order's contribution to daily revenue: its rounded amount, or null while it fails the lenient rules.
CONTRIBUTIONS = build_upsert_spec(
    "contributions",
    columns(order_id=BIGINT, order_date=DATE, counted=DOUBLE, month=STRING),
    key=SHOP_ORDER_KEY,
    partition_by="month",
    sort_by=("order_date", "order_id"),
)
LIVE_DAILY_REVENUE = build_upsert_spec(
    "live_daily_revenue",
    columns(DAILY_REVENUE, exact_total=EXACT_TOTAL),
    key=("order_date",),
)


def get_latest_states(messages: DataFrame) -> DataFrame:
    """Return each order's state from its latest valid message by publish time, regardless of arrival order."""
    latest = F.max(F.struct(*PUBLICATION_ORDER, "city", "amount", "status"))
    return (
        decode_valid_messages(messages)
        .groupBy(*SHOP_ORDER_KEY)
        .agg(
            *[latest[name].alias(name) for name in ("city", "amount", "status")],
            F.min("published_at").alias("first_seen"),
            latest["published_at"].alias("updated_at"),
            F.count("*").alias("messages"),
        )
        .withColumn("month", month_label(F.col("order_date")))
    )


def track_orders(messages: DataFrame, target: StreamTarget) -> DataFrame:
    """Maintain a table of each order's latest state. A late-arriving older message never overwrites a newer one."""
    return target.maintain(get_latest_states(messages), ORDER_STATES).drop("month")


def track_daily_revenue(messages: DataFrame, target: StreamTarget) -> DataFrame:
    """Maintain a table of daily revenue over the orders whose latest state passes the lenient rules.

    When an order changes, its previous contribution is retracted and the new one added, so daily totals are never
    recomputed from scratch. A day with no remaining orders is deleted.
    """
    daily_revenue = target.table(LIVE_DAILY_REVENUE)
    contributions = target.side_table(CONTRIBUTIONS)
    revenue_amount = F.when(LENIENT.passes(), LENIENT.net_amount()).alias("counted")
    states = (
        get_latest_states(messages)
        .where(F.col("order_date").isNotNull())
        .select(*SHOP_ORDER_KEY, revenue_amount, "month")
    )

    def process_batch(batch: DataFrame, trigger: TriggerContext) -> None:
        with (
            cached(batch, at_once=True) as updates,
            trigger.earlier_matching(
                contributions, updates, SHOP_ORDER_KEY
            ) as existing,
        ):
            totals = _apply_revenue_deltas(
                daily_revenue.current(trigger.earlier(daily_revenue)),
                updates,
                contributions.current(existing),
            )
            run_concurrently(
                batch.sparkSession,
                lambda: trigger.upsert(daily_revenue, totals),
                lambda: trigger.upsert(contributions, updates),
            )

    target.run(states, process_batch)
    return daily_revenue.current().select(*DAILY_METRIC_COLUMNS)


def _apply_revenue_deltas(
    daily_revenue: DataFrame, additions: DataFrame, retractions: DataFrame
) -> DataFrame:
    """Return updated metrics for the days with added or retracted contributions."""
    sign = F.col("sign")
    deltas = (
        additions.select("order_date", "counted", F.lit(1).alias("sign"))
        .union(retractions.select("order_date", "counted", F.lit(-1)))
        .where(F.col("counted").isNotNull())
        .groupBy("order_date")
        .agg(
            F.sum(sign).alias("more_orders"),
            exact_sum(sign * F.col("counted")).alias("more_revenue"),
        )
    )
    order_count = F.zeroifnull("total_orders") + F.col("more_orders")
    total_revenue = (F.zeroifnull("exact_total") + F.col("more_revenue")).cast(
        EXACT_TOTAL
    )
    return deltas.join(daily_revenue, "order_date", "left").select(
        "order_date",
        order_count.alias("total_orders"),
        *revenue_metrics(total_revenue, order_count),
        total_revenue.alias("exact_total"),
        (order_count == 0).alias("deleted"),
    )
