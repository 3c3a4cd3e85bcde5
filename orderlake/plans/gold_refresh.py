"""Incrementally refresh gold daily revenue so that it always matches a full recomputation from silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum
from orderlake.operators.revenue import daily_revenue, revenue_metrics
from orderlake.plans.silver import to_silver_versions
from orderlake.schemas import BIGINT, BOOLEAN, columns
from orderlake.support.scratch import cached
from orderlake.warehouse.layers import DAILY_REVENUE
from orderlake.warehouse.tables import Table, TableSpec

GOLD_FROM_SILVER = TableSpec(
    "gold_revenue_from_silver",
    columns(DAILY_REVENUE, refresh_no=BIGINT, deleted=BOOLEAN),
    key=("order_date",),
    version=("refresh_no",),
    sort_by=("order_date",),
)


def rebuild_gold(silver: Table, gold: Table) -> int:
    """Recompute all daily revenue from silver and return the `refresh_no` assigned to the rows."""
    refresh_no = _next_refresh_no(gold)
    existing_days = gold.current() if refresh_no > 1 else None
    gold.upsert(
        daily_revenue(silver.current()), replacing=existing_days, refresh_no=refresh_no
    )
    return refresh_no


def merge_and_refresh(feed: DataFrame, silver: Table, gold: Table) -> int:
    """Merge new runs into silver, and upsert or delete the gold rows for the affected days.

    Returns the `refresh_no` assigned to those rows. Only month partitions with incoming rows are read. Gold
    is written first because a retry could not identify the affected days once the old silver rows are superseded.
    Versions that already exist in silver are skipped.
    """
    refresh_no = _next_refresh_no(gold)
    with cached(to_silver_versions(feed)) as incoming:
        months, min_run_id, max_run_id = incoming.agg(
            F.collect_set("month"), F.min("run_id"), F.max("run_id")
        ).first()
        existing = silver.read().where(silver.in_partitions(months))
        gold.upsert(
            _recompute_affected_days(silver.current(existing), incoming, silver.spec),
            refresh_no=refresh_no,
        )
        silver.append_missing(incoming, F.col("run_id").between(min_run_id, max_run_id))
    return refresh_no


def _recompute_affected_days(
    current: DataFrame, incoming: DataFrame, silver_spec: TableSpec
) -> DataFrame:
    """Return post-merge metrics for each day on which a current row is added or superseded."""
    latest_first = Window.partitionBy(*silver_spec.key).orderBy(
        *map(F.desc_nulls_last, silver_spec.version)
    )
    versions = (
        current.withColumn("is_new", F.lit(False))
        .unionByName(incoming.withColumn("is_new", F.lit(True)))
        .where(F.col("order_date").isNotNull())
        .withColumn("wins", F.row_number().over(latest_first) == 1)
    )
    is_latest = F.col("wins")
    daily_metrics = versions.groupBy("order_date").agg(
        F.count(F.when(is_latest, F.col("order_id"))).alias("total_orders"),
        *revenue_metrics(
            exact_sum(F.when(is_latest, F.col("amount"))), F.count_if(is_latest)
        ),
        (F.count_if(is_latest) == 0).alias("deleted"),
        F.bool_or(is_latest == F.col("is_new")).alias("touched"),
    )
    return daily_metrics.where("touched")


def _next_refresh_no(gold: Table) -> int:
    return gold.read().agg(F.zeroifnull(F.max("refresh_no")) + 1).first()[0]
