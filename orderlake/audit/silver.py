"""Audits of the silver layer: changes made by each run, and revenue overcounted by its upsert logic.

Window functions here run over accepted or current rows, so an order has at most one row per run or per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_label, utc_date
from orderlake.functions.money import exact, exact_sum
from orderlake.functions.orders import CANCELLED, has_status
from orderlake.operators.cleaning import accepted_rows
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.joins import lookup
from orderlake.operators.ordered_groups import OrderedGroups, previous_non_null
from orderlake.warehouse.layers import SILVER, current_rows, latest_rows


def replay_by_month(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return silver order counts and revenue per order month, as of the end of each month that has runs.

    The history is scanned once. Each version's delta for its key is assigned to the month of its run, and the
    monthly deltas are summed cumulatively.
    """
    run_months = runs.select(
        "run_id", month_label(utc_date(F.col("started_at"))).alias("run_month")
    )
    key_window = Window.partitionBy(*SILVER.key).orderBy("run_month", "run_id")
    monthly_deltas = (
        lookup(accepted_rows(feed), run_months, ["run_id"], "inner", like=feed)
        .withColumn(
            "held",
            F.max_by("amount", "run_id").over(
                key_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("held_before", F.lag("held").over(key_window))
        .groupBy("run_month", "month")
        .agg(
            F.count_if(F.col("held_before").isNull()).alias("orders"),
            (exact_sum(F.col("held")) - exact_sum(F.zeroifnull("held_before"))).alias(
                "revenue"
            ),
        )
    )
    return (
        monthly_deltas.withColumn(
            "all_months", run_months.agg(F.collect_set("run_month")).scalar()
        )
        .withColumn("as_of_month", F.explode("all_months"))
        .where(F.col("as_of_month") >= F.col("run_month"))
        .groupBy("as_of_month", "month")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.sum("revenue").cast("double").alias("total_revenue"),
        )
    )


def summarize_run_changes(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count the rejected, inserted, updated and unchanged rows for each run upserted into `history`."""
    order_values = F.struct("customer_id", "order_date", "city", "amount").alias(
        "values"
    )
    existing_rows = current_rows(history).select(
        *SILVER.key, F.lit(None).cast("bigint").alias("run_id"), order_values
    )
    key_window = Window.partitionBy(*SILVER.key).orderBy(F.asc_nulls_first("run_id"))
    previous_values = F.col("replaced")
    upsert_counts = (
        existing_rows.unionByName(
            accepted_rows(feed).select(*SILVER.key, "run_id", order_values)
        )
        .withColumn("replaced", F.lag("values").over(key_window))
        .groupBy("run_id")
        .agg(
            F.count_if(previous_values.isNull()).alias("inserted"),
            F.count_if(previous_values != F.col("values")).alias("updated"),
            F.count_if(previous_values == F.col("values")).alias("unchanged"),
        )
    )
    run_counts = (
        feed.groupBy("run_id")
        .agg(F.count("*").alias("raw_rows"))
        .join(upsert_counts, "run_id", "left")
        .fillna(0)
    )
    rejected = (
        F.col("raw_rows") - F.col("inserted") - F.col("updated") - F.col("unchanged")
    )
    return run_counts.select(
        "run_id",
        "raw_rows",
        rejected.alias("rejected"),
        "inserted",
        "updated",
        "unchanged",
    )


def find_cross_month_orders(history: DataFrame) -> DataFrame:
    """Return orders with current rows in multiple months, and the revenue overcounted by their older rows."""
    recency = F.struct("loaded_at", "row_seq")
    latest_amount = F.max_by("amount", recency)
    return (
        current_rows(history)
        .withColumn("month_count", F.count("*").over(Window.partitionBy("order_id")))
        .where(F.col("month_count") > 1)
        .groupBy("order_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("month")), ",").alias("months"),
            F.count("*").alias("month_count"),
            F.max_by("month", recency).alias("latest_month"),
            latest_amount.alias("latest_amount"),
            (exact_sum(F.col("amount")) - exact(latest_amount))
            .cast("double")
            .alias("overcounted_revenue"),
        )
    )


def find_stale_cancellations(feed: DataFrame) -> DataFrame:
    """Return silver rows for orders whose latest raw record is a cancellation. Upserts never delete these rows."""
    cancelled_orders = (
        feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max_by(
                F.when(has_status(CANCELLED), F.col("run_id")), "ingest_seq"
            ).alias("cancelled_run_id")
        )
        .where(F.col("cancelled_run_id").isNotNull())
    )
    stale_rows = latest_per_key(
        accepted_rows(feed).join(cancelled_orders, "order_id"), SILVER.key, ["run_id"]
    )
    loaded_run_id = F.col("run_id").alias("loaded_run_id")
    return stale_rows.select(
        "month", "order_id", "city", "amount", loaded_run_id, "cancelled_run_id"
    )


def find_duplicate_submissions(
    history: DataFrame, max_days_apart: int = 1
) -> DataFrame:
    """Return orders placed at most `max_days_apart` days after another with the same customer, city and amount.

    Each order is compared only with the previous one, so n duplicates produce n - 1 rows rather than all pairs.
    """
    candidate_groups = OrderedGroups.of(
        latest_rows(history),
        ["amount", "customer_id", "city"],
        ["order_date", "order_id"],
        like=history,
    ).with_columns(before=previous_non_null(F.struct("order_id", "order_date")))
    candidate_pairs = candidate_groups.rows.select(
        "order_id",
        F.col("before.order_id").alias("previous_order_id"),
        "customer_id",
        "order_date",
        "city",
        "amount",
        F.datediff("order_date", "before.order_date").alias("days_apart"),
    )
    return candidate_pairs.where(F.col("days_apart") <= max_days_apart)
