"""Audits of the gold layer, where each run overwrites the metrics for every date it has orders for."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum, round_decimal_to_cents
from orderlake.operators.cleaning import accepted_rows
from orderlake.operators.revenue import revenue_metrics
from orderlake.warehouse.layers import SILVER


def compute_restatements(feed: DataFrame) -> DataFrame:
    """Return each run's version of the daily metrics, with the revenue change from the previous version."""
    daily_run_totals = (
        accepted_rows(feed)
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date", "run_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.count("*").alias("rows"),
            exact_sum(F.col("amount")).alias("total"),
        )
    )
    date_window = Window.partitionBy("order_date").orderBy("run_id")
    revenue = round_decimal_to_cents(F.col("total"))
    return daily_run_totals.select(
        "order_date",
        "run_id",
        F.row_number().over(date_window).alias("version"),
        "total_orders",
        *revenue_metrics(F.col("total"), F.col("rows")),
        (revenue - F.lag(revenue).over(date_window))
        .cast("double")
        .alias("revenue_change"),
        F.lead("run_id").over(date_window).isNull().alias("is_current"),
    )


def reconcile_with_silver(feed: DataFrame) -> DataFrame:
    """Compare daily order counts and revenue in gold and silver, which diverge when a late run restates a day.

    Both sides derive from the same accepted rows, so they are aggregated together without a join.
    """
    in_silver = F.col("in_silver")
    daily_run_totals = (
        accepted_rows(feed)
        .where(F.col("order_date").isNotNull())
        .withColumn(
            "in_silver",
            F.col("run_id") == F.max("run_id").over(Window.partitionBy(*SILVER.key)),
        )
        .groupBy("order_date", "run_id")
        .agg(
            F.count("order_id").alias("orders"),
            exact_sum(F.col("amount")).alias("revenue"),
            F.count(F.when(in_silver, F.col("order_id"))).alias("orders_in_silver"),
            exact_sum(F.when(in_silver, F.col("amount")).otherwise(0)).alias(
                "revenue_in_silver"
            ),
        )
    )
    gold_orders = F.max_by("orders", "run_id")
    silver_orders = F.sum("orders_in_silver")
    gold_revenue = round_decimal_to_cents(F.max_by("revenue", "run_id"))
    silver_revenue = round_decimal_to_cents(F.sum("revenue_in_silver"))
    return daily_run_totals.groupBy("order_date").agg(
        F.max("run_id").alias("gold_run_id"),
        gold_orders.alias("gold_orders"),
        silver_orders.alias("silver_orders"),
        gold_revenue.cast("double").alias("gold_revenue"),
        silver_revenue.cast("double").alias("silver_revenue"),
        ((gold_orders == silver_orders) & (gold_revenue == silver_revenue)).alias(
            "in_step"
        ),
    )
