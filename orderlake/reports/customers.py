"""Customer reports built from current silver rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_label
from orderlake.functions.money import exact_sum, round_decimal_to_cents
from orderlake.operators.ordered_groups import (
    OrderedGroups,
    group_sum,
    position,
    running_sum,
)
from orderlake.support.scratch import materialize


def rank_customers_by_revenue(orders: DataFrame) -> DataFrame:
    """Rank customers by descending revenue, with cumulative revenue share. Ties go to the lower customer id."""
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        round_decimal_to_cents(exact_sum(F.col("amount"))).alias("revenue"),
    )
    totals = materialize(
        totals.withColumn("descending", -F.col("revenue")), "customer-totals"
    )
    ranked = OrderedGroups.of(totals, [], ["descending", "customer_id"]).with_columns(
        position=position(),
        reached=running_sum(F.col("revenue")),
        overall=group_sum(F.col("revenue")),
    )
    return ranked.rows.select(
        "customer_id",
        "total_orders",
        "first_order",
        "last_order",
        F.col("revenue").cast("double").alias("total_revenue"),
        "position",
        F.try_divide(
            F.col("reached").cast("double"), F.col("overall").cast("double")
        ).alias("cumulative_share"),
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for each cohort, defined by first order month.

    Both windows run over monthly aggregates, so partition size is bounded by the number of months.
    """
    monthly_activity = (
        orders.groupBy("customer_id", F.trunc("order_date", "month").alias("active_in"))
        .agg(exact_sum(F.col("amount")).alias("spent"))
        .withColumn(
            "cohort", F.min("active_in").over(Window.partitionBy("customer_id"))
        )
    )
    cohorts = monthly_activity.groupBy(
        month_label(F.col("cohort")).alias("cohort_month"),
        F.months_between("active_in", "cohort").cast("int").alias("months_since"),
    ).agg(
        F.count("*").alias("active_customers"),
        F.sum("spent").cast("double").alias("revenue"),
    )
    # Every customer is active in their cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )
