"""Revenue reports by month, city and day. Each takes current silver rows and matches city names exactly."""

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
from orderlake.support.parallel import spread_by
from orderlake.support.scratch import materialize

DAYS_PER_WEEK = 7


def build_tax_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct customers, net and gross revenue and tax by month and city, with all subtotals."""
    levels = F.lit(["month_city", "month", "city", "total"])
    net = exact_sum(F.col("amount"))
    gross = exact_sum(F.col("amount_with_tax"))
    # Pre-aggregate by customer, because the cube expands each input row into four grouping sets.
    customer_totals = orders.groupBy("month", "city", "customer_id").agg(
        F.count("*").alias("orders"), net.alias("net"), gross.alias("gross")
    )
    cube = customer_totals.cube("month", "city").agg(
        F.get(levels, F.grouping_id().cast("int")).alias("level"),
        F.sum("orders").alias("total_orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("net").cast("double").alias("net_revenue"),
        F.sum("gross").cast("double").alias("gross_revenue"),
        (F.sum("gross") - F.sum("net")).cast("double").alias("tax"),
    )
    return cube.select("level", *cube.drop("level").columns)


def compute_city_trend(orders: DataFrame) -> DataFrame:
    """Compute each city's daily revenue from its first order to its last, filling missing days with zero.

    Adds a 7-day moving average, a month-to-date total and a 7-day lag. The windows run over daily
    aggregates, so partition size is bounded by the number of days regardless of a city's order volume.
    """
    city_window = Window.partitionBy("city").orderBy("order_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("order_date").over(city_window), 1), F.col("order_date")
    )
    has_orders = F.col("day") == F.col("order_date")
    daily_totals = (
        orders.groupBy("city", "order_date")
        .agg(F.count("*").alias("orders"), exact_sum(F.col("amount")).alias("total"))
        .transform(spread_by, "city")
        .withColumn("until", fill_end_date)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "order_date")))
        )
        .withColumn("day", F.date_add("order_date", "offset"))
        .select(
            "city",
            F.col("day").alias("order_date"),
            F.when(has_orders, F.col("orders")).otherwise(0).alias("total_orders"),
            F.when(has_orders, F.col("total")).alias("total"),
        )
    )
    trailing_week_window = city_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    month_to_date_window = (
        Window.partitionBy("city", F.trunc("order_date", "month"))
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    revenue = F.zeroifnull(F.col("total").cast("double"))
    return daily_totals.select(
        "city",
        "order_date",
        "total_orders",
        revenue.alias("revenue"),
        F.avg(revenue).over(trailing_week_window).alias("avg_7d"),
        F.sum(revenue).over(month_to_date_window).alias("month_to_date"),
        F.lag(revenue, DAYS_PER_WEEK).over(city_window).alias("week_before"),
    )


def rank_top_cities(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` cities by revenue, with revenue share and prior-month rank and revenue."""
    totals = orders.groupBy("month", "city").agg(
        round_decimal_to_cents(exact_sum(F.col("amount"))).alias("revenue")
    )
    totals = materialize(
        totals.withColumn("descending", -F.col("revenue")), "city-months"
    )
    ranked = (
        OrderedGroups.of(totals, ["month"], ["descending", "city"])
        .with_columns(position=position(), month_revenue=group_sum(F.col("revenue")))
        .rows.select(
            "month",
            F.col("position").cast("int"),
            "city",
            F.col("revenue").cast("double").alias("total_revenue"),
            F.try_divide(
                F.col("revenue").cast("double"), F.col("month_revenue").cast("double")
            ).alias("share"),
        )
    )
    next_month = month_label(
        F.add_months(F.concat("month", F.lit("-01")).cast("date"), 1)
    )
    previous_ranks = ranked.select(
        next_month.alias("month"),
        "city",
        F.col("position").alias("previous_position"),
        F.col("total_revenue").alias("previous_revenue"),
    )
    top_cities = ranked.where(F.col("position") <= top_n).join(
        previous_ranks, ["month", "city"], "left"
    )
    return top_cities.select(*ranked.columns, "previous_position", "previous_revenue")


def compute_order_value_percentiles(
    orders: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the order amount per month and overall (month 'all').

    Uses a cumulative count over distinct amounts, so no task has to hold all of a month's values.
    """
    amount_counts = materialize(
        orders.withColumn("month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("month", "amount")
        .agg(F.count("*").alias("orders")),
        "amount-counts",
    )
    cumulative_counts = OrderedGroups.of(
        amount_counts, ["month"], ["amount"]
    ).with_columns(
        reached=running_sum(F.col("orders")), total=group_sum(F.col("orders"))
    )
    percentiles = [
        F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("amount"))
        ).alias(f"p{percent}")
        for percent in percents
    ]
    return cumulative_counts.rows.groupBy("month").agg(
        F.sum("orders").alias("total_orders"), *percentiles
    )
