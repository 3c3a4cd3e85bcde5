"""Approximate distinct customer and order counts over any date range, using daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import format_iso_date, month_label
from orderlake.schemas import BIGINT, BINARY, DATE, columns
from orderlake.warehouse.tables import TableSpec

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
LOG2_REGISTERS = 14

# A date may have several rows, one per load. Sketches are mergeable, so loads can be append-only.
DAILY_SKETCHES = TableSpec(
    "daily_distinct_sketches",
    columns(order_date=DATE, row_count=BIGINT, customers=BINARY, orders=BINARY),
    sort_by=("order_date",),
)


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of customer and order ids for each order date."""
    return (
        feed.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customer_id", LOG2_REGISTERS).alias("customers"),
            F.hll_sketch_agg("order_id", LOG2_REGISTERS).alias("orders"),
        )
    )


def estimate_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row of distinct count estimates from `start_date` to `end_date`, inclusive."""
    return sketches.where(F.col("order_date").between(start_date, end_date)).agg(
        *_build_estimate_columns()
    )


def estimate_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, per month and overall (period 'all')."""
    order_date = F.col("order_date")
    periods = F.array(
        format_iso_date(order_date), month_label(order_date), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(*_build_estimate_columns())
    )


def _build_estimate_columns() -> list[Column]:
    distinct_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("customers", "orders")
    ]
    return [F.zeroifnull(F.sum("row_count")).alias("row_count"), *distinct_counts]
