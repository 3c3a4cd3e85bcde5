"""Approximate quantiles and heavy hitters of the raw feed. Only sketches are shuffled, never the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import is_amount_positive, city_missing

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Counters per frequent-items sketch. The count error is at most 3.5 / TRACKED_CUSTOMERS of the total rows.
TRACKED_CUSTOMERS = 8_192

# Partial sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 512


def estimate_amount_quantiles(
    feed: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive amounts per city. Results are observed values, not interpolated."""
    quantiles = F.percentile_approx(
        "amount", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        feed.where(is_amount_positive() & ~city_missing())
        .groupBy("city")
        .agg(
            F.count("*").alias("row_count"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ],
        )
    )


def find_frequent_customers(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return estimated row counts for all customers with at least `min_share` of the rows that have a customer id.

    The threshold is lowered by the sketch's error bound, so customers just below `min_share` may also appear.
    """
    threshold = min_share - 3.5 / TRACKED_CUSTOMERS
    if threshold * TRACKED_CUSTOMERS < 4:
        raise ValueError(
            f"a share of {min_share} is too small for {TRACKED_CUSTOMERS} counters"
        )
    merged_sketch = (
        feed.where(F.col("customer_id").isNotNull())
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(customer_id, {TRACKED_CUSTOMERS})").alias(
                "sketch"
            ),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_CUSTOMERS})").alias(
                "sketch"
            ),
        )
    )
    candidates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {TRACKED_CUSTOMERS})"))
    estimates = merged_sketch.select(
        candidates.alias("customer_id", "estimated_rows"), "total_rows"
    )
    return estimates.where(F.col("estimated_rows") >= F.col("total_rows") * threshold)
