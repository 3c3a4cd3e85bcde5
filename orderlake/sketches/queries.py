"""Entry points that build and query sketches from the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.sketches import distinct_counts, distributions, known_orders
from orderlake.sources.datasets import read_table
from orderlake.warehouse.catalog import create_scratch_warehouse


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct customers and orders per day, per month and overall."""
    table = create_scratch_warehouse(spark).table(distinct_counts.DAILY_SKETCHES)
    table.append(
        distinct_counts.build_daily_sketches(read_table(spark, data_dir, "order_feed"))
    )
    return distinct_counts.estimate_by_period(table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of order amounts per city over the full raw feed."""
    return distributions.estimate_amount_quantiles(
        read_table(spark, data_dir, "order_feed")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that account for at least 0.5 percent of the raw feed, with approximate row counts."""
    return distributions.find_frequent_customers(
        read_table(spark, data_dir, "order_feed")
    )


def approx_known_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of silver order ids and classify feed orders as definite inserts or possible updates."""
    table = create_scratch_warehouse(spark).table(known_orders.ORDER_BLOOM_FILTER)
    known_orders.write_bloom_filter(
        read_table(spark, data_dir, "silver_history"), table
    )
    return known_orders.probe_bloom_filter(
        read_table(spark, data_dir, "order_feed"), table
    )
