"""Named queries that fit each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.models import (
    anomalies,
    city_spelling,
    estimates,
    forecast,
    identity,
    segments,
)
from orderlake.models.amount_limits import compute_plausible_ranges
from orderlake.sources.datasets import read_table
from orderlake.warehouse.layers import current_rows


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids by buyer, based on orders resubmitted under a different id."""
    return identity.resolve_buyer_groups(read_table(spark, data_dir, "order_feed"))


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling in the feed to that city's most common spelling."""
    return city_spelling.spelling_groups(read_table(spark, data_dir, "order_feed"))


def revenue_by_canonical_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate silver revenue per city across all spelling variants, highest revenue first."""
    return city_spelling.revenue_by_group(
        current_rows(read_table(spark, data_dir, "silver_history"))
    )


def amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's plausible amount range by iteratively removing outliers until none remain."""
    return compute_plausible_ranges(
        current_rows(read_table(spark, data_dir, "silver_history"))
    )


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each city's daily revenue forecast against actuals for the last four weeks."""
    return forecast.backtest(
        current_rows(read_table(spark, data_dir, "silver_history"))
    )


def missing_amount_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing amounts in raw orders to quantify the revenue dropped during cleaning."""
    return estimates.estimate_missing_amounts(read_table(spark, data_dir, "order_feed"))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent order's cancellation risk from its first record."""
    return estimates.predict_cancellation_risks(
        read_table(spark, data_dir, "order_feed")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(
        current_rows(read_table(spark, data_dir, "silver_history"))
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed row's customer, city, date and amount for anomalies against historical orders."""
    historical_orders = current_rows(read_table(spark, data_dir, "silver_history"))
    return anomalies.score_orders(
        read_table(spark, data_dir, "order_feed"), historical_orders
    )
