"""Audit queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.audit import completeness, gold, order_history, silver
from orderlake.sources.datasets import read_table, read_tables
from orderlake.warehouse.catalog import create_scratch_warehouse


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 order history, with each version's validity period."""
    table = create_scratch_warehouse(spark).table(order_history.ORDER_VERSIONS)
    table.replace_all(
        order_history.order_versions(
            *read_tables(spark, data_dir, "order_feed", "load_runs")
        )
    )
    return table.read()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order transitions between pending, completed and cancelled, with their mean durations."""
    return order_history.status_transitions(
        *read_tables(spark, data_dir, "order_feed", "load_runs")
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full exports."""
    return order_history.diff_exports(read_table(spark, data_dir, "shop_exports"))


def silver_replay_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver order counts and revenue as of the end of each load month."""
    return silver.replay_by_month(
        *read_tables(spark, data_dir, "order_feed", "load_runs")
    )


def silver_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, inserted, updated and unchanged rows in each run's upsert into silver."""
    return silver.summarize_run_changes(
        *read_tables(spark, data_dir, "order_feed", "silver_history")
    )


def silver_cross_month_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders counted more than once in silver because a date correction moved them to another month."""
    return silver.find_cross_month_orders(read_table(spark, data_dir, "silver_history"))


def silver_stale_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were cancelled upstream but still count as revenue in silver."""
    return silver.find_stale_cancellations(read_table(spark, data_dir, "order_feed"))


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were probably submitted twice under different ids."""
    return silver.find_duplicate_submissions(
        read_table(spark, data_dir, "silver_history")
    )


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue published by each run and its change from the previous version."""
    return gold.compute_restatements(read_table(spark, data_dir, "order_feed"))


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily gold metrics with silver to detect days overwritten by a late run."""
    return gold.reconcile_with_silver(read_table(spark, data_dir, "order_feed"))


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order id ranges missing from both the stored silver table and the raw feed."""
    return completeness.find_order_id_gaps(
        *read_tables(spark, data_dir, "order_feed", "silver_history")
    )


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the message log, which may indicate lost messages."""
    return completeness.find_offset_gaps(read_table(spark, data_dir, "order_messages"))


def stream_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shop orders in the message log with the latest full export, by order date."""
    messages = read_table(spark, data_dir, "order_messages")
    return completeness.reconcile_stream_with_export(
        messages, read_table(spark, data_dir, "shop_exports")
    )
