"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import RULE_SETS
from orderlake.plans.medallion import append_quality_reports
from orderlake.quality import (
    backfill,
    delivery,
    profiling,
    rejections,
    run_report,
    sampling,
    schema_drift,
)
from orderlake.schemas import ORDER
from orderlake.sources.datasets import read_table, read_tables, table_path
from orderlake.warehouse.catalog import create_scratch_warehouse
from orderlake.warehouse.layers import QUALITY


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each run's counters and score to a quality history table and return its contents."""
    history = create_scratch_warehouse(spark).table(QUALITY)
    append_quality_reports(
        *read_tables(spark, data_dir, "order_feed", "load_runs"), history
    )
    return history.read()


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each shop export's counters and score under the strict and lenient rules to a history table."""
    history = create_scratch_warehouse(spark).table(run_report.EXTRACT_QUALITY)
    exports = read_table(spark, data_dir, "shop_exports")
    run_report.append_extract_quality_reports(
        exports, F.col("export_date"), RULE_SETS, history
    )
    return (
        history.read()
        .withColumn("extract", F.to_date("extract"))
        .withColumnRenamed("extract", "export_date")
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message fields and JSON types by day to detect producer changes that a fixed schema would hide."""
    return schema_drift.profile_fields_by_day(
        read_table(spark, data_dir, "order_messages")
    )


def quality_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs that are empty or score well below their source's recent baseline."""
    return run_report.compute_score_alerts(
        *read_tables(spark, data_dir, "order_feed", "load_runs")
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every raw row that strict cleaning rejects, with all of its rejection reasons."""
    quarantine = create_scratch_warehouse(spark).table(rejections.QUARANTINE)
    rejections.quarantine_rejected(
        read_table(spark, data_dir, "order_feed"), quarantine
    )
    return quarantine.read()


def rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each strict rule per source system, in rule order."""
    return rejections.build_rejection_funnel(
        *read_tables(spark, data_dir, "order_feed", "load_runs")
    )


def cleaning_rules_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly differences in row counts and taxed revenue between the strict and lenient rules."""
    return rejections.compare_rule_sets(read_table(spark, data_dir, "order_feed"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order ids within a run, their conflicting columns, and whether a valid order is lost."""
    return rejections.duplicate_conflicts(read_table(spark, data_dir, "order_feed"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, distinct values, skew and range of each raw order column."""
    return profiling.profile_columns(
        read_table(spark, data_dir, "order_feed").select(*ORDER.names)
    )


def feed_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's violations of not-null and value constraints."""
    # Read with the schemas stored in the files: applying the declared schemas would hide a mismatch.
    feed, runs = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("order_feed", "load_runs")
    )
    return profiling.check_constraints(feed, runs)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order arrival delays, in days, for each source."""
    return delivery.compute_arrival_delays(
        *read_tables(spark, data_dir, "order_feed", "load_runs")
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the amount distribution between consecutive runs of each source."""
    return delivery.compute_amount_drift(
        *read_tables(spark, data_dir, "order_feed", "load_runs")
    )


def repeated_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's overlap with earlier runs to detect extracts that were loaded twice."""
    return delivery.detect_repeated_extracts(read_table(spark, data_dir, "order_feed"))


def missing_city_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the customer's last known city for each raw row with a missing city."""
    proposals = backfill.propose_city_backfill(
        read_table(spark, data_dir, "order_feed")
    )
    return proposals.select(
        "ingest_seq", "order_id", "customer_id", "filled_city", "donor_seq"
    )


def recoverable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover orders rejected by strict cleaning, using a later duplicate or a backfilled city."""
    return backfill.recover_orders(read_table(spark, data_dir, "order_feed"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 20 accepted and 20 rejected rows from each run."""
    return sampling.draw_stratified_sample(read_table(spark, data_dir, "order_feed"))
