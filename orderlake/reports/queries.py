"""Entry points that run the reports on the input tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.runs import add_unlisted_runs
from orderlake.plans import medallion
from orderlake.reports import customers, revenue, saved
from orderlake.sources.datasets import read_table, read_tables
from orderlake.support.scratch import create_scratch_folder
from orderlake.warehouse.catalog import create_scratch_warehouse
from orderlake.warehouse.layers import BRONZE, GOLD, QUALITY, SILVER, current_rows


def saved_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full feed, write the standard reports, and return each report's result and source row counts."""
    feed, runs = read_tables(spark, data_dir, "order_feed", "load_runs")
    warehouse = create_scratch_warehouse(spark)
    medallion.load_runs(feed, add_unlisted_runs(runs, feed), warehouse)
    results = saved.deliver(
        saved.run_reports(warehouse), create_scratch_folder(spark, "reports")
    )
    summaries = [
        _summarize_report(position, *report)
        for position, report in enumerate(results.items(), start=1)
    ]
    return reduce(DataFrame.union, summaries)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value per city from silver, highest revenue first."""
    return saved.run_standard_report(
        "revenue_by_city", SILVER.name, _read_current_silver(spark, data_dir)
    )


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's daily revenue into gold and return the current rows in ascending date order."""
    gold_table = create_scratch_warehouse(spark).table(GOLD)
    medallion.upsert_daily_revenue(
        read_table(spark, data_dir, "order_feed"), gold_table
    )
    return saved.run_standard_report("revenue_by_day", GOLD.name, gold_table.current())


def raw_quality_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null amounts, negative amounts, missing cities and non-completed orders across all bronze rows."""
    bronze_df = medallion.normalize_raw_rows(read_table(spark, data_dir, "order_feed"))
    return saved.run_standard_report(
        "raw_data_quality_overview", BRONZE.name, bronze_df
    )


def latest_quality_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each run's data quality report and return the five most recent."""
    quality_table = create_scratch_warehouse(spark).table(QUALITY)
    feed, runs = read_tables(spark, data_dir, "order_feed", "load_runs")
    medallion.append_quality_reports(feed, runs, quality_table)
    return saved.run_standard_report(
        "latest_data_quality_report", QUALITY.name, quality_table.read()
    )


def revenue_tax_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, revenue and tax by month and city, with all subtotals."""
    return revenue.build_tax_cube(_read_current_silver(spark, data_dir))


def city_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per city with a 7-day moving average, month-to-date total and 7-day lag."""
    return revenue.compute_city_trend(_read_current_silver(spark, data_dir))


def top_cities_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten cities by revenue, with revenue share and prior-month rank and revenue."""
    return revenue.rank_top_cities(_read_current_silver(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact order value quartiles and tail percentiles per month and overall."""
    return revenue.compute_order_value_percentiles(
        _read_current_silver(spark, data_dir)
    )


def customer_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue, with cumulative revenue share."""
    return customers.rank_customers_by_revenue(_read_current_silver(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each customer cohort, defined by first order month."""
    return customers.compute_cohort_retention(_read_current_silver(spark, data_dir))


def _summarize_report(position: int, name: str, report_df: DataFrame) -> DataFrame:
    count_column = (
        "total_orders" if "total_orders" in report_df.columns else "total_raw_rows"
    )
    return report_df.agg(
        F.lit(position).alias("position"),
        F.lit(name).alias("report"),
        F.count("*").alias("result_rows"),
        F.zeroifnull(F.sum(count_column)).alias("counted"),
    )


def _read_current_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(read_table(spark, data_dir, "silver_history"))
