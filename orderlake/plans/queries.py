"""Batch job entry points that load a data directory into a new scratch warehouse and read back the results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.cleaning import STRICT, accepted_rows
from orderlake.operators.revenue import DAILY_METRIC_COLUMNS
from orderlake.operators.runs import derive_runs_from_feed
from orderlake.plans import gold_refresh, live_orders, medallion, silver, snapshots
from orderlake.plans.daily_refresh import DailyRefresh
from orderlake.plans.load_log import LOAD_LOG
from orderlake.plans.reprocess import reprocess_bronze
from orderlake.sources.datasets import read_table, read_tables
from orderlake.support.parallel import run_concurrently
from orderlake.warehouse.catalog import create_scratch_warehouse
from orderlake.warehouse.layers import BRONZE, SILVER, SILVER_BY_LOAD_TIME


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed as one extract into all four layers, and return the stored daily revenue."""
    layers = medallion.load_extract(
        read_table(spark, data_dir, "order_feed"), create_scratch_warehouse(spark)
    )
    return layers.gold.current().select(*DAILY_METRIC_COLUMNS)


def medallion_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listed run into all four layers, and return row and order counts by layer and month."""
    feed, runs = read_tables(spark, data_dir, "order_feed", "load_runs")
    return medallion.count_layer_rows_by_month(
        medallion.load_runs(feed, runs, create_scratch_warehouse(spark))
    )


def medallion_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listed runs on top of the silver history, and return the row counts per run and layer."""
    warehouse = create_scratch_warehouse(spark)
    silver.import_history(
        read_table(spark, data_dir, "silver_history"), warehouse.table(SILVER)
    )
    medallion.load_runs(
        *read_tables(spark, data_dir, "order_feed", "load_runs"),
        warehouse,
        log_sizes=True,
    )
    return warehouse.table(LOAD_LOG).read()


def bronze_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, reprocess bronze accepting two more case variants of 'completed', and compare daily metrics."""
    feed = read_table(spark, data_dir, "order_feed")
    warehouse = create_scratch_warehouse(spark)
    silver.import_history(
        read_table(spark, data_dir, "silver_history"), warehouse.table(SILVER)
    )
    medallion.load_runs(feed, derive_runs_from_feed(feed), warehouse)
    return reprocess_bronze(
        warehouse, replace(STRICT, statuses=("completed", "COMPLETED", "Completed"))
    )


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every raw record into bronze with audit columns."""
    bronze = create_scratch_warehouse(spark).table(BRONZE)
    medallion.ingest_to_bronze(
        *read_tables(spark, data_dir, "order_feed", "load_runs"), bronze
    )
    return bronze.read()


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each run's orders with the strict rules, adding the tax-inclusive amount and reporting month."""
    return accepted_rows(read_table(spark, data_dir, "order_feed"))


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the listed runs into the existing silver table, and return the most recently loaded row per key."""
    table = create_scratch_warehouse(spark).table(SILVER_BY_LOAD_TIME)
    silver.import_history(read_table(spark, data_dir, "silver_history"), table)
    silver.merge_runs(*read_tables(spark, data_dir, "order_feed", "load_runs"), table)
    return table.current().drop("row_seq", "run_id")


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stored copy of the silver history, and return the rows that physically remain."""
    table = create_scratch_warehouse(spark).table(SILVER)
    silver.import_history(read_table(spark, data_dir, "silver_history"), table)
    table.compact()
    return table.read().drop("run_id")


def bad_run_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, roll back runs with an acceptance rate below 30 percent, and return the keys that changed."""
    feed = read_table(spark, data_dir, "order_feed")
    warehouse = create_scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: silver.mark_runs_for_rollback(
            silver.find_low_quality_runs(feed), warehouse
        ),
        lambda: warehouse.table(SILVER).upsert(silver.to_silver_versions(feed)),
    )
    return silver.roll_back(feed, warehouse)


def silver_merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's corrections and cancellations to the stored orders, leaving one row per live order."""
    warehouse = create_scratch_warehouse(spark)
    live_orders.initialize_from_history(
        read_table(spark, data_dir, "silver_history"), warehouse
    )
    table = live_orders.merge_with_deletes(
        read_table(spark, data_dir, "order_feed"), warehouse
    )
    return table.read().drop("applied_seq")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the silver history, and return daily revenue with the recomputed days flagged."""
    warehouse = create_scratch_warehouse(spark)
    silver_table = warehouse.table(SILVER)
    gold_table = warehouse.table(gold_refresh.GOLD_FROM_SILVER)
    silver.import_history(read_table(spark, data_dir, "silver_history"), silver_table)
    gold_refresh.rebuild_gold(silver_table, gold_table)
    refresh_no = gold_refresh.merge_and_refresh(
        read_table(spark, data_dir, "order_feed"), silver_table, gold_table
    )
    return gold_table.current().select(
        *DAILY_METRIC_COLUMNS, (F.col("refresh_no") == refresh_no).alias("refreshed")
    )


def full_refresh_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each shop export as a full refresh, oldest first, and return the final table."""
    return snapshots.refresh_from_exports(
        read_table(spark, data_dir, "shop_exports"), create_scratch_warehouse(spark)
    ).read()


def replace_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the shop's JSON order listing into a cleaned table with order dates as timestamps."""
    warehouse = create_scratch_warehouse(spark)
    table_name = "listed_orders_clean"
    snapshots.replace_from_listing(
        read_table(spark, data_dir, "shop_api_pages"), warehouse, table_name
    )
    return spark.table(f"{warehouse.database}.{table_name}")


def daily_refresh_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extract, transform and load for each export, and return each day's logged outcome."""
    refresh = DailyRefresh(create_scratch_warehouse(spark))
    refresh.catch_up(read_table(spark, data_dir, "shop_exports"))
    return refresh.outcomes()
