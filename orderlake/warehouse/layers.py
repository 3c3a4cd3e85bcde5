"""Bronze, silver, gold and data quality table definitions for the order warehouse."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from orderlake.operators.dedup import latest_per_key
from orderlake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    ORDER_FEED,
    SILVER_HISTORY,
    STRING,
    TIMESTAMP,
    columns,
)
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.tables import Table, TableSpec

# All raw records, as received from the source.
BRONZE = TableSpec(
    "bronze_orders_raw",
    columns(ORDER_FEED, source_system=STRING, loaded_at=TIMESTAMP, yyyymm=INT),
    key=("ingest_seq", "run_id"),
    partition_by="yyyymm",
    sort_by=("order_date", "order_id"),
)

# One cleaned row per order and month, from the highest run ID. Imported rows have no run ID, so any run
# supersedes them. `row_seq` is the ingestion sequence number of the source row. Together with `run_id`, it
# identifies the version regardless of which job wrote it or when.
SILVER = TableSpec(
    "silver_orders_clean",
    columns(SILVER_HISTORY, run_id=BIGINT),
    key=("order_id", "month"),
    version=("run_id", "loaded_at", "row_seq"),
    clock="loaded_at",
    partition_by="month",
    sort_by=("order_id",),
)

# Silver variant that orders versions by load time before run ID. Equivalent to SILVER if runs start in order.
SILVER_BY_LOAD_TIME = replace(SILVER, version=("loaded_at", "run_id", "row_seq"))

DAILY_REVENUE = columns(
    order_date=DATE, total_orders=BIGINT, total_revenue=DOUBLE, avg_order_value=DOUBLE
)

# Daily metrics, computed only from the rows of the highest run ID that has orders for that date.
GOLD = TableSpec(
    "gold_daily_revenue",
    columns(DAILY_REVENUE, calculated_at=TIMESTAMP, run_id=BIGINT),
    key=("order_date",),
    version=("run_id",),
    sort_by=("order_date",),
)

QUALITY_METRICS = columns(
    total_raw_rows=BIGINT,
    duplicate_order_ids=BIGINT,
    null_amount_count=BIGINT,
    negative_amount_count=BIGINT,
    null_city_count=BIGINT,
    accepted_rows=BIGINT,
    rejected_rows=BIGINT,
    data_quality_score=DOUBLE,
)

# One row per run. This layer is written last, so the row also marks the run as fully loaded.
QUALITY = TableSpec(
    "dq_orders_report",
    columns(
        columns(run_id=BIGINT, check_date=DATE),
        QUALITY_METRICS,
        calculated_at=TIMESTAMP,
    ),
    key=("run_id",),
    sort_by=("check_date",),
)


@dataclass(frozen=True)
class MedallionLayers:
    bronze: Table
    silver: Table
    gold: Table
    quality: Table


def open_layers(warehouse: Warehouse) -> MedallionLayers:
    """Open the four layer tables, creating any that do not exist."""
    return MedallionLayers(
        *(warehouse.table(spec) for spec in (BRONZE, SILVER, GOLD, QUALITY))
    )


def current_rows(history_df: DataFrame) -> DataFrame:
    """Return the current view of an exported silver history: the latest version per order and month."""
    return latest_per_key(history_df, SILVER.key, ["loaded_at", "row_seq"])


def latest_rows(history_df: DataFrame) -> DataFrame:
    """Return the latest version of each order across all months of an exported silver history."""
    return latest_per_key(history_df, ["order_id"], ["loaded_at", "row_seq"])
