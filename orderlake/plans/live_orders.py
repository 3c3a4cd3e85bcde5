"""Maintain a silver table with one row per live order, applying corrections as upserts and cancellations as deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_label
from orderlake.functions.orders import CANCELLED, has_status
from orderlake.operators.cleaning import STRICT
from orderlake.operators.dedup import latest_per_key
from orderlake.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from orderlake.support.scratch import materialize
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.layers import latest_rows
from orderlake.warehouse.tables import Table, TableSpec

# `change` is the change type, and `applied_seq` is the `ingest_seq` of the last applied feed row, if any.
LIVE_ORDERS = TableSpec(
    "silver_live_orders",
    columns(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=DATE,
        city=STRING,
        amount=DOUBLE,
        month=STRING,
        change=STRING,
        applied_seq=BIGINT,
    ),
    key=("order_id",),
    partition_by="month",
    sort_by=("order_id",),
)

# Tracks each order's latest cancellation, so that an older feed row cannot reinsert a deleted order.
DELETE_TOMBSTONES = TableSpec(
    "silver_live_order_deletes",
    columns(order_id=BIGINT, deleted_seq=BIGINT),
    key=("order_id",),
    version=("deleted_seq",),
    sort_by=("order_id",),
)


def initialize_from_history(history: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the table with each order's latest version from an exported silver history, and clear tombstones."""
    initial_metadata = {
        "change": F.lit("kept"),
        "applied_seq": F.lit(None).cast("bigint"),
    }
    warehouse.table(LIVE_ORDERS).replace_all(
        latest_rows(history).withColumns(initial_metadata)
    )
    if (tombstones := warehouse.table(DELETE_TOMBSTONES)).has_files():
        tombstones.rewrite(tombstones.read().limit(0))


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return each order's latest change: a cancellation (`is_delete`) or a valid completed order with a date."""
    is_upsert = STRICT.passes() & F.col("order_date").isNotNull()
    changes = feed.where(
        F.col("order_id").isNotNull() & (is_upsert | has_status(CANCELLED))
    )
    return latest_per_key(
        changes.withColumn("is_delete", has_status(CANCELLED)),
        ["order_id"],
        ["ingest_seq"],
    )


def merge_with_deletes(feed: DataFrame, warehouse: Warehouse) -> Table:
    """Apply the feed's inserts, updates and deletes to live orders, rewriting only the affected month partitions.

    Feed rows older than their order's last upsert or delete are skipped, so feeds can be merged in any
    order and replaying a merge rewrites nothing. Tombstones are written before the deletes are applied.
    """
    target = warehouse.table(LIVE_ORDERS)
    tombstones = warehouse.table(DELETE_TOMBSTONES)
    existing = target.read().select(
        "order_id", "applied_seq", F.col("month").alias("old_month")
    )
    is_matched = F.col("old_month").isNotNull()
    is_delete = F.col("is_delete")
    seq = F.col("ingest_seq")
    is_stale = F.coalesce(
        (seq <= F.col("applied_seq")) | (seq < F.col("deleted_seq")), F.lit(False)
    )
    has_tombstone = seq.eqNullSafe(F.col("deleted_seq"))
    pending_changes = (
        get_latest_changes(feed)
        .join(existing, "order_id", "left")
        .join(tombstones.current(), "order_id", "left")
        .where(~is_stale & (is_matched | ~has_tombstone))
        .withColumns(
            {
                "month": F.when(~is_delete, month_label(F.col("order_date"))),
                "change": F.when(is_matched, "updated").otherwise("inserted"),
                "applied_seq": F.col("ingest_seq"),
            }
        )
        .select(
            *LIVE_ORDERS.schema.names,
            "old_month",
            "is_delete",
            has_tombstone.alias("is_recorded"),
        )
    )
    changes = materialize(pending_changes, "changes")
    new_deletes = changes.where(is_delete & ~F.col("is_recorded"))
    if not new_deletes.isEmpty():
        tombstones.upsert(new_deletes.withColumnRenamed("applied_seq", "deleted_seq"))
    affected_month = F.explode(F.array_compact(F.array("month", "old_month"))).alias(
        "month"
    )
    if months := target.partitions_of(changes.select(affected_month)):
        unchanged = (
            target.read()
            .where(target.in_partitions(months))
            .join(changes.where(is_matched), "order_id", "anti")
        )
        target.rewrite(
            unchanged.unionByName(changes.where(~is_delete).select(*unchanged.columns)),
            months,
        )
    return target
