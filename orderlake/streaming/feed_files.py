"""Incrementally load raw feed files into silver, matching a batch load regardless of file arrival order."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.cleaning import accepted_rows
from orderlake.operators.dedup import first_per_key, latest_per_key
from orderlake.schemas import INT, ORDER_FEED, TAX_AND_MONTH, columns
from orderlake.sources.datasets import read_parquet_stream
from orderlake.streaming.runner import (
    TRIGGER_NO,
    StreamTarget,
    TriggerContext,
    build_append_spec,
    build_upsert_spec,
    with_bucket,
)
from orderlake.support.scratch import cached
from orderlake.warehouse.layers import SILVER

LIVE_SILVER = build_upsert_spec(
    "live_silver",
    columns(ORDER_FEED, TAX_AND_MONTH),
    key=SILVER.key,
    partition_by="month",
    sort_by=("order_id",),
)

# Each trigger's first occurrence per order and run. Invalid rows are kept because they still suppress later duplicates.
FIRST_OCCURRENCES = build_append_spec(
    "first_copies",
    columns(ORDER_FEED, bucket=INT),
    key=("ingest_seq",),
    partition_by="bucket",
    sort_by=("order_id",),
)


def watch_feed(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw orders from the Parquet files that land in a folder."""
    return read_parquet_stream(spark, folder, ORDER_FEED, max_files_per_trigger)


def track_silver(feed: DataFrame, target: StreamTarget) -> DataFrame:
    """Maintain a silver table with the accepted row from the latest run for each order and month.

    A late-arriving first occurrence replaces the duplicate that was loaded before it. If it is invalid or belongs
    to another month, the key falls back to an earlier run or is deleted. Each trigger recomputes only the orders
    in its micro-batch.
    """
    silver = target.table(LIVE_SILVER)
    first_occurrences = target.side_table(FIRST_OCCURRENCES)

    def process_batch(batch: DataFrame, trigger: TriggerContext) -> None:
        with (
            cached(
                with_bucket(
                    first_per_key(batch, ["order_id", "run_id"], ["ingest_seq"])
                )
            ) as incoming,
            trigger.earlier_matching(
                first_occurrences, incoming, ["order_id"]
            ) as existing,
        ):
            existing = existing.drop(TRIGGER_NO)
            trigger.upsert(
                silver,
                _get_latest_accepted_rows(incoming.unionByName(existing)),
                replacing=_get_latest_accepted_rows(existing),
            )
            trigger.append(first_occurrences, incoming)

    target.run(feed, process_batch)
    return silver.current().drop(TRIGGER_NO)


def _get_latest_accepted_rows(feed: DataFrame) -> DataFrame:
    return latest_per_key(accepted_rows(feed), SILVER.key, ["run_id"])
