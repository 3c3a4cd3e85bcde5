"""Silver table maintenance outside the regular load: import history, merge runs and roll back runs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import STRICT, Rules, clean_orders
from orderlake.operators.joins import lookup
from orderlake.plans.medallion import build_silver_rows
from orderlake.quality.run_report import compute_run_counters
from orderlake.schemas import BIGINT, DOUBLE, STRING, columns
from orderlake.support.scratch import materialize
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.layers import SILVER
from orderlake.warehouse.tables import Table, TableSpec

log = logging.getLogger(__name__)

WITHDRAWN_RUNS = TableSpec(
    "silver_withdrawn_runs", columns(run_id=BIGINT), key=("run_id",)
)
ROLLBACK_LOG = TableSpec(
    "silver_rollback_log",
    columns(
        month=STRING,
        order_id=BIGINT,
        bad_run_id=BIGINT,
        action=STRING,
        restored_run_id=BIGINT,
        restored_seq=BIGINT,
        amount=DOUBLE,
    ),
    key=("order_id", "month", "bad_run_id"),
    sort_by=("month", "order_id"),
)


def import_history(history: DataFrame, silver: Table) -> None:
    """Import all versions from an exported silver table. `run_id` is null, as no run in this warehouse loaded them."""
    silver.append_missing(
        history.withColumn("run_id", F.lit(None).cast("bigint")),
        F.col("run_id").isNull(),
    )


def merge_runs(feed: DataFrame, runs: DataFrame, silver: Table) -> None:
    """Upsert the accepted rows of `runs`, skipping versions that already exist.

    Nothing is deleted: a cancellation leaves the earlier row, and an order that changes month is in both partitions.
    """
    min_run_id, max_run_id = runs.agg(F.min("run_id"), F.max("run_id")).first()
    if min_run_id is not None:
        in_run_range = F.col("run_id").between(min_run_id, max_run_id)
        silver.append_missing(
            build_silver_rows(feed.where(in_run_range), runs), in_run_range
        )


def to_silver_versions(feed: DataFrame, rules: Rules = STRICT) -> DataFrame:
    """Convert accepted rows to silver versions. Bronze rows keep their `loaded_at`; others get the current timestamp."""
    loaded_at = (
        F.col("loaded_at") if "loaded_at" in feed.columns else F.current_timestamp()
    )
    metadata_columns = {"row_seq": F.col("ingest_seq"), "loaded_at": loaded_at}
    return (
        clean_orders(feed, rules, within=["run_id"])
        .withColumns(metadata_columns)
        .select(*SILVER.schema.names)
    )


def find_low_quality_runs(feed: DataFrame, min_accepted_percent: int = 30) -> DataFrame:
    """Return the `run_id` of each run whose acceptance rate is below `min_accepted_percent`."""
    is_below_threshold = (
        F.col("accepted_rows") * 100 < F.col("total_raw_rows") * min_accepted_percent
    )
    return compute_run_counters(feed).where(is_below_threshold).select("run_id")


def mark_runs_for_rollback(runs: DataFrame, warehouse: Warehouse) -> None:
    """Mark runs as withdrawn for `roll_back`. They stay marked, so that later rollbacks cannot restore their rows."""
    warehouse.table(WITHDRAWN_RUNS).append_missing(
        runs.select("run_id").distinct(), F.lit(True)
    )


def roll_back(
    feed: DataFrame, warehouse: Warehouse, rules: Rules = STRICT
) -> DataFrame:
    """Roll back withdrawn runs from silver as if they had never been loaded, and return the rollback log.

    Compaction may have removed the versions that those runs superseded, so they are rebuilt from `feed`, which
    contains the raw rows of all loaded runs and is not modified. Imported versions cannot be rebuilt this way,
    so re-import the history first if silver has been compacted. `rules` must match those used to load silver.

    The log has a row for each key whose current version came from a withdrawn run: 'restored', with the
    replacement version, or 'removed'. Partitions without withdrawn runs are not rewritten, and gold keeps
    the metrics that those runs published.
    """
    silver = warehouse.table(SILVER)
    rollback_log = warehouse.table(ROLLBACK_LOG)
    withdrawn_runs = warehouse.table(WITHDRAWN_RUNS).read()
    flagged_rows = lookup(
        silver.read(), withdrawn_runs.withColumn("withdrawn", F.lit(True)), ["run_id"]
    ).fillna(False)
    affected_keys = materialize(
        flagged_rows.where("withdrawn").select(*SILVER.key), "withdrawn-keys"
    )
    months = silver.partitions_of(affected_keys)
    if not months:
        return rollback_log.read()

    partition_rows = flagged_rows.where(silver.in_partitions(months))
    order_ids = affected_keys.select("order_id")
    raw_rows = lookup(
        lookup(feed, withdrawn_runs, ["run_id"], "left_anti"),
        order_ids,
        ["order_id"],
        "left_semi",
        like=feed,
    )
    stored_versions = lookup(partition_rows, order_ids, ["order_id"], "left_semi")
    fallbacks = materialize(
        _find_fallback_versions(stored_versions, to_silver_versions(raw_rows, rules)),
        "successions",
    )
    entries = fallbacks.select(
        *SILVER.key,
        "bad_run_id",
        F.when(F.col("successor").isNull(), "removed")
        .otherwise("restored")
        .alias("action"),
        F.col("successor.run_id").alias("restored_run_id"),
        F.col("successor.row_seq").alias("restored_seq"),
        "successor.amount",
    )
    # Write the log first, because the withdrawn rows cannot be identified once silver is rewritten.
    rollback_log.append_missing(entries, F.lit(True))
    rebuilt_versions = (
        fallbacks.where(~F.col("successor.is_stored"))
        .select("successor.*")
        .drop("is_stored")
    )
    silver.rewrite(
        partition_rows.where(~F.col("withdrawn"))
        .drop("withdrawn")
        .unionByName(rebuilt_versions),
        months,
    )
    log.info("rolled back withdrawn runs in %d months", len(months))
    return rollback_log.read()


def _find_fallback_versions(
    stored_versions: DataFrame, rebuilt_versions: DataFrame
) -> DataFrame:
    """Find the fallback for each key whose current version came from a withdrawn run.

    Returns that run as `bad_run_id` and the latest non-withdrawn version, if any, as `successor`.
    """
    current_run = F.max(F.when(F.col("is_stored"), F.struct("run_id", "withdrawn")))
    precedence = F.when(
        ~F.col("withdrawn"), F.struct("run_id", "is_stored", "loaded_at", "row_seq")
    )
    fallback_version = F.max_by(F.struct(*SILVER.schema.names, "is_stored"), precedence)
    return (
        stored_versions.withColumn("is_stored", F.lit(True))
        .unionByName(
            rebuilt_versions.withColumns(
                {"withdrawn": F.lit(False), "is_stored": F.lit(False)}
            )
        )
        .groupBy(*SILVER.key)
        .agg(current_run.alias("holder"), fallback_version.alias("successor"))
        .where("holder.withdrawn")
        .select(*SILVER.key, F.col("holder.run_id").alias("bad_run_id"), "successor")
    )
