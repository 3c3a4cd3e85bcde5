"""Load raw order extracts into the bronze, silver, gold and quality tables.

Runs are batched into one write per layer, with the same result as loading them sequentially.
A run is registered first, and is complete once its quality row, the last of the four layers, is written.
An incomplete load can be retried, and writes only the rows that are still missing.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_key, month_label
from orderlake.functions.orders import amount_nan_to_null
from orderlake.operators.cleaning import STRICT, Rules, accepted_rows, apply_pricing
from orderlake.operators.revenue import daily_revenue
from orderlake.operators.runs import inner_join_run_metadata, join_run_metadata
from orderlake.plans.load_log import LOAD_LOG, build_log_entries
from orderlake.plans.run_register import (
    RUN_REGISTRY,
    RunConflictError,
    resolve_timestamp_run_id,
    register_runs,
)
from orderlake.quality.run_report import (
    counters,
    counters_to_reports,
    aggregate_by_order,
    build_run_reports,
)
from orderlake.schemas import EXTRACT, ORDER_VALUE_COLUMNS
from orderlake.support.parallel import run_concurrently
from orderlake.support.scratch import cached
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.layers import MedallionLayers, open_layers
from orderlake.warehouse.tables import Table

log = logging.getLogger(__name__)


def load_extract(
    extract: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    source_system: str | None = None,
    run_id: int | None = None,
    rules: Rules = STRICT,
) -> MedallionLayers:
    """Load `extract` as a single run, with `run_time` (default: now) as its load timestamp.

    Without a `run_id`, the timestamp and source identify the run, and later timestamps take precedence.
    Reloading a run resumes it, or skips it if it is complete. Raises `RunConflictError` if the rows conflict
    with those already loaded for the run, or if explicit and timestamp-based run ids would be mixed.
    """
    layers = open_layers(warehouse)
    registry = warehouse.table(RUN_REGISTRY)
    if run_time is None and run_id is not None:
        registered_time = (
            registry.read()
            .where(F.col("run_id") == run_id)
            .select(F.max("started_at"))
            .first()[0]
        )
        run_time = registered_time and registered_time.astimezone(UTC)
    run_time = run_time or datetime.now(UTC)
    resolved_id = (
        resolve_timestamp_run_id(registry, run_time, source_system)
        if run_id is None
        else run_id
    )
    # Only this job generates timestamp-based ids, so the bronze scan can be skipped for one it has not recorded.
    if run_id is not None or not all(
        table.lacks(F.col("run_id") == resolved_id)
        for table in (registry, layers.quality)
    ):
        _require_same_rows(extract, resolved_id, layers)
    run = warehouse.spark.range(resolved_id, resolved_id + 1, numPartitions=1).select(
        F.col("id").alias("run_id"),
        F.lit(run_time).alias("started_at"),
        F.lit(source_system).cast("string").alias("source_system"),
    )
    register_runs(run, registry, by_clock=run_id is None)
    # Use a scalar subquery: a literal id would be constant-folded, leaving the joins with `run` without a join key.
    _load(
        extract.withColumn("run_id", run.select("run_id").scalar()),
        run,
        warehouse,
        layers,
        rules,
        log_sizes=False,
    )
    return layers


def load_runs(
    feed: DataFrame,
    runs: DataFrame,
    warehouse: Warehouse,
    rules: Rules = STRICT,
    log_sizes: bool = False,
) -> MedallionLayers:
    """Load the feed rows of every run in `runs` that has not been loaded yet.

    Logs the number of rows written per run and layer to `load_log`, plus each layer's size if `log_sizes` is set.
    Raises `RunConflictError` if a run id is already registered with a different timestamp or source.
    """
    layers = open_layers(warehouse)
    register_runs(runs, warehouse.table(RUN_REGISTRY), by_clock=False)
    _load(feed, runs, warehouse, layers, rules, log_sizes)
    return layers


def ingest_to_bronze(feed: DataFrame, runs: DataFrame, bronze: Table) -> None:
    """Append missing feed rows to bronze only, including rows whose run is not in `runs`."""
    min_run_id, max_run_id = feed.agg(F.min("run_id"), F.max("run_id")).first()
    if min_run_id is not None:
        bronze.append_missing(
            build_bronze_rows(join_run_metadata(feed, runs)),
            F.col("run_id").between(min_run_id, max_run_id),
        )


def upsert_daily_revenue(feed: DataFrame, gold: Table) -> None:
    """Upsert each run's daily metrics into gold only. A later run overwrites a day's totals instead of adding to them."""
    daily_metrics = daily_revenue(accepted_rows(feed), within=["run_id"])
    gold.upsert(daily_metrics.withColumn("calculated_at", F.current_timestamp()))


def append_quality_reports(feed: DataFrame, runs: DataFrame, history: Table) -> None:
    """Append a report for each unreported run to a quality history maintained separately from `load_runs`."""
    history.append(build_run_reports(feed, _find_missing_runs(history, runs)))


def normalize_raw_rows(feed: DataFrame) -> DataFrame:
    """Normalize raw rows for bronze: replace a null city with '' and a NaN amount with null."""
    return feed.withColumns(
        {"city": F.coalesce("city", F.lit("")), "amount": amount_nan_to_null()}
    )


def build_bronze_rows(feed_with_runs: DataFrame) -> DataFrame:
    metadata_columns = {
        "loaded_at": F.col("started_at"),
        "yyyymm": month_key(F.col("order_date")),
    }
    return normalize_raw_rows(feed_with_runs).withColumns(metadata_columns)


def build_silver_rows(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Convert the accepted rows of `runs` to silver versions, using each run's start time as `loaded_at`."""
    return _add_load_metadata(accepted_rows(feed), runs)


def count_layer_rows_by_month(layers: MedallionLayers) -> DataFrame:
    """Count the current rows and orders in each layer by month."""
    order_month = month_label(F.col("order_date"))

    def summarize_layer(
        layer: str, df: DataFrame, month: Column, order_count: Column
    ) -> DataFrame:
        grouped = df.groupBy(F.lit(layer).alias("layer"), month.alias("month"))
        return grouped.agg(
            F.count("*").alias("stored_rows"), order_count.alias("order_count")
        )

    return (
        summarize_layer(
            "bronze", layers.bronze.read(), order_month, F.count("order_id")
        )
        .union(
            summarize_layer(
                "silver", layers.silver.current(), F.col("month"), F.count("order_id")
            )
        )
        .union(
            summarize_layer(
                "gold", layers.gold.current(), order_month, F.sum("total_orders")
            )
        )
        .union(
            summarize_layer(
                "quality",
                layers.quality.read(),
                month_label(F.col("check_date")),
                F.sum("accepted_rows"),
            )
        )
    )


def _load(
    feed: DataFrame,
    runs: DataFrame,
    warehouse: Warehouse,
    layers: MedallionLayers,
    rules: Rules,
    log_sizes: bool,
) -> None:
    load_log = warehouse.table(LOAD_LOG)
    unlogged_runs = _find_missing_runs(load_log, runs)
    run_count, min_run_id, max_run_id = unlogged_runs.agg(
        F.count("*"), F.min("run_id"), F.max("run_id")
    ).first()
    if not run_count:
        log.info("all runs are already loaded")
        return
    in_run_range = F.col("run_id").between(min_run_id, max_run_id)
    feed = feed.where(in_run_range)
    layer_filters = _build_layer_filters(feed, in_run_range, layers)
    _write_layers(
        feed, _find_missing_runs(layers.quality, runs), layer_filters, layers, rules
    )
    load_log.append(build_log_entries(unlogged_runs, layer_filters, layers, log_sizes))
    log.info(
        "loaded %d runs, from %d to %d; %s has their rows per layer",
        run_count,
        min_run_id,
        max_run_id,
        load_log.name,
    )


def _build_layer_filters(
    feed: DataFrame, in_run_range: Column, layers: MedallionLayers
) -> dict[str, Column]:
    """Build a predicate per layer that matches all stored rows of the runs being loaded.

    Bronze and silver are pruned to the feed's month partitions to avoid a full table scan. Pruning is
    skipped if a run in the range is already loaded, since the feed may no longer contain its rows.
    """
    layer_filters = dict.fromkeys(vars(layers), in_run_range)
    order_date = F.col("order_date")
    if (
        layers.bronze.has_files() or layers.silver.has_files()
    ) and layers.quality.lacks(in_run_range):
        months = dict(
            feed.select(month_key(order_date), month_label(order_date))
            .distinct()
            .collect()
        )
        layer_filters["bronze"] &= layers.bronze.in_partitions(months.keys())
        layer_filters["silver"] &= layers.silver.in_partitions(months.values())
    return layer_filters


def _write_layers(
    feed: DataFrame,
    runs: DataFrame,
    layer_filters: Mapping[str, Column],
    layers: MedallionLayers,
    rules: Rules,
) -> None:
    """Write all four layers. Silver, gold and quality share one shuffle to deduplicate orders and count duplicates."""
    spark = feed.sparkSession
    valid_record = F.when(rules.passes(), F.struct("ingest_seq", *ORDER_VALUE_COLUMNS))
    is_accepted = F.col("first_copy").isNotNull()

    with cached(aggregate_by_order(feed, "run_id", first_copy=valid_record)) as orders:
        accepted = _add_load_metadata(
            apply_pricing(
                orders.where(is_accepted).select("order_id", "run_id", "first_copy.*"),
                rules,
            ),
            runs,
        )
        daily_metrics = daily_revenue(accepted, within=["run_id", "loaded_at"])

        def load_gold() -> None:
            layers.gold.append_missing(
                daily_metrics.withColumnRenamed("loaded_at", "calculated_at"),
                layer_filters["gold"],
            )

        def load_silver() -> None:
            layers.silver.append_missing(accepted, layer_filters["silver"])

        def load_silver_and_gold() -> None:
            (dated_row_count,) = accepted.agg(F.count("order_date")).first()
            run_concurrently(
                spark, load_silver, *([load_gold] if dated_row_count else [])
            )

        bronze_rows = build_bronze_rows(inner_join_run_metadata(feed, runs))
        run_concurrently(
            spark,
            load_silver_and_gold,
            lambda: layers.bronze.append_missing(bronze_rows, layer_filters["bronze"]),
        )
        layers.quality.append(
            counters_to_reports(counters(orders, is_accepted, "run_id"), runs)
        )


def _require_same_rows(
    extract: DataFrame, run_id: int, layers: MedallionLayers
) -> None:
    """Raise `RunConflictError` if `extract` conflicts with the rows already loaded for `run_id`."""
    run_filter = F.col("run_id") == run_id
    if layers.bronze.lacks(run_filter) and layers.quality.lacks(run_filter):
        return
    incoming, existing = (
        df.select(*EXTRACT.names)
        for df in (normalize_raw_rows(extract), layers.bronze.read().where(run_filter))
    )
    has_extra_rows = (
        not layers.quality.lacks(run_filter) and incoming.count() > existing.count()
    )
    if has_extra_rows or not existing.exceptAll(incoming).isEmpty():
        raise RunConflictError(
            f"run {run_id} was loaded with other rows; give this extract its own time, source or id"
        )


def _add_load_metadata(accepted: DataFrame, runs: DataFrame) -> DataFrame:
    return inner_join_run_metadata(accepted, runs).withColumnsRenamed(
        {"started_at": "loaded_at", "ingest_seq": "row_seq"}
    )


def _find_missing_runs(table: Table, runs: DataFrame) -> DataFrame:
    return runs.join(table.read(), "run_id", "left_anti") if table.has_files() else runs
