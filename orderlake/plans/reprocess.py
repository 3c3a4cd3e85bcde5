"""Reprocess bronze into silver and gold after the cleaning rules change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleaning import Rules
from orderlake.operators.joins import lookup
from orderlake.operators.revenue import daily_revenue
from orderlake.plans.silver import WITHDRAWN_RUNS, to_silver_versions
from orderlake.support.parallel import run_concurrently
from orderlake.support.scratch import materialize
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.layers import MedallionLayers, open_layers
from orderlake.warehouse.tables import Table


def reprocess_bronze(warehouse: Warehouse, rules: Rules) -> DataFrame:
    """Apply `rules` retroactively to silver and gold, and return the daily metrics before and after.

    Bronze is not modified. Rows with no run in bronze, such as imported history, are kept unless a new version
    supersedes them, and withdrawn runs are excluded from silver. Only changed month partitions are rewritten, and
    the job is idempotent when rerun or resumed. Bronze stores a null city as '', so rules that accept '' accept both.
    """
    layers = open_layers(warehouse)
    spark = warehouse.spark
    bronze_rows = layers.bronze.read()
    metrics_before, runs, versions = run_concurrently(
        spark,
        lambda: materialize(_get_daily_layer_metrics(layers, "before"), "days"),
        lambda: materialize(bronze_rows.select("run_id").distinct(), "runs"),
        lambda: materialize(to_silver_versions(bronze_rows, rules), "versions"),
    )
    silver_rows = lookup(
        versions, warehouse.table(WITHDRAWN_RUNS).read(), ["run_id"], "left_anti"
    )
    daily_metrics = daily_revenue(
        versions, within=["run_id", "loaded_at"]
    ).withColumnRenamed("loaded_at", "calculated_at")
    gold_rows = lookup(layers.gold.read(), runs, ["run_id"], "left_anti").unionByName(
        daily_metrics
    )
    run_concurrently(
        spark,
        lambda: _replace_runs(layers.silver, runs, silver_rows),
        lambda: layers.gold.rewrite(gold_rows),
    )
    comparison = metrics_before.join(
        _get_daily_layer_metrics(layers, "after"), "order_date", "full"
    )
    count_columns = [
        F.zeroifnull(name).alias(name) for name in ("silver_before", "silver_after")
    ]
    return comparison.select("order_date", *count_columns, "gold_before", "gold_after")


def _replace_runs(silver: Table, runs: DataFrame, versions: DataFrame) -> None:
    """Replace the silver rows of `runs` with `versions`, detecting changed partitions by comparing row hash sums."""
    row_hash = F.xxhash64(F.to_json(F.struct(*silver.spec.schema.names))).cast(
        "decimal(38,0)"
    )
    existing = lookup(silver.read(), runs, ["run_id"], "left_semi")
    signed_hashes = versions.select("month", row_hash.alias("hash")).union(
        existing.select("month", -row_hash)
    )
    if months := silver.partitions_of(
        signed_hashes.groupBy("month").agg(F.sum("hash").alias("gap")).where("gap <> 0")
    ):
        merged = lookup(silver.read(), runs, ["run_id"], "left_anti").unionByName(
            versions
        )
        silver.rewrite(merged.where(silver.in_partitions(months)), months)


def _get_daily_layer_metrics(layers: MedallionLayers, suffix: str) -> DataFrame:
    orders = layers.silver.current().where(F.col("order_date").isNotNull())
    silver_counts = orders.groupBy("order_date").agg(
        F.count("*").alias(f"silver_{suffix}")
    )
    gold_revenue = layers.gold.current().select(
        "order_date", F.col("total_revenue").alias(f"gold_{suffix}")
    )
    return silver_counts.join(gold_revenue, "order_date", "full")
