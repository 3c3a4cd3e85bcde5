"""Audit log of the rows written per run and layer, counted from the stored tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.schemas import BIGINT, STRING, TIMESTAMP, columns
from orderlake.warehouse.layers import MedallionLayers
from orderlake.warehouse.tables import Table, TableSpec

LOAD_LOG = TableSpec(
    "load_log",
    columns(
        run_id=BIGINT,
        layer=STRING,
        rows_written=BIGINT,
        outcome=STRING,
        current_rows=BIGINT,
        loaded_at=TIMESTAMP,
    ),
    key=("run_id", "layer"),
    sort_by=("run_id",),
)


def build_log_entries(
    runs: DataFrame,
    layer_filters: Mapping[str, Column],
    layers: MedallionLayers,
    log_sizes: bool,
) -> DataFrame:
    """Build one log entry per layer for each of the newly loaded `runs`.

    Each predicate in `layer_filters` must match all rows of those runs in its layer. `current_rows` is the layer's
    row count after the run. It requires a full scan of silver's keys, so it is null unless `log_sizes` is set.
    """
    tables = vars(layers)
    layer_rows = [
        tables[name]
        .read()
        .where(layer_filters[name])
        .select("run_id", F.lit(name).alias("layer"))
        for name in tables
    ]
    row_counts = reduce(DataFrame.union, layer_rows).groupBy(*LOAD_LOG.key).count()
    entries = (
        runs.select(
            "run_id",
            F.col("started_at").alias("loaded_at"),
            F.explode(F.lit(list(tables))).alias("layer"),
        )
        .join(row_counts, list(LOAD_LOG.key), "left")
        .withColumn("rows_written", F.zeroifnull("count"))
        .withColumn(
            "outcome", F.when(F.col("count") > 0, "written").otherwise("skipped")
        )
    )
    if not log_sizes:
        return entries.withColumn("current_rows", F.lit(None).cast("bigint"))

    added_key_counts = [
        _count_added_keys(table, runs).withColumn("layer", F.lit(layer))
        for layer, table in tables.items()
    ]
    running_total = F.sum("added").over(
        Window.partitionBy("layer").orderBy(F.asc_nulls_first("run_id"))
    )
    combined = entries.unionByName(
        reduce(DataFrame.union, added_key_counts), allowMissingColumns=True
    )
    return combined.withColumn("current_rows", F.zeroifnull(running_total)).where(
        F.col("outcome").isNotNull()
    )


def _count_added_keys(table: Table, runs: DataFrame) -> DataFrame:
    """Count the keys that each of `runs` added to the table. Pre-existing keys are counted under a null run id."""
    run_ids = runs.select("run_id", F.col("run_id").alias("added_by"))
    rows = lookup(table.read(), run_ids, ["run_id"])
    if table.spec.version:
        is_new = F.count("added_by") == F.count("*")
        rows = rows.groupBy(*table.spec.key).agg(
            F.when(is_new, F.min("added_by")).alias("added_by")
        )
    return rows.groupBy(F.col("added_by").alias("run_id")).agg(
        F.count("*").alias("added")
    )
