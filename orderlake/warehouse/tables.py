"""Parquet tables in the Spark catalog, with idempotent writes.

Upserts are merge-on-read: they append new versions without rewriting existing files, so their cost scales with
the size of the change rather than the table. Readers get the latest version of each key from a view, and
compaction removes superseded versions later. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators.dedup import latest_per_key
from orderlake.operators.joins import join_nulls_equal
from orderlake.schemas import DATE
from orderlake.support.files import Folder, get_isolated_write_options

DELETED_COLUMN = "deleted"
STAGED = "STAGED"
CLEARED = "CLEARED"
PUBLISHED = "PUBLISHED"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Thresholds for compacting a partition: average versions per key, or number of small files.
COMPACTION_VERSIONS_PER_KEY = 2
MANY_FILES = 50
SMALL_FILE_ROWS = 100_000
# Compaction first samples one in this many keys to check for superseded versions.
KEYS_PER_PROBE = 64


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and storage layout.

    `key` identifies a row. A table with `version` columns supports upserts, and the highest version of a
    key is the current one; a boolean column named `deleted` then marks a version as a tombstone. Rows
    with the same key and version are duplicates, even if the version's `clock` column differs.

    Rows are rebalanced before writing, which splits large partitions across tasks and coalesces small
    ones into few files. An unpartitioned table that is written in bulk can skip that shuffle.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    clock: str | None = None
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True

    def named(self, name: str) -> TableSpec:
        return replace(self, name=name)

    @property
    def partition_columns(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def clustering(self) -> list[str]:
        """Columns used to cluster rows into files. A partition sorted by date is also split by day."""
        leading_date = [
            name for name in self.sort_by[:1] if self.schema[name].dataType == DATE
        ]
        return [self.partition_by, *leading_date] if self.partition_by else []

    @property
    def takes_deletes(self) -> bool:
        return DELETED_COLUMN in self.schema.names


@dataclass(frozen=True)
class Table:
    """A handle to a catalog table. Obtain one from `Warehouse.table`."""

    spark: SparkSession
    spec: TableSpec
    name: str
    folder: Folder
    rewrites: Folder

    def read(self) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return self.spark.table(self.name).select(*self.spec.schema.names)

    def current(self, versions_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key from the table, or from `versions_df` if given, excluding deleted keys."""
        df = self.read() if versions_df is None else versions_df
        if self.spec.version:
            df = latest_per_key(df, self.spec.key, self.spec.version)
        return (
            df.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            if self.spec.takes_deletes
            else df
        )

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct values of this table's partition column in `df`."""
        return [
            value for (value,) in df.select(self.spec.partition_by).distinct().collect()
        ]

    def in_partitions(self, values: Collection) -> Column:
        """Build a partition-pruning filter for the given values, which may include null."""
        partition_col = F.col(self.spec.partition_by)
        condition = partition_col.isin([value for value in values if value is not None])
        return condition | partition_col.isNull() if None in values else condition

    def append(self, df: DataFrame) -> None:
        self._insert(df)

    def has_files(self) -> bool:
        """Check whether anything has been written to the table, without running a Spark job."""
        return not self.folder.is_empty()

    def lacks(self, condition: Column) -> bool:
        return not self.has_files() or self.read().where(condition).isEmpty()

    def append_missing(
        self, df: DataFrame, existing_filter: Column, skip_if_none: bool = False
    ) -> None:
        """Append only the rows not already written by an interrupted attempt or another job.

        `existing_filter` selects the stored rows that such an attempt could have written. Usually file
        statistics show that there are none, and this is a plain append. For small, cheap inputs,
        `skip_if_none` first checks whether any rows are missing, to avoid writing an empty file.
        """
        if not self.lacks(existing_filter):
            join_keys = [
                name
                for name in (*self.spec.key, *self.spec.version)
                if name != self.spec.clock
            ]
            df = join_nulls_equal(
                df,
                self.read().where(existing_filter).select(*join_keys),
                join_keys,
                "left_anti",
            )
            if skip_if_none and df.isEmpty():
                return
        self.append(df)

    def upsert(
        self, df: DataFrame, replacing: DataFrame | None = None, **version: object
    ) -> None:
        """Append the rows of `df` as new versions of their keys, setting any given `version` column values.

        Keys that are in `replacing` but not in `df` are deleted, as are those flagged `deleted` in `df`.
        """
        changes = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, F.lit(False))
        )
        if replacing is not None:
            if not self.spec.takes_deletes:
                raise ValueError(f"{self.name} has no '{DELETED_COLUMN}' column")
            deletes = join_nulls_equal(
                replacing, df.select(*self.spec.key), self.spec.key, "left_anti"
            )
            changes = changes.unionByName(
                deletes.withColumn(DELETED_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
        self.append(
            changes.withColumns({name: F.lit(value) for name, value in version.items()})
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite all data with `df`, preserving the table definition.

        A partitioned table keeps its old rows until all new ones are written. Stale partitions are then
        detected by checking whether one of their old files still exists, so no rows are read twice.
        """
        old_files = {
            value: folder.files()[:1]
            for value, folder in _list_partition_folders(self.folder).items()
        }
        self._insert(df, overwrite="dynamic" if self.spec.partition_by else "static")
        for value, files in old_files.items():
            if any(file.exists() for file in files):
                self._empty_partition(value)

    def rewrite(self, df: DataFrame, partitions: Collection = ()) -> None:
        """Replace the given partitions, or an entire unpartitioned table, with rows derived from them.

        Overwriting Parquet is not atomic, so the new files are staged in their final layout and then moved into
        place. If the job fails during the swap, the next job to open the table completes it.
        """
        staging_dir = self.rewrites.new_subfolder("rewrite")
        typed_df = self._arranged(
            df.select(
                [F.col(field.name).cast(field.dataType) for field in self.spec.schema]
            )
        )
        typed_df.write.partitionBy(*self.spec.partition_columns).parquet(
            (staging_dir / "rows").path
        )
        # An empty folder marks a partition for replacement even though it has no new rows.
        partition_values = {
            value if value is None else str(value) for value in partitions
        }
        for value, partition_dir in _list_partition_folders(self.folder).items():
            if value in partition_values:
                (staging_dir / "rows" / partition_dir.name).create()
        staging_dir.mark(STAGED)
        self.publish(staging_dir)
        staging_dir.remove()

    def unfinished_rewrites(self) -> list[Folder]:
        return [
            f
            for f in self.rewrites.subfolders()
            if f.is_marked(STAGED) and not f.is_marked(PUBLISHED)
        ]

    def publish(self, staging_dir: Folder) -> None:
        """Commit a staged rewrite to the table. Safe to retry after a failure at any step."""
        staged_partitions = _list_partition_folders(staging_dir / "rows")
        if not staging_dir.is_marked(CLEARED):
            for value in (
                staged_partitions.keys() & _list_partition_folders(self.folder).keys()
            ):
                self._empty_partition(value)
            if not self.spec.partition_by:
                self._insert(
                    self.spark.read.parquet((staging_dir / "rows").path).limit(0),
                    overwrite="static",
                )
            staging_dir.mark(CLEARED)
        (staging_dir / "rows").hand_over(self.folder)
        for partition_dir in staged_partitions.values():
            partition_dir.hand_over(self.folder / partition_dir.name)
        self.refresh()
        staging_dir.mark(PUBLISHED)

    def refresh(self) -> None:
        """Refresh catalog metadata to pick up files written outside the catalog."""
        if self.spec.partition_by:
            self.spark.catalog.recoverPartitions(self.name)
        else:
            self.spark.catalog.refreshTable(self.name)

    def compact(self) -> None:
        """Physically remove all superseded and deleted versions. Partitions without any are not rewritten.

        A sample of keys usually shows that a partition needs compaction. Only the remaining ones get a full check.
        """
        has_obsolete = F.count("*") > 1
        if self.spec.takes_deletes:
            has_obsolete |= F.bool_or(DELETED_COLUMN)
        key_cols = [name for name in self.spec.key if name != self.spec.partition_by]

        def check_partitions(df: DataFrame, is_sampled: Column) -> dict:
            sampled_key = F.when(is_sampled, F.struct(*key_cols)).alias("counted")
            keys_df = df.groupBy(*self.spec.partition_columns, sampled_key).agg(
                has_obsolete.alias("surplus")
            )
            return self._by_partition(
                keys_df, F.bool_or(F.col("surplus") & F.col("counted").isNotNull())
            )

        needs_compaction = check_partitions(
            self.read(), F.pmod(F.xxhash64(*self.spec.key), KEYS_PER_PROBE) == 0
        )
        if inconclusive := [
            partition for partition, needed in needs_compaction.items() if not needed
        ]:
            needs_compaction |= check_partitions(
                self._rows_in(inconclusive), F.lit(True)
            )
        self._keep_current(needs_compaction, sparing=F.lit(False))

    def tidy_up(self, sparing: Column) -> None:
        """Compact only the partitions that hold mostly superseded versions or many small files.

        The check shuffles no table rows, and a partition is rewritten less often as it grows, so this can be
        called regularly. Versions that match `sparing` are retained and do not supersede other versions.
        """
        row_count = F.count("*")
        file_count = F.approx_count_distinct("_metadata.file_path")
        should_compact = (file_count >= MANY_FILES) & (
            row_count < file_count * SMALL_FILE_ROWS
        )
        if self.spec.version:
            should_compact |= (
                row_count
                > F.approx_count_distinct(F.xxhash64(*self.spec.key))
                * COMPACTION_VERSIONS_PER_KEY
            )
        self._keep_current(
            self._by_partition(self.spark.table(self.name), should_compact), sparing
        )

    def _by_partition(self, df: DataFrame, agg_expr: Column) -> dict:
        """Compute `agg_expr` per partition. An unpartitioned table is treated as a single partition keyed by None."""
        return dict(
            df.groupBy(self.spec.partition_by or F.lit(None)).agg(agg_expr).collect()
        )

    def _rows_in(self, partitions: Collection) -> DataFrame:
        return (
            self.read().where(self.in_partitions(partitions))
            if self.spec.partition_by
            else self.read()
        )

    def _keep_current(self, needs_compaction: dict, sparing: Column) -> None:
        """Rewrite the partitions flagged for compaction, retaining current rows and those that match `sparing`."""
        partitions = [
            partition for partition, needed in needs_compaction.items() if needed
        ]
        if not partitions:
            return
        versions_df = self._rows_in(partitions)
        current_df = self.current(versions_df.where(~sparing)).withColumn(
            DELETED_COLUMN, F.lit(False)
        )
        self.rewrite(
            versions_df.where(sparing).unionByName(
                current_df.select(*versions_df.columns)
            ),
            partitions,
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        output_df = df.select(*self.spec.schema.names)
        if self.spec.rebalance:
            output_df = output_df.hint("rebalance", *self.spec.clustering)
        if self.spec.sort_by:
            output_df = output_df.sortWithinPartitions(
                *self.spec.partition_columns, *self.spec.sort_by
            )
        return output_df

    def _insert(self, df: DataFrame, overwrite: str | None = None) -> None:
        """Insert `df`. A 'static' overwrite replaces all rows; a 'dynamic' one only the partitions present in `df`."""
        write_options = get_isolated_write_options() | (
            {"partitionOverwriteMode": overwrite} if overwrite else {}
        )
        options_sql = ", ".join(
            f"'{name}' = '{value}'" for name, value in write_options.items()
        )
        target = (
            f"{'OVERWRITE' if overwrite else 'INTO'} {self.name} WITH ({options_sql})"
        )
        self.spark.sql(
            f"INSERT {target} BY NAME SELECT * FROM {{rows}}", rows=self._arranged(df)
        )

    def _empty_partition(self, value: str | None) -> None:
        """Clear a partition's files and drop it. Overwrites by path, as INSERT cannot target a null numeric value."""
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        empty_writer = (
            self.spark.range(0, numPartitions=1)
            .withColumn("part", F.col("id"))
            .write.partitionBy("part")
        )
        empty_writer.save(
            _list_partition_folders(self.folder)[value].path,
            "parquet",
            "overwrite",
            **options,
        )
        partition_spec = f"PARTITION ({self.spec.partition_by} = :value)"
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}", {"value": value}
        )


def _list_partition_folders(folder: Folder) -> dict[str | None, Folder]:
    """Map each partition value, as a string or None, to its `column=value` subfolder."""
    by_value = {
        unquote(child.name.partition("=")[2]): child
        for child in folder.subfolders()
        if "=" in child.name
    }
    return {
        None if value == NULL_PARTITION else value: child
        for value, child in by_value.items()
    }
