"""Write a stream to warehouse tables without losing or duplicating rows on restart.

On restart, Spark replays the uncommitted micro-batch with the same batch ID and input. Every row stores
its batch ID in `trigger_no`, so a replay can distinguish its own writes from those of earlier batches.
The checkpoint is stored in the warehouse because it must stay consistent with the tables.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.operators.joins import lookup
from orderlake.schemas import BIGINT, BOOLEAN, columns
from orderlake.support.scratch import cached
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.tables import Table, TableSpec

log = logging.getLogger(__name__)

TRIGGER_NO = "trigger_no"

# Tables queried by order ID hash blocks of consecutive IDs into ID_BUCKETS partitions.
ID_BUCKETS, ID_BLOCK_BITS = 64, 12

# Defaults that the session can override. With no watermark, state is unbounded, so it is kept on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_bucket(df: DataFrame) -> DataFrame:
    """Add a `bucket` column from the order ID. IDs in a batch are usually close, so it touches few buckets."""
    return df.withColumn(
        "bucket", F.pmod(F.hash(F.shiftright("order_id", ID_BLOCK_BITS)), ID_BUCKETS)
    )


def build_append_spec(name: str, schema: StructType, **spec_options) -> TableSpec:
    """Build the spec for an append-only streaming table."""
    return TableSpec(name, columns(schema, trigger_no=BIGINT), **spec_options)


def build_upsert_spec(name: str, schema: StructType, **spec_options) -> TableSpec:
    """Build the spec for a streaming table that supports upserts and deletes, versioned by batch ID."""
    return TableSpec(
        name,
        columns(schema, trigger_no=BIGINT, deleted=BOOLEAN),
        version=(TRIGGER_NO,),
        **spec_options,
    )


@dataclass(frozen=True)
class TriggerContext:
    """Table reads and writes for one micro-batch. Only the first batch after startup can be a replay."""

    number: int
    may_be_repeat: bool

    def append(self, table: Table, df: DataFrame) -> None:
        tagged_df = df.withColumn(TRIGGER_NO, F.lit(self.number))
        if self.may_be_repeat:
            table.append_missing(tagged_df, F.col(TRIGGER_NO) == self.number)
        else:
            table.append(tagged_df)

    def upsert(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert `df`. A replay writes the same versions again, which does not affect readers."""
        table.upsert(df, replacing, trigger_no=self.number)

    def earlier(self, table: Table) -> DataFrame:
        """Return the rows written by earlier batches."""
        return (
            table.read().where(F.col(TRIGGER_NO) < self.number)
            if self.number
            else table.read().limit(0)
        )

    @contextmanager
    def earlier_matching(
        self, table: Table, df: DataFrame, key_cols: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield rows from earlier batches that match `df` on `key_cols`, cached until the table is written to.

        `df` must include the table's partition column, which must be determined by the key. The scan is pruned
        to the matching partitions and the key range within each. The keys are cached so that Spark uses their
        actual size to decide whether to broadcast them, and a typical batch avoids shuffling the stored table.
        """
        if not self.number:
            yield self.earlier(table)
            return
        with cached(
            df.select(*key_cols, table.spec.partition_by).distinct()
        ) as partition_keys_df:
            pruned_df = self.earlier(table).where(
                _build_pruning_filter(partition_keys_df, key_cols, table)
            )
            keys_df = partition_keys_df.select(*key_cols)
            with cached(
                lookup(pruned_df, keys_df, key_cols, "left_semi")
            ) as matched_df:
                yield matched_df


@dataclass(frozen=True)
class StreamTarget:
    """Output tables and trigger settings for a streaming job.

    `name` is the main table; side tables and the checkpoint are named after it. If `every` is set to a trigger
    interval such as '30 seconds', the job runs until stopped. Otherwise, it processes the available data and
    exits. Old row versions and small files are compacted every `triggers_per_tidy_up` batches.
    """

    warehouse: Warehouse
    name: str
    every: str | None = None
    triggers_per_tidy_up: int = 100
    _tables: dict[str, Table] = field(default_factory=dict, init=False, repr=False)

    def table(self, spec: TableSpec) -> Table:
        return self._open(spec.named(self.name))

    def side_table(self, spec: TableSpec) -> Table:
        return self._open(spec.named(f"{self.name}_{spec.name}"))

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, TriggerContext], None],
    ) -> None:
        """Call `process_batch` with each micro-batch's new or updated rows, blocking until the query ends."""
        spark, is_first_batch = self.warehouse.spark, True

        def on_trigger(batch: DataFrame, batch_id: int) -> None:
            nonlocal is_first_batch
            with _bind_to_session(spark, batch) as df:
                process_batch(
                    df, TriggerContext(batch_id, may_be_repeat=is_first_batch)
                )
            is_first_batch = False
            log.info("%s: trigger %d is stored", self.name, batch_id)
            if (batch_id + 1) % self.triggers_per_tidy_up == 0:
                # This batch may still be replayed, so compaction must retain the rows it replaced.
                for table in self._tables.values():
                    table.tidy_up(sparing=F.col(TRIGGER_NO) == batch_id)

        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger_options)
            .foreachBatch(on_trigger)
        )
        with _apply_default_settings(stream_df.sparkSession, STATE_STORE_SETTINGS):
            query = writer.start(
                checkpointLocation=(
                    self.warehouse.folder / "_checkpoints" / self.name
                ).path
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(self, aggregated_df: DataFrame, spec: TableSpec) -> DataFrame:
        """Upsert a streaming aggregation into the main table and return the table's current rows."""
        table = self.table(spec)
        self.run(
            aggregated_df, lambda updates_df, trigger: trigger.upsert(table, updates_df)
        )
        return table.current().drop(TRIGGER_NO)

    def _open(self, spec: TableSpec) -> Table:
        self._tables[spec.name] = self.warehouse.table(spec)
        return self._tables[spec.name]


def _build_pruning_filter(
    keys_df: DataFrame, key_cols: Sequence[str], table: Table
) -> Column:
    """Build a filter on the partitions in `keys_df`, adding key ranges if there are at most ID_BUCKETS partitions."""
    range_aggs = [
        F.struct(F.min(name), F.max(name), F.bool_or(F.isnull(name)))
        for name in key_cols
    ]
    partition_stats = {
        partition: stats
        for partition, *stats in keys_df.groupBy(table.spec.partition_by)
        .agg(*range_aggs)
        .collect()
    }

    def build_range_filter(partition: object) -> Column:
        predicates = [
            F.col(name).between(min_value, max_value)
            | (F.isnull(name) & F.lit(has_null))
            for name, (min_value, max_value, has_null) in zip(
                key_cols, partition_stats[partition]
            )
        ]
        return reduce(and_, predicates)

    in_ranges = (
        reduce(or_, map(build_range_filter, partition_stats), F.lit(False))
        if len(partition_stats) <= ID_BUCKETS
        else F.lit(True)
    )
    return table.in_partitions(partition_stats) & in_ranges


@contextmanager
def _bind_to_session(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Yield the micro-batch as a DataFrame bound to the job's session.

    A streaming query runs in a cloned session, which has its own file listing cache and disables adaptive
    query execution if the query is stateful.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
