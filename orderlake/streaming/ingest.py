"""Clean the order topic batch by batch under the lenient rules, and append it to a table.

Order ids are deduplicated only within a batch, because the producer reuses ids. Malformed
messages are written to `<target>_dead_letters` as they arrive.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlake.operators.cleaning import LENIENT, apply_pricing
from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.schemas import BIGINT, ORDER_MESSAGES, SHOP_ORDER, TAX_AND_MONTH, columns
from orderlake.sources.topics import (
    get_backlog_folder,
    is_file_source,
    read_message_log,
)
from orderlake.streaming.count_batches import DEFAULT_BATCH_SIZE, assign_batches
from orderlake.streaming.landing import DEAD_LETTERS, MESSAGE_KEY, to_dead_letters
from orderlake.streaming.runner import (
    TRIGGER_NO,
    StreamTarget,
    TriggerContext,
    build_append_spec,
    build_upsert_spec,
)
from orderlake.support.parallel import run_concurrently
from orderlake.support.scratch import cached
from orderlake.warehouse.tables import Table

log = logging.getLogger(__name__)

STREAM_ORDERS = build_append_spec(
    "orders_stream_clean",
    columns(
        columns(partition_id=BIGINT, message_offset=BIGINT, batch_no=BIGINT),
        SHOP_ORDER,
        TAX_AND_MONTH,
    ),
    key=MESSAGE_KEY,
    partition_by="month",
    sort_by=("order_date", "city"),
)

# Consumer progress per topic partition, including the buffered messages of its incomplete batch.
PROGRESS = build_upsert_spec(
    "progress",
    columns(
        partition_id=BIGINT,
        last_offset=BIGINT,
        next_batch_no=BIGINT,
        waiting=ArrayType(ORDER_MESSAGES),
    ),
    key=("partition_id",),
)

# Messages that a trigger fetched from the log before the stream delivered their file.
FETCHED = build_append_spec(
    "fetched", ORDER_MESSAGES, key=MESSAGE_KEY, sort_by=("message_offset",)
)


def ingest_full_batches(
    messages: DataFrame, target: StreamTarget, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Write only full batches, buffering the rest across restarts so that trigger sizes don't affect the result.

    A file-based log is consumed by offset range, regardless of the order its files were written in. A message that
    lands after a higher offset of its partition was consumed is dead-lettered with the reason 'late_offset'.
    """
    orders = target.table(STREAM_ORDERS)
    dead_letters = target.side_table(DEAD_LETTERS)
    progress = target.side_table(PROGRESS)
    backlog_folder = get_backlog_folder(messages)
    fetched = backlog_folder and target.side_table(FETCHED)

    def fetch_skipped_messages(
        offsets: DataFrame, last_offsets: DataFrame, trigger: TriggerContext
    ) -> DataFrame:
        # Once a trigger has written batches, a retry must reproduce them even if more files have landed since.
        is_current_trigger = F.col(TRIGGER_NO) == trigger.number
        if not trigger.may_be_repeat or (
            orders.lacks(is_current_trigger) and progress.lacks(is_current_trigger)
        ):
            trigger.append(
                fetched,
                _find_skipped_messages(
                    offsets,
                    read_message_log(offsets.sparkSession, backlog_folder),
                    last_offsets,
                ),
            )
        return fetched.read().where(is_current_trigger).drop(TRIGGER_NO)

    def process_batch(batch: DataFrame, trigger: TriggerContext) -> None:
        previous_progress = progress.current(trigger.earlier(progress))
        last_offsets = previous_progress.select("partition_id", "last_offset")
        with _cache_offsets(batch, is_file_source(messages)) as offsets:
            if backlog_folder:
                skipped = fetch_skipped_messages(offsets, last_offsets, trigger)
                batch = batch.join(
                    trigger.earlier(fetched), list(MESSAGE_KEY), "left_anti"
                ).unionByName(skipped)
                offsets = offsets.union(skipped.select(*MESSAGE_KEY))
            with_last_offset = lookup(
                batch, last_offsets, ["partition_id"], like=offsets
            )
            is_late = F.coalesce(
                F.col("message_offset") <= F.col("last_offset"), F.lit(False)
            )
            on_time, late = (
                with_last_offset.where(condition).drop("last_offset")
                for condition in (~is_late, is_late)
            )
            with cached(
                _resume_batches(on_time, offsets, previous_progress, batch_size)
            ) as batched:
                _write_batches(batched, trigger, orders, dead_letters, late)
                trigger.upsert(progress, _compute_partition_progress(batched))

    target.run(messages, process_batch)
    return orders.read().drop(TRIGGER_NO)


def ingest_without_waiting(
    messages: DataFrame, target: StreamTarget, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Process every message in each trigger, flushing each partition's last batch even if it is incomplete.

    A large backlog is still split into batches: in a single batch, deduplication would keep an order's early
    'pending' message and drop its completion days later. `batch_no` starts at 0 within each `trigger_no`.
    """
    orders = target.table(STREAM_ORDERS)
    dead_letters = target.side_table(DEAD_LETTERS)

    def process_batch(batch: DataFrame, trigger: TriggerContext) -> None:
        with _cache_offsets(batch, is_file_source(messages)) as offsets:
            with cached(_assign_closed_batches(batch, offsets, batch_size)) as batched:
                _write_batches(
                    batched, trigger, orders, dead_letters, late=batch.limit(0)
                )

    target.run(messages, process_batch)
    return orders.read()


@contextmanager
def _cache_offsets(batch: DataFrame, from_files: bool) -> Iterator[DataFrame]:
    """Cache and yield a micro-batch's partitions and offsets. Payloads are cached only to avoid re-reading Kafka."""
    with cached(batch.select(*MESSAGE_KEY) if from_files else batch) as cached_batch:
        yield cached_batch.select(*MESSAGE_KEY)


def _resume_batches(
    incoming: DataFrame, offsets: DataFrame, progress: DataFrame, size: int
) -> DataFrame:
    """Batch the buffered and incoming (`is_new`) messages, continuing from each partition's next batch number."""
    buffered = progress.select(F.inline("waiting"), F.lit(False).alias("is_new"))
    batched = assign_batches(
        incoming.withColumn("is_new", F.lit(True)).unionByName(buffered),
        size,
        like=offsets,
    )
    partition_state = progress.select("partition_id", "last_offset", "next_batch_no")
    batch_no = F.col("batch_no") + F.zeroifnull("next_batch_no")
    return lookup(batched, partition_state, ["partition_id"], like=offsets).withColumn(
        "batch_no", batch_no
    )


def _assign_closed_batches(
    incoming: DataFrame, offsets: DataFrame, size: int
) -> DataFrame:
    return assign_batches(incoming, size, like=offsets).withColumns(
        {"is_full": F.lit(True), "is_new": F.lit(True)}
    )


def _find_skipped_messages(
    incoming: DataFrame, message_log: DataFrame, last_offsets: DataFrame
) -> DataFrame:
    """Find undelivered log messages between each partition's last consumed offset and its highest incoming offset."""
    max_offsets = incoming.groupBy("partition_id").agg(
        F.max("message_offset").alias("reach")
    )
    offset_ranges = max_offsets.join(last_offsets, "partition_id", "left")
    all_have_last_offset = F.count("last_offset") == F.count("*")
    min_offset, max_offset = offset_ranges.agg(
        F.when(all_have_last_offset, F.min("last_offset")), F.max("reach")
    ).first()

    def is_between(lower: Column, upper: Column) -> Column:
        return (lower.isNull() | (F.col("message_offset") > lower)) & (
            F.col("message_offset") < upper
        )

    candidates = lookup(
        message_log.where(is_between(F.lit(min_offset), F.lit(max_offset))),
        offset_ranges,
        ["partition_id"],
        "inner",
    )
    return candidates.where(is_between(F.col("last_offset"), F.col("reach"))).join(
        incoming, list(MESSAGE_KEY), "left_anti"
    )


def _write_batches(
    batched: DataFrame,
    trigger: TriggerContext,
    orders: Table,
    dead_letters: Table,
    late: DataFrame,
) -> None:
    should_write = F.col("is_full") & F.col("survives")
    # Count first, since this also materializes the cache for the two writes.
    counts = batched.agg(
        F.count_if("is_new"), F.count_if(should_write), F.count_if(~F.col("is_full"))
    ).first()
    malformed = to_dead_letters(batched.where("is_new")).select(
        *ORDER_MESSAGES.names, "reason"
    )
    run_concurrently(
        batched.sparkSession,
        lambda: trigger.append(
            orders, apply_pricing(batched.where(should_write), LENIENT)
        ),
        lambda: trigger.append(
            dead_letters,
            malformed.unionByName(late.withColumn("reason", F.lit("late_offset"))),
        ),
    )
    log.info(
        "%s, trigger %d: %d messages in, %d rows out, %d waiting",
        orders.name,
        trigger.number,
        *counts
    )


def _compute_partition_progress(batched: DataFrame) -> DataFrame:
    """Compute each partition's last offset, next batch number and buffered messages.

    Only buffered messages are passed to `collect_list`, which falls back to sort-based aggregation when a task
    has many groups.
    """
    partition_state = batched.groupBy("partition_id").agg(
        F.max("message_offset").alias("last_offset"),
        F.max(F.col("batch_no") + F.col("is_full").cast("int")).alias("next_batch_no"),
    )
    messages = F.collect_list(F.struct(*ORDER_MESSAGES.names)).alias("waiting")
    buffered = batched.where(~F.col("is_full")).groupBy("partition_id").agg(messages)
    progress = join_nulls_equal(partition_state, buffered, ["partition_id"], "left")
    return progress.withColumn("waiting", F.coalesce("waiting", F.array()))
