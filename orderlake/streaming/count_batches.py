"""Group consecutive messages of each topic partition into fixed-size batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.cleaning import LENIENT
from orderlake.operators.joins import join_nulls_equal
from orderlake.operators.ordered_groups import OrderedGroups, group_size, position
from orderlake.sources.topics import decode

DEFAULT_BATCH_SIZE = 10

# Offset ranges are broadcast for up to this many topic partitions. With more, the messages are sorted instead.
MAX_BROADCAST_PARTITIONS = 100_000


def assign_batches(
    messages: DataFrame, batch_size: int, like: DataFrame | None = None
) -> DataFrame:
    """Decode the messages and add `batch_no` (zero-based per partition), `is_full` and `survives`.

    All messages, including malformed ones, are batched in offset order; offset gaps are ignored. `survives`
    marks the first well-formed message per order id in a batch, provided it passes the lenient rules. Even a
    single-partition topic is processed in parallel. The payload is retained only for malformed messages and
    messages in incomplete batches.
    """
    if batch_size < 1:
        raise ValueError("a batch needs at least one message")
    batched = (
        _add_partition_positions(messages, like)
        .withColumn("batch_no", F.expr(f"(place - 1) div {batch_size:d}"))
        .withColumn("is_full", (F.col("batch_no") + 1) * batch_size <= F.col("queued"))
        .drop("place", "queued")
    )
    valid_offset = F.when(F.col("fault").isNull(), F.col("message_offset"))
    first_offset = F.min(valid_offset).over(
        Window.partitionBy("batch_no", "partition_id", "order_id")
    )
    is_accepted = first_offset.eqNullSafe(F.col("message_offset")) & LENIENT.passes()
    retained_payload = F.when(
        F.col("fault").isNotNull() | ~F.col("is_full"), F.col("payload")
    )
    decoded = decode(batched).withColumn("payload", retained_payload)
    return decoded.repartition("batch_no", "partition_id").withColumn(
        "survives", is_accepted
    )


def build_batch_log(
    messages: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Summarize each batch of a stored message log with its offset range, row counts and outcome.

    The outcome is 'pending' for an incomplete batch, 'skipped' for one with no accepted rows, else 'written'.
    """
    rows_out = F.count_if(F.col("is_full") & F.col("survives"))
    outcome = (
        F.when(~F.bool_and("is_full"), "pending")
        .when(rows_out == 0, "skipped")
        .otherwise("written")
    )
    return (
        assign_batches(messages, batch_size)
        .groupBy("partition_id", "batch_no")
        .agg(
            F.min("message_offset").alias("first_offset"),
            F.max("message_offset").alias("last_offset"),
            F.count("*").alias("rows_in"),
            F.count("fault").alias("unreadable"),
            rows_out.alias("rows_out"),
            outcome.alias("outcome"),
        )
    )


def _add_partition_positions(messages: DataFrame, like: DataFrame | None) -> DataFrame:
    """Add each message's one-based position in its partition (`place`) and the partition's row count (`queued`).

    If all offsets are consecutive, positions are derived from the minimum offset without a sort. Otherwise each
    partition is sorted in slices.
    """
    offset_ranges = (
        _compute_offset_ranges(messages).limit(MAX_BROADCAST_PARTITIONS + 1).toArrow()
    )
    if 0 < len(offset_ranges) <= MAX_BROADCAST_PARTITIONS and all(
        offset_ranges["is_consecutive"].to_pylist()
    ):
        start_offsets = messages.sparkSession.createDataFrame(
            offset_ranges.drop_columns("is_consecutive")
        )
        joined = join_nulls_equal(
            messages, F.broadcast(start_offsets), ["partition_id"], "inner"
        )
        return joined.withColumn(
            "place", F.col("message_offset") - F.col("_lowest") + 1
        ).drop("_lowest")
    partitions = OrderedGroups.of(messages, ["partition_id"], ["message_offset"], like)
    return partitions.with_columns(place=position(), queued=group_size()).rows


def _compute_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's minimum offset, message count, and whether its offsets have no gaps or duplicates.

    Distinct offsets are counted so that a duplicate cannot mask a gap, using 64-bit bitmaps to keep the shuffle small.
    """
    offset = F.col("message_offset")
    bitmaps = messages.groupBy("partition_id", F.shiftright(offset, 6)).agg(
        F.bit_or(F.expr("shiftleft(1L, int(message_offset & 63))")).alias("seen"),
        F.count("*").alias("messages"),
        F.min(offset).alias("lowest"),
        F.max(offset).alias("highest"),
    )
    message_count = F.sum("messages")
    offset_span = F.try_subtract(F.max("highest"), F.min("lowest"))
    is_consecutive = message_count.eqNullSafe(
        F.sum(F.bit_count("seen"))
    ) & offset_span.eqNullSafe(message_count - 1)
    return bitmaps.groupBy("partition_id").agg(
        F.min("lowest").alias("_lowest"),
        message_count.alias("queued"),
        is_consecutive.alias("is_consecutive"),
    )
