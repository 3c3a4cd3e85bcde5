"""Streaming jobs that store the order topic's messages without cleaning them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_key
from orderlake.schemas import (
    MESSAGE_ENVELOPE,
    INT,
    ORDER_MESSAGES,
    SHOP_ORDER,
    STRING,
    columns,
)
from orderlake.sources.topics import decode, decode_valid_messages
from orderlake.streaming.runner import (
    TRIGGER_NO,
    StreamTarget,
    TriggerContext,
    build_append_spec,
)
from orderlake.support.parallel import run_concurrently
from orderlake.support.scratch import cached

MESSAGE_KEY = ("message_offset", "partition_id")

STREAM_BRONZE = build_append_spec(
    "bronze",
    columns(MESSAGE_ENVELOPE, SHOP_ORDER, yyyymm=INT),
    key=MESSAGE_KEY,
    partition_by="yyyymm",
    sort_by=("order_date", "order_id"),
)
DEAD_LETTERS = build_append_spec(
    "dead_letters",
    columns(ORDER_MESSAGES, reason=STRING),
    key=MESSAGE_KEY,
    sort_by=("published_at",),
)
DISTINCT_RECORDS = build_append_spec(
    "distinct_records",
    SHOP_ORDER,
    key=tuple(SHOP_ORDER.names),
    sort_by=("order_date", "order_id"),
)


def to_dead_letters(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("fault").isNotNull()).withColumnRenamed(
        "fault", "reason"
    )


def land_messages(messages: DataFrame, target: StreamTarget) -> DataFrame:
    """Append each valid message to bronze exactly once, partitioned by order month, replacing a null city with ''.

    Malformed messages are written to `<target>_dead_letters`.
    """
    bronze = target.table(STREAM_BRONZE)
    dead_letters = target.side_table(DEAD_LETTERS)
    bronze_columns = {
        "city": F.coalesce("city", F.lit("")),
        "yyyymm": month_key(F.col("order_date")),
    }

    def process_batch(batch: DataFrame, trigger: TriggerContext) -> None:
        malformed_payload = F.when(F.col("fault").isNotNull(), F.col("payload"))
        with cached(
            decode(batch).withColumn("payload", malformed_payload), at_once=True
        ) as decoded:
            run_concurrently(
                batch.sparkSession,
                lambda: trigger.append(
                    bronze,
                    decoded.where(F.col("fault").isNull()).withColumns(bronze_columns),
                ),
                lambda: trigger.append(dead_letters, to_dead_letters(decoded)),
            )

    target.run(messages, process_batch)
    return bronze.read().drop(TRIGGER_NO)


def divert_dead_letters(messages: DataFrame, target: StreamTarget) -> DataFrame:
    """Append each malformed message exactly once, with its raw payload and the failure reason."""
    table = target.table(DEAD_LETTERS)
    target.run(
        messages,
        lambda batch, trigger: trigger.append(table, to_dead_letters(decode(batch))),
    )
    return table.read().drop(TRIGGER_NO)


def drop_repeats(messages: DataFrame, target: StreamTarget) -> DataFrame:
    """Deduplicate order records, appending each when first seen, no matter how late its duplicates arrive.

    This uses an aggregation because `dropDuplicates` would shuffle all duplicates of a record to one task.
    `current_timestamp` is constant within a trigger, so a record is new if its min and max `seen_at` are equal.
    """
    table = target.table(DISTINCT_RECORDS)
    distinct_records = (
        decode_valid_messages(messages)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*SHOP_ORDER.names)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )
    target.run(
        distinct_records,
        lambda batch, trigger: trigger.append(table, batch.where("is_new")),
    )
    return table.read().drop(TRIGGER_NO)
