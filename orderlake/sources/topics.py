"""The order topic: publish orders to it, subscribe to it and decode its messages.

A topic is backed either by Kafka, which needs Spark's Kafka connector on the classpath, or by a folder of Parquet
files that log each message with its partition, offset and timestamp. A folder supports one publisher at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.order_json import order_to_json, with_order_fields
from orderlake.operators.joins import lookup
from orderlake.operators.ordered_groups import OrderedGroups, position
from orderlake.schemas import ORDER_MESSAGES, SHOP_RECORD, STRING, columns
from orderlake.sources.datasets import read_parquet_stream
from orderlake.support.files import Folder, get_isolated_write_options
from orderlake.support.scratch import materialize

# The producer reuses ids after an outage, so the key of a shop order also includes the date.
SHOP_ORDER_KEY = ("order_id", "order_date")

# Messages are unkeyed, so an order's messages span partitions and must be ordered by producer timestamp.
PUBLICATION_ORDER = ("published_at", "partition_id", "message_offset")

# The lower 33 bits of `monotonically_increasing_id` hold the row number within a task.
ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    name: str

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            "topic": self.name,
        }

    def reader_options(
        self, min_partitions: int, max_per_trigger: int | None
    ) -> dict[str, str | int]:
        """Return the Kafka source options. `min_partitions` lets Spark split a large topic partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": min_partitions,
            **({"maxOffsetsPerTrigger": max_per_trigger} if max_per_trigger else {}),
        }


def publish(
    orders: DataFrame,
    destination: KafkaTopic | str,
    checkpoint: str | None = None,
    partition_by: str | None = None,
    order_by: Sequence[str] = (),
) -> None:
    """Publish each row to a topic as an unkeyed JSON message, blocking until all are delivered.

    For a folder, offsets continue from previous writes without gaps. Each task writes its own partition, unless
    `partition_by` names an integer partition column and `order_by` names non-null sort columns. Kafka assigns
    partitions and offsets itself. Streaming input requires a `checkpoint` folder: all available rows are
    published, and the next call resumes from the checkpoint.
    """
    is_kafka = isinstance(destination, KafkaTopic)
    if bool(partition_by) != bool(order_by) or (partition_by and is_kafka):
        raise ValueError(
            "partition_by and order_by go together, and only with a folder"
        )
    if orders.isStreaming and checkpoint is None:
        raise ValueError("publishing a stream needs a checkpoint folder")

    def publish_batch(batch: DataFrame, trigger_no: int | None = None) -> None:
        if is_kafka:
            messages = batch.select(order_to_json().alias("value"))
            messages.write.save(
                format="kafka", mode="append", **destination.writer_options()
            )
        else:
            delivery = None if trigger_no is None else f"{checkpoint}#{trigger_no}"
            _append_to_log(batch, destination, partition_by, order_by, delivery)

    if orders.isStreaming:
        writer = orders.writeStream.trigger(availableNow=True).foreachBatch(
            publish_batch
        )
        writer.start(checkpointLocation=checkpoint).awaitTermination()
    else:
        publish_batch(orders)


def read_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages currently in a topic's folder as a batch DataFrame."""
    return spark.read.schema(ORDER_MESSAGES).parquet(folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages that `publish` wrote to a folder, returning the raw `payload` and its parsed fields."""
    record = F.from_json("payload", SHOP_RECORD, {"mode": "FAILFAST"}).alias("record")
    return (
        read_message_log(spark, folder)
        .select("payload", record)
        .select("payload", "record.*")
    )


def subscribe(
    spark: SparkSession,
    source: KafkaTopic | str,
    max_per_trigger: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a topic from its earliest offsets.

    `max_per_trigger` limits messages for Kafka and files for a folder. A folder can be limited by `max_bytes`
    instead. Data beyond the limit is deferred to later triggers.
    """
    if isinstance(source, KafkaTopic):
        if max_bytes:
            raise ValueError("a trigger on Kafka is bounded by messages, not bytes")
        options = source.reader_options(
            spark.sparkContext.defaultParallelism, max_per_trigger
        )
        return from_kafka_records(spark.readStream.load(format="kafka", **options))
    messages = read_parquet_stream(
        spark, source, ORDER_MESSAGES, max_per_trigger, max_bytes
    )
    return mark_file_source(
        messages, backlog=source if max_per_trigger or max_bytes else None
    )


def mark_file_source(messages: DataFrame, backlog: str | None = None) -> DataFrame:
    """Mark a stream as file-based in its column metadata, so consumers know it is cheaper to re-read than to cache."""
    return messages.withMetadata(
        "message_offset",
        {"from_files": True, **({"backlog": backlog} if backlog else {})},
    )


def is_file_source(messages: DataFrame) -> bool:
    return messages.schema["message_offset"].metadata.get("from_files", False)


def get_backlog_folder(messages: DataFrame) -> str | None:
    """Return the source folder of a rate-limited file stream, or None.

    Files are read in modification time order, so the folder may still hold unread messages with lower offsets.
    """
    return messages.schema["message_offset"].metadata.get("backlog")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message log schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("payload"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse each payload, adding the five order fields and `fault`, which is null for a valid message.

    `fault` is the first matching error among 'empty', 'not_object', 'bad_order_id' (missing, null or not a
    64-bit integer), 'bad_type' and 'bad_date'.
    """
    payload = F.col("payload")
    fault = F.when(payload.isNull() | (payload == ""), "empty").otherwise(
        F.col("fault")
    )
    return with_order_fields(messages, payload, id_required=True).withColumn(
        "fault", fault
    )


def decode_valid_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages and drop the malformed ones."""
    return decode(messages).where(F.col("fault").isNull()).drop("fault", "payload")


def _append_to_log(
    orders: DataFrame,
    folder: str,
    partition_by: str | None,
    order_by: Sequence[str],
    delivery: str | None,
) -> None:
    """Append orders to the message log, tagged with an optional `delivery` id so a retry writes only missing rows."""
    spark, message_log = orders.sparkSession, None
    routing_columns = (
        [F.col(partition_by).cast("bigint").alias("partition_id"), *order_by]
        if partition_by
        else []
    )
    messages = orders.select(order_to_json().alias("payload"), *routing_columns)
    if not Folder(spark, folder).is_empty():
        message_log = spark.read.schema(
            columns(ORDER_MESSAGES, delivery=STRING)
        ).parquet(folder)
        if (
            delivery
            and not (sent := message_log.where(F.col("delivery") == delivery)).isEmpty()
        ):
            messages = _exclude_sent_messages(messages, sent, order_by)

    if partition_by:
        numbered = (
            OrderedGroups.of(messages, ["partition_id"], order_by)
            .with_columns(place=position())
            .rows
        )
    else:
        row_number = F.monotonically_increasing_id() % ROWS_PER_TASK + 1
        numbered = messages.withColumns(
            {"partition_id": F.spark_partition_id().cast("bigint"), "place": row_number}
        )
    offset = F.col("place").cast("bigint") - 1
    if message_log is not None:
        end_offsets = message_log.groupBy("partition_id").agg(
            (F.max("message_offset") + 1).alias("end")
        )
        numbered = lookup(
            numbered, materialize(end_offsets, "log-ends"), ["partition_id"]
        )
        offset = offset + F.zeroifnull("end")
    log_entries = numbered.select(
        "partition_id",
        offset,
        F.current_timestamp(),
        "payload",
        F.lit(delivery).cast("string"),
    )
    log_entries.toDF(*ORDER_MESSAGES.names, "delivery").write.save(
        folder, "parquet", "append", **get_isolated_write_options()
    )


def _exclude_sent_messages(
    messages: DataFrame, sent: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Remove one matching row from `messages` for each row in `sent`, as in EXCEPT ALL."""
    if not order_by:
        return messages.exceptAll(sent.select("payload"))
    join_keys = ["payload", "partition_id"]
    numbered = (
        OrderedGroups.of(messages, join_keys, order_by)
        .with_columns(copy_no=position())
        .rows
    )
    with_sent_counts = lookup(
        numbered, sent.groupBy(*join_keys).count(), join_keys, like=messages
    )
    return with_sent_counts.where(F.col("copy_no") > F.zeroifnull("count")).select(
        *messages.columns
    )
