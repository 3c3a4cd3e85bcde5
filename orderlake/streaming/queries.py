"""Streaming job entry points. Each processes all available data in a folder into a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import topics
from orderlake.sources.datasets import read_table, stream_table
from orderlake.streaming import (
    count_batches,
    feed_files,
    ingest,
    landing,
    order_state,
    timeouts,
    windows,
)
from orderlake.streaming.runner import StreamTarget
from orderlake.support.scratch import create_scratch_folder
from orderlake.warehouse.catalog import create_scratch_warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order messages in batches of ten and append them to a table."""
    messages = topics.mark_file_source(_stream_messages(spark, data_dir))
    return ingest.ingest_full_batches(
        messages, _create_scratch_target(spark, "orders_stream_clean")
    )


def stream_ingest_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append each trigger's messages without waiting for full batches."""
    messages = topics.mark_file_source(_stream_messages(spark, data_dir))
    return ingest.ingest_without_waiting(
        messages, _create_scratch_target(spark, "orders_stream_live")
    )


def publish_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw feed to a topic with a partition per run, and consume that topic into a clean table."""
    topic = create_scratch_folder(spark, "topic").path
    topics.publish(
        read_table(spark, data_dir, "order_feed"),
        topic,
        partition_by="run_id",
        order_by=["ingest_seq"],
    )
    consumed = ingest.ingest_full_batches(
        topics.subscribe(spark, topic),
        _create_scratch_target(spark, "orders_stream_clean"),
    )
    return consumed.drop("batch_no")


def count_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored message log in batches of ten, reporting input, output and pending row counts."""
    return count_batches.build_batch_log(read_table(spark, data_dir, "order_messages"))


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each valid message exactly once in a bronze table."""
    return landing.land_messages(
        _stream_messages(spark, data_dir),
        _create_scratch_target(spark, "bronze_order_messages"),
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route malformed messages to a dead-letter table, with the failure reason and raw payload."""
    return landing.divert_dead_letters(
        _stream_messages(spark, data_dir), _create_scratch_target(spark, "dead_letters")
    )


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order records to remove producer retries and replays."""
    return landing.drop_repeats(
        _stream_messages(spark, data_dir),
        _create_scratch_target(spark, "distinct_records"),
    )


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's latest state from messages that may arrive out of order."""
    return order_state.track_orders(
        _stream_messages(spark, data_dir), _create_scratch_target(spark, "order_states")
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue, retracting an order's contribution when it is cancelled or repriced."""
    return order_state.track_daily_revenue(
        _stream_messages(spark, data_dir),
        _create_scratch_target(spark, "live_daily_revenue"),
    )


def stream_city_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed-order message counts and revenue per city in hourly windows of publish time."""
    return windows.track_city_hours(
        _stream_messages(spark, data_dir), _create_scratch_target(spark, "city_hours")
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the order stream over one-hour windows that slide every 15 minutes."""
    return windows.track_quality(
        _stream_messages(spark, data_dir),
        _create_scratch_target(spark, "quality_windows"),
    )


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each topic partition's messages. Producer outages appear as gaps between sessions."""
    return windows.track_sessions(
        _stream_messages(spark, data_dir), _create_scratch_target(spark, "sessions")
    )


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders that stay pending for more than 24 hours."""
    return timeouts.track_overdue_orders(
        _stream_messages(spark, data_dir),
        _create_scratch_target(spark, "overdue_orders"),
    )


def stream_feed_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver table as raw feed files land."""
    return feed_files.track_silver(
        stream_table(spark, data_dir, "order_feed"),
        _create_scratch_target(spark, "live_silver"),
    )


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_messages")


def _create_scratch_target(spark: SparkSession, name: str) -> StreamTarget:
    return StreamTarget(create_scratch_warehouse(spark), name)
