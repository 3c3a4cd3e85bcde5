"""Streaming jobs match batch results regardless of trigger boundaries, arrival order and restarts."""

import json
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from unittest.mock import patch

import pytest

from orderlake.operators.joins import lookup
from orderlake.schemas import ORDER_FEED, ORDER_MESSAGES, SHOP_ORDER
from orderlake.sources.topics import publish, subscribe
from orderlake.streaming import (
    expected_sql,
    feed_files,
    ingest,
    landing,
    order_state,
    timeouts,
    windows,
)
from orderlake.streaming.count_batches import assign_batches
from orderlake.streaming.runner import StreamTarget
from tests.helpers import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    stopped_at_write,
    collect_tuples,
    write_table,
)
from tests.odd_tables import generate_edge_case_tables

START_TIME = datetime(2026, 6, 1, tzinfo=UTC)
ORDER_DATE = date(2026, 6, 1)


class LandingDirectory:
    """A streaming source directory that is read one file per trigger."""

    def __init__(self, spark, folder, schema=ORDER_MESSAGES, read_stream=subscribe):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.files = 0
        self.stream = read_stream(spark, str(folder), 1)

    def deliver(self, rows, written_at=START_TIME):
        self.files += 1
        staging_path = self.folder / f"_{self.files}.parquet"
        write_table(staging_path, self.schema, rows)
        os.utime(staging_path, (written_at.timestamp() + self.files,) * 2)
        staging_path.rename(self.folder / f"{self.files}.parquet")


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "inbox")


@pytest.fixture
def target(warehouse, monkeypatch):
    """Return a stream target that compacts all of its tables after every third trigger."""
    monkeypatch.setattr("orderlake.warehouse.tables.MANY_FILES", 1)
    return StreamTarget(warehouse, "result", triggers_per_tidy_up=3)


def make_order_message(offset, order_id, hours=0.0, status="completed", amount=10.0):
    order = {
        "order_id": order_id,
        "city": "Oslo",
        "amount": amount,
        "status": status,
        "order_date": f"{ORDER_DATE}",
    }
    return 0, offset, START_TIME + timedelta(hours=hours), json.dumps(order)


def run_in_four_triggers(job, inbox, target, rows, stop_at):
    """Run `job` over `rows` in four triggers, failing the second after it writes to the `stop_at` table."""
    batches = [rows[len(rows) * i // 4 : len(rows) * (i + 1) // 4] for i in range(4)]
    inbox.deliver(batches[0])
    job(inbox.stream, target)
    inbox.deliver(batches[1])
    with stopped_at_write(stop_at, after_writing=True):
        job(inbox.stream, target)
    inbox.deliver(batches[2])
    inbox.deliver(batches[3])
    return job(inbox.stream, target)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (landing.land_messages, expected_sql.STREAM_BRONZE_LANDING),
        (landing.divert_dead_letters, expected_sql.STREAM_DEAD_LETTERS),
        (landing.drop_repeats, expected_sql.STREAM_DEDUP_ORDERS),
        (order_state.track_orders, expected_sql.STREAM_ORDER_STATE),
        (order_state.track_daily_revenue, expected_sql.STREAM_DAILY_REVENUE),
        (windows.track_city_hours, expected_sql.STREAM_CITY_REVENUE_WINDOWS),
        (windows.track_quality, expected_sql.STREAM_QUALITY_MONITOR),
        (windows.track_sessions, expected_sql.STREAM_ACTIVITY_SESSIONS),
        (timeouts.track_overdue_orders, expected_sql.STREAM_PENDING_TIMEOUTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_handles_out_of_order_messages(inbox, target, odd_dir, job, sql):
    result_df = run_in_four_triggers(
        job,
        inbox,
        target,
        generate_edge_case_tables()["order_messages"],
        stop_at="result",
    )
    assert_matches_sql(result_df, sql, odd_dir)


@pytest.mark.parametrize("stop_at", ["result", "result_progress"])
def test_full_batches_do_not_depend_on_triggers(inbox, target, odd_dir, stop_at):
    messages = sorted(
        generate_edge_case_tables()["order_messages"], key=lambda row: row[1] % 2**40
    )
    result_df = run_in_four_triggers(
        ingest.ingest_full_batches, inbox, target, messages, stop_at
    )
    assert_matches_sql(result_df, expected_sql.STREAM_INGEST, odd_dir)
    dead_letters_df = target.side_table(landing.DEAD_LETTERS).read().drop("trigger_no")
    assert_matches_sql(dead_letters_df, expected_sql.STREAM_DEAD_LETTERS, odd_dir)


def test_handles_out_of_order_feed_files(spark, tmp_path, target, odd_dir):
    inbox = LandingDirectory(
        spark, tmp_path / "inbox", ORDER_FEED, feed_files.watch_feed
    )
    result_df = run_in_four_triggers(
        feed_files.track_silver,
        inbox,
        target,
        generate_edge_case_tables()["order_feed"],
        "result",
    )
    assert_matches_sql(result_df, expected_sql.STREAM_FEED_TO_SILVER, odd_dir)


def test_buffers_partial_batches_and_deduplicates_per_batch(inbox, target):
    inbox.deliver(
        [
            make_order_message(offset, 1 if offset in (3, 12) else offset + 1)
            for offset in range(23)
        ]
    )
    written_rows = collect_tuples(
        ingest.ingest_full_batches(inbox.stream, target), "message_offset"
    )
    assert sorted(written_rows) == [(offset,) for offset in range(20) if offset != 3]

    inbox.deliver(
        [make_order_message(offset, offset + 1) for offset in range(100, 107)]
    )
    third_batch_df = ingest.ingest_full_batches(inbox.stream, target).where(
        "batch_no = 2"
    )
    assert sorted(collect_tuples(third_batch_df, "message_offset")) == [
        (offset,) for offset in (20, 21, 22, *range(100, 107))
    ]

    inbox.deliver([make_order_message(50, 1)])
    inbox.deliver(
        [make_order_message(offset, offset + 1) for offset in range(200, 210)]
    )
    assert (
        ingest.ingest_full_batches(inbox.stream, target).where("batch_no = 3").count()
        == 10
    )
    assert collect_tuples(
        target.side_table(landing.DEAD_LETTERS).read(), "message_offset", "reason"
    ) == [(50, "late_offset")]


@pytest.mark.parametrize(
    "limit", [{"max_per_trigger": 1}, {"max_per_trigger": 2}, {"max_bytes": 1}, {}]
)
def test_out_of_order_files_produce_same_batches_for_any_trigger_size(
    spark, inbox, target, limit
):
    for offsets in (range(10, 20), range(21, 33, 2), range(10), range(20, 33, 2)):
        inbox.deliver([make_order_message(offset, offset // 2) for offset in offsets])
    stream_df = subscribe(spark, str(inbox.folder), **limit)
    with stopped_at_write("result", after_writing=True):
        ingest.ingest_full_batches(stream_df, target)
    written_rows = collect_tuples(
        ingest.ingest_full_batches(stream_df, target), "message_offset", "batch_no"
    )
    assert sorted(written_rows) == [
        (offset, offset // 10) for offset in range(0, 30, 2)
    ]
    assert target.side_table(landing.DEAD_LETTERS).read().isEmpty()


@pytest.mark.usefixtures("unusual_session")
def test_consumer_resumes_across_publishes_with_timestamp_order_dates(
    spark, tmp_path, target
):
    orders_df = create_df(
        spark,
        SHOP_ORDER,
        [
            (order_id or None, "Oslo", 1.0, "completed", ORDER_DATE)
            for order_id in range(20)
        ],
    )
    for data_type, predicate, expected_count in [
        ("timestamp_ntz", "order_id > 6", 10),
        ("timestamp", "nvl(order_id, 0) <= 6", 19),
    ]:
        source_df = (
            orders_df.where(predicate)
            .withColumn("order_date", orders_df["order_date"].cast(data_type))
            .coalesce(1)
        )
        publish(source_df, str(tmp_path / "topic"))
        result_df = ingest.ingest_full_batches(
            subscribe(spark, str(tmp_path / "topic")), target
        )
        assert (
            collect_tuples(result_df, "order_date") == [(ORDER_DATE,)] * expected_count
        )
    assert collect_tuples(
        target.side_table(landing.DEAD_LETTERS).read(), "message_offset", "reason"
    ) == [(13, "bad_order_id")]


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (feed_files.track_silver, "first_copies"),
        (timeouts.track_overdue_orders, "events"),
        (order_state.track_daily_revenue, "contributions_versions"),
    ],
)
def test_trigger_reads_only_affected_partitions(spark, tmp_path, target, job, history):
    """The second trigger updates the oldest and newest orders, so its key range spans the entire history."""

    def make_row(offset, month):
        order = {
            "order_id": month << 20,
            "order_date": date(2026, month, 1),
            "status": "completed",
        }
        if job is feed_files.track_silver:
            return (
                offset,
                offset,
                order["order_id"],
                1,
                order["order_date"],
                "Oslo",
                1.0,
                "completed",
            )
        return (
            0,
            offset,
            START_TIME + timedelta(seconds=offset),
            json.dumps(order, default=str),
        )

    source_args = (
        (ORDER_FEED, feed_files.watch_feed) if job is feed_files.track_silver else ()
    )
    inbox = LandingDirectory(spark, tmp_path / "inbox", *source_args)
    partitions_read = []
    inbox.deliver([make_row(month, month) for month in range(1, 13)])
    inbox.deliver([make_row(20, 1), make_row(21, 12)])

    def lookup_spy(stored_df, *args):
        if history in (plan := get_physical_plan(stored_df)):
            partitions_read.append(
                re.search(r"PartitionFilters: \[\w+#\d+ IN \((.*?)\)", plan)[1].split(
                    ","
                )
            )
        return lookup(stored_df, *args)

    with patch("orderlake.streaming.runner.lookup", lookup_spy):
        job(inbox.stream, target)
    assert list(map(len, partitions_read)) == [2]


def test_live_ingest_writes_partial_batches_exactly_once(inbox, target):
    inbox.deliver(
        [
            make_order_message(0, 1),
            make_order_message(1, 1),
            make_order_message(2, 2, status="pending"),
            (0, 3, START_TIME, "heartbeat"),
        ]
    )
    with stopped_at_write("result", after_writing=True):
        ingest.ingest_without_waiting(inbox.stream, target)
    inbox.deliver([make_order_message(4, 2, amount=0.125)])
    result_df = ingest.ingest_without_waiting(inbox.stream, target)
    assert sorted(
        collect_tuples(result_df, "trigger_no", "message_offset", "amount_with_tax")
    ) == [(0, 0, 11.2), (1, 4, 0.13)]
    assert collect_tuples(
        target.side_table(landing.DEAD_LETTERS).read(), "payload"
    ) == [("heartbeat",)]


def test_live_ingest_writes_full_and_partial_batches_from_backlog(inbox, target):
    inbox.deliver(
        [
            make_order_message(0, 1, status="pending"),
            *[make_order_message(offset, 2) for offset in range(1, 10)],
            make_order_message(10, 1),
        ]
    )
    result_df = ingest.ingest_without_waiting(inbox.stream, target)
    assert sorted(
        collect_tuples(result_df, "message_offset", "batch_no", "order_id")
    ) == [(1, 0, 2), (10, 1, 1)]


def test_reads_file_arriving_one_year_late(inbox, target):
    inbox.deliver([make_order_message(0, 1)])
    landing.land_messages(inbox.stream, target)
    inbox.deliver(
        [make_order_message(1, 2)], written_at=START_TIME - timedelta(days=365)
    )
    assert landing.land_messages(inbox.stream, target).count() == 2


def test_running_stream_processes_new_files_until_stopped(spark, inbox, warehouse):
    target = StreamTarget(warehouse, "result", every="200 milliseconds")
    inbox.deliver([make_order_message(0, 1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(ingest.ingest_without_waiting, inbox.stream, target)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            inbox.deliver([make_order_message(1, 2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert sorted(collect_tuples(future.result(), "trigger_no", "order_id")) == [
        (0, 1),
        (1, 2),
    ]


def test_replayed_messages_are_deduplicated(inbox, target):
    inbox.deliver(
        [
            make_order_message(0, 1),
            make_order_message(1, 1),
            make_order_message(2, 1, amount=11.0),
        ]
    )
    inbox.deliver([make_order_message(3, 1), make_order_message(4, 1, amount=11)])
    assert landing.drop_repeats(inbox.stream, target).count() == 2


def test_daily_revenue_is_updated_then_deleted_on_cancellation(inbox, target):
    steps = [
        ([make_order_message(0, 1, hours=1)], [(ORDER_DATE, 1, 10.0, 10.0)]),
        (
            [
                make_order_message(1, 1, hours=2, amount=12.0),
                make_order_message(2, 1, hours=0, amount=99.0),
            ],
            [(ORDER_DATE, 1, 12.0, 12.0)],
        ),
        ([make_order_message(3, 1, hours=3, status="cancelled")], []),
    ]
    for messages, expected_rows in steps:
        inbox.deliver(messages)
        assert (
            collect_tuples(order_state.track_daily_revenue(inbox.stream, target))
            == expected_rows
        )


def test_event_time_timeout_raises_alert_and_late_settlement_retracts_it(inbox, target):
    steps = [
        (
            [
                make_order_message(0, 1, status="pending"),
                make_order_message(1, 2, hours=24),
            ],
            [],
        ),
        (
            [make_order_message(2, 3, hours=24.001, status="unknown")],
            [(1, ORDER_DATE, START_TIME, None)],
        ),
        ([make_order_message(3, 1, hours=24)], []),
    ]
    for messages, expected_alerts in steps:
        inbox.deliver(messages)
        assert (
            collect_tuples(timeouts.track_overdue_orders(inbox.stream, target))
            == expected_alerts
        )


def test_late_message_merges_two_sessions(inbox, target):
    inbox.deliver(
        [make_order_message(0, 1, hours=0), make_order_message(1, 1, hours=1)]
    )
    assert windows.track_sessions(inbox.stream, target).count() == 2
    inbox.deliver([make_order_message(2, 1, hours=0.5)])
    assert collect_tuples(windows.track_sessions(inbox.stream, target)) == [
        (0, START_TIME, START_TIME + timedelta(hours=1), 3, 0, 2)
    ]


@pytest.mark.parametrize(
    "job", [ingest.ingest_full_batches, ingest.ingest_without_waiting]
)
def test_file_source_messages_are_cached_only_after_decoding(inbox, target, job):
    inbox.deliver([make_order_message(offset, offset) for offset in range(20)])
    with patch.object(ingest, "cached", side_effect=ingest.cached) as cache_spy:
        assert job(inbox.stream, target).count() == 20
    offset_columns, decoded_columns = (
        call.args[0].columns for call in cache_spy.call_args_list
    )
    assert offset_columns == list(landing.MESSAGE_KEY) and "order_id" in decoded_columns


@pytest.mark.parametrize(
    "job", [ingest.ingest_full_batches, ingest.ingest_without_waiting]
)
def test_directory_read_in_single_trigger_is_not_cached_before_decoding(
    spark, inbox, target, job
):
    inbox.deliver([make_order_message(offset, offset) for offset in range(20)])
    with patch.object(ingest, "cached", side_effect=ingest.cached) as cache_spy:
        assert job(subscribe(spark, str(inbox.folder)), target).count() == 20
    assert cache_spy.call_args_list[0].args[0].columns == list(landing.MESSAGE_KEY)


@pytest.mark.parametrize(
    ("offsets", "shuffles"),
    [
        ([*range(-70, 131)], 1),
        ([*range(2**63 - 5, 2**63)], 1),
        ([0, 1, 5, 6, 7], 2),
        ([0, 0, 1, 2, 4], 2),
        ([None, 0, 2], 2),
        ([-(2**63), 0, 2**63 - 1], 2),
    ],
)
def test_batch_assignment_skips_extra_shuffle_only_for_consecutive_offsets(
    spark, offsets, shuffles
):
    partitions = {0: offsets, None: [7, 8, 9]}
    rows = [
        (partition, *make_order_message(offset, 1)[1:])
        for partition, partition_offsets in partitions.items()
        for offset in partition_offsets
    ]
    batched_df = assign_batches(create_df(spark, ORDER_MESSAGES, rows[::-1]), 2)
    expected = [
        (partition, offset, index // 2, index < len(partition_offsets) - 1)
        for partition, partition_offsets in partitions.items()
        for index, offset in enumerate(partition_offsets)
    ]
    actual = collect_tuples(
        batched_df, "partition_id", "message_offset", "batch_no", "is_full"
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert (
        get_physical_plan(batched_df.select("*")).count("Exchange hashpartitioning")
        == shuffles
    )
