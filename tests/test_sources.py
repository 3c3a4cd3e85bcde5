"""Orders round-trip through files and messages unchanged, and malformed records are reported."""

import json
from datetime import UTC, date, datetime
from itertools import product
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from orderlake.functions.order_json import order_to_json
from orderlake.functions.orders import amount_nan_to_null
from orderlake.quality.profiling import check_constraints
from orderlake.schemas import (
    BIGINT,
    BINARY,
    INT,
    ORDER_FEED,
    ORDER_MESSAGES,
    SHOP_API_PAGES,
    SHOP_ORDER,
    SHOP_RECORD,
    TIMESTAMP,
    SchemaMismatchError,
    columns,
)
from orderlake.sources import queries, topics
from orderlake.sources.api_pages import parse_page_records
from orderlake.sources.datasets import read_table, read_tables, stream_table
from orderlake.sources.order_files import (
    MALFORMED_RECORDS,
    ingest_order_files,
    read_order_files,
    write_order_files,
)
from tests.helpers import (
    Stopped,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_tuples,
)

NOW = datetime(2026, 7, 1, tzinfo=UTC)


@pytest.fixture
def feed(spark, odd_dir):
    return read_table(spark, odd_dir, "order_feed")


@pytest.fixture
def awkward_feed(spark, feed):
    """Extend the edge-case feed with synthetic cities and statuses built from file formats' special characters."""
    special_chars = '",\\\n\r\t #\0a\N{ZERO WIDTH NO-BREAK SPACE}\N{LINE SEPARATOR}'
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [
        (-2000 - seq, 1, 1, 1, date(1, 1, 1), value, 1e-06, value)
        for seq, value in enumerate(values)
    ]
    return feed.union(create_df(spark, ORDER_FEED, rows))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_order_file_round_trip_preserves_values(
    awkward_feed, warehouse, tmp_path, file_format
):
    orders_dir = str(tmp_path / "files")
    write_order_files(awkward_feed, orders_dir, file_format)
    for _ in range(2):
        table = ingest_order_files({orders_dir: file_format}, warehouse)
        assert sorted(collect_tuples(table.read())) == sorted(
            collect_tuples(awkward_feed.withColumn("amount", amount_nan_to_null()))
        )
    assert warehouse.table(MALFORMED_RECORDS).read().isEmpty()


def test_malformed_records_are_quarantined(warehouse, tmp_path):
    # These files are synthetic, and all but the first record in each are deliberately malformed.
    csv_lines = [
        "ingest_seq,run_id,order_id,customer_id,order_date,city,amount,status",
        '1,1,5,,2026-01-02,"",NaN,',
        "2,1,five,,2026-01-02,Oslo,1.0,completed",
        "3,1,5,,2026-02-30,Oslo,1.0,completed",
        "4,1,5",
        "20,1,5,,2026-01-02,Oslo,Infinity,completed",
    ]
    json_lines = [
        '{"ingest_seq": 5, "run_id": 2, "amount": NaN, "note": 1, "note": 2}',
        '{"ingest_seq": 9, "run_id": 2, "city": 123}',
        '{"ingest_seq": 10, "run_id": 2, "status": true}',
        '{"ingest_seq": 11, "run_id": 2, "city": {"name": "Oslo"}}',
        '{"ingest_seq": 12, "run_id": 2, "amount": "Infinity"}',
        '{"ingest_seq": 13, "run_id": 2, "amount": -Infinity}',
        '{"ingest_seq": 14, "run_id": 2, "amount": "1.5"}',
        '{"ingest_seq": 15, "run_id": 2, "order_date": "2026-1-2"}',
        '{"ingest_seq": 16, "run_id": 2}} junk',
        '{"ingest_seq": 6, "run_id": 2, "amount": "much"}',
        '{"run_id": 2}',
        '{"ingest_seq": 7, "run_id": 2}{"ingest_seq": 8, "run_id": 2}',
        "null",
        "{",
    ]
    for file_format, text in {
        "csv": "\r\n".join(csv_lines),
        "json": "\n".join(json_lines),
    }.items():
        (tmp_path / file_format).mkdir()
        (tmp_path / file_format / "orders").write_text(text)

    assert (
        read_order_files(warehouse.spark, str(tmp_path / "json"), "json")
        .where("misfit IS NULL")
        .count()
        == 1
    )
    assert (
        read_order_files(warehouse.spark, str(tmp_path / "csv"), "csv")
        .where("misfit IS NULL")
        .count()
        == 1
    )
    for _ in range(2):
        table = ingest_order_files(
            {
                str(tmp_path / file_format): file_format
                for file_format in ("csv", "json")
            },
            warehouse,
        )
        assert sorted(collect_tuples(table.read())) == [
            (1, 1, 5, None, date(2026, 1, 2), "", None, None),
            (5, 2, *[None] * 6),
        ]
        malformed_rows = collect_tuples(warehouse.table(MALFORMED_RECORDS).read())
        assert sorted(record for _, record in malformed_rows) == sorted(
            csv_lines[2:] + json_lines[1:]
        )
        assert all(file_path.endswith("/orders") for file_path, _ in malformed_rows)


def test_published_messages_decode_to_source_rows(spark, odd_dir, feed):
    published_rows = collect_tuples(queries.publish_orders(spark, odd_dir))
    for payload, *values in published_rows:
        assert len(payload.splitlines()) == 1
        assert list(json.loads(payload).items()) == list(zip(SHOP_RECORD.names, values))
    expected_df = feed.withColumns(
        {
            "amount": amount_nan_to_null(),
            "order_date": F.col("order_date").cast("string"),
        }
    )
    assert_same_rows(
        [row[1:] for row in published_rows],
        collect_tuples(expected_df, *SHOP_RECORD.names),
    )


def test_stream_is_published_once_and_readable_by_consumer(
    spark, odd_dir, feed, tmp_path
):
    topic_dir = str(tmp_path / "topic")
    for _ in range(2):
        topics.publish(
            stream_table(spark, odd_dir, "order_feed"),
            topic_dir,
            checkpoint=str(tmp_path / "checkpoint"),
        )
    consumed_df = topics.decode_valid_messages(
        topics.read_message_log(spark, topic_dir)
    )
    expected_df = feed.where("order_id IS NOT NULL").withColumn(
        "amount", amount_nan_to_null()
    )
    assert_same_rows(
        collect_tuples(consumed_df, *SHOP_ORDER.names),
        collect_tuples(expected_df, *SHOP_ORDER.names),
    )


@pytest.mark.parametrize(
    "routing", [{}, {"partition_by": "run_id", "order_by": ["ingest_seq"]}]
)
def test_retried_trigger_publishes_only_missing_messages(
    spark, odd_dir, feed, tmp_path, routing
):
    topic_dir = str(tmp_path / "topic")
    checkpoint_dir = str(tmp_path / "checkpoint")
    original_append = topics._append_to_log

    def fail_after_partial_append(orders_df, *args):
        original_append(orders_df.where("ingest_seq % 3 = 0"), *args)
        raise Stopped("Stopped at the topic")

    with patch.object(
        topics, "_append_to_log", fail_after_partial_append
    ), pytest.raises(Exception, match="Stopped at"):
        topics.publish(
            stream_table(spark, odd_dir, "order_feed"),
            topic_dir,
            checkpoint_dir,
            **routing
        )
    topics.publish(
        stream_table(spark, odd_dir, "order_feed"), topic_dir, checkpoint_dir, **routing
    )
    log_df = topics.read_message_log(spark, topic_dir)
    assert sorted(collect_tuples(log_df, "payload")) == sorted(
        collect_tuples(feed.select(order_to_json()))
    )
    offsets_df = log_df.groupBy("partition_id").agg(
        F.sort_array(F.collect_list("message_offset"))
    )
    assert all(
        offsets == list(range(len(offsets)))
        for _, offsets in collect_tuples(offsets_df)
    )


def test_kafka_options_use_acks_all_and_earliest_offsets(spark):
    # The broker address is a placeholder; no connection is made.
    topic = topics.KafkaTopic("broker.invalid:9092", "orders")
    mock_orders_df = Mock(isStreaming=False)
    mock_spark = Mock()
    broker_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    topics.publish(mock_orders_df, topic)
    write_options = {
        "format": "kafka",
        "mode": "append",
        "topic": "orders",
        "kafka.acks": "all",
    }
    mock_orders_df.select.return_value.write.save.assert_called_once_with(
        **broker_options, **write_options
    )

    mock_spark.sparkContext.defaultParallelism = 6
    topics.subscribe(mock_spark, topic, max_per_trigger=500)
    read_options = {
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "minPartitions": 6,
        "maxOffsetsPerTrigger": 500,
    }
    mock_spark.readStream.load.assert_called_once_with(
        format="kafka", **broker_options, **read_options
    )


def test_converts_kafka_records_to_messages(spark):
    schema = columns(value=BINARY, partition=INT, offset=BIGINT, timestamp=TIMESTAMP)
    messages_df = topics.from_kafka_records(
        create_df(spark, schema, [("Тверь".encode(), 3, 9, NOW)])
    )
    assert messages_df.schema == ORDER_MESSAGES
    assert collect_tuples(messages_df) == [(3, 9, NOW, "Тверь")]


def test_decode_accepts_only_strict_json(spark):
    # These payloads are synthetic, and most are deliberately malformed.
    expected_errors = {
        ' {"order_id": -0, "amount": 1E2}\n': None,
        '{"\\u006frder_id": 1, "extra": {"order_id": "x"}}': None,
        '{"order_id": 1, "amount": NaN}': "not_object",
        '{"order_id": 1,}': "not_object",
        '{"order_id": 1, "city": "raw\nbreak"}': "not_object",
        '{"order_id": 1, "note": "a", "note": {"b": 1, "b": 2}}': None,
        '{"order_id": 1, "note": [1,, 2]}': "not_object",
        '{"order_id": 1}, {"order_id": 2}': "not_object",
        '[{"order_id": 1}]': "not_object",
        '{"order_id": "1", "amount": "NaN"}': "bad_order_id",
        '{"order_id": 1, "amount": "NaN", "order_date": "never"}': "bad_type",
    }
    decoded_df = topics.decode(
        create_df(
            spark, ORDER_MESSAGES, [(0, 0, NOW, payload) for payload in expected_errors]
        )
    )
    assert dict(collect_tuples(decoded_df, "payload", "fault")) == expected_errors


def test_duplicate_json_keys_do_not_invalidate_record_or_page(spark):
    body = r'[{"order_id": 1, "order_id": 2}, {"order_id": 3, "note": "a", "note": "b"}, "{\"order_id\": 4}", "{}"]'
    records_df = parse_page_records(create_df(spark, SHOP_API_PAGES, [(0, NOW, body)]))
    actual = sorted(collect_tuples(records_df, "position", "order_id", "problem"))
    assert actual == [
        (1, 2, None),
        (2, 3, None),
        (3, None, "bad_record"),
        (4, None, "bad_record"),
    ]


def test_messages_are_parsed_once_despite_downstream_filters(spark, odd_dir):
    messages_df = topics.decode_valid_messages(
        read_table(spark, odd_dir, "order_messages")
    ).where("amount > 0 AND city <> ''")
    assert get_physical_plan(messages_df).count("from_json") == 1


def test_constraint_checks_reject_mismatched_schemas(spark, odd_dir):
    feed_df, runs_df = read_tables(spark, odd_dir, "order_feed", "load_runs")
    wrong_type_df = feed_df.withColumn("order_id", F.col("order_id").cast("string"))
    for invalid_df in (
        feed_df.drop("city"),
        feed_df.withColumn("note", F.lit("")),
        wrong_type_df,
    ):
        with pytest.raises(SchemaMismatchError):
            check_constraints(invalid_df, runs_df)
