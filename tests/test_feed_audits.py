"""Tests for the raw feed and message log audits against hand-computed and brute-force results."""

import json
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from orderlake.audit.completeness import find_offset_gaps
from orderlake.quality import queries
from orderlake.quality.backfill import recover_orders
from orderlake.quality.delivery import detect_repeated_extracts
from orderlake.quality.schema_drift import profile_fields_by_day
from orderlake.schemas import ORDER_FEED, ORDER_MESSAGES
from orderlake.sources.datasets import read_table
from tests.helpers import assert_same_rows, create_df, collect_tuples

DAY = date(2026, 6, 1)
NOON = datetime(2026, 6, 1, 12, tzinfo=UTC)
JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def members(path, value):
    yield path, JSON_TYPE_NAMES.get(type(value), "null")
    for name, member in value.items() if isinstance(value, dict) else ():
        yield from members(f"{path}.{name}", member)


def test_repeated_extract_reports_earlier_run_with_largest_overlap(spark):
    run_order_pairs = [
        (1, 10),
        (1, 11),
        (2, 12),
        (2, 13),
        (3, 10),
        (3, 12),
        (3, 12),
        (3, 13),
        (3, 14),
    ]
    rows = [
        (seq, run_id, order_id, 1, DAY, "Oslo", 5.0, "completed")
        for seq, (run_id, order_id) in enumerate(run_order_pairs)
    ]
    actual = sorted(
        collect_tuples(detect_repeated_extracts(create_df(spark, ORDER_FEED, rows)))
    )
    assert actual == [(1, 2, 0, 0.0, None), (2, 2, 0, 0.0, None), (3, 4, 3, 0.75, 2)]


def test_recovery_prefers_later_duplicate_over_imputed_city(spark):
    orders = [
        (1, "Lima", 10.0),
        (2, "", 20.0),
        (3, None, 30.0),
        (3, "Rome", 35.0),
        (4, "", -1.0),
        (1, "Baku", 99.0),
    ]
    rows = [
        (seq, 1, order_id, 500, DAY, city, amount, "completed")
        for seq, (order_id, city, amount) in enumerate(orders)
    ]
    actual = collect_tuples(
        recover_orders(create_df(spark, ORDER_FEED, rows)),
        "order_id",
        "city",
        "amount_with_tax",
        "repair",
    )
    assert sorted(actual) == [
        (2, "Lima", 24.0, "filled_city"),
        (3, "Rome", 42.0, "later_copy"),
    ]


def test_offset_gaps_are_detected_per_partition(spark):
    partition_offsets = [
        (0, 5),
        (0, 6),
        (0, 8),
        (0, 63),
        (0, 64),
        (0, 200),
        (1, 7),
        (2, 0),
        (2, 1),
    ]
    messages = create_df(
        spark,
        ORDER_MESSAGES,
        [(*partition_offset, NOON, None) for partition_offset in partition_offsets],
    )
    assert sorted(collect_tuples(find_offset_gaps(messages))) == [
        (0, 7, 7, 1),
        (0, 9, 62, 54),
        (0, 65, 199, 135),
    ]


def test_fields_are_unescaped_flattened_and_counted_once_per_message(spark):
    # These payloads are synthetic, and the last three are deliberately malformed.
    payloads = [
        r'{"a": 1, "\u0061": {"b": "{\":"}, "a.b": "", "c": [{"d": 1}]}',
        '{"a" : {"b": -0.5e+3}, "e": null, "f": false}',
        '"{}"',
        "null",
        "12",
        "{} {}",
        "NaN",
        "",
    ]
    messages = create_df(
        spark,
        ORDER_MESSAGES,
        [(0, offset, NOON, payload) for offset, payload in enumerate(payloads)],
    )
    actual = collect_tuples(
        profile_fields_by_day(messages), "path", "json_type", "messages"
    )
    root_counts = {"object": 2, "string": 1, "null": 1, "number": 1, "invalid": 3}
    fields_seen_once = [
        ("$.a.b", "string"),
        ("$.a.b", "number"),
        ("$.c", "array"),
        ("$.e", "null"),
        ("$.f", "boolean"),
    ]
    expected = [
        *(("$", *root) for root in root_counts.items()),
        ("$.a", "object", 2),
        *((*field, 1) for field in fields_seen_once),
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.usefixtures("unusual_session")
@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_schema_drift_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    field_counts = Counter()
    messages_per_day = Counter()
    for published_at, payload in collect_tuples(
        read_table(spark, data_dir, "order_messages"), "published_at", "payload"
    ):
        try:
            fields = set(members("$", json.loads(payload or "", parse_constant=int)))
        except ValueError:
            fields = {("$", "invalid")}
        messages_per_day[day := published_at.astimezone(UTC).date()] += 1
        field_counts.update((day, *field) for field in fields)
    first_seen = {key[1:]: key[0] for key in sorted(field_counts, reverse=True)}
    expected = [
        (*key, count, count / messages_per_day[key[0]], first_seen[key[1:]])
        for key, count in field_counts.items()
    ]
    assert_same_rows(
        collect_tuples(queries.message_schema_drift(spark, data_dir)), expected
    )
