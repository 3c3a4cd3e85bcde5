"""Batch parsing of plain JSON records matches field-by-field validation exactly.

All records here are synthetic, and many are deliberately corrupted.
"""

import json
import random
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from orderlake.functions import order_json
from orderlake.schemas import BINARY, ORDER_FEED, SHOP_ORDER, STRING, columns
from tests.helpers import create_df, collect_tuples

ORDER = {
    "order_id": 7,
    "city": ' Тверь "\\\n\0😀 ',
    "amount": -0.05,
    "status": "",
    "order_date": "2024-02-29",
}
JSON_LITERALS = r"""
    0 -0 -0.0 -0e0 0.0 01 1. .5 +1 1.0 1e2 1E-99 1e999 9007199254740993 8999999999999999999 9223372036854775807
    9223372036854775808 -9223372036854775808 123456789012345678.12345678901234567890 NaN "NaN" Infinity null "null"
    true [] {} [1] "1" "" "order_id" "\ud800" "\udc00" "\uD83D\ude00" "\ud800\u0041" "\u0000" "\uffff" "\U0041" "\x"
    "\/" "\u00e" 'a' "2026-1-2" "2026-01-02\n" "2026-01-02"
""".split()


def generate_edge_case_json():
    rng = random.Random(0)
    field_names = [
        *ORDER_FEED.names,
        "note",
        "",
        "order",
        "order_ids",
        "City",
        r"\u0063ity",
    ]
    json_strings = [
        f'{{"{name}":{value}}}' for name in field_names for value in JSON_LITERALS
    ]
    json_strings += [
        f'{{"{name}":null, "{name}": {value}}}'
        for name in field_names
        for value in ("1", '"a"', "null")
    ]
    json_strings += [
        f'{{"amount":{rng.uniform(-9, 9) * 10 ** rng.randint(-20, 20)}}}'
        for _ in range(1000)
    ]
    json_strings += [
        f'{{"order_date":"{year:04}-{month:02}-{day:02}"}}'
        for year in (0, 1, 1000, 1582, 1900, 2000, 2024, 2026, 9999)
        for month in range(14)
        for day in (0, 1, 10, 28, 29, 30, 31, 32)
    ]
    json_strings += [
        "",
        "{}",
        "null",
        json.dumps({"a" * 60_000: 1}),
        json.dumps({"city": "a" * 60_000}),
    ]
    payloads = [
        None,
        b'{"city":"\xed\xa0\x80"}',
        b'{"city":"\xff"}',
        *(text.encode() for text in json_strings),
    ]
    for payload in (
        json.dumps(ORDER).encode(),
        json.dumps(ORDER, ensure_ascii=False, indent=1).encode(),
    ):
        for i in range(len(payload) + 1):
            payloads += [payload[:i], payload[:i] + payload[i + 1 :]]
            payloads += [
                payload[:i] + bytes([byte]) + payload[i:]
                for byte in b'{}[",:\\ \r\n\f\0-.0e\x7f\xff'
            ]
    return payloads


@pytest.mark.parametrize(
    ("schema", "allow_nan"), [(SHOP_ORDER, False), (ORDER_FEED, True)]
)
def test_batch_parsing_matches_per_field_validation(spark, schema, allow_nan):
    payloads_df = create_df(
        spark,
        columns(text=BINARY),
        [(payload,) for payload in generate_edge_case_json()],
    )

    def decode_rows():
        decoded_df = order_json.with_json_fields(
            payloads_df, F.col("text").cast("string"), schema, allow_nan
        )
        return [repr(row) for row in collect_tuples(decoded_df)]

    with patch.object(
        order_json, "plain_record", return_value=F.lit(None).cast(schema)
    ):
        per_field_rows = decode_rows()
    assert decode_rows() == per_field_rows


def test_plain_records_skip_variant_parsing_regardless_of_formatting(spark):
    dump_options = [
        {},
        {"separators": ",:"},
        {"indent": "\t"},
        {"sort_keys": True},
        {"ensure_ascii": False},
    ]
    rows = [
        (json.dumps(ORDER | extra, **options),)
        for options in dump_options
        for extra in ({}, {"order": True, "x": 1.5})
    ]

    def fail_on_fallback(text, as_type, *args, **kwargs):
        return F.array(F.raise_error(text).cast(as_type))

    with patch.object(order_json, "_sealed", fail_on_fallback):
        decoded_df = order_json.with_json_fields(
            create_df(spark, columns(text=STRING), rows), F.col("text"), SHOP_ORDER
        )
    expected = (7, ORDER["city"], -0.05, "", date(2024, 2, 29), [])
    assert collect_tuples(decoded_df, *SHOP_ORDER.names, "misfits") == [expected] * len(
        rows
    )
