"""Vectorized fast path that parses plain JSON records one Arrow batch at a time.

A record is plain if it is a single flat object in which each declared field appears at most once and is either null
or an unambiguous value of its type. Field order, whitespace and extra fields don't matter. Records are validated by
regex before they reach the typed reader, so a bad record can neither fail the batch nor be silently coerced.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as pj
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderlake.schemas import BIGINT, DATE, DOUBLE, STRING

# Spark's parser starts rejecting names and values above this length, so longer records are deferred to it.
MAX_PLAIN_BYTES = 50_000

WHITESPACE = r"[ \t\r\n]*"
NEEDS_ESCAPE = r'"\\\x00-\x1f'
ESCAPED_CODE_POINT = r"\\u(?i:[0-9a-cef][0-9a-f]{3}|d[0-7][0-9a-f]{2})"
ESCAPED_SURROGATE_PAIR = r"\\u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f][0-9a-f]{2})"
NON_LEAP_MONTH_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
LEAP_DAY = r"(?:0[48]|[2468][048]|[13579][26])-02-29"

# Values that all parsers read identically. Excludes negative zero, numbers near overflow and lone surrogates.
PLAIN_VALUE_PATTERNS = {
    BIGINT: r"0|-?(?:[1-9]\d{0,17}|[1-8]\d{18})",
    DATE: rf'"[1-9]\d(?:\d\d-(?:{NON_LEAP_MONTH_DAY})|{LEAP_DAY})"',
    DOUBLE: r"(?:(?:0|-?[1-9]\d{0,17})(?:\.\d{1,20})?|-0\.0{0,9}[1-9]\d{0,19})(?:[eE][+-]?\d\d?)?",
    STRING: rf'"(?:[^{NEEDS_ESCAPE}]|\\["\\/bfnrt]|{ESCAPED_CODE_POINT}|{ESCAPED_SURROGATE_PAIR})*"',
}


def plain_record(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct matching `schema`, or return null if it is not a plain record."""
    flat_object_regex = _build_flat_object_pattern(schema)
    duplicate_key_regex = "(?s)" + "|".join(
        f'"{name}".*"{name}"' for name in map(re.escape, schema.names)
    )
    arrow_type = to_arrow_type(schema)
    read_schema = pa.schema(
        field.with_type(pa.string()) if field.type == pa.date32() else field
        for field in arrow_type
    )

    def read_plain_records(texts: pa.Array) -> pa.Array:
        matches = [
            pc.match_substring_regex(texts, pattern)
            for pattern in (flat_object_regex, duplicate_key_regex)
        ]
        is_plain = pc.and_not(*matches).fill_null(False).to_numpy(zero_copy_only=False)
        if not is_plain.any():
            return pa.nulls(len(texts), arrow_type)
        lines = pa.concat_arrays(
            [texts.filter(is_plain).cast(pa.string()), pa.array([""])]
        )
        buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[
            0
        ].as_buffer()
        # Read a single newline-terminated block; otherwise the reader could split blocks at newlines inside records.
        records = pj.read_json(
            pa.BufferReader(buffer),
            pj.ReadOptions(use_threads=False, block_size=buffer.size),
            pj.ParseOptions(
                explicit_schema=read_schema, unexpected_field_behavior="ignore"
            ),
        )
        record_indices = pa.array(np.cumsum(is_plain) - 1, mask=~is_plain)
        return (
            records.cast(pa.schema(arrow_type))
            .to_struct_array()
            .combine_chunks()
            .take(record_indices)
        )

    candidate = F.when(
        F.octet_length(text) <= MAX_PLAIN_BYTES, F.try_validate_utf8(text)
    )
    return F.arrow_udf(read_plain_records, schema)(candidate)


def _build_flat_object_pattern(schema: StructType) -> str:
    """Build a regex matching exactly one flat JSON object whose declared fields are plain values or null."""
    value_patterns = {
        re.escape(field.name): PLAIN_VALUE_PATTERNS[field.dataType] for field in schema
    }
    value_patterns[_build_exclusion_pattern(schema.names)] = "|".join(
        [*map(PLAIN_VALUE_PATTERNS.get, (BIGINT, DOUBLE, STRING)), "true|false"]
    )
    member = "|".join(
        f'"{name}"{WHITESPACE}:{WHITESPACE}(?:{value}|null)'
        for name, value in value_patterns.items()
    )
    return rf"\A{WHITESPACE}\{{{WHITESPACE}(?:{member}){WHITESPACE}(?:,{WHITESPACE}(?:{member}){WHITESPACE})*\}}{WHITESPACE}\z"


def _build_exclusion_pattern(names: Sequence[str]) -> str:
    """Build a regex matching any escape-free field name not in `names`. Arrow's regex engine has no lookahead."""
    first_chars = sorted({name[0] for name in names if name})
    alternatives = [
        f"[^{re.escape(''.join(first_chars))}{NEEDS_ESCAPE}][^{NEEDS_ESCAPE}]*"
    ]
    for char in first_chars:
        alternatives.append(
            re.escape(char)
            + _build_exclusion_pattern(
                [name[1:] for name in names if name.startswith(char)]
            )
        )
    return f"(?:{'|'.join(alternatives)})" + ("" if "" in names else "?")
