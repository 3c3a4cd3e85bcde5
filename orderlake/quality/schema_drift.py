"""Detect schema drift by profiling order message fields and JSON types per day, without a predefined schema."""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date
from orderlake.functions.order_json import JSON_STRING, is_json_value
from orderlake.operators.joins import lookup
from orderlake.support.scratch import materialize

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_fields_by_day(messages: DataFrame) -> DataFrame:
    """Count messages by day, `path` and `json_type`, with their daily `share` and the `first_seen` date.

    The payload root has the path '$', and the type 'invalid' unless it is a single complete JSON value. Nested
    objects are traversed to any depth, but arrays are not. Payloads are first reduced to templates by masking
    their values. A producer emits few distinct templates, and only those are parsed for fields.
    """
    payload = F.col("payload")
    # Preserve object keys, empty all string values, and truncate numbers to their first digit.
    template = F.regexp_replace(
        payload,
        rf'({JSON_STRING}\s*+:)|(?=(")){JSON_STRING}|(\d)[\d.eE+-]*+',
        "$1$2$2$3",
    )
    template_counts = messages.groupBy(
        utc_date(F.col("published_at")).alias("publish_date"),
        F.when(is_json_value(payload), template).alias("outline"),
    ).count()
    field_counts = (
        template_counts.select(
            "publish_date", "count", F.inline(_extract_json_fields(F.col("outline")))
        )
        .groupBy("publish_date", "path", "json_type")
        .agg(F.sum("count").alias("messages"))
    )
    field_counts = materialize(field_counts, "fields")
    daily_totals = (
        field_counts.where(F.col("path") == "$")
        .groupBy("publish_date")
        .agg(F.sum("messages").alias("of_day"))
    )
    # Each path and type has at most one row per day, which bounds the window partition size.
    first_seen = (
        F.min("publish_date")
        .over(Window.partitionBy("path", "json_type"))
        .alias("first_seen")
    )
    share = (F.col("messages") / F.col("of_day")).alias("share")
    return lookup(field_counts, daily_totals, ["publish_date"]).select(
        *field_counts.columns, share, first_seen
    )


def _extract_json_fields(template: Column) -> Column:
    def parse_fields(text: str | None) -> list[tuple[str, str]]:
        if pd.isna(text):
            return [("$", "invalid")]
        fields, stack = set(), [("$", json.loads(text))]
        while stack:
            path, value = stack.pop()
            fields.add(
                (path.encode(errors="replace").decode(), JSON_TYPES[type(value)])
            )
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
        return list(fields)

    @F.pandas_udf("array<struct<path: string, json_type: string>>")
    def parse_fields_udf(texts: pd.Series) -> pd.Series:
        return pd.Series(map(parse_fields, texts), dtype=object)

    return parse_fields_udf(template)
