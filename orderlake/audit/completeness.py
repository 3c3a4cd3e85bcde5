"""Completeness checks that detect orders lost during ingestion."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_iso_date
from orderlake.functions.orders import amount_nan_to_null
from orderlake.operators.dedup import first_per_key, latest_per_key
from orderlake.operators.gaps import find_missing_ranges
from orderlake.sources.topics import (
    PUBLICATION_ORDER,
    SHOP_ORDER_KEY,
    decode_valid_messages,
)


def find_order_id_gaps(*tables: DataFrame) -> DataFrame:
    """Return the order id ranges missing from all tables, between the minimum and maximum observed ids."""
    order_ids = reduce(DataFrame.union, [table.select("order_id") for table in tables])
    return find_missing_ranges(order_ids, "order_id").withColumnRenamed(
        "missing", "missing_ids"
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each topic partition, which may indicate lost messages."""
    return find_missing_ranges(
        messages, "message_offset", ["partition_id"]
    ).withColumnRenamed("missing", "missing_offsets")


def reconcile_stream_with_export(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Count orders found only in the message log, only in the latest export, or in both, by order date.

    An order in both sources matches if its latest message and its first export row have identical values.
    """
    order_values = F.struct("city", "amount", "status")
    stream_orders = latest_per_key(
        decode_valid_messages(messages).dropna(subset=SHOP_ORDER_KEY),
        SHOP_ORDER_KEY,
        PUBLICATION_ORDER,
    )
    latest_export = (
        exports.where(
            F.col("export_date") == exports.agg(F.max("export_date")).scalar()
        )
        .withColumns(
            {
                "order_date": parse_iso_date(F.col("order_date")),
                "amount": amount_nan_to_null(),
            }
        )
        .dropna(subset=SHOP_ORDER_KEY)
    )
    export_orders = first_per_key(latest_export, SHOP_ORDER_KEY, ["ingest_seq"])
    in_stream = F.col("in_stream")
    in_export = F.col("in_export")
    return (
        stream_orders.select(*SHOP_ORDER_KEY, order_values.alias("in_stream"))
        .join(
            export_orders.select(*SHOP_ORDER_KEY, order_values.alias("in_export")),
            list(SHOP_ORDER_KEY),
            "full",
        )
        .groupBy("order_date")
        .agg(
            F.count_if(in_export.isNull()).alias("only_stream"),
            F.count_if(in_stream.isNull()).alias("only_export"),
            F.count_if(in_stream == in_export).alias("matching"),
            F.count_if(in_stream != in_export).alias("differing"),
        )
    )
