"""Daily full-snapshot exports from the web shop."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_key, month_label, parse_iso_date


def list_export_dates(exports: DataFrame) -> list[date]:
    """Return the distinct export dates in ascending order."""
    return sorted(
        export_date
        for (export_date,) in exports.select("export_date").distinct().collect()
    )


def filter_by_export_date(exports: DataFrame, export_date: date) -> DataFrame:
    return exports.where(F.col("export_date") == export_date)


def bad_date() -> Column:
    """Return a predicate that is true when `order_date` is non-null but not a valid yyyy-MM-dd date."""
    return (
        F.col("order_date").isNotNull() & parse_iso_date(F.col("order_date")).isNull()
    )


def cast_export_types(exports: DataFrame) -> DataFrame:
    """Cast order ids to 32-bit integers, parse date strings, and add a month label and numeric month key.

    Values that fail to convert become null and are flagged in `id_overflow` or `bad_date`.
    """
    order_id = F.col("order_id").try_cast("int")
    order_date = parse_iso_date(F.col("order_date"))
    return exports.select(
        "ingest_seq",
        order_id.alias("order_id"),
        order_date.alias("order_date"),
        month_label(order_date).alias("month"),
        month_key(order_date).alias("yyyymm"),
        (F.col("order_id").isNotNull() & order_id.isNull()).alias("id_overflow"),
        bad_date().alias("bad_date"),
    )
