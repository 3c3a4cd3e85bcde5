"""Read, write and ingest raw orders stored as folders of CSV or JSON Lines files."""

import logging
import math
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.order_json import with_json_fields
from orderlake.functions.orders import amount_nan_to_null
from orderlake.schemas import ORDER_FEED, STRING, columns
from orderlake.support.scratch import cached
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.tables import Table, TableSpec

log = logging.getLogger(__name__)

RAW_ORDERS = TableSpec(
    "orders_from_files",
    ORDER_FEED,
    key=("ingest_seq",),
    sort_by=("ingest_seq",),
    rebalance=False,
)
MALFORMED_RECORDS = TableSpec("order_file_misfits", columns(file=STRING, record=STRING))

# CSV follows RFC 4180: quotes are doubled and quoted values may span lines. An empty field is null and
# a quoted empty field is ''. Multiline CSV files are not splittable, so each is read by a single task.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "false",
        "dateFormat": "yyyy-MM-dd",
    },
    "json": {"dateFormat": "yyyy-MM-dd"},
}


def write_order_files(orders: DataFrame, folder: str, file_format: str) -> None:
    """Write raw orders to a new folder in a format that round-trips through `read_order_files`."""
    orders.select(*ORDER_FEED.names).write.save(
        folder, file_format, **_options(file_format)
    )


def read_order_files(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    """Read a folder of order files with the `ORDER_FEED` schema, converting NaN amounts to null.

    `file` is the source file path. `misfit` is null for valid records, and holds the record text for those
    that do not match the schema, have an infinite amount, or are missing `run_id` or `ingest_seq`.
    """
    options = _options(file_format)
    records = (
        _read_csv(spark, folder, options)
        if file_format == "csv"
        else _read_json_lines(spark, folder)
    )
    is_finite = ~F.abs("amount").eqNullSafe(math.inf)
    is_valid = (
        F.col("is_typed")
        & is_finite
        & F.col("ingest_seq").isNotNull()
        & F.col("run_id").isNotNull()
    )
    malformed_text = F.when(~is_valid, F.col("text")).alias("misfit")
    return records.withColumn("amount", amount_nan_to_null()).select(
        *ORDER_FEED.names, malformed_text, "file"
    )


def ingest_order_files(
    folder_formats: Mapping[str, str], warehouse: Warehouse
) -> Table:
    """Ingest order files into one typed table, given a mapping of folder to file format.

    Malformed records are quarantined in a separate table with their file path and text. Ingestion is idempotent.
    """
    orders_table = warehouse.table(RAW_ORDERS)
    quarantine_table = warehouse.table(MALFORMED_RECORDS)
    dfs = [
        read_order_files(warehouse.spark, folder, file_format)
        for folder, file_format in folder_formats.items()
    ]
    with cached(reduce(DataFrame.unionByName, dfs)) as df:
        malformed_count, min_seq, max_seq = df.agg(
            F.count("misfit"), F.min("ingest_seq"), F.max("ingest_seq")
        ).first()
        orders_table.append_missing(
            df.where(F.col("misfit").isNull()),
            F.col("ingest_seq").between(min_seq, max_seq),
        )
        if malformed_count:
            log.warning(
                "%d records do not fit the schema; see %s",
                malformed_count,
                quarantine_table.name,
            )
            malformed_df = df.where(F.col("misfit").isNotNull()).select(
                "file", F.col("misfit").alias("record")
            )
            quarantine_table.append(malformed_df.exceptAll(quarantine_table.read()))
    return orders_table


def _read_csv(spark: SparkSession, folder: str, options: dict[str, str]) -> DataFrame:
    options = {**options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unparsed"}
    # Spark reads both empty fields and `nullValue` ('' by default) as null. A random sentinel preserves quoted ''.
    records = spark.read.csv(
        folder,
        columns(ORDER_FEED, unparsed=STRING),
        nullValue=uuid.uuid4().hex,
        **options,
    )
    record_text = F.coalesce("unparsed", F.to_csv(F.struct(*ORDER_FEED.names), options))
    matches_schema = F.col("unparsed").isNull()
    return records.withColumns(
        {
            "text": record_text,
            "is_typed": matches_schema,
            "file": F.col("_metadata.file_path"),
        }
    )


def _read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(folder).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("file")
    )
    records = with_json_fields(
        lines.where(F.trim("text") != ""), F.col("text"), ORDER_FEED, allow_nan=True
    )
    return records.withColumn("is_typed", F.array_size("misfits").eqNullSafe(0))


def _options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"format must be one of {sorted(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    return FORMAT_OPTIONS[file_format]
