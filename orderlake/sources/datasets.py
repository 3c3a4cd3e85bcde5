"""Parquet input readers. A data directory holds each input table as a file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import schemas

TABLES = {
    "order_feed": schemas.ORDER_FEED,
    "load_runs": schemas.LOAD_RUNS,
    "silver_history": schemas.SILVER_HISTORY,
    "shop_exports": schemas.SHOP_EXPORTS,
    "shop_api_pages": schemas.SHOP_API_PAGES,
    "order_messages": schemas.ORDER_MESSAGES,
}


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with an explicit schema, raising on missing columns that Spark would otherwise read as null."""
    missing_columns = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing_columns:
        raise schemas.SchemaMismatchError(
            f"{path} lacks the columns {sorted(missing_columns)}"
        )
    return spark.read.schema(schema).parquet(path)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a folder. At most one of the per-trigger limits may be set."""
    # By default Spark skips new files whose timestamp is more than a week older than that of the latest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    for option, limit in {
        "maxFilesPerTrigger": max_files,
        "maxBytesPerTrigger": max_bytes,
    }.items():
        if limit:
            reader = reader.option(option, limit)
    return reader.parquet(folder)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source requires a directory unless the path is a glob, so wrap the name in glob braces.
    return read_parquet_stream(spark, table_path(data_dir, f"{{{name}}}"), TABLES[name])
