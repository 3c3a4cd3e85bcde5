"""Read corpus tables from a data directory and split documents into training and holdout sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.datasets import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def is_held_out() -> Column:
    """Flag the deterministic 25% holdout set, which is excluded from all training. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def deterministic_uniform() -> Column:
    """Hash `doc_id` to a uniform value in [0, 1) for reproducible sampling."""
    return F.pmod(F.xxhash64("doc_id"), 2**52) / 2**52


def row_key() -> Column:
    """Build a non-null composite key of text hash and `doc_id` to distinguish rows with duplicate or null ids."""
    return F.struct(F.xxhash64("text").alias("text_hash"), "doc_id").alias("row_key")
