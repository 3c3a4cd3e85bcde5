"""Build small DataFrames from literal values."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_single_column_df(
    spark: SparkSession, col_name: str, values: Iterable
) -> DataFrame:
    """Create a DataFrame with one row per value. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(col_name)
    )
