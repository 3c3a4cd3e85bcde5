"""Deduplicate rows by key.

Both operators reduce every input partition to one row per key before the shuffle, so heavily duplicated
keys do not cause skew. Null keys are treated as equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key when sorted by `order_by`.

    List the most selective key column first: Spark's sort is fastest when the leading column has few ties.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by the `version` columns. Null versions are treated as oldest."""
    return first_per_key(df, key, [F.desc_nulls_last(name) for name in version])
