"""Null-safe equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.hot_keys import compute_split_points, key_hash


def join_nulls_equal(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `key`. Key columns appear once, taken from `left`."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table of any size with few rows per key, spreading hot keys across tasks.

    `lookup_df` is broadcast if it fits the session's broadcast threshold. Otherwise hot keys are salted with
    a row hash, which is deterministic across task retries, and their lookup rows are replicated once per
    salt. If `df` is expensive to compute, pass `like` with the same keys to detect hot keys from it instead.
    """
    if _fits_broadcast_limit(lookup_df):
        return join_nulls_equal(df, F.broadcast(lookup_df), key, how)
    split_points = compute_split_points(df if like is None else like, key)
    if not split_points:
        return join_nulls_equal(df, lookup_df, key, how)
    max_slices = 1 + max(len(points) for points in split_points.values())
    num_salts = F.when(key_hash(key).isin(*split_points), max_slices).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_nulls_equal(salted_df, replicated_df, [*key, "_salt"], how).drop(
        "_salt"
    )


def _fits_broadcast_limit(df: DataFrame) -> bool:
    """Check the optimizer's size estimate against the broadcast threshold. Stored tables use their file size."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
