"""Gap detection in integer sequences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.ordered_groups import OrderedGroups, previous_non_null
from orderlake.support.scratch import materialize


def find_missing_ranges(
    df: DataFrame, sequence_col: str, key: Sequence[str] = ()
) -> DataFrame:
    """Find the maximal ranges of missing integers between each key's minimum and maximum `sequence_col`.

    Returns the key, `first_missing`, `last_missing` and the `missing` count. Values are packed into 64-bit
    bitmaps before the shuffle. A gap ends where an island of consecutive values begins, and starts after
    the previous value, which is either in the same bitmap or the maximum of the preceding one.
    """
    bitmaps = (
        df.where(F.col(sequence_col).isNotNull())
        .groupBy(F.col(sequence_col).bitwiseAND(-64).alias("base"), *key)
        .agg(
            F.expr(f"bit_or(shiftleft(1L, CAST({sequence_col} & 63 AS INT)))").alias(
                "bits"
            )
        )
    )
    islands = (
        OrderedGroups.of(materialize(bitmaps, "bitmaps"), key, ["base"])
        .with_columns(
            top_before=previous_non_null(_max_number_in_bitmap(F.col("bits")))
        )
        .rows.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where("bit_get(bits & ~shiftleft(bits, 1), bit) = 1")
    )
    lower_bits = F.expr("bits & ~shiftleft(-1L, bit)")
    previous_value = F.when(
        lower_bits != 0, _max_number_in_bitmap(lower_bits)
    ).otherwise(F.col("top_before"))
    island_start = F.col("base") + F.col("bit")
    return islands.where(previous_value + 1 < island_start).select(
        *key,
        (previous_value + 1).alias("first_missing"),
        (island_start - 1).alias("last_missing"),
        (island_start - 1 - previous_value).alias("missing"),
    )


def _max_number_in_bitmap(bits: Column) -> Column:
    return F.col("base") + (F.length(F.bin(bits)) - 1)
