"""Detect hot keys, which have too many rows for a single task.

Random sampling only determines how the work is partitioned. Every row is still processed, and results do
not depend on which rows are sampled.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.support.parallel import get_shuffle_task_count

MIN_SLICE_ROWS_SETTING = "spark.orderlake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16


def key_hash(key: Sequence[str]) -> Column:
    """Hash key columns of any type to a bigint. A collision only causes a group to be split unnecessarily."""
    return F.xxhash64(*key) if key else F.lit(0).cast("bigint")


def compute_split_points(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> dict[int, list[tuple]]:
    """Map each hot key's hash to the ascending `order_by` values that split its rows into even slices.

    The sample has about `SAMPLES_PER_SLICE` rows for each of at most `MAX_SLICES` slices, regardless of
    input size. `df` is evaluated twice, so it should be a table scan or a materialized result.
    """
    spark, row_count = df.sparkSession, df.count()
    # Without a key, all rows form one group. Always split it so that no task processes the whole table.
    min_slice_rows = (
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
        if key
        else 1
    )
    slice_rows = max(
        row_count // min(SLICES_PER_TASK * get_shuffle_task_count(spark), MAX_SLICES),
        min_slice_rows,
    )
    if row_count <= slice_rows:
        return {}
    step = min(SAMPLES_PER_SLICE, slice_rows)
    sample_df = (
        df.select(*key, *order_by)
        .sample(step / slice_rows, seed=0)
        .select(key_hash(key), *order_by)
    )
    samples_by_group = defaultdict(list)
    for row in sample_df.collect():
        samples_by_group[row[0]].append(row[1:])
    return {
        group: sorted(samples)[step::step]
        for group, samples in samples_by_group.items()
        if len(samples) > step
    }
