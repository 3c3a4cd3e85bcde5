"""Skew-tolerant window functions for groups of any size.

A standard window processes each group in a single task. Here a hot (oversized) group is split into
contiguous slices. The window is evaluated within each slice, and per-slice summaries supply the contribution
of the other slices. If there are no hot groups, the plan is just a standard window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlake.operators.hot_keys import compute_split_points, key_hash
from orderlake.schemas import BIGINT, columns
from orderlake.support.scratch import materialize

SLICE_COLUMN = "_slice"
PARTITION_COLUMNS = ("_part_hash", "_part")


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged.

    `over` evaluates it on a window of rows or of slice summaries, `summarize` aggregates a slice given its
    values and sort key, and `combine` merges a row's slice-local result with the cross-slice result.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum of a non-null value from the start of the group through the current row."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local_sum, prior_slices_sum: F.zeroifnull(local_sum)
        + F.zeroifnull(prior_slices_sum)
        + value,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Sum a value over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda column, _: F.sum(column),
        combine=lambda local_sum, all_slices_sum: F.coalesce(all_slices_sum, local_sum),
    )


def previous_non_null(value: Column) -> WindowMeasure:
    """Get the last non-null value among the group's preceding rows."""
    preceding_frame = (Window.unboundedPreceding, -1)
    return WindowMeasure(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            window.rowsBetween(*preceding_frame)
        ),
        summarize=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_row_struct(*column_names: str) -> WindowMeasure:
    """Get the given columns of the group's next row as a struct, or null for its last row."""
    return WindowMeasure(
        F.struct(*column_names),
        over=lambda column, window: F.lead(column).over(window),
        summarize=F.min_by,
        combine=F.coalesce,
    )


def position() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> WindowMeasure:
    return group_sum(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key` and sorted by `order`. Chained steps share a single shuffle."""

    sliced: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    # Only the rows of hot groups, used to compute the slice summaries.
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        store_hot: bool = False,
    ) -> OrderedGroups:
        """Group `df` by `key`. The `order_by` columns must be non-null, and unique within a group.

        Split points are sampled from `like` if given. Use it when `df` is an expensive subset or aggregate of
        a source that is cheap to scan. Every step rereads the hot groups to compute their summaries, so set
        `store_hot` to materialize those groups once when chaining several steps.
        """
        split_points = compute_split_points(df if like is None else like, key, order_by)
        if not split_points:
            return cls(df, key, order_by, None)
        is_hot = key_hash(key).isin(*split_points)
        sliced_df = _with_slice_number(df, key, order_by, split_points, is_hot)
        hot_df = sliced_df.where(is_hot)
        return cls(
            sliced_df,
            key,
            order_by,
            materialize(hot_df, "hot-groups") if store_hot else hot_df,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN, *PARTITION_COLUMNS)

    def where(self, condition: Column) -> OrderedGroups:
        hot_df = None if self.hot is None else self.hot.where(condition)
        return replace(self, sliced=self.sliced.where(condition), hot=hot_df)

    def with_columns(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one new column per measure."""
        if self.hot is None:
            window = Window.partitionBy(*self.key).orderBy(*self.order)
            window_cols = {
                name: m.combine(m.over(m.value, window), F.lit(None))
                for name, m in measures.items()
            }
            return replace(self, sliced=self.sliced.withColumns(window_cols))

        window = Window.partitionBy(*PARTITION_COLUMNS).orderBy(*self.order)
        cross_slice_df = self._with_part(self._carried(measures)).select(
            *PARTITION_COLUMNS, "_carried"
        )
        local_cols = {name: m.over(m.value, window) for name, m in measures.items()}
        combined_cols = {
            name: m.combine(F.col(name), F.col("_carried")[name])
            for name, m in measures.items()
        }

        # The join keys match the window's partition keys, so no extra shuffle of the rows or broadcast is needed.
        def apply_measures(df: DataFrame) -> DataFrame:
            joined = (
                self._with_part(df)
                .withColumns(local_cols)
                .join(cross_slice_df, list(PARTITION_COLUMNS), "left")
            )
            return joined.withColumns(combined_cols).drop("_carried")

        return replace(
            self, sliced=apply_measures(self.sliced), hot=apply_measures(self.hot)
        )

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        summaries = self.hot.groupBy(*self.key, SLICE_COLUMN).agg(
            *[
                m.summarize(m.value, sort_key).alias(name)
                for name, m in measures.items()
            ]
        )
        summary_window = Window.partitionBy(*self.key).orderBy(SLICE_COLUMN)
        cross_slice_values = F.struct(
            *[
                m.over(F.col(name), summary_window).alias(name)
                for name, m in measures.items()
            ]
        )
        return summaries.select(
            *self.key, SLICE_COLUMN, cross_slice_values.alias("_carried")
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        """Add the slice's partition keys if missing: a struct for null-safe equality and a hash for faster sorting."""
        exprs = dict(
            zip(
                PARTITION_COLUMNS,
                (
                    F.xxhash64(*self.key, SLICE_COLUMN),
                    F.struct(*self.key, SLICE_COLUMN),
                ),
            )
        )
        return df if PARTITION_COLUMNS[0] in df.columns else df.withColumns(exprs)


def _with_slice_number(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    split_points: dict[int, list[tuple]],
    is_hot: Column,
) -> DataFrame:
    """Add each row's slice number: the count of split points at or before it, or null for unsplit groups."""
    point_schema = columns(columns(_group=BIGINT), df.select(*order_by).schema)
    bounds = [
        dict(zip(point_schema.names, (group, *p)))
        for group in sorted(split_points)
        for p in split_points[group]
    ]
    # A single JSON literal is constant-folded, and is far cheaper to build than thousands of columns.
    sorted_bounds = F.from_json(
        F.lit(json.dumps(bounds, default=str)), ArrayType(point_schema)
    )
    search_key = F.struct(key_hash(key).alias("_group"), *order_by)
    slice_number = F.col(SLICE_COLUMN)

    # Unroll the binary search into one projection per step so it uses codegen. Spark would interpret a lambda.
    df = df.withColumns(
        {SLICE_COLUMN: F.when(is_hot, 0), "_point": F.when(is_hot, search_key)}
    )
    for power in reversed(range(len(bounds).bit_length())):
        candidate = slice_number + 2**power
        should_advance = F.get(sorted_bounds, candidate - 1) <= F.col("_point")
        df = df.withColumn(
            SLICE_COLUMN, F.when(should_advance, candidate).otherwise(slice_number)
        )
    return df.drop("_point")
