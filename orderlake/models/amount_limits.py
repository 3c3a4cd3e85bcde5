"""Compute each city's plausible amount range by iterative sigma clipping of log amounts.

Each pass over the data aggregates a city's log amounts into narrow bins. Clipping then iterates on the bins
alone as long as every bin lies entirely inside or outside the bounds. When a bound falls within a bin, the
next pass applies it to the underlying values. The result is exact, and a task processes only bins, whose
number is limited by the range of the amounts rather than by the number of orders.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import is_amount_positive
from orderlake.operators.joins import lookup
from orderlake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, columns
from orderlake.support.scratch import materialize

BIN_WIDTH = 2.0**-12

# Per-city state after a pass. Of the `total` amounts, those with a log outside [`floor`, `ceiling`] are clipped.
CLIPPING_STATE_SCHEMA = columns(
    city=STRING,
    total=BIGINT,
    rounds=BIGINT,
    floor=DOUBLE,
    ceiling=DOUBLE,
    settled=BOOLEAN,
    kept=BIGINT,
    low=DOUBLE,
    high=DOUBLE,
    typical=DOUBLE,
)


def compute_plausible_ranges(
    orders: DataFrame, n_sigma: float = 3.0, bin_width: float = BIN_WIDTH
) -> DataFrame:
    """Iteratively remove outlier amounts per city until none remain.

    An amount is an outlier if its logarithm is more than `n_sigma` sample standard deviations from the mean.
    Returns the `kept` and `removed` counts, the number of `rounds`, and the minimum, maximum and geometric mean
    of the kept amounts. `bin_width` trades task size against the number of passes and does not affect the result.
    """
    if n_sigma < 1:
        raise ValueError("less than one standard deviation could remove every amount")
    amount_counts = materialize(
        orders.where(is_amount_positive())
        .groupBy("city", "amount")
        .agg(F.count("*").alias("orders")),
        "city-amounts",
    ).withColumn("log", F.log("amount"))
    initial_state = {"total": 0, "rounds": 0, "floor": -math.inf, "ceiling": math.inf}
    remaining = amount_counts.withColumns(
        {name: F.lit(value) for name, value in initial_state.items()}
    )
    converged = []
    while True:
        state = materialize(
            _sigma_clip(
                _aggregate_bins(remaining, list(initial_state), bin_width), n_sigma
            ),
            "clipping",
        )
        converged.append(state.where("settled"))
        unconverged = state.where(~F.col("settled")).select("city", *initial_state)
        if unconverged.isEmpty():
            break
        remaining = lookup(amount_counts, unconverged, ["city"], "inner").where(
            "log BETWEEN floor AND ceiling"
        )
    return reduce(DataFrame.union, converged).select(
        "city",
        "kept",
        (F.col("total") - F.col("kept")).alias("removed"),
        F.col("rounds").cast("int"),
        "low",
        "high",
        "typical",
    )


def _aggregate_bins(
    amount_counts: DataFrame, state_columns: list[str], bin_width: float
) -> DataFrame:
    """Compute the count, mean, sum of squared deviations, minimum and maximum per bin."""
    # Sums of offsets from the bin edge stay small, which limits precision loss in the subtraction.
    offset = F.col("log") - F.col("edge")
    n_orders = F.col("orders")
    mean_offset = F.sum(n_orders * offset) / F.sum(n_orders)
    return (
        amount_counts.withColumn("edge", F.floor(F.col("log") / bin_width) * bin_width)
        .groupBy("city", "edge", *state_columns)
        .agg(
            F.sum(n_orders).alias("orders"),
            (F.col("edge") + mean_offset).alias("mean"),
            (
                F.sum(n_orders * offset * offset)
                - F.sum(n_orders) * mean_offset * mean_offset
            ).alias("squares"),
            F.min("log").alias("least_log"),
            F.max("log").alias("greatest_log"),
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
        )
    )


def _sigma_clip(binned: DataFrame, n_sigma: float) -> DataFrame:
    """Clip each city until it converges or a bound falls within a bin, and return its `CLIPPING_STATE_SCHEMA` row."""
    names = CLIPPING_STATE_SCHEMA.names

    def clip_city(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bins = {
            name: table[name].to_numpy()
            for name in table.column_names
            if name != "city"
        }
        rounds, lower, upper = (
            bins[name][0].item() for name in ("rounds", "floor", "ceiling")
        )
        total = int(bins["total"][0] or bins["orders"].sum())
        while True:
            n_kept = bins["orders"].sum()
            bin_min = bins["least_log"]
            bin_max = bins["greatest_log"]
            mean = np.average(bins["mean"], weights=bins["orders"])
            sum_squares = max(
                np.sum(bins["squares"] + bins["orders"] * (bins["mean"] - mean) ** 2),
                0.0,
            )
            # Without the ULP tolerance, rounding error in the mean could remove a city's only value.
            max_deviation = n_sigma * math.sqrt(
                sum_squares / max(n_kept - 1, 1)
            ) + 8 * math.ulp(abs(mean) + 1)
            lower, upper = max(lower, mean - max_deviation), min(
                upper, mean + max_deviation
            )
            inside, outside = (bin_min >= lower) & (bin_max <= upper), (
                bin_max < lower
            ) | (bin_min > upper)
            converged = bool(inside.all())
            rounds += not converged
            if converged or not (inside | outside).all():
                break
            bins = {name: column[inside] for name, column in bins.items()}
        stats = (n_kept, bins["low"].min(), bins["high"].max(), math.exp(mean))
        return pa.table(
            [
                [value]
                for value in (*key, total, rounds, lower, upper, converged, *stats)
            ],
            names=names,
        )

    return binned.groupBy("city").applyInArrow(clip_city, CLIPPING_STATE_SCHEMA)
