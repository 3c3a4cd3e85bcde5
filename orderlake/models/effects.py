"""Additive regression on categorical columns of any cardinality: a baseline plus one effect per column."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.support.scratch import materialize

# Round coefficients so that they do not depend on floating-point summation order.
DECIMALS = 6


@dataclass(frozen=True)
class EffectsModel:
    """Additive model that stores effects as DataFrames with one row per category, so it can be as large as the data."""

    baseline: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, examples: DataFrame, target: Column, shrinkage: Mapping[str, float]
    ) -> EffectsModel:
        """Fit the columns in `shrinkage` sequentially, each on the residuals of the previous ones.

        A category's effect is its mean residual, shrunk towards 0 as if it had `shrinkage[column]` extra rows with
        zero residual. The examples are scanned once; later steps use their totals per combination of categories.
        """
        totals = examples.groupBy(*shrinkage).agg(
            F.count("*").alias("rows"), F.sum(target).alias("total")
        )
        group_totals = materialize(totals, "cells")
        baseline = (
            group_totals.agg(F.round(F.sum("total") / F.sum("rows"), DECIMALS)).first()[
                0
            ]
            or 0.0
        )
        model = cls(baseline, {})
        for column, pseudo_count in shrinkage.items():
            residual_sum = F.sum(F.col("total") - F.col("rows") * F.col("prediction"))
            effect = F.round(residual_sum / (F.sum("rows") + pseudo_count), DECIMALS)
            effects_df = (
                model.predict(group_totals.where(F.col(column).isNotNull()))
                .groupBy(column)
                .agg(
                    effect.alias(f"{column}_effect"),
                    F.sum("rows").alias(f"{column}_rows"),
                )
            )
            model = cls(
                baseline, {**model.effects, column: materialize(effects_df, "effects")}
            )
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, plus `<column>_effect` and the training row count `<column>_rows` for each column.

        Null and unseen categories contribute zero, so the prediction is never null.
        """
        joined, prediction = df, F.lit(self.baseline)
        for column, effects_df in self.effects.items():
            joined = lookup(joined, effects_df, [column], like=df)
            prediction += F.zeroifnull(f"{column}_effect")
        return joined.withColumn("prediction", prediction)
