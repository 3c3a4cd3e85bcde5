"""Models that impute missing order amounts and predict cancellation risk.

Both models train on orders dated before a cutoff, leaving later orders as a holdout set for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import (
    CANCELLED,
    COMPLETED,
    amount_missing,
    is_amount_positive,
    amount_nan_to_null,
    has_status,
)
from orderlake.models.effects import EffectsModel
from orderlake.support.scratch import materialize

DEFAULT_CUTOFF = date(2026, 4, 1)
MIN_RISK = 0.001


def fit_log_amount(orders: DataFrame) -> EffectsModel:
    """Fit a log-linear model of positive amounts: a baseline times a city factor and a customer factor."""
    return EffectsModel.fit(
        orders.where(is_amount_positive()),
        F.log("amount"),
        {"city": 20, "customer_id": 1},
    )


def estimate_missing_amounts(
    feed: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate the amount for each row that lacks one (role 'missing').

    Rows with a positive amount dated on or after the cutoff are also estimated, and include their
    `actual` amount for validation (role 'check').
    """
    model = fit_log_amount(feed.where(F.col("order_date") < cutoff))
    rows_to_estimate = feed.where(
        amount_missing() | (is_amount_positive() & (F.col("order_date") >= cutoff))
    )
    return model.predict(
        rows_to_estimate.select("ingest_seq", "customer_id", "city", "amount")
    ).select(
        "ingest_seq",
        F.when(amount_missing(), "missing").otherwise("check").alias("role"),
        amount_nan_to_null().alias("actual"),
        F.exp("prediction").alias("estimate"),
    )


def predict_cancellation_risks(
    feed: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the cancellation risk of each order dated on or after the cutoff, using only its first record.

    `cancelled` is the outcome in the order's latest record, or null if that status is not final.
    """
    outcome = F.when(has_status(CANCELLED, COMPLETED), has_status(CANCELLED))
    first_record = F.min_by(
        F.struct("customer_id", "city", "order_date", "amount_band"), "ingest_seq"
    )
    orders = materialize(
        feed.where(F.col("order_id").isNotNull())
        .withColumn(
            "amount_band", F.when(is_amount_positive(), F.floor(F.log2("amount") * 2))
        )
        .groupBy("order_id")
        .agg(
            first_record.alias("first"),
            F.max_by(outcome, "ingest_seq").alias("cancelled"),
        )
        .select("order_id", "first.*", "cancelled"),
        "order-outcomes",
    )
    model = EffectsModel.fit(
        orders.where((F.col("order_date") < cutoff) & F.col("cancelled").isNotNull()),
        F.col("cancelled").cast("double"),
        {"amount_band": 50, "city": 50, "customer_id": 25},
    )
    risk = F.greatest(F.lit(MIN_RISK), F.least("prediction", F.lit(1 - MIN_RISK)))
    holdout_orders = orders.where(F.col("order_date") >= cutoff)
    return model.predict(holdout_orders).select(
        "order_id", "cancelled", risk.alias("risk")
    )
