"""Score incoming orders for anomalies against the order history, for review before they are loaded."""

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import is_amount_positive
from orderlake.models.estimates import fit_log_amount
from orderlake.operators.joins import lookup
from orderlake.support.scratch import materialize

# Maximum score that each component can produce on its own. New customers are routine; extreme amounts are not.
WEIGHTS = {"customer": 0.3, "city": 0.5, "date": 0.9, "amount": 0.9}

# Distances at which the date and amount scores reach 0.5.
HALF_SATURATION_DAYS = 365
HALF_SATURATION_DEVIATIONS = 3

# Minimum standard deviation, so a history of identical amounts does not make any other amount infinitely anomalous.
MIN_LOG_SPREAD = 0.05


def score_orders(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Score each incoming row from 0 (normal) to 1 (anomalous) and report the component that contributes most.

    `customer_score` decreases with the customer's stored order count. `city_score` is high for a rare city, or for
    a city that is new to a customer who rarely changes city. `date_score` increases with the distance from the
    stored date range, and `amount_score` with the deviation from the predicted amount for the customer and city.
    A missing value or non-positive amount scores 1.
    """
    history = materialize(
        stored.select("customer_id", "city", "order_date", "amount"), "stored-orders"
    )
    model = fit_log_amount(history)
    day = F.unix_date("order_date")
    residual = F.when(is_amount_positive(), F.log("amount") - F.col("prediction"))
    first_day, last_day, stddev = (
        model.predict(history)
        .agg(F.min(day), F.max(day), F.stddev_pop(residual))
        .first()
    )

    customer_cities = materialize(
        history.select("customer_id", "city", F.lit(True).alias("familiar")).distinct(),
        "visits",
    )
    city_counts = customer_cities.groupBy("customer_id").agg(
        F.count("*").alias("cities")
    )
    orders = incoming.select(
        "ingest_seq", "order_id", "customer_id", "order_date", "city", "amount"
    )
    enriched = lookup(model.predict(orders), city_counts, ["customer_id"], like=orders)
    enriched = lookup(enriched, customer_cities, ["customer_id", "city"], like=orders)

    city_repeat_rate = 1 - F.col("cities") / F.col("customer_id_rows")
    days_outside = F.greatest(F.lit(first_day) - day, day - F.lit(last_day))
    components = {
        "customer": _rarity_score("customer_id_rows"),
        "city": F.greatest(
            _rarity_score("city_rows"),
            F.when(F.col("familiar").isNull(), city_repeat_rate),
        ),
        "date": F.when(days_outside <= 0, 0.0).otherwise(
            _saturating_score(days_outside / HALF_SATURATION_DAYS)
        ),
        "amount": _saturating_score(
            residual / (HALF_SATURATION_DEVIATIONS * max(stddev or 0, MIN_LOG_SPREAD))
        ),
    }
    weighted_scores = {
        name: F.col(f"{name}_score") * weight for name, weight in WEIGHTS.items()
    }
    named_scores = [
        F.struct(score.alias("part"), F.lit(name).alias("name"))
        for name, score in weighted_scores.items()
    ]
    scored = enriched.select(
        "ingest_seq",
        "order_id",
        *[score.alias(f"{name}_score") for name, score in components.items()],
    )
    overall_score = 1 - reduce(mul, [1 - score for score in weighted_scores.values()])
    return scored.withColumns(
        {"score": overall_score, "main_aspect": F.greatest(*named_scores)["name"]}
    )


def _rarity_score(count_column: str) -> Column:
    return 1 / (1 + F.zeroifnull(count_column))


def _saturating_score(distance: Column) -> Column:
    """Return a score that is 0 at distance 0, 0.5 at distance 1 and approaches 1 beyond. A null distance scores 1."""
    return F.coalesce(1 - 1 / (1 + F.pow(distance, 2)), F.lit(1.0))
