"""Null-safe predicates on raw order fields. Each evaluates to true or false, never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid source statuses. Matching is exact, so any other spelling is treated as unknown.
COMPLETED = "completed"
CANCELLED = "cancelled"
PENDING = "pending"
KNOWN_STATUSES = (COMPLETED, CANCELLED, PENDING)


def amount_nan_to_null() -> Column:
    """Return the amount with NaN replaced by null. Spark sorts NaN above every number, so it would pass `> 0`."""
    return F.when(~F.isnan("amount"), F.col("amount"))


def amount_missing() -> Column:
    return F.col("amount").isNull() | F.isnan("amount")


def amount_negative() -> Column:
    return ~amount_missing() & (F.col("amount") < 0)


def is_amount_zero() -> Column:
    return ~amount_missing() & (F.col("amount") == 0)


def is_amount_positive() -> Column:
    return ~amount_missing() & (F.col("amount") > 0)


def city_missing() -> Column:
    """Check whether the city is null or empty. Values are not trimmed, so a single space counts as present."""
    return F.col("city").isNull() | (F.col("city") == "")


def has_status(*statuses: str) -> Column:
    return F.col("status").isNotNull() & F.col("status").isin(*statuses)
