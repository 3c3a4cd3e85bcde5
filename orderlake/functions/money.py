"""Arithmetic on monetary amounts, which are stored as doubles with at most six decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_TOTAL = DecimalType(28, 6)


def round_to_cents(amount: Column) -> Column:
    """Round a double to cents by scaling by 100 and rounding half to even, as dataframe libraries do.

    Spark's `round` and `bround` use the decimal string representation instead, and differ on values such as 1.015.
    """
    return F.rint(amount * 100) / 100


def exact_sum(amount: Column) -> Column:
    """Sum amounts as a decimal, so that the total does not depend on the order of addition."""
    return _from_micros(F.sum(_to_micros(amount)))


def exact(amount: Column) -> Column:
    """Convert a single amount to a decimal, using the same conversion as `exact_sum`."""
    return _from_micros(_to_micros(amount))


def round_decimal_to_cents(total: Column) -> Column:
    """Round an exact decimal half to even to two places. The result is still a decimal."""
    return F.bround(total, 2)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the percentage as a decimal rounded half to even to two places, or 0 if `denominator` is 0."""
    percent = F.try_divide(
        (numerator * 100).cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.coalesce(F.bround(percent, 2), F.lit(0)).cast("decimal(5,2)")


def _to_micros(amount: Column) -> Column:
    # Casting via an integer is about twice as fast as a direct double-to-decimal cast, which formats a string.
    return F.rint(amount * 1e6).cast("bigint").cast("decimal(18,0)")


def _from_micros(micros: Column) -> Column:
    return (micros * F.lit(Decimal("0.000001"))).cast(EXACT_TOTAL)
