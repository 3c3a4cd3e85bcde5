"""Date conversions whose results do not depend on the session's time zone or ANSI setting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(date_str: Column) -> Column:
    """Parse a strict yyyy-MM-dd string, returning null if it is malformed or not a valid calendar date."""
    return F.when(date_str.rlike(ISO_DATE_PATTERN), date_str.try_cast("date"))


def format_iso_date(date_col: Column) -> Column:
    """Format a date, or a timestamp in the session time zone, as yyyy-MM-dd. Strings are returned unchanged."""
    date_str = date_col.cast("string")
    return F.when(
        F.typeof(date_col).startswith("timestamp"), F.substring_index(date_str, " ", 1)
    ).otherwise(date_str)


def month_label(date_col: Column) -> Column:
    """Format a date's month as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def month_key(date_col: Column) -> Column:
    """Return a date's month as an integer key, such as 202601."""
    return F.year(date_col) * 100 + F.month(date_col)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
