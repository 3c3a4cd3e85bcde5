"""Enrich rows with metadata from the load run that ingested them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.support.scratch import materialize

# Fallback for runs that do not specify a source system.
DEFAULT_SOURCE_SYSTEM = "python_generator"


def source_system_or_default() -> Column:
    return F.coalesce(F.col("source_system"), F.lit(DEFAULT_SOURCE_SYSTEM))


def join_run_metadata(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add `started_at` and `source_system`. Rows with no matching run get a null start time and the default source."""
    return lookup(df, runs, ["run_id"]).withColumn(
        "source_system", source_system_or_default()
    )


def inner_join_run_metadata(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Like `join_run_metadata`, but drop rows with no matching run in `runs`."""
    return lookup(df, runs, ["run_id"], "inner").withColumn(
        "source_system", source_system_or_default()
    )


def add_unlisted_runs(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Return `runs` plus a row with null start time and source for each run that appears only in the feed."""
    return materialize(
        runs.join(feed.select("run_id").distinct(), "run_id", "full"), "runs"
    )


def derive_runs_from_feed(feed: DataFrame) -> DataFrame:
    """Build a runs table for a feed that lacks one, with the current time as `started_at` and a null source."""
    metadata_cols = {
        "started_at": F.current_timestamp(),
        "source_system": F.lit(None).cast("string"),
    }
    return materialize(
        feed.select("run_id").distinct().withColumns(metadata_cols), "runs"
    )
