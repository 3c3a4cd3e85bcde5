"""Source delivery checks: late-arriving orders, amount drift and repeated extracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date
from orderlake.functions.money import exact_sum
from orderlake.functions.orders import is_amount_positive, amount_nan_to_null
from orderlake.operators.joins import lookup
from orderlake.operators.ordered_groups import OrderedGroups, running_sum
from orderlake.operators.runs import inner_join_run_metadata
from orderlake.schemas import ORDER
from orderlake.support.scratch import materialize


def compute_arrival_delays(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Count orders per source by days from order date to first arrival, with the cumulative share at each delay."""
    first_seen = (
        feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            *[
                F.min_by(name, "ingest_seq").alias(name)
                for name in ("run_id", "order_date")
            ]
        )
        .where(F.col("order_date").isNotNull())
    )
    delay = F.datediff(utc_date(F.col("started_at")), "order_date").alias("delay_days")
    delay_counts = (
        inner_join_run_metadata(first_seen, runs)
        .groupBy("source_system", delay)
        .agg(F.count("*").alias("orders"))
    )
    source_window = Window.partitionBy("source_system")
    cumulative_orders = F.sum("orders").over(source_window.orderBy("delay_days"))
    return delay_counts.withColumn(
        "arrived_share", cumulative_orders / F.sum("orders").over(source_window)
    )


def compute_amount_drift(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare positive amounts between consecutive runs of each source, skipping runs that have none.

    `distance` is the exact two-sample Kolmogorov-Smirnov statistic: the maximum difference between the two
    empirical CDFs. `mean_ratio` is near 100 when a source switches from whole currency units to cents.
    """
    amounts = feed.where(is_amount_positive()).select("run_id", "amount")
    run_pairs = materialize(_pair_consecutive_runs(amounts, runs), "run-pairs")

    # A run's amounts are used in up to two comparisons: with the previous run and with the next one.
    count_columns = ["value_count", "previous_count"]
    exploded_run_id = F.explode(F.array("run_id", "previous_run_id")).alias("run_id")
    paired_amounts = lookup(
        amounts,
        run_pairs.select(
            F.col("run_id").alias("pair"), *count_columns, exploded_run_id
        ),
        ["run_id"],
        "inner",
    )
    is_current_run = F.col("run_id") == F.col("pair")
    counts = paired_amounts.groupBy("amount", "pair", *count_columns).agg(
        F.count_if(is_current_run).alias("own"),
        F.count_if(~is_current_run).alias("other"),
    )
    cumulative = OrderedGroups.of(
        counts, ["pair"], ["amount"], like=paired_amounts
    ).with_columns(
        own_so_far=running_sum(F.col("own")), other_so_far=running_sum(F.col("other"))
    )
    cdf_diff = F.abs(
        F.col("own_so_far") / F.col("value_count")
        - F.col("other_so_far") / F.col("previous_count")
    )
    distances = cumulative.rows.groupBy(F.col("pair").alias("run_id")).agg(
        F.max(cdf_diff).alias("distance")
    )
    return run_pairs.join(distances, "run_id").select(
        "run_id", "previous_run_id", *count_columns, "distance", "mean_ratio"
    )


def detect_repeated_extracts(feed: DataFrame) -> DataFrame:
    """Count the records in each run that exactly duplicate a record from an earlier run.

    `repeats_run_id` is the run that first delivered the most of those records, with ties broken by lowest id.
    A `repeated_share` near 1 indicates an extract that was loaded twice, which duplicates its rows in bronze
    and restates its days in gold. Duplicates within a run count as one record.
    """
    distinct_records = (
        feed.withColumn("amount", amount_nan_to_null())
        .select(*ORDER.names, "run_id")
        .distinct()
    )
    # A record appears at most once per run, which bounds the window partition size.
    origin_counts = (
        distinct_records.withColumn(
            "origin", F.min("run_id").over(Window.partitionBy(*ORDER.names))
        )
        .groupBy("run_id", "origin")
        .agg(F.count("*").alias("shared"))
    )
    is_repeat = F.col("origin") < F.col("run_id")
    repeated_count = F.sum(F.when(is_repeat, F.col("shared")).otherwise(0))
    return origin_counts.groupBy("run_id").agg(
        F.sum("shared").alias("records"),
        repeated_count.alias("repeated_records"),
        (repeated_count / F.sum("shared")).alias("repeated_share"),
        F.min_by(
            "origin", F.when(is_repeat, F.struct(-F.col("shared"), "origin"))
        ).alias("repeats_run_id"),
    )


def _pair_consecutive_runs(amounts: DataFrame, runs: DataFrame) -> DataFrame:
    mean = exact_sum(F.col("amount")).cast("double") / F.count("*")
    run_stats = amounts.groupBy("run_id").agg(
        F.count("*").alias("value_count"), mean.alias("mean")
    )
    source_window = Window.partitionBy("source_system").orderBy("run_id")
    run_pairs = run_stats.join(runs, "run_id").select(
        "run_id",
        F.lag("run_id").over(source_window).alias("previous_run_id"),
        "value_count",
        F.lag("value_count").over(source_window).alias("previous_count"),
        F.try_divide("mean", F.lag("mean").over(source_window)).alias("mean_ratio"),
    )
    return run_pairs.where(F.col("previous_run_id").isNotNull())
