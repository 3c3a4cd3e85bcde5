"""Data quality reports for load runs and other extracts, and alerts based on their scores."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date
from orderlake.functions.money import percentage
from orderlake.functions.orders import amount_missing, amount_negative, city_missing
from orderlake.operators.cleaning import STRICT, Rules
from orderlake.operators.runs import source_system_or_default
from orderlake.schemas import STRING, columns
from orderlake.sources.exports import bad_date
from orderlake.warehouse.layers import QUALITY_METRICS
from orderlake.warehouse.tables import Table, TableSpec

BASELINE_RUNS = 7
MIN_BASELINE_RUNS = 3

DEFECT_CHECKS = {
    "null_amount_count": amount_missing,
    "negative_amount_count": amount_negative,
    "null_city_count": city_missing,
}
EXTRACT_QUALITY = TableSpec(
    "dq_extract_report",
    columns(columns(extract=STRING, rules=STRING), QUALITY_METRICS),
    key=("extract", "rules"),
)


def aggregate_by_order(
    orders: DataFrame, within: str, **first_row_exprs: Column
) -> DataFrame:
    """Aggregate by order id and extract: row count, defect counts and `first_row_exprs` from the earliest row."""
    return orders.groupBy("order_id", within).agg(
        F.count("*").alias("copies"),
        *[
            F.min_by(expr, "ingest_seq").alias(name)
            for name, expr in first_row_exprs.items()
        ],
        *[F.count_if(check()).alias(name) for name, check in DEFECT_CHECKS.items()],
    )


def counters(
    order_stats: DataFrame, is_accepted: Column, *group_columns: str
) -> DataFrame:
    """Roll up `aggregate_by_order` output into raw, duplicate, defective and accepted row counts per group.

    Defects are counted on all rows, duplicates included, and one row can have several. The counters
    therefore don't add up to `rejected_rows`.
    """
    return order_stats.groupBy(*group_columns).agg(
        F.sum("copies").alias("total_raw_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_order_ids"),
        *[F.sum(name).alias(name) for name in DEFECT_CHECKS],
        F.count_if(is_accepted).alias("accepted_rows"),
        (F.sum("copies") - F.count_if(is_accepted)).alias("rejected_rows"),
    )


def compute_run_counters(feed: DataFrame) -> DataFrame:
    """Compute `counters` for each non-empty run under the strict rules."""
    return counters(
        aggregate_by_order(feed, "run_id", accepted=STRICT.passes()),
        F.col("accepted"),
        "run_id",
    )


def build_run_reports(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Build one report per run in `runs`, with its counters and score (the percentage of rows accepted)."""
    return counters_to_reports(compute_run_counters(feed), runs)


def counters_to_reports(run_counters: DataFrame, runs: DataFrame) -> DataFrame:
    """Convert run counters to reports dated by each run's start time. Empty runs get zero counts."""
    return runs.join(run_counters, "run_id", "left").select(
        "run_id",
        utc_date(F.col("started_at")).alias("check_date"),
        *[
            F.zeroifnull(name).alias(name)
            for name in run_counters.drop("run_id").columns
        ],
        _score(),
        F.col("started_at").alias("calculated_at"),
    )


def append_extract_quality_reports(
    orders: DataFrame,
    extract_id: Column,
    rule_sets: Mapping[str, Rules],
    history: Table,
) -> None:
    """Append one report per extract and named rule set to an `EXTRACT_QUALITY` table, skipping existing reports.

    `extract_id` identifies the extract each raw order belongs to. If `order_date` is a string column, it must
    also be a valid date or null for the order to be accepted. All rule sets are evaluated in a single pass.
    """
    passes_date_check = (
        ~bad_date() if orders.schema["order_date"].dataType == STRING else F.lit(True)
    )
    accepted_flags = {
        f"verdict_{index}": rules.passes() & passes_date_check
        for index, rules in enumerate(rule_sets.values())
    }
    rule_set_results = F.arrays_zip(F.lit(list(rule_sets)), F.array(*accepted_flags))
    order_stats = aggregate_by_order(
        orders.withColumn("extract", extract_id.cast("string")),
        "extract",
        **accepted_flags,
    )
    order_stats = order_stats.select(
        "*", F.inline(rule_set_results).alias("rules", "accepted")
    )
    history.append_missing(
        counters(order_stats, F.col("accepted"), "extract", "rules").select(
            "*", _score()
        ),
        F.lit(True),
    )


def compute_score_alerts(
    feed: DataFrame, runs: DataFrame, max_score_drop: int = 15
) -> DataFrame:
    """Assign each run an alert of 'empty', 'drop' or 'none'.

    A drop is a score more than `max_score_drop` points below the baseline: the median score of the
    source's previous seven non-empty runs. The baseline is null until there are at least three such runs.
    """
    scores = runs.join(compute_run_counters(feed), "run_id", "left").select(
        "run_id",
        source_system_or_default().alias("source_system"),
        F.zeroifnull("total_raw_rows").alias("total_raw_rows"),
        percentage(F.col("accepted_rows"), F.col("total_raw_rows")).alias("score"),
    )
    has_rows = F.col("total_raw_rows") > 0
    rolling_window = (
        Window.partitionBy("source_system", has_rows)
        .orderBy("run_id")
        .rowsBetween(1 - BASELINE_RUNS, 0)
    )
    preceding_window = (
        Window.partitionBy("source_system")
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recent_scores = F.col("recent")
    size = F.array_size("recent")
    median = (
        F.get(recent_scores, ((size - 1) / 2).cast("int"))
        + F.get(recent_scores, (size / 2).cast("int"))
    ) / 2
    is_score_drop = F.col("baseline") - F.col("score") > max_score_drop
    return (
        scores.withColumn(
            "so_far",
            F.when(
                has_rows, F.sort_array(F.collect_list("score").over(rolling_window))
            ),
        )
        .withColumn("recent", F.last("so_far", ignorenulls=True).over(preceding_window))
        .withColumn("baseline", F.when(size >= MIN_BASELINE_RUNS, median))
        .select(
            "run_id",
            "source_system",
            "total_raw_rows",
            F.col("score").cast("double"),
            F.col("baseline").cast("double"),
            F.when(~has_rows, "empty")
            .when(is_score_drop, "drop")
            .otherwise("none")
            .alias("alert"),
        )
    )


def _score() -> Column:
    return (
        percentage(F.col("accepted_rows"), F.col("total_raw_rows"))
        .cast("double")
        .alias("data_quality_score")
    )
