"""Rejection analysis for raw rows: per-row reasons, per-rule counts and rule set comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_label
from orderlake.functions.money import exact_sum
from orderlake.functions.orders import (
    COMPLETED,
    amount_missing,
    amount_negative,
    is_amount_positive,
    is_amount_zero,
    city_missing,
    amount_nan_to_null,
    has_status,
)
from orderlake.operators.cleaning import LENIENT, STRICT, deduplicate_and_filter
from orderlake.operators.ordered_groups import OrderedGroups, position
from orderlake.operators.runs import join_run_metadata
from orderlake.schemas import ORDER_FEED, ORDER_VALUE_COLUMNS, STRING, columns
from orderlake.warehouse.tables import Table, TableSpec

QUARANTINE = TableSpec(
    "rejected_orders",
    columns(ORDER_FEED, reasons=STRING),
    key=("ingest_seq", "run_id"),
    rebalance=False,
)


def with_rejection_reasons(feed: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of the strict rules each row fails, or '' if it is accepted."""
    order_groups = OrderedGroups.of(
        feed, ["order_id", "run_id"], ["ingest_seq"]
    ).with_columns(copy_no=position())
    rejection_conditions = {
        "duplicate": F.col("copy_no") > 1,
        "missing_amount": amount_missing(),
        "negative_amount": amount_negative(),
        "zero_amount": is_amount_zero(),
        "missing_city": city_missing(),
        "not_completed": ~has_status(COMPLETED),
    }
    reasons = F.concat_ws(
        ",",
        *[
            F.when(condition, reason)
            for reason, condition in rejection_conditions.items()
        ],
    )
    return order_groups.rows.withColumns(
        {"reasons": reasons, "amount": amount_nan_to_null()}
    ).drop("copy_no")


def quarantine_rejected(feed: DataFrame, quarantine: Table) -> None:
    """Append rejected rows and their reasons to the quarantine table, skipping rows already present."""
    min_run_id, max_run_id = feed.agg(F.min("run_id"), F.max("run_id")).first()
    if min_run_id is not None:
        rejected = with_rejection_reasons(feed).where(F.col("reasons") != "")
        quarantine.append_missing(
            rejected, F.col("run_id").between(min_run_id, max_run_id)
        )


def build_rejection_funnel(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the input, dropped and output rows of each strict rule per source system, in rule order."""
    rejection_conditions = {
        "missing_amount": amount_missing(),
        "non_positive_amount": ~is_amount_positive(),
        "null_city": F.col("city").isNull(),
        "empty_city": city_missing(),
        "not_completed": ~has_status(COMPLETED),
    }
    first_failure = F.coalesce(
        *[
            F.when(condition, index)
            for index, condition in enumerate(rejection_conditions.values())
        ]
    )
    orders = feed.groupBy("order_id", "run_id").agg(
        F.count("*").alias("copies"),
        F.min_by(first_failure, "ingest_seq").alias("failure"),
    )
    outcomes = orders.groupBy("run_id", "failure").agg(
        F.sum("copies").alias("rows"), F.count("*").alias("orders")
    )
    source_counts = (
        join_run_metadata(outcomes, runs)
        .groupBy("source_system")
        .agg(
            F.sum("rows").alias("delivered"),
            F.sum(F.col("rows") - F.col("orders")).alias("duplicate"),
            *[
                F.sum(
                    F.when(F.col("failure") == index, F.col("orders")).otherwise(0)
                ).alias(rule)
                for index, rule in enumerate(rejection_conditions)
            ],
        )
    )

    steps, rows_in = [], F.col("delivered")
    for step, rule in enumerate(["duplicate", *rejection_conditions], start=1):
        rows_out = rows_in - F.col(rule)
        steps.append(
            F.struct(
                F.lit(step).alias("step"),
                F.lit(rule).alias("rule"),
                rows_in.alias("rows_in"),
                F.col(rule).alias("rows_dropped"),
                rows_out.alias("rows_out"),
            )
        )
        rows_in = rows_out
    return source_counts.select("source_system", F.inline(F.array(*steps)))


def compare_rule_sets(feed: DataFrame) -> DataFrame:
    """Compare lenient and strict row counts and taxed revenue by month, splitting the row difference by cause."""
    passes_strict = STRICT.passes()
    return (
        deduplicate_and_filter(feed, LENIENT, within=["run_id"])
        .groupBy(month_label(F.col("order_date")).alias("month"))
        .agg(
            F.count("*").alias("lenient_rows"),
            F.count_if(passes_strict).alias("strict_rows"),
            F.count_if(is_amount_zero()).alias("zero_amount_rows"),
            F.count_if(~is_amount_zero() & city_missing()).alias("empty_city_rows"),
            exact_sum(F.when(passes_strict, STRICT.taxed_amount()).otherwise(0))
            .cast("double")
            .alias("strict_taxed"),
            exact_sum(LENIENT.taxed_amount()).cast("double").alias("lenient_taxed"),
        )
    )


def duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Return order ids duplicated within a run and the columns in which the duplicates differ.

    `lost_valid_copy` flags orders that are rejected only because deduplication keeps an invalid first row
    over a later valid one.
    """
    variants = (
        feed.where(F.col("order_id").isNotNull())
        .withColumn("amount", amount_nan_to_null())
        .groupBy("order_id", "run_id", *ORDER_VALUE_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("ingest_seq").alias("first_seq"))
    )
    conflicting_columns = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in ORDER_VALUE_COLUMNS
    ]
    is_valid = STRICT.passes()
    orders = variants.groupBy("order_id", "run_id").agg(
        F.sum("copies").alias("copies"),
        F.min("first_seq").alias("first_seq"),
        F.count("*").alias("variants"),
        F.concat_ws(",", *conflicting_columns).alias("differing"),
        (F.bool_or(is_valid) & ~F.min_by(is_valid, "first_seq")).alias(
            "lost_valid_copy"
        ),
    )
    return orders.where(F.col("copies") > 1).select(
        "run_id", *orders.drop("run_id").columns
    )
