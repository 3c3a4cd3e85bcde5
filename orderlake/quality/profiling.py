"""Column profiling and warehouse constraint checks for the raw feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderlake.functions.dates import utc_date
from orderlake.functions.money import round_to_cents
from orderlake.functions.orders import KNOWN_STATUSES, amount_nan_to_null, has_status
from orderlake.operators.runs import join_run_metadata
from orderlake.schemas import (
    DATE,
    DOUBLE,
    LOAD_RUNS,
    ORDER_FEED,
    STRING,
    validate_schema,
)
from orderlake.support.literals import create_single_column_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each numeric, date or string column: missing count, distinct count, top value frequency and range.

    Null, NaN and '' count as missing. The range is in days since the Unix epoch for dates and in length for
    strings. All counts are exact and computed in a single scan.
    """
    names = df.columns
    normalized = df.select(
        *[_missing_to_null(field).alias(field.name) for field in df.schema]
    )
    column_name = F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in names])
    value_counts = normalized.groupingSets([[name] for name in names], *names).agg(
        column_name.alias("column_name"), F.count("*").alias("_rows")
    )
    # Add a zero count for every column so that it is still profiled when the input is empty.
    zero_counts = create_single_column_df(
        df.sparkSession, "column_name", names
    ).withColumn("_rows", F.lit(0))
    value_counts = value_counts.unionByName(zero_counts, allowMissingColumns=True)
    measure = F.coalesce(
        *[_to_numeric_measure(field).cast("double") for field in df.schema]
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.when(measure.isNull(), F.col("_rows")).otherwise(0)).alias(
            "missing_count"
        ),
        F.count(measure).alias("distinct_count"),
        F.max(F.when(measure.isNotNull(), F.col("_rows")).otherwise(0)).alias(
            "top_count"
        ),
        F.min(measure).alias("low"),
        F.max(measure).alias("high"),
    )


def check_constraints(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the violation count and first violating `ingest_seq` for each run and rule.

    Raises `SchemaMismatchError` if either input's columns or types differ from its declared schema.
    """
    violation_conditions = {
        "order_id_required": F.col("order_id").isNull(),
        "customer_id_required": F.col("customer_id").isNull(),
        "order_date_required": F.col("order_date").isNull(),
        "status_known": ~has_status(*KNOWN_STATUSES),
        "date_not_future": F.col("order_date") > utc_date(F.col("started_at")),
        "whole_cents": amount_nan_to_null() != round_to_cents(amount_nan_to_null()),
        "run_listed": F.col("started_at").isNull(),
    }
    rule_results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("checked_rows"),
            F.count_if(condition).alias("violations"),
            F.min(F.when(condition, F.col("ingest_seq"))).alias("first_seq"),
        )
        for rule, condition in violation_conditions.items()
    ]
    return (
        join_run_metadata(
            validate_schema(feed, ORDER_FEED), validate_schema(runs, LOAD_RUNS)
        )
        .groupBy("run_id")
        .agg(F.array(*rule_results).alias("findings"))
        .select("run_id", F.inline("findings"))
    )


def _missing_to_null(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == STRING:
        return F.when(value != "", value)
    return F.when(~F.isnan(value), value) if field.dataType == DOUBLE else value


def _to_numeric_measure(field: StructField) -> Column:
    if field.dataType == STRING:
        return F.length(field.name)
    return F.unix_date(field.name) if field.dataType == DATE else F.col(field.name)
