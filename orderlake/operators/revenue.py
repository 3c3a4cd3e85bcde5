"""Revenue metrics for cleaned orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum, round_decimal_to_cents

DAILY_METRIC_COLUMNS = (
    "order_date",
    "total_orders",
    "total_revenue",
    "avg_order_value",
)


def revenue_metrics(total: Column, row_count: Column) -> list[Column]:
    """Derive `total_revenue` and `avg_order_value` from an exact total, rounding each once to cents."""
    return [
        round_decimal_to_cents(total).cast("double").alias("total_revenue"),
        round_decimal_to_cents(F.try_divide(total, row_count))
        .cast("double")
        .alias("avg_order_value"),
    ]


def daily_revenue(orders: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate order count, pre-tax revenue and average order value per day.

    Orders with a null date are excluded. Those with a null id count toward the revenue metrics but not
    `total_orders`.
    """
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date", *within)
        .agg(
            F.count("order_id").alias("total_orders"),
            *revenue_metrics(exact_sum(F.col("amount")), F.count("amount")),
        )
    )
