"""Clean raw orders: deduplicate, apply a rule set, and add tax and reporting month."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_label
from orderlake.functions.money import round_to_cents
from orderlake.functions.orders import (
    COMPLETED,
    is_amount_positive,
    is_amount_zero,
    city_missing,
    has_status,
)
from orderlake.operators.dedup import first_per_key


@dataclass(frozen=True)
class Rules:
    """Validation and pricing rules for orders."""

    tax_factor: float
    allow_zero_amount: bool
    allow_empty_city: bool
    round_amount: bool
    statuses: tuple[str, ...] = (COMPLETED,)

    def passes(self) -> Column:
        is_amount_valid = (
            is_amount_positive() | is_amount_zero()
            if self.allow_zero_amount
            else is_amount_positive()
        )
        is_city_valid = (
            F.col("city").isNotNull() if self.allow_empty_city else ~city_missing()
        )
        return is_amount_valid & is_city_valid & has_status(*self.statuses)

    def net_amount(self) -> Column:
        return round_to_cents(F.col("amount")) if self.round_amount else F.col("amount")

    def taxed_amount(self) -> Column:
        return round_to_cents(self.net_amount() * self.tax_factor)


# Rule sets for the warehouse (STRICT, 20% tax) and the web shop (LENIENT, 12% tax).
STRICT = Rules(
    tax_factor=1.2, allow_zero_amount=False, allow_empty_city=False, round_amount=False
)
LENIENT = Rules(
    tax_factor=1.12, allow_zero_amount=True, allow_empty_city=True, round_amount=True
)
RULE_SETS = {"strict": STRICT, "lenient": LENIENT}


def deduplicate_and_filter(
    orders: DataFrame,
    rules: Rules,
    within: Sequence[str] = (),
    arrival: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """Keep the first record for each order id in each `within` group, if it passes the rules.

    Deduplication runs before validation, so an order with an invalid first record is dropped even if a
    later duplicate is valid.
    """
    # Only the validation flag has to be shuffled; city and status are pruned unless the caller uses them.
    flagged_orders = orders.withColumn("_passes", rules.passes())
    return (
        first_per_key(flagged_orders, ["order_id", *within], arrival)
        .where("_passes")
        .drop("_passes")
    )


def apply_pricing(orders: DataFrame, rules: Rules) -> DataFrame:
    """Add `amount_with_tax` and `month`, and round `amount` if the rules require it."""
    return orders.withColumns(
        {
            "amount": rules.net_amount(),
            "amount_with_tax": rules.taxed_amount(),
            "month": month_label(F.col("order_date")),
        }
    )


def clean_orders(
    orders: DataFrame,
    rules: Rules,
    within: Sequence[str] = (),
    arrival: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """Deduplicate, filter and price `orders`. Columns that the rules don't use pass through."""
    return apply_pricing(deduplicate_and_filter(orders, rules, within, arrival), rules)


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Return the cleaned rows that each run of the raw feed contributes to the silver layer."""
    return clean_orders(feed, STRICT, within=["run_id"])
