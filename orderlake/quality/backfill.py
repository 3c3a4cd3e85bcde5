"""Backfill missing cities and recover rejected orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import city_missing
from orderlake.operators.cleaning import STRICT, apply_pricing
from orderlake.operators.dedup import first_per_key
from orderlake.operators.ordered_groups import OrderedGroups, previous_non_null
from orderlake.schemas import ORDER_FEED


def propose_city_backfill(feed: DataFrame) -> DataFrame:
    """Return rows with a missing city, each with a proposed value forward-filled from the same customer.

    `filled_city` is the customer's last known city and `donor_seq` is the `ingest_seq` of the row it came from.
    Both are null if the customer id is null or the customer has no earlier row with a city.
    """
    relevant_rows = feed.where(F.col("customer_id").isNotNull() | city_missing())
    donor = F.struct(
        F.col("city").alias("filled_city"), F.col("ingest_seq").alias("donor_seq")
    )
    customer_groups = OrderedGroups.of(
        relevant_rows, ["customer_id"], ["ingest_seq"], like=feed
    )
    proposals = customer_groups.with_columns(
        donor=previous_non_null(F.when(~city_missing(), donor))
    ).rows.where(city_missing())
    return proposals.select(*feed.columns, "donor.*")


def recover_orders(feed: DataFrame) -> DataFrame:
    """Return a clean, priced row for each recoverable order that strict cleaning rejects, per run.

    `repair` is 'later_copy' for the first valid duplicate after an invalid first row. The fallback is
    'filled_city', the first row that is valid with a backfilled city. Rows with a null order id are not repaired.
    """
    backfilled = (
        propose_city_backfill(feed)
        .withColumn("city", F.col("filled_city"))
        .select(*ORDER_FEED.names)
    )
    candidates = (
        feed.select(*ORDER_FEED.names, F.lit(False).alias("is_filled"))
        .union(backfilled.withColumn("is_filled", F.lit(True)))
        .where(STRICT.passes())
    )
    key_columns = ["order_id", "run_id"]
    rejected_keys = (
        feed.groupBy(*key_columns)
        .agg(F.min_by(~STRICT.passes(), "ingest_seq").alias("is_lost"))
        .where("is_lost")
    )
    recovered = first_per_key(
        candidates, key_columns, ["is_filled", "ingest_seq"]
    ).join(rejected_keys, key_columns, "left_semi")
    repair = (
        F.when(F.col("is_filled"), "filled_city")
        .otherwise("later_copy")
        .alias("repair")
    )
    return apply_pricing(recovered, STRICT).select(
        *ORDER_FEED.names, "amount_with_tax", "month", repair
    )
