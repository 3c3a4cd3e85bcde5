"""Identity resolution: group customer ids by buyer, based on orders resubmitted under a different id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup
from orderlake.operators.ordered_groups import OrderedGroups, group_size
from orderlake.support.scratch import materialize


def resolve_buyer_groups(feed: DataFrame, max_links: int = 20) -> DataFrame:
    """Map each customer id to the minimum id and size of its group, linked transitively by shared orders.

    An id that shares orders with more than `max_links` others, such as a guest account, would merge
    unrelated buyers. It is flagged as `shared` and kept in its own group.
    """
    accounts = materialize(_find_linked_accounts(feed, max_links), "linked-accounts")
    # Keep only edges listed by both endpoints. Shared accounts list none, so this excludes them without a join.
    edges = (
        accounts.where(~F.col("shared"))
        .select("customer_id", F.explode("others").alias("other"))
        .groupBy(
            F.least("customer_id", "other").alias("a"),
            F.greatest("customer_id", "other").alias("b"),
        )
        .count()
        .where(F.col("count") == 2)
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("least"), F.count("*").alias("size")
    )
    return (
        feed.select("customer_id")
        .dropna()
        .distinct()
        .join(lookup(members, groups, ["component"]), "customer_id", "left")
        .join(accounts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("least", "customer_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.coalesce("shared", F.lit(False)).alias("shared"),
        )
    )


def _find_linked_accounts(feed: DataFrame, max_links: int) -> DataFrame:
    """Return customers that share an order, with a `shared` flag and their linked ids in `others`.

    `others` may be incomplete for shared accounts.
    """
    order_customers = feed.select("order_id", "customer_id").dropna()
    orders = OrderedGroups.of(
        order_customers.distinct(), ["order_id"], ["customer_id"], like=order_customers
    )

    # If an order has too many customers, all are shared. Each gets a single null link instead of pairwise links.
    exceeds_link_limit = F.col("customers") > max_links + 1
    members_window = Window.partitionBy(
        "order_id", F.when(exceeds_link_limit, F.col("customer_id"))
    )
    links = (
        orders.with_columns(customers=group_size())
        .rows.where(F.col("customers") > 1)
        .withColumn("members", F.collect_list("customer_id").over(members_window))
        .select(
            "customer_id",
            F.explode_outer(F.array_remove("members", F.col("customer_id"))).alias(
                "other"
            ),
        )
        .distinct()
    )
    # Keeping max_links + 1 links is enough to detect a shared account, whose links are not used anyway.
    link_number = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("other"))
    )
    is_shared = F.bool_or(F.col("other").isNull()) | (F.count("*") > max_links)
    return (
        links.withColumn("link_no", link_number)
        .where(F.col("link_no") <= max_links + 1)
        .groupBy("customer_id")
        .agg(is_shared.alias("shared"), F.collect_list("other").alias("others"))
    )
