"""Map variants of a city name to one canonical spelling, so that revenue by city is not split across them."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import EXACT_TOTAL, exact_sum
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup
from orderlake.operators.revenue import revenue_metrics
from orderlake.support.scratch import materialize

# Space, tab, carriage return, line feed and no-break space.
WHITESPACE_PATTERN = "[ \t\r\n\N{NO-BREAK SPACE}]+"

# Shorter names that differ in one character are usually different places.
MIN_LENGTH_FOR_TYPOS = 5


def spelling_groups(feed: DataFrame) -> DataFrame:
    """Return each spelling with its row count, its group's most frequent spelling, and the group size.

    Two spellings are linked if their Levenshtein distance is at most 1 after normalizing case, whitespace and
    Unicode form. Groups are the connected components of the resulting graph.
    """
    members = _with_components(
        feed.groupBy("city").agg(F.count("*").alias("row_count"))
    )
    members = materialize(members, "spelling-groups")
    groups = members.groupBy("component").agg(
        _most_frequent_spelling().alias("canonical_city"),
        F.count("*").alias("group_size"),
    )
    return lookup(members, groups, ["component"]).drop("component")


def revenue_by_group(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and average order value per spelling group, under its most frequent spelling."""
    totals = orders.groupBy("city").agg(
        F.count("*").alias("row_count"), exact_sum(F.col("amount")).alias("total")
    )
    group_totals = (
        _with_components(totals, keep_blank=True)
        .groupBy("component")
        .agg(
            _most_frequent_spelling().alias("city"),
            F.count("*").alias("spellings"),
            F.sum("row_count").alias("total_orders"),
            *revenue_metrics(F.sum("total").cast(EXACT_TOTAL), F.sum("row_count")),
        )
    )
    return group_totals.drop("component").orderBy(F.desc("total_revenue"), "city")


def _with_components(cities: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Add the connected `component` id to each distinct city. Blank names form a single group, if kept."""
    normalized = cities.where(F.col("city").isNotNull()).withColumn(
        "form", _normalize_city(F.col("city"))
    )
    spellings = materialize(
        normalized.withColumn("node", F.unhex(F.sha2("form", 256))), "spellings"
    )
    components = connected_components(_build_typo_edges(spellings))
    members = lookup(
        spellings.where((F.col("form") != "") | keep_blank), components, ["node"]
    )
    return members.select(
        *cities.columns, F.coalesce("component", "node").alias("component")
    )


def _most_frequent_spelling() -> Column:
    return F.min(F.struct((-F.col("row_count")).alias("rarity"), "city"))["city"]


def _normalize_city(city: Column) -> Column:
    @F.pandas_udf("string")
    def to_nfc_lowercase(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_nfc_lowercase(city), WHITESPACE_PATTERN, " "))


def _build_typo_edges(spellings: DataFrame) -> DataFrame:
    """Build edges that connect exactly those normalized forms that are transitively linked by single edits.

    A pattern is a form with a wildcard that either replaces one character or is inserted between two. Two forms
    are one edit apart if and only if they share a pattern. All forms with the same pattern are therefore linked,
    so an edge from each to their minimum node is sufficient. A pattern matches at most one form per character
    that can fill the wildcard.
    """
    forms = (
        spellings.where(F.length("form") >= MIN_LENGTH_FOR_TYPOS)
        .select("node", "form")
        .distinct()
    )
    patterns = _build_wildcard_patterns(
        forms.join(_find_isolated_forms(forms), "node", "left_anti")
    )
    return patterns.select(
        F.col("node").alias("a"),
        F.min("node").over(Window.partitionBy("pattern")).alias("b"),
    )


def _find_isolated_forms(forms: DataFrame) -> DataFrame:
    """Find forms that cannot have an edge, to avoid generating thousands of patterns for most pasted free text.

    A single edit leaves the first or last half of the shorter string intact, so linked forms must share a half.
    """
    half_hashes = [
        F.xxhash64(
            F.lit(slice_fn.__name__),
            shorter_length,
            slice_fn(F.col("form"), F.shiftright(shorter_length, 1)),
        )
        for shorter_length in (F.length("form"), F.length("form") - 1)
        for slice_fn in (F.left, F.right)
    ]
    return (
        forms.select("node", F.explode(F.array(*half_hashes)).alias("half"))
        .groupBy("half")
        .agg(F.count("*").alias("forms"), F.min("node").alias("node"))
        .where(F.col("forms") == 1)
        .groupBy("node")
        .count()
        .where(F.col("count") == len(half_hashes))
    )


def _build_wildcard_patterns(forms: DataFrame) -> DataFrame:
    """Return each `pattern` of each `node` as a digest of the wildcard position and the remaining text."""
    form = F.col("form")
    position = F.col("place")
    wildcard_width = F.col("hole")
    remainder = F.concat(
        F.left(form, position), F.substr(form, position + wildcard_width + 1)
    )
    return (
        forms.withColumn("hole", F.explode(F.lit([0, 1])))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.length(form) - wildcard_width))
        )
        .select(
            "node",
            F.unhex(F.sha2(F.concat_ws(":", position, remainder), 256)).alias(
                "pattern"
            ),
        )
    )
