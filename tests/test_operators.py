"""Tests that the skew-handling operators match their plain equivalents and distribute hot keys across partitions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.operators.ordered_groups import (
    SLICE_COLUMN,
    OrderedGroups,
    next_row_struct,
    group_sum,
    position,
    previous_non_null,
    running_sum,
)
from orderlake.schemas import BIGINT, STRING, columns
from tests.brute_force import find_connected_components
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

N_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one hot key, a sixth have a null key and most notes are null."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"{seq % 500}", f"{seq}"]),
            seq,
            rng.randrange(-9, 10),
            note,
        )
        for seq in rng.sample(range(-(2**61), 2**61), N_ROWS)
        for note in [seq if rng.random() < 0.004 else None]
    ]
    return create_df(
        spark, columns(key=STRING, seq=BIGINT, value=BIGINT, note=BIGINT), rows
    )


def get_max_partition_size(df):
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = (
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(map(partition_ids.count, set(partition_ids)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("key", "order"), [(["key"], ["seq"]), ([], ["value", "seq"])])
def test_sliced_windows_match_plain_windows(skewed, key, order):
    groups = OrderedGroups.of(skewed, key, order)
    assert SLICE_COLUMN in groups.sliced.columns
    sliced = groups.with_columns(
        place=position(),
        so_far=running_sum(F.col("value")),
        total=group_sum(F.col("value")),
        last_note=previous_non_null(F.col("note")),
        successor=next_row_struct("seq"),
    )
    window = Window.partitionBy(*key).orderBy(*order)
    expected = skewed.withColumns(
        {
            "place": F.row_number().over(window),
            "so_far": F.sum("value").over(window),
            "total": F.sum("value").over(Window.partitionBy(*key)),
            "last_note": F.last("note", True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "successor": F.lead("seq").over(window),
        }
    )
    assert_same_rows(
        collect_tuples(sliced.rows.withColumn("successor", F.col("successor.seq"))),
        collect_tuples(expected),
    )
    assert get_max_partition_size(sliced.rows) < N_ROWS / 3


def test_small_groups_use_plain_window(skewed):
    plan = get_physical_plan(
        OrderedGroups.of(skewed, ["key"], ["seq"]).with_columns(place=position()).rows
    )
    assert plan.count("Exchange") == 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, how):
    lookup_table = skewed.where("value > 0").groupBy("key").count()
    salted = lookup(skewed, lookup_table, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted)
    assert_same_rows(
        collect_tuples(salted),
        collect_tuples(join_nulls_equal(skewed, lookup_table, ["key"], how)),
    )
    assert get_max_partition_size(salted) < N_ROWS / 3


def test_lookup_broadcasts_only_within_size_threshold(spark):
    df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(df, spark.range(1000).withColumn("x", -F.col("id")), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        lookup(df, spark.range(10**9).withColumn("x", -F.col("id")), ["id"])
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("node_type", "node"), [(BIGINT, int), (STRING, str)])
def test_connected_components_of_chains_stars_and_random_edges(spark, node_type, node):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(200)]
    star = [(2**60, 1000 + i) for i in range(150)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(100)]
    edges = [
        (node(a), node(b))
        for a, b in [*chain, *star, *random_edges, *chain[:5], (3, 2), (5, 5)]
    ]

    labels = connected_components(
        create_df(spark, columns(a=node_type, b=node_type), edges)
    )
    members_by_component = defaultdict(list)
    for member, component in collect_tuples(labels):
        members_by_component[component].append(member)
    expected = find_connected_components(
        {endpoint for edge in edges for endpoint in edge}, edges
    )
    assert sum(map(len, members_by_component.values())) == len(expected)
    assert all(
        set(members) == expected[component]
        for component, members in members_by_component.items()
    )
