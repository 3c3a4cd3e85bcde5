"""Sketch estimates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderlake.quality.expected_sql import SAMPLE_POPULATION
from orderlake.quality.sampling import draw_stratified_sample
from orderlake.sketches import distinct_counts, distributions, expected_sql, queries
from orderlake.sources.datasets import read_table
from tests.helpers import run_duckdb_query, collect_tuples


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_first_column(result):
    rows = collect_tuples(result)
    rows_by_key = {row[0]: row[1:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = index_by_first_column(
        run_duckdb_query(expected_sql.DISTINCT_COUNTS_BY_PERIOD, data_dir)
    )
    estimated = index_by_first_column(
        queries.approx_distinct_customers(spark, data_dir)
    )
    assert estimated.keys() == exact.keys()
    for period, (row_count, *cardinalities) in exact.items():
        assert estimated[period] == (
            row_count,
            *[pytest.approx(count, rel=0.05, abs=2) for count in cardinalities],
        )


def test_merged_sketches_from_separate_loads_support_date_range_queries(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "order_feed")
    start_date = date(2025, 12, 31)
    end_date = date(2026, 1, 31)
    sketch_dfs = [
        distinct_counts.build_daily_sketches(feed_df.where(predicate))
        for predicate in ("run_id < 6", "run_id >= 6")
    ]
    exact_df = feed_df.where(F.col("order_date").between(start_date, end_date)).agg(
        F.count("*"), F.count_distinct("customer_id"), F.count_distinct("order_id")
    )
    assert collect_tuples(
        distinct_counts.estimate_between(
            sketch_dfs[0].union(sketch_dfs[1]), start_date, end_date
        )
    ) == collect_tuples(exact_df)


def test_quantile_rank_error_is_within_half_percent(spark, data_dir):
    exact = dict(
        collect_tuples(run_duckdb_query(expected_sql.SORTED_AMOUNTS_BY_CITY, data_dir))
    )
    estimated = index_by_first_column(queries.approx_amount_quantiles(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for city, (count, *quantiles) in estimated.items():
        assert count == len(exact[city]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(exact[city], value)
            upper_rank = bisect_right(exact[city], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count
                and upper_rank >= (probability - 0.005) * count
            )


def assert_heavy_hitters(feed_df):
    exact = dict(
        collect_tuples(
            feed_df.dropna(subset=["customer_id"]).groupBy("customer_id").count()
        )
    )
    total = sum(exact.values())
    heavy_hitters = index_by_first_column(
        distributions.find_frequent_customers(feed_df)
    )
    assert (
        heavy_hitters.keys()
        >= {
            customer_id
            for customer_id, count in exact.items()
            if count >= 0.005 * total
        }
        != set()
    )
    for customer_id, counts in heavy_hitters.items():
        assert exact[customer_id] >= 0.004 * total
        assert counts == (pytest.approx(exact[customer_id], abs=0.001 * total), total)


def test_detects_heavy_hitter_customers(spark, data_dir):
    assert_heavy_hitters(read_table(spark, data_dir, "order_feed"))


def test_detects_heavy_hitter_at_threshold_when_cardinality_exceeds_sketch_size(spark):
    customer_id = (
        F.when(F.col("id") % 200 == 0, -1)
        .when(F.col("id") % 260 == 1, -2)
        .otherwise(F.col("id"))
    )
    assert_heavy_hitters(spark.range(200_000).select(customer_id.alias("customer_id")))


def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    exact = index_by_first_column(
        run_duckdb_query(expected_sql.KNOWN_AND_NEW_ORDERS, data_dir)
    )
    estimated = index_by_first_column(queries.approx_known_orders(spark, data_dir))
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[order_id][0] == count and estimated[order_id][1] >= is_known
        for order_id, (count, is_known) in exact.items()
    )
    new_order_ids = [
        order_id for order_id, (_, is_known) in exact.items() if not is_known
    ]
    assert (
        sum(estimated[order_id][1] for order_id in new_order_ids)
        <= 0.01 * len(new_order_ids) + 10
    )


def test_stratified_sample_is_uniform_within_each_stratum(spark, data_dir):
    population = index_by_first_column(run_duckdb_query(SAMPLE_POPULATION, data_dir))
    sample = index_by_first_column(
        draw_stratified_sample(read_table(spark, data_dir, "order_feed"))
    )
    assert all(population[seq][:-1] == row for seq, row in sample.items())
    strata = [(row[0], *row[5:7]) for row in sample.values()]
    for stratum in {(row[0], *row[5:7]) for row in population.values()}:
        assert strata.count(stratum) == min(20, stratum[-1])
    mean_rank = sum(population[seq][-1] for seq in sample) / len(sample)
    assert mean_rank == pytest.approx(0.5, abs=1.5 / math.sqrt(len(sample)))


def test_stratified_sample_depends_on_seed_not_row_order(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "order_feed")
    sample = index_by_first_column(draw_stratified_sample(feed_df, seed=1))
    assert (
        index_by_first_column(draw_stratified_sample(feed_df.repartition(7), seed=1))
        == sample
    )
    assert index_by_first_column(draw_stratified_sample(feed_df, seed=2)) != sample
