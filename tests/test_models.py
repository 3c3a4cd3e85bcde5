"""Tests for groupings and amount limits against brute-force results, and for predictions on held-out orders."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.models import (
    amount_limits,
    anomalies,
    city_spelling,
    estimates,
    forecast,
    identity,
    queries,
    segments,
)
from orderlake.models.expected_sql import (
    CUSTOMER_ACTIVITY,
    HELD_OUT_CITY_DAYS,
    MEDIAN_TRAINING_AMOUNT,
    RECENT_ORDER_OUTCOMES,
    ROWS_TO_ESTIMATE,
)
from orderlake.schemas import BIGINT, DATE, DOUBLE, ORDER_FEED, STRING, columns
from orderlake.sources.datasets import read_table
from orderlake.warehouse.layers import current_rows
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    create_df,
    collect_tuples,
)

CUTOFF = estimates.DEFAULT_CUTOFF
PURCHASE_SCHEMA = columns(
    customer_id=BIGINT, city=STRING, order_date=DATE, amount=DOUBLE
)


def test_buyer_groups_match_brute_force(spark, medium_dir):
    pairs = collect_tuples(
        read_table(spark, medium_dir, "order_feed"), "order_id", "customer_id"
    )
    assert_same_rows(
        collect_tuples(queries.customer_identity_groups(spark, medium_dir)),
        brute_force.find_buyer_groups(pairs),
    )


@pytest.mark.usefixtures("as_if_large")
def test_buyer_groups_at_shared_account_threshold(spark):
    chain = [
        (order_id, 1000 + order_id + step) for order_id in range(60) for step in (0, 1)
    ]
    hubs = [
        (hub * 100 + n, customer_id)
        for hub in (20, 21)
        for n in range(hub)
        for customer_id in (hub, hub * 100 + n)
    ]
    shared_orders = [
        (-size, size * 1000 + n) for size in (21, 22, 300) for n in range(size)
    ]
    edge_cases = [
        (None, 1000),
        (None, 5),
        (7, None),
        (9000, 1030),
        (9000, 22_000),
        (9001, 21_000),
        (9001, 6),
    ]
    pairs = (chain + hubs + shared_orders + edge_cases) * 2
    actual = identity.resolve_buyer_groups(
        create_df(spark, columns(order_id=BIGINT, customer_id=BIGINT), pairs)
    )
    assert_same_rows(collect_tuples(actual), brute_force.find_buyer_groups(pairs))


def test_spelling_groups_match_brute_force(spark, medium_dir):
    cities = [
        city
        for (city,) in collect_tuples(
            read_table(spark, medium_dir, "order_feed"), "city"
        )
    ]
    assert_same_rows(
        collect_tuples(queries.city_spelling_groups(spark, medium_dir)),
        brute_force.spelling_groups(cities),
    )


@pytest.mark.usefixtures("as_if_large")
def test_spelling_groups_handle_unusual_short_and_long_names(spark, odd_dir):
    # The misspellings and the long text are synthetic.
    rng = random.Random(0)
    long_text = "".join(rng.choices("abc def", k=3000))
    cities = [
        city
        for (city,) in collect_tuples(read_table(spark, odd_dir, "order_feed"), "city")
    ]
    cities += [
        "".join(rng.choices("xyz\U0001f3d9", k=rng.randrange(4, 8))) for _ in range(300)
    ]
    cities += [
        long_text,
        long_text + "q",
        long_text[:2500] + "q" + long_text[2501:],
        "qq" + long_text,
        "Stone",
        "Sotne",
        "Ston",
    ]
    actual = city_spelling.spelling_groups(
        create_df(spark, columns(city=STRING), [(city,) for city in cities])
    )
    assert_same_rows(collect_tuples(actual), brute_force.spelling_groups(cities))


def test_revenue_by_canonical_city_aggregates_spelling_variants(spark, odd_dir):
    orders = collect_tuples(
        current_rows(read_table(spark, odd_dir, "silver_history")), "city", "amount"
    )
    group_by_city = {
        row[0]: row[2:]
        for row in brute_force.spelling_groups(city for city, _ in orders)
    }
    amounts_by_group = defaultdict(list)
    for city, amount in orders:
        amounts_by_group[group_by_city.get(city, (city, 1))].append(
            Decimal(str(amount))
        )
    expected = [
        (
            *group,
            len(amounts),
            float(round(sum(amounts), 2)),
            float(round(sum(amounts) / len(amounts), 2)),
        )
        for group, amounts in amounts_by_group.items()
    ]
    assert collect_tuples(queries.revenue_by_canonical_city(spark, odd_dir)) == sorted(
        expected, key=lambda row: -row[3]
    )


def test_amount_limits_match_brute_force(spark, medium_dir):
    amounts = collect_tuples(
        current_rows(read_table(spark, medium_dir, "silver_history")), "city", "amount"
    )
    assert_same_rows(
        collect_tuples(queries.amount_limits(spark, medium_dir)),
        brute_force.plausible_ranges(amounts),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("bin_width", [amount_limits.BIN_WIDTH, 0.5])
def test_amount_limits_are_independent_of_bin_width(spark, bin_width):
    rng = random.Random(0)
    amounts = [
        ("wide", round(math.exp(4 + rng.gauss(0, 0.3) * rng.expovariate(1)), 2))
        for _ in range(3000)
    ]
    amounts += [("flat", 19.99)] * 40 + [
        ("flat", 20.0),
        ("flat", 1999.0),
        ("single", 0.000001),
        (None, 3.0),
    ]
    amounts += [("close", 999_999_999.999999), ("close", 999_999_999.999998)] * 35
    amounts += [("none", amount) for amount in (None, math.nan, 0.0, -1.0)]
    orders = create_df(spark, columns(city=STRING, amount=DOUBLE), amounts)
    actual = amount_limits.compute_plausible_ranges(orders, bin_width=bin_width)
    assert_same_rows(collect_tuples(actual), brute_force.plausible_ranges(amounts))


def test_forecast_beats_naive_baseline_and_total_is_within_tolerance(spark, large_dir):
    result = queries.daily_revenue_forecast(spark, large_dir).toArrow().to_pandas()
    assert ((result.forecast - result.actual) ** 2).sum() < (
        (result.naive - result.actual) ** 2
    ).sum()
    assert result.forecast.sum() == pytest.approx(result.actual.sum(), rel=0.2)


def test_forecast_covers_all_held_out_days_without_leakage(spark, odd_dir):
    orders = current_rows(read_table(spark, odd_dir, "silver_history"))
    result = forecast.backtest(orders)
    assert_matches_sql(result.drop("forecast"), HELD_OUT_CITY_DAYS, odd_dir)

    (holdout_start,) = min(collect_tuples(result, "order_date"))
    perturbed_result = forecast.backtest(
        orders.union(orders.where(F.col("order_date") >= holdout_start))
    )
    forecasts = collect_tuples(result, "city", "order_date", "forecast")
    assert all(0 <= value < math.inf for *_, value in forecasts)
    assert_same_rows(
        collect_tuples(perturbed_result, "city", "order_date", "forecast"), forecasts
    )


def test_amount_estimates_beat_median_baseline(spark, medium_dir):
    [(median,)] = collect_tuples(run_duckdb_query(MEDIAN_TRAINING_AMOUNT, medium_dir))
    holdout = (
        queries.missing_amount_estimates(spark, medium_dir)
        .where("role = 'check'")
        .toArrow()
        .to_pandas()
    )
    assert len(holdout) > 1000
    assert (
        np.log(holdout.estimate / holdout.actual).abs().mean()
        < 0.85 * np.log(median / holdout.actual).abs().mean()
    )


@pytest.mark.usefixtures("as_if_large")
def test_amount_estimates_cover_edge_cases_without_leakage(spark, odd_dir):
    feed = read_table(spark, odd_dir, "order_feed")
    result = estimates.estimate_missing_amounts(feed)
    assert_matches_sql(result.drop("estimate"), ROWS_TO_ESTIMATE, odd_dir)

    perturbed_feed = feed.withColumn(
        "amount", F.col("amount") * F.when(F.col("order_date") < CUTOFF, 1).otherwise(2)
    )
    predictions = collect_tuples(result, "ingest_seq", "estimate")
    assert all(0 < estimate < math.inf for _, estimate in predictions)
    assert sorted(
        collect_tuples(
            estimates.estimate_missing_amounts(perturbed_feed), "ingest_seq", "estimate"
        )
    ) == sorted(predictions)


def test_cancellation_risks_meet_auc_threshold_and_are_calibrated(spark, medium_dir):
    orders = queries.cancellation_risk(spark, medium_dir).dropna().toArrow().to_pandas()
    n_cancelled = orders.cancelled.sum()
    n_completed = (~orders.cancelled).sum()
    roc_auc = (
        orders.risk.rank()[orders.cancelled].mean() - (n_cancelled + 1) / 2
    ) / n_completed
    assert roc_auc >= 0.62
    assert orders.risk.mean() == pytest.approx(orders.cancelled.mean(), abs=0.05)


def test_cancellation_risks_ignore_status_and_later_rows_of_scored_orders(
    spark, odd_dir
):
    feed = read_table(spark, odd_dir, "order_feed")
    result = estimates.predict_cancellation_risks(feed)
    assert_matches_sql(result.drop("risk"), RECENT_ORDER_OUTCOMES, odd_dir)

    risks = dict(collect_tuples(result, "order_id", "risk"))
    assert all(0 <= risk <= 1 for risk in risks.values())
    later_rows = [
        (2**62 + n, 99, order_id, 1, date(2026, 1, 1), "Else", 1.0, "cancelled")
        for n, order_id in enumerate(risks)
    ]
    perturbed_result = estimates.predict_cancellation_risks(
        feed.union(create_df(spark, ORDER_FEED, later_rows))
    )
    assert dict(collect_tuples(perturbed_result, "order_id", "risk")) == risks


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(
    spark, medium_dir
):
    result = queries.customer_segments(spark, medium_dir)
    assert_matches_sql(result.drop("segment"), CUSTOMER_ACTIVITY, medium_dir)

    customers = result.toArrow().to_pandas()
    features = np.column_stack(
        [
            customers.recency_days,
            np.log(customers.total_orders),
            np.log1p(customers.revenue),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), customers.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_no_empty_segments_when_most_customers_are_identical(spark, distinct_points):
    amounts = [10.0] * 2000 + [10.0, 10.01, 10.02, 5000.0, 9e8][:distinct_points]
    orders = create_df(
        spark,
        PURCHASE_SCHEMA,
        [
            (customer_id, "Oslo", CUTOFF, amount)
            for customer_id, amount in enumerate(amounts)
        ],
    )
    assert set(collect_tuples(segments.segment_customers(orders), "segment")) == {
        (n,) for n in range(distinct_points)
    }


def test_single_customer_yields_one_segment(spark):
    orders = create_df(spark, PURCHASE_SCHEMA, [(1, "Oslo", CUTOFF, 10.0)])
    assert collect_tuples(segments.segment_customers(orders)) == [(1, 0, 1, 10.0, 0)]


@pytest.mark.usefixtures("as_if_large")
def test_injected_anomalies_increase_score_and_report_main_aspect(spark):
    rng, day = random.Random(0), date(2025, 12, 31)
    history = [
        (
            customer_id,
            city,
            day - timedelta(days=rng.randrange(365)),
            round(typical_amount * rng.lognormvariate(0, 0.2), 2),
        )
        for customer_id, city, typical_amount in [(1, "Oslo", 20), (2, "Lima", 2000)]
        for _ in range(50)
    ]
    cases = [
        (None, 1, day + timedelta(days=3), "Oslo", 21.0),
        ("customer", 3, day, "Oslo", 40.0),
        ("city", 1, day, "Nowhere", 100.0),
        ("city", 1, day, "Lima", 500.0),
        ("date", 1, date(1970, 1, 1), "Oslo", 21.0),
        ("date", 1, None, "Oslo", 21.0),
        ("amount", 1, day, "Oslo", 2100.0),
        ("amount", 1, day, "Oslo", math.nan),
    ]
    incoming = create_df(
        spark,
        ORDER_FEED,
        [(seq, 1, seq, *row[1:], "completed") for seq, row in enumerate(cases)],
    )
    scored = anomalies.score_orders(
        incoming, create_df(spark, PURCHASE_SCHEMA, history)
    ).orderBy("ingest_seq")
    (normal_score, _), *anomalous_rows = collect_tuples(scored, "score", "main_aspect")
    assert [aspect for _, aspect in anomalous_rows] == [row[0] for row in cases[1:]]
    assert 0 <= normal_score < 0.1 and all(
        0.3 <= score <= 1 for score, _ in anomalous_rows
    )


def test_amounts_inflated_100x_are_flagged_as_anomalies(spark, medium_dir):
    is_inflated = F.col("ingest_seq") % 50 == 0
    feed = read_table(spark, medium_dir, "order_feed").where(
        "amount BETWEEN 10 AND 500"
    )
    feed = feed.withColumn(
        "amount", F.col("amount") * F.when(is_inflated, 100).otherwise(1)
    )
    scored = anomalies.score_orders(
        feed, current_rows(read_table(spark, medium_dir, "silver_history"))
    )
    flag_rates = dict(
        collect_tuples(
            scored.groupBy(is_inflated).agg(F.avg((F.col("score") > 0.75).cast("int")))
        )
    )
    assert scored.count() == feed.count()
    assert flag_rates[True] > 0.95 and flag_rates[False] < 0.02
