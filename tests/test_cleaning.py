"""Tests for the cleaning rules, quality report and daily revenue against hand-computed results."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_iso_date, utc_date
from orderlake.functions.money import exact_sum, percentage, round_to_cents
from orderlake.operators.cleaning import LENIENT, STRICT, accepted_rows, clean_orders
from orderlake.operators.revenue import daily_revenue
from orderlake.quality.run_report import build_run_reports, compute_score_alerts
from orderlake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    LOAD_RUNS,
    ORDER_FEED,
    STRING,
    TIMESTAMP,
    columns,
)
from orderlake.sources.datasets import read_table
from tests.helpers import assert_same_rows, create_df, collect_tuples

ORDER_DATE = date(2026, 1, 10)
LOAD_RUN_ROWS = [(1, datetime(2026, 2, 1, tzinfo=UTC), None)]
ORDER_AMOUNT_SCHEMA = columns(order_id=BIGINT, order_date=DATE, amount=DOUBLE)

# Defects overlap, and some are in duplicate rows: 3 duplicates, 2 null amounts, 3 negative amounts, 4 missing cities.
OVERLAPPING_DEFECTS = [
    (41, "Lima", 19.99, "completed"),
    (37, None, -4.5, "completed"),
    (41, "", None, "pending"),
    (52, "", 7.25, "completed"),
    (41, "Lima", -19.99, "cancelled"),
    (68, "Baku", 310.4, "pending"),
    (23, "Rome", 62.5, "completed"),
    (37, "Rome", 4.5, "completed"),
    (75, "Oslo", -0.01, "completed"),
    (90, None, 33.0, "completed"),
    (84, "Baku", None, "completed"),
]
EDGE_CASES = [
    (10, "Rome", 80.0, "cancelled"),
    (10, "Rome", 80.0, "completed"),
    (11, "Rome", 0.0, "completed"),
    (12, "", 50.0, "completed"),
    (13, "Lima", math.nan, "completed"),
    (14, "Lima", 10.0, "Completed"),
    (15, " ", 10.0, "completed"),
    (16, "Тверь", 0.125, "completed"),
    (17, "Oslo", -0.001, "completed"),
]


def make_order_feed(spark, orders):
    return create_df(
        spark,
        ORDER_FEED,
        [
            (seq, 1, order[0], 500, ORDER_DATE, *order[1:])
            for seq, order in enumerate(orders)
        ],
    )


@pytest.mark.parametrize(
    ("orders", "rules", "taxed"),
    [
        (OVERLAPPING_DEFECTS, STRICT, {23: 75.0, 41: 23.99}),
        (OVERLAPPING_DEFECTS, LENIENT, {23: 70.0, 41: 22.39, 52: 8.12}),
        (EDGE_CASES, STRICT, {15: 12.0, 16: 0.15}),
        (EDGE_CASES, LENIENT, {11: 0.0, 12: 56.0, 15: 11.2, 16: 0.13}),
    ],
)
def test_clean_orders_filters_and_applies_tax_per_rule_set(spark, orders, rules, taxed):
    actual = collect_tuples(
        clean_orders(make_order_feed(spark, orders), rules),
        "order_id",
        "amount_with_tax",
        "month",
    )
    assert sorted(actual) == [
        (order_id, amount, "2026-01") for order_id, amount in taxed.items()
    ]


@pytest.mark.parametrize(
    ("orders", "figures"),
    [
        (OVERLAPPING_DEFECTS, (11, 3, 2, 3, 4, 2, 9, 18.18)),
        (EDGE_CASES, (9, 1, 1, 1, 1, 2, 7, 22.22)),
        ([], (0, 0, 0, 0, 0, 0, 0, 0.0)),
    ],
)
def test_quality_report_counts_defects_and_scores_run(spark, orders, figures):
    report = build_run_reports(
        make_order_feed(spark, orders), create_df(spark, LOAD_RUNS, LOAD_RUN_ROWS)
    )
    assert collect_tuples(report) == [
        (1, date(2026, 2, 1), *figures, LOAD_RUN_ROWS[0][1])
    ]


def test_score_drop_of_exactly_fifteen_points_does_not_alert(spark):
    accepted_counts_by_run = {1: 16, 2: 16, 3: 16, 5: 13, 6: 12}
    rows = [
        (
            run_id * 100 + i,
            run_id,
            i,
            1,
            ORDER_DATE,
            "Oslo",
            1.0,
            "completed" if i < accepted_count else "pending",
        )
        for run_id, accepted_count in accepted_counts_by_run.items()
        for i in range(20)
    ]
    runs = create_df(
        spark, LOAD_RUNS, [(run_id, *LOAD_RUN_ROWS[0][1:]) for run_id in range(1, 7)]
    )
    alerts = compute_score_alerts(create_df(spark, ORDER_FEED, rows), runs).orderBy(
        "run_id"
    )
    assert collect_tuples(alerts, "baseline", "alert") == [(None, "none")] * 3 + [
        (80, "empty"),
        (80, "none"),
        (80, "drop"),
    ]


def test_daily_revenue_requires_only_id_date_and_amount(spark):
    next_day = date(2026, 1, 11)
    rows = [
        (8, next_day, 14.2),
        (None, next_day, 3.3),
        (5, ORDER_DATE, 61.75),
        (2, None, 5.0),
        (9, next_day, 40.0),
    ]
    actual = collect_tuples(daily_revenue(create_df(spark, ORDER_AMOUNT_SCHEMA, rows)))
    assert sorted(actual) == [(ORDER_DATE, 1, 61.75, 61.75), (next_day, 2, 57.5, 19.17)]


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([10.0, 10.01], 20.01, 10.0),
        ([10.01, 10.02], 20.03, 10.02),
        ([0.1, 0.025], 0.12, 0.06),
        ([1.015], 1.02, 1.02),
    ],
)
def test_totals_and_means_round_half_to_even(spark, amounts, total, mean):
    orders = create_df(
        spark, ORDER_AMOUNT_SCHEMA, [(None, ORDER_DATE, amount) for amount in amounts]
    )
    assert collect_tuples(daily_revenue(orders)) == [(ORDER_DATE, 0, total, mean)]


def test_cleaning_ignores_row_order_and_is_idempotent(spark, odd_dir):
    feed = read_table(spark, odd_dir, "order_feed")
    expected = collect_tuples(accepted_rows(feed))
    assert_same_rows(collect_tuples(accepted_rows(feed.repartition(5))), expected)
    assert_same_rows(collect_tuples(accepted_rows(accepted_rows(feed))), expected)


def test_individual_amounts_are_rounded_as_scaled_doubles(spark):
    rounded = [round_to_cents(F.lit(amount)) for amount in (0.125, 1.015, 0.545)]
    assert tuple(spark.range(1).select(*rounded).first()) == (0.12, 1.01, 0.55)


def test_sums_stay_exact_beyond_double_and_long_range(spark):
    (total,) = spark.range(100_001).agg(exact_sum(F.lit(999_999_999.999999))).first()
    assert total == Decimal("999999999.999999") * 100_001


def test_percentages_round_half_to_even(spark):
    percentages = [
        percentage(F.lit(part), F.lit(total))
        for part, total in [(1, 800), (3, 800), (0, 0), (7, 7)]
    ]
    assert [float(pct) for pct in spark.range(1).select(*percentages).first()] == [
        0.12,
        0.38,
        0,
        100,
    ]


def test_only_valid_iso_dates_are_parsed(spark):
    texts = [
        "2024-02-29",
        "2026-02-29",
        "2026-1-01",
        "2026-01-01 ",
        "2026-01-01\n",
        "0000-01-01",
        "٢٠٢٦-٠١-٠١",
        None,
    ]
    parsed = create_df(spark, columns(text=STRING), [(text,) for text in texts]).select(
        parse_iso_date(F.col("text"))
    )
    assert collect_tuples(parsed) == [(date(2024, 2, 29),)] + [(None,)] * 7


@pytest.mark.usefixtures("unusual_session")
def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 2, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    dates = create_df(
        spark, columns(at=TIMESTAMP), [(ts,) for ts in timestamps]
    ).select(utc_date(F.col("at")))
    assert collect_tuples(dates) == [(ts.date(),) for ts in timestamps]
