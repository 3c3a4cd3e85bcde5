"""Check the shuffles, scans and joins in physical plans so that jobs scale to large tables."""

import re

import pytest

from orderlake.audit.order_history import order_versions, status_transitions
from orderlake.named_queries import discover_queries
from orderlake.plans.silver import import_history
from orderlake.sources.datasets import read_table, read_tables
from orderlake.warehouse.layers import SILVER
from tests.helpers import get_physical_plan

QUERIES = discover_queries()


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["silver_clean"](spark, small_dir))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_restatements_prune_city_column_before_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["gold_restatements"](spark, small_dir))
    assert [line for line in plan.splitlines() if "city#" in line] == plan.splitlines()[
        -2:
    ]


@pytest.mark.parametrize(
    "name",
    [
        "approx_amount_quantiles",
        "approx_heavy_customers",
        "column_profile",
        "duplicate_conflicts",
        "feed_constraint_checks",
        "gold_silver_reconciliation",
        "quality_score_alerts",
        "raw_quality_overview",
        "rejection_funnel",
        "silver_replay_as_of",
    ],
)
def test_scans_feed_once_without_python_udfs_or_cross_joins(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*(?:amount|customer_id)#", plan)) == 1
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_month_filter_prunes_silver_partitions(spark, small_dir, warehouse):
    import_history(
        read_table(spark, small_dir, "silver_history"), warehouse.table(SILVER)
    )
    march_df = spark.table(f"{warehouse.database}.{SILVER.name}").where(
        "month = '2025-03'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 2025-03", get_physical_plan(march_df))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", [order_versions, status_transitions])
def test_sliced_windows_scan_feed_once_without_forcing_broadcast(spark, odd_dir, job):
    plan = get_physical_plan(
        job(*read_tables(spark, odd_dir, "order_feed", "load_runs"))
    )
    scans = re.findall(r"FileScan parquet \[([^]]*ingest_seq[^]]*)]", plan)
    assert len(scans) > 1 == sum("_slice" not in scan_columns for scan_columns in scans)
    assert "Broadcast" not in plan
