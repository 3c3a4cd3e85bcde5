"""Tests that loads and silver maintenance produce the same tables regardless of batching, interruptions and retries."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.operators.cleaning import STRICT
from orderlake.operators.revenue import DAILY_METRIC_COLUMNS, daily_revenue
from orderlake.plans import expected_sql, gold_refresh, live_orders, medallion, silver
from orderlake.plans.load_log import LOAD_LOG
from orderlake.plans.reprocess import reprocess_bronze
from orderlake.plans.run_register import RunConflictError
from orderlake.schemas import LOAD_RUNS, ORDER_FEED, SILVER_HISTORY
from orderlake.sources.datasets import read_table, read_tables
from orderlake.warehouse.layers import (
    BRONZE,
    GOLD,
    QUALITY,
    SILVER,
    SILVER_BY_LOAD_TIME,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
    settings,
    stopped_at_write,
    collect_tuples,
)

JANUARY = date(2026, 1, 10)
LATE_JANUARY = date(2026, 1, 20)
FEBRUARY = date(2026, 2, 5)
MONDAY = datetime(2026, 3, 2, tzinfo=UTC)
TUESDAY = datetime(2026, 3, 3, tzinfo=UTC)


def make_order_feed(spark, *orders):
    """Build an order feed from (run_id, order_id, order_date, amount, status) tuples in arrival order."""
    rows = [
        (seq, run_id, order_id, 500, day, "Oslo", *rest)
        for seq, (run_id, order_id, day, *rest) in enumerate(orders)
    ]
    return create_df(spark, ORDER_FEED, rows)


def make_load_runs(spark, *run_ids, started_at=MONDAY):
    return create_df(
        spark, LOAD_RUNS, [(run_id, started_at, "crm") for run_id in run_ids]
    )


def make_silver_history(spark, *orders):
    rows = [
        (
            order_id,
            order_id,
            500,
            day,
            "Oslo",
            10.0,
            "completed",
            12.0,
            f"{day:%Y-%m}",
            MONDAY,
        )
        for order_id, day in orders
    ]
    return create_df(spark, SILVER_HISTORY, rows)


def test_second_extract_upserts_silver_keys_and_gold_dates(spark, warehouse):
    first_extract = make_order_feed(
        spark, (0, 1, JANUARY, 100.0, "completed"), (0, 2, JANUARY, 200.0, "completed")
    )
    second_extract = make_order_feed(
        spark, (0, 1, JANUARY, 150.0, "completed"), (0, 2, FEBRUARY, 250.0, "completed")
    )
    medallion.load_extract(first_extract, warehouse, MONDAY, source_system="crm")
    layers = medallion.load_extract(second_extract, warehouse, TUESDAY)

    load_metadata = [("crm", MONDAY), ("python_generator", TUESDAY)]
    assert_same_rows(
        collect_tuples(layers.bronze.read(), "source_system", "loaded_at"),
        load_metadata * 2,
    )
    assert_same_rows(
        collect_tuples(layers.quality.read(), "calculated_at", "accepted_rows"),
        [(MONDAY, 2), (TUESDAY, 2)],
    )
    assert_same_rows(
        collect_tuples(layers.silver.current(), "order_id", "month", "amount"),
        [(1, "2026-01", 150.0), (2, "2026-01", 200.0), (2, "2026-02", 250.0)],
    )
    assert_same_rows(
        collect_tuples(layers.gold.current(), *DAILY_METRIC_COLUMNS),
        [(JANUARY, 1, 150.0, 150.0), (FEBRUARY, 1, 250.0, 250.0)],
    )


def test_load_extract_is_idempotent_and_avoids_cross_join(spark, warehouse, odd_dir):
    extract = read_table(spark, odd_dir, "order_feed").drop("run_id")
    with settings(spark, {"spark.sql.crossJoin.enabled": "false"}):
        for _ in range(2):
            layers = medallion.load_extract(extract, warehouse, MONDAY)
    assert (layers.bronze.read().count(), layers.quality.read().count()) == (
        extract.count(),
        1,
    )


def test_no_files_are_written_for_empty_layers(spark, warehouse):
    layers = medallion.load_extract(
        make_order_feed(spark, (0, 1, JANUARY, 5.0, "pending")), warehouse
    )
    assert [
        name for name, table in vars(layers).items() if table.read().inputFiles()
    ] == ["bronze", "quality"]


def test_incremental_load_resumes_after_failure_at_each_layer(
    spark, warehouse, odd_dir
):
    feed, runs = read_tables(spark, odd_dir, "order_feed", "load_runs")
    medallion.load_runs(feed, runs.where("run_id IN (1, 2, 8)"), warehouse)
    for layer, after_writing in [
        (SILVER, False),
        (SILVER, True),
        (GOLD, True),
        (QUALITY, False),
    ]:
        with stopped_at_write(layer.name, after_writing):
            medallion.load_runs(feed, runs, warehouse)
    layers = medallion.load_runs(feed, runs, warehouse)
    assert_matches_sql(
        medallion.count_layer_rows_by_month(layers),
        expected_sql.MEDALLION_REPEATED_RUNS,
        odd_dir,
    )
    for table in (layers.silver, layers.gold):
        assert table.read().count() == table.read().distinct().count()

    files_before = list_data_files(warehouse.folder.path)
    medallion.load_runs(feed, runs, warehouse)
    assert list_data_files(warehouse.folder.path) == files_before


@pytest.mark.parametrize("listed", [True, False])
def test_load_prunes_unaffected_month_partitions(spark, warehouse, listed):
    def load_run(run_id, day, started_at):
        feed = make_order_feed(
            spark,
            (run_id, run_id, day, 10.0, "completed"),
            (run_id, 9, None, 10.0, "completed"),
        )
        if listed:
            return medallion.load_runs(
                feed, make_load_runs(spark, run_id, started_at=started_at), warehouse
            )
        return medallion.load_extract(feed, warehouse, started_at)

    load_run(1, JANUARY, MONDAY)
    january_files = [
        file
        for file in list_data_files(warehouse.folder.path)
        if file.parent.name.endswith("01")
    ]
    assert len(january_files) == 2
    for file in january_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not a table")

    # A retried extract is compared with all of its run's bronze rows, across all months. A retried listed run is not.
    if listed:
        with stopped_at_write(QUALITY.name):
            load_run(2, FEBRUARY, TUESDAY)
    load_run(2, FEBRUARY, TUESDAY)
    log_entries = warehouse.table(LOAD_LOG).read().where(F.col("loaded_at") == TUESDAY)
    assert dict(collect_tuples(log_entries, "layer", "rows_written")) == {
        "bronze": 2,
        "silver": 2,
        "gold": 1,
        "quality": 1,
    }


def test_next_load_backfills_missing_load_log_entries(spark, warehouse):
    with stopped_at_write(LOAD_LOG.name):
        medallion.load_runs(
            make_order_feed(spark, (1, 1, JANUARY, 10.0, "completed")),
            make_load_runs(spark, 1),
            warehouse,
        )
    medallion.load_runs(
        make_order_feed(spark, (2, 2, FEBRUARY, 10.0, "completed")),
        make_load_runs(spark, 1, 2),
        warehouse,
    )
    assert (
        collect_tuples(warehouse.table(LOAD_LOG).read(), "rows_written") == [(1,)] * 8
    )


def test_bronze_ingestion_is_append_only_and_idempotent(spark, warehouse, odd_dir):
    feed, runs = read_tables(spark, odd_dir, "order_feed", "load_runs")
    bronze = warehouse.table(BRONZE)
    medallion.ingest_to_bronze(feed.where("run_id <= 3"), runs, bronze)
    files_before = list_data_files(warehouse.folder.path)
    medallion.ingest_to_bronze(feed.limit(0), runs, bronze)
    assert list_data_files(warehouse.folder.path) == files_before
    medallion.ingest_to_bronze(feed, runs, bronze)
    assert list_data_files(warehouse.folder.path) > files_before
    assert_matches_sql(bronze.read(), expected_sql.BRONZE_LANDING, odd_dir)


def test_bronze_is_partitioned_by_month_and_sorted_by_date_and_order_id(
    spark, warehouse, small_dir
):
    feed, runs = read_tables(spark, small_dir, "order_feed", "load_runs")
    medallion.ingest_to_bronze(
        feed.dropna(subset=["order_date", "order_id"]), runs, warehouse.table(BRONZE)
    )
    files = list_data_files(warehouse.folder.path)
    assert files
    for file in files:
        rows = collect_tuples(pq.ParquetFile(file).read(), "order_date", "order_id")
        assert rows == sorted(rows)
        assert {f"yyyymm={day:%Y%m}" for day, _ in rows} == {file.parent.name}


def test_merges_are_idempotent_across_compaction(spark, warehouse, odd_dir):
    feed, runs, history = read_tables(
        spark, odd_dir, "order_feed", "load_runs", "silver_history"
    )
    table = warehouse.table(SILVER_BY_LOAD_TIME)
    silver.import_history(history, table)
    silver.merge_runs(feed, runs.where("run_id > 6"), table)
    table.compact()
    silver.import_history(history, table)
    silver.merge_runs(feed, runs, table)
    assert_matches_sql(
        table.current().drop("row_seq", "run_id"), expected_sql.SILVER_UPSERT, odd_dir
    )


def test_rollback_restores_versions_removed_by_compaction(spark, warehouse, odd_dir):
    feed = read_table(spark, odd_dir, "order_feed")
    table = warehouse.table(SILVER)
    table.upsert(silver.to_silver_versions(feed))
    table.compact()
    bad_runs = silver.find_low_quality_runs(feed)
    silver.mark_runs_for_rollback(bad_runs, warehouse)
    with stopped_at_write(silver.ROLLBACK_LOG.name, after_writing=True):
        silver.roll_back(feed, warehouse)
    assert_matches_sql(
        silver.roll_back(feed, warehouse), expected_sql.BAD_RUN_ROLLBACK, odd_dir
    )

    without_bad_runs = table.current(
        silver.to_silver_versions(feed.join(bad_runs, "run_id", "left_anti"))
    )
    assert_same_rows(
        collect_tuples(table.current().drop("loaded_at")),
        collect_tuples(without_bad_runs.drop("loaded_at")),
    )
    files_before = list_data_files(warehouse.folder.path)
    silver.roll_back(feed, warehouse)
    assert list_data_files(warehouse.folder.path) == files_before


def test_rollback_does_not_restore_previously_rolled_back_run(spark, warehouse):
    feed = make_order_feed(
        spark,
        *[(run_id, 1, JANUARY, 10.0 * run_id, "completed") for run_id in (1, 2, 3)],
    )
    table = warehouse.table(SILVER)
    silver.import_history(make_silver_history(spark, (1, JANUARY)), table)
    table.upsert(silver.to_silver_versions(feed))
    for rollback_run_id, expected_run_id in [(2, 3), (3, 1), (1, None)]:
        silver.mark_runs_for_rollback(
            feed.where(F.col("run_id") == rollback_run_id), warehouse
        )
        silver.roll_back(feed, warehouse)
        assert collect_tuples(table.current(), "run_id") == [(expected_run_id,)]


def test_merge_with_deletes_resumes_after_failure(spark, warehouse, odd_dir):
    feed, history = read_tables(spark, odd_dir, "order_feed", "silver_history")
    live_orders.initialize_from_history(history, warehouse)
    for table in (live_orders.DELETE_TOMBSTONES, live_orders.LIVE_ORDERS):
        with stopped_at_write(table.name, after_writing=True):
            live_orders.merge_with_deletes(feed, warehouse)

    live_table = warehouse.table(live_orders.LIVE_ORDERS)
    files_before = list_data_files(warehouse.folder.path)
    live_orders.merge_with_deletes(feed, warehouse)
    assert list_data_files(warehouse.folder.path) == files_before
    assert_matches_sql(
        live_table.read().drop("applied_seq"),
        expected_sql.SILVER_MERGE_WITH_DELETES,
        odd_dir,
    )


def test_month_partition_is_dropped_when_all_orders_move_or_are_cancelled(
    spark, warehouse
):
    live_orders.initialize_from_history(
        make_silver_history(spark, (1, JANUARY), (2, JANUARY)), warehouse
    )
    changes = [
        (1, 1, FEBRUARY, 7.0, "completed"),
        (1, 2, None, None, "cancelled"),
        (1, 3, JANUARY, 1.0, "cancelled"),
    ]
    live_table = live_orders.merge_with_deletes(
        make_order_feed(spark, *changes), warehouse
    )
    assert collect_tuples(live_table.read(), "order_id", "month", "change") == [
        (1, "2026-02", "updated")
    ]
    assert [file.parent.name for file in list_data_files(live_table.folder.path)] == [
        "month=2026-02"
    ]


def test_gold_refresh_deletes_emptied_dates_and_keeps_unaffected_dates(
    spark, warehouse
):
    silver_table = warehouse.table(SILVER)
    gold_table = warehouse.table(gold_refresh.GOLD_FROM_SILVER)
    silver.import_history(
        make_silver_history(spark, (1, JANUARY), (2, FEBRUARY)), silver_table
    )
    rebuild_no = gold_refresh.rebuild_gold(silver_table, gold_table)
    updates = make_order_feed(spark, (1, 1, LATE_JANUARY, 30.0, "completed"))
    with stopped_at_write(SILVER.name):
        gold_refresh.merge_and_refresh(updates, silver_table, gold_table)
    refresh_no = gold_refresh.merge_and_refresh(updates, silver_table, gold_table)

    assert sorted(collect_tuples(gold_table.current(), "order_date", "refresh_no")) == [
        (LATE_JANUARY, refresh_no),
        (FEBRUARY, rebuild_no),
    ]
    assert_same_rows(
        collect_tuples(gold_table.current(), *DAILY_METRIC_COLUMNS),
        collect_tuples(daily_revenue(silver_table.current())),
    )


@pytest.mark.parametrize("arrivals", [(0, 1, 0), (1, 0)])
def test_stale_row_does_not_restore_cancelled_order(spark, warehouse, arrivals):
    feed = make_order_feed(
        spark,
        *[
            (1, 7, JANUARY, 5.0, status)
            for status in ("completed", "cancelled", "completed")
        ],
    )
    for seq in arrivals:
        live_table = live_orders.merge_with_deletes(
            feed.where(F.col("ingest_seq") == seq), warehouse
        )
    assert live_table.read().isEmpty()
    assert collect_tuples(
        live_orders.merge_with_deletes(feed, warehouse).read(), "applied_seq"
    ) == [(2,)]


def test_two_sources_with_same_run_time_each_load_exactly_once(spark, warehouse):
    crm, erp = (
        make_order_feed(spark, (0, order_id, JANUARY, 10.0, "completed"))
        for order_id in (1, 2)
    )
    for extract, source in [(crm, "crm"), (erp, "erp"), (erp, "erp"), (crm, "crm")]:
        layers = medallion.load_extract(extract, warehouse, MONDAY, source)
    assert sorted(
        collect_tuples(layers.bronze.read(), "order_id", "source_system")
    ) == [(1, "crm"), (2, "erp")]
    assert (layers.silver.read().count(), layers.quality.read().count()) == (2, 2)

    for conflicting_extract in (erp, crm.union(erp.withColumn("ingest_seq", F.lit(1)))):
        with pytest.raises(RunConflictError, match="other rows"):
            medallion.load_extract(conflicting_extract, warehouse, MONDAY, "crm")
    with pytest.raises(RunConflictError, match="ranked"):
        medallion.load_runs(
            make_order_feed(spark, (7, 1, JANUARY, 999.0, "completed")),
            make_load_runs(spark, 7),
            warehouse,
        )


def test_extracts_with_explicit_run_ids_are_ordered_with_listed_runs(spark, warehouse):
    feed = make_order_feed(spark, (7, 1, JANUARY, 999.0, "completed"))
    for _ in range(2):
        medallion.load_extract(
            make_order_feed(spark, (0, 1, JANUARY, 100.0, "completed")),
            warehouse,
            run_id=6,
        )
    layers = medallion.load_runs(feed, make_load_runs(spark, 7), warehouse)
    assert (
        collect_tuples(layers.gold.current(), "total_revenue")
        == [(999.0,)]
        == collect_tuples(layers.silver.current(), "amount")
    )
    with pytest.raises(RunConflictError, match="is known as"):
        medallion.load_runs(
            feed, make_load_runs(spark, 7, started_at=TUESDAY), warehouse
        )
    with pytest.raises(RunConflictError, match="ranked"):
        medallion.load_extract(feed, warehouse)


def test_load_log_is_correct_after_failure_and_retries(spark, warehouse, odd_dir):
    feed, runs, history = read_tables(
        spark, odd_dir, "order_feed", "load_runs", "silver_history"
    )
    silver.import_history(history, warehouse.table(SILVER))
    medallion.load_runs(feed, runs.where("run_id < 4"), warehouse, log_sizes=True)
    with stopped_at_write(LOAD_LOG.name):
        medallion.load_runs(feed, runs, warehouse, log_sizes=True)
    for _ in range(2):
        medallion.load_runs(feed, runs, warehouse, log_sizes=True)
        assert_matches_sql(
            warehouse.table(LOAD_LOG).read(), expected_sql.MEDALLION_LOAD_LOG, odd_dir
        )


def test_reprocessing_adds_and_removes_rows_and_can_be_resumed(spark, warehouse):
    silver.import_history(
        make_silver_history(spark, (1, JANUARY)), warehouse.table(SILVER)
    )
    orders = [
        (1, 1, LATE_JANUARY, 30.0, "completed"),
        (1, 2, FEBRUARY, 8.0, "paid"),
        (2, 3, JANUARY, 4.0, "paid"),
    ]
    layers = medallion.load_runs(
        make_order_feed(spark, *orders), make_load_runs(spark, 1, 2), warehouse
    )
    silver.mark_runs_for_rollback(make_load_runs(spark, 2), warehouse)
    bronze_files = list_data_files(layers.bronze.folder.path)
    paid_rules = replace(STRICT, statuses=("paid",))

    expected = [
        (JANUARY, 0, 1, None, 4.0),
        (LATE_JANUARY, 1, 0, 30.0, None),
        (FEBRUARY, 0, 1, None, 8.0),
    ]
    assert sorted(collect_tuples(reprocess_bronze(warehouse, paid_rules))) == expected
    with stopped_at_write(SILVER.name):
        reprocess_bronze(warehouse, STRICT)
    assert collect_tuples(reprocess_bronze(warehouse, STRICT)) == [
        (LATE_JANUARY, 1, 1, 30.0, 30.0)
    ]
    assert (
        layers.silver.read().count(),
        list_data_files(layers.bronze.folder.path),
    ) == (2, bronze_files)
