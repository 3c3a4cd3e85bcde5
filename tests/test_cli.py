"""End-to-end tests for the CLI commands."""

import re

import pytest

from orderlake.cli import main
from orderlake.plans import expected_sql as plans_sql
from orderlake.reports import expected_sql as reports_sql
from orderlake.schemas import SchemaMismatchError
from orderlake.sources.datasets import read_table
from orderlake.sources.order_files import write_order_files
from orderlake.streaming import expected_sql as streaming_sql
from tests.helpers import assert_matches_sql, collect_tuples


@pytest.fixture
def run(warehouse):
    return lambda command: main(
        [*command.split(), "--warehouse", warehouse.folder.path]
    )


@pytest.fixture
def table(spark, warehouse):
    return lambda name: spark.table(f"{warehouse.database}.{name}")


def test_load_compact_report_and_roll_back(spark, run, table, small_dir, tmp_path):
    run(
        f"load-runs --source {small_dir}/order_feed.parquet --runs {small_dir}/load_runs.parquet"
    )
    run("compact")
    run(f"reports --output {tmp_path}/reports")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/reports/revenue_by_day"),
        reports_sql.REVENUE_BY_DAY,
        small_dir,
    )
    run("roll-back")
    assert_matches_sql(
        table("silver_rollback_log"), plans_sql.BAD_RUN_ROLLBACK, small_dir
    )


def test_ingest_and_load_csv_extract(spark, run, table, warehouse, small_dir, tmp_path):
    write_order_files(
        read_table(spark, small_dir, "order_feed"), f"{tmp_path}/csv", "csv"
    )
    run(f"ingest-files --source {tmp_path}/csv --format csv")
    run(
        f"load-extract --source {warehouse.folder.path}/orders_from_files --run-time 2026-05-01T02:00"
    )
    assert_matches_sql(
        table("gold_daily_revenue").drop("calculated_at", "run_id"),
        plans_sql.MEDALLION_RUN,
        small_dir,
    )


def test_daily_tasks_as_separate_commands(run, table, odd_dir):
    run(
        f"daily-extract --source {odd_dir}/shop_exports.parquet --target shop --day 2026-07-05"
    )
    run("daily-transform --target shop --day 2026-07-05")
    run("daily-load --target shop --day 2026-07-05")
    assert_matches_sql(table("shop"), plans_sql.FULL_REFRESH_LOAD, odd_dir)


def test_consume_topic_and_track_sessions(run, table, odd_dir):
    run(f"consume --source {odd_dir}/order_messages.parquet --target cleaned")
    assert_matches_sql(
        table("cleaned").drop("trigger_no"), streaming_sql.STREAM_INGEST, odd_dir
    )
    run(
        f"track sessions --source {odd_dir}/order_messages.parquet --target activity --max-per-trigger 2"
    )
    assert_matches_sql(
        table("activity").drop("trigger_no"),
        streaming_sql.STREAM_ACTIVITY_SESSIONS,
        odd_dir,
    )


def test_source_with_mismatched_schema_is_rejected(run, small_dir):
    with pytest.raises(SchemaMismatchError, match="run_id"):
        run(
            f"load-runs --source {small_dir}/shop_exports.parquet --runs {small_dir}/load_runs.parquet"
        )


def test_reports_fail_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["reports", "--warehouse", f"{tmp_path}/mistyped"])


def test_run_query_by_name(spark, small_dir, tmp_path):
    main(["query", "revenue_by_city", "--data", small_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/revenue_by_city"),
        reports_sql.REVENUE_BY_CITY,
        small_dir,
    )


@pytest.mark.parametrize(
    "commands", ["refresh refresh merge load", "merge load refresh load merge"]
)
def test_jobs_sharing_silver_do_not_write_duplicate_versions(
    spark, run, table, small_dir, capsys, commands
):
    source_args = f"--source {small_dir}/order_feed.parquet"
    run_args = f"{source_args} --runs {small_dir}/load_runs.parquet"
    command_lines = {
        "refresh": f"refresh-gold {source_args}",
        "merge": f"merge-runs {run_args}",
        "load": f"load-runs {run_args}",
    }
    for command in commands.split():
        run(command_lines[command])
    versions = collect_tuples(
        table("silver_orders_clean_versions"), "run_id", "row_seq"
    )
    assert len(versions) == len(set(versions))

    run("reports")
    row_count, path = re.search(
        r"revenue_by_day: (\d+) rows in (.*)", capsys.readouterr().out
    ).groups()
    assert_matches_sql(spark.read.parquet(path), reports_sql.REVENUE_BY_DAY, small_dir)
    assert int(row_count) == spark.read.parquet(path).count() > 20


def test_publish_and_consume_round_trip(run, table, odd_dir, tmp_path):
    routing_args = "--partition-by run_id --order-by ingest_seq"
    main(
        f"publish --source {odd_dir}/order_feed.parquet --destination {tmp_path}/topic {routing_args}".split()
    )
    run(f"consume --source {tmp_path}/topic --target cleaned")
    assert_matches_sql(
        table("cleaned").drop("trigger_no", "batch_no"),
        streaming_sql.PUBLISH_AND_CONSUME,
        odd_dir,
    )


def test_score_and_reprocess_extract(run, table, odd_dir):
    source_args = f"--source {odd_dir}/order_feed.parquet"
    run(f"load-extract {source_args} --statuses pending")
    run("reprocess")
    for _ in range(2):
        run(f"score-extract {source_args} --label feed")
    accepted_counts = collect_tuples(
        table("dq_extract_report").where("rules = 'strict'"), "extract", "accepted_rows"
    )
    assert accepted_counts == [("feed", table("silver_orders_clean").count())]
