"""Tests for running a directory of SQL reports."""

import pytest

from orderlake.reports import saved
from orderlake.support.files import Folder
from tests.helpers import collect_tuples


def test_reports_run_in_filename_order_and_export_all_rows(spark, warehouse, tmp_path):
    files = {
        "b_many.sql": "SELECT id, '{;}' AS text FROM range(5000) ;\n\n",
        "a_none.sql": "SELECT city FROM silver_orders_clean -- no rows yet",
        "notes.txt": "not a report",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    exported_reports = saved.deliver(
        saved.run_reports(warehouse, tmp_path), Folder(spark, str(tmp_path / "out"))
    )
    assert [(name, df.count()) for name, df in exported_reports.items()] == [
        ("a_none", 0),
        ("b_many", 5000),
    ]
    assert spark.read.parquet(str(tmp_path / "out" / "b_many")).first().text == "{;}"
    assert spark.catalog.currentDatabase() == "default"


def test_empty_report_directory_returns_no_results(spark, warehouse, tmp_path):
    assert (
        saved.deliver(
            saved.run_reports(warehouse, tmp_path), Folder(spark, str(tmp_path / "out"))
        )
        == {}
    )


def test_standard_reports_run_on_empty_warehouse(warehouse):
    results = {
        name: collect_tuples(df) for name, df in saved.run_reports(warehouse).items()
    }
    assert results == {
        "latest_data_quality_report": [],
        "raw_data_quality_overview": [(0, 0, 0, 0, 0)],
        "revenue_by_city": [],
        "revenue_by_day": [],
    }


def test_run_reports_accepts_uri_and_rejects_missing_directory(warehouse, tmp_path):
    assert list(
        saved.run_reports(warehouse, f"file://{saved.STANDARD_REPORTS}")
    ) == list(saved.run_reports(warehouse))
    with pytest.raises(FileNotFoundError):
        saved.run_reports(warehouse, tmp_path / "mistyped")
