"""Tests for the snapshot jobs that overwrite the shop's clean orders table."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from orderlake.plans import snapshots
from orderlake.plans.daily_refresh import DailyRefresh
from orderlake.schemas import SHOP_API_PAGES, SHOP_EXPORTS
from orderlake.sources.exports import filter_by_export_date
from tests.helpers import create_df, stopped_at_write, collect_tuples

FIRST, SECOND, THIRD = (date(2026, 7, day) for day in (1, 2, 3))


@pytest.fixture
def exports(spark):
    rows = [
        (FIRST, 1, "Oslo", 10.0, "completed", "2026-05-31"),
        (FIRST, 2, "Oslo", 10.0, "completed", None),
        (SECOND, 3, "", 20.006, "completed", "2026-06-01"),
        (SECOND, 3, "Lima", 99.0, "completed", "2026-06-01"),
        (SECOND, 4, "Lima", 5.0, "completed", "2026-06-31"),
        (SECOND, 5, "Lima", 5.0, "pending", "soon"),
        (THIRD, 6, "Lima", 5.0, "cancelled", "2026-06-02"),
    ]
    return create_df(spark, SHOP_EXPORTS, [(seq, *row) for seq, row in enumerate(rows)])


@pytest.mark.usefixtures("unusual_session")
def test_full_refresh_overwrites_rows_and_preserves_table_definition(
    spark, warehouse, exports
):
    table_name = f"{warehouse.database}.orders_clean"
    snapshots.full_refresh(filter_by_export_date(exports, FIRST), warehouse)
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (team = 'shop')")

    for _ in range(2):
        counts = snapshots.full_refresh(
            filter_by_export_date(exports, SECOND), warehouse
        )
        assert (counts.before, counts.after, counts.dropped, counts.quarantined) == (
            4,
            1,
            3,
            1,
        )
        assert collect_tuples(spark.table(table_name)) == [
            (3, "", 20.01, "completed", date(2026, 6, 1), 22.41, "2026-06")
        ]
        assert collect_tuples(
            spark.table(f"{table_name}_bad_dates"), "order_id", "order_date"
        ) == [(4, "2026-06-31")]

    snapshots.full_refresh(filter_by_export_date(exports, THIRD), warehouse)
    assert spark.table(table_name).isEmpty()
    assert ("team", "shop") in collect_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table_name}")
    )


def test_full_refresh_propagates_write_failure(warehouse, exports):
    with stopped_at_write("orders_clean"):
        snapshots.full_refresh(filter_by_export_date(exports, FIRST), warehouse)


def test_full_refresh_rejects_multiple_exports(warehouse, exports):
    for mixed_df in (exports, exports.withColumn("order_id", F.lit(1))):
        with pytest.raises(ValueError, match="one export"):
            snapshots.full_refresh(mixed_df, warehouse)


def test_failed_replacement_raises_and_preserves_existing_table(spark, warehouse):
    warehouse.replace_table("listed", spark.range(5))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace_table(
            "listed",
            spark.range(9).select(F.raise_error("disk full").cast("string").alias("x")),
        )
    assert spark.table(f"{warehouse.database}.listed").count() == 5
    assert spark.read.parquet(f"{warehouse.folder.path}/listed").columns == ["id"]


def test_api_listing_replaces_table_with_different_schema(spark, warehouse):
    # The second response body is deliberately truncated.
    order = '{"order_id": 1, "city": "Oslo", "amount": 10, "status": "completed", "order_date": "2026-06-01"}'
    bodies = [f'[{{"order_id": 1, "amount": "ten"}}, {order}, {order}]', f"[{order}"]
    pages_df = create_df(
        spark,
        SHOP_API_PAGES,
        [(page, datetime.now(UTC), body) for page, body in enumerate(bodies)],
    )
    warehouse.replace_table("listed", spark.range(5))

    counts = snapshots.replace_from_listing(pages_df, warehouse, "listed")
    assert (counts.before, counts.after, counts.dropped, counts.quarantined) == (
        4,
        1,
        3,
        2,
    )
    table_name = f"{warehouse.database}.listed"
    assert collect_tuples(spark.table(table_name)) == [
        (1, "Oslo", 10.0, "completed", datetime(2026, 6, 1), 11.2, "2026-06")
    ]
    assert sorted(collect_tuples(spark.table(f"{table_name}_bad_records"))) == [
        (0, 1, "bad_record", '{"order_id":1,"amount":"ten"}'),
        (1, 0, "bad_page", bodies[1]),
    ]


def test_daily_tasks_restart_from_staged_input(spark, warehouse, exports):
    DailyRefresh(warehouse).extract(exports, SECOND)
    failing_df = exports.withColumn(
        "city", F.raise_error("source went away").cast("string")
    )
    with pytest.raises(Exception, match="source went away"):
        DailyRefresh(warehouse).extract(failing_df, SECOND)
    DailyRefresh(warehouse).transform(SECOND)
    with stopped_at_write("orders_clean", after_writing=True):
        DailyRefresh(warehouse).load(SECOND)

    for _ in range(2):
        DailyRefresh(warehouse).load(SECOND)
        assert collect_tuples(DailyRefresh(warehouse).outcomes()) == [
            (SECOND, 4, 3, 1, 1, 22.41)
        ]
        assert collect_tuples(
            spark.table(f"{warehouse.database}.orders_clean"), "order_date"
        ) == [(date(2026, 6, 1),)]


def test_task_raises_when_upstream_task_has_not_run(warehouse, exports):
    DailyRefresh(warehouse).extract(exports, FIRST)
    with pytest.raises(FileNotFoundError, match="transform"):
        DailyRefresh(warehouse).load(FIRST)


def test_extract_raises_when_export_is_missing(warehouse, exports):
    with pytest.raises(LookupError):
        DailyRefresh(warehouse).extract(exports, date(2026, 7, 9))
