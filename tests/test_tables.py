"""Tests for table layout, upserts, and recovery from interrupted writes without data loss."""

from dataclasses import replace
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.schemas import BIGINT, BOOLEAN, STRING, columns
from orderlake.support.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
)
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.tables import MANY_FILES, Table, TableSpec
from tests.helpers import (
    Stopped,
    assert_same_rows,
    list_data_files,
    create_df,
    collect_tuples,
    write_table,
)

ITEM_SCHEMA = columns(item=BIGINT, shelf=STRING, label=STRING)
UNVERSIONED_SPEC = TableSpec(
    "items", ITEM_SCHEMA, key=("item", "shelf"), partition_by="shelf", sort_by=("item",)
)
VERSIONED_SPEC = replace(
    UNVERSIONED_SPEC,
    schema=columns(ITEM_SCHEMA, revision=BIGINT, deleted=BOOLEAN),
    version=("revision",),
)


@pytest.fixture
def revised(spark, warehouse):
    """Versioned table: partition 'a' has a superseded row, 'b' and null only deleted rows, and 'c' no stale rows."""
    table = warehouse.table(VERSIONED_SPEC)
    initial_rows = [
        (1, "a", "old"),
        (None, "a", "no id"),
        (2, "b", "gone"),
        (3, None, "gone"),
        (4, "c", "untouched"),
    ]
    table.upsert(create_df(spark, ITEM_SCHEMA, initial_rows), revision=1)
    table.upsert(
        create_df(spark, ITEM_SCHEMA, [(1, "a", "new")]),
        replacing=table.current().where("item <= 3"),
        revision=2,
    )
    return table


CURRENT_ROWS = [(1, "a", "new", 2), (None, "a", "no id", 1), (4, "c", "untouched", 1)]


def test_dataframe_and_sql_reads_return_one_version_per_key(spark, warehouse, revised):
    assert revised.read().count() == 8
    assert_same_rows(collect_tuples(revised.current()), CURRENT_ROWS)
    assert_same_rows(
        collect_tuples(spark.table(f"{warehouse.database}.items")), CURRENT_ROWS
    )


def test_compaction_skips_clean_partitions_and_is_idempotent(warehouse, revised):
    clean_partition_files = list_data_files(
        f"{warehouse.folder.path}/items_versions/shelf=c"
    )
    revised.compact()
    files = list_data_files(warehouse.folder.path)
    assert_same_rows(collect_tuples(revised.read().drop("deleted")), CURRENT_ROWS)
    assert clean_partition_files < files and len(files) == 2
    revised.compact()
    assert list_data_files(warehouse.folder.path) == files


def test_compaction_runs_full_key_count_only_when_sample_is_inconclusive(
    spark, warehouse
):
    table = warehouse.table(VERSIONED_SPEC)
    initial_rows = [(item, shelf, "old") for shelf in "abc" for item in range(1_000)]
    table.upsert(create_df(spark, ITEM_SCHEMA, initial_rows), revision=1)
    table.upsert(
        create_df(spark, ITEM_SCHEMA, [*initial_rows[:1_000], (7, "b", "new")]),
        revision=2,
    )
    with patch.object(
        Table, "_rows_in", autospec=True, side_effect=Table._rows_in
    ) as rows_in_spy:
        table.compact()
    assert [sorted(call.args[1]) for call in rows_in_spy.call_args_list] == [
        ["b", "c"],
        ["a", "b"],
    ]
    assert table.read().count() == len(initial_rows)


def test_compaction_supports_unpartitioned_tables(spark, warehouse):
    table = warehouse.table(replace(VERSIONED_SPEC, partition_by=None))
    table.compact()
    for revision in (1, 2):
        table.upsert(
            create_df(spark, ITEM_SCHEMA, [(1, "a", "same"), (None, None, "no key")]),
            revision=revision,
        )
    table.compact()
    assert_same_rows(
        collect_tuples(table.read(), "item", "revision"), [(1, 2), (None, 2)]
    )


def test_tidy_up_compacts_only_bloated_partitions_and_retains_protected_versions(
    spark, revised
):
    for revision in (3, 4):
        revised.upsert(
            create_df(spark, ITEM_SCHEMA, [(1, "a", "again")]), revision=revision
        )
    revised.tidy_up(sparing=F.col("revision") == 4)
    assert_same_rows(
        collect_tuples(revised.read().where("shelf = 'a'"), "item", "revision"),
        [(None, 1), (1, 3), (1, 4)],
    )
    assert revised.read().where("shelf = 'b'").count() == 2


def test_tidy_up_merges_small_files_and_preserves_duplicate_rows(
    spark, warehouse, tmp_path
):
    for file_index in range(2 * MANY_FILES):
        write_table(
            tmp_path / f"warehouse/items/shelf=a/{file_index}.parquet",
            columns(item=BIGINT),
            [(file_index % 7,)],
        )
    table = warehouse.table(UNVERSIONED_SPEC)
    rows = collect_tuples(table.read())
    table.tidy_up(sparing=F.lit(False))
    assert_same_rows(collect_tuples(table.read()), rows)
    assert (len(rows), len(list_data_files(warehouse.folder.path))) == (
        2 * MANY_FILES,
        1,
    )


def test_rewrite_interrupted_after_partition_delete_recovers_on_open(
    spark, warehouse, revised
):
    def delete_partition_and_fail(table, _):
        table._empty_partition("a")
        raise Stopped

    with patch.object(Table, "publish", delete_partition_and_fail), pytest.raises(
        Stopped
    ):
        revised.compact()
    with pytest.raises(RuntimeError, match="being rewritten"):
        Warehouse(spark, warehouse.folder.path, read_only=True).table(VERSIONED_SPEC)

    reopened_table = warehouse.table(VERSIONED_SPEC)
    assert_same_rows(
        collect_tuples(reopened_table.read().drop("deleted")), CURRENT_ROWS
    )
    reopened_table.upsert(
        create_df(spark, ITEM_SCHEMA, [(9, "a", "later")]), revision=3
    )
    assert warehouse.table(VERSIONED_SPEC).current().count() == len(CURRENT_ROWS) + 1


def test_rewrite_interrupted_after_file_move_preserves_data(warehouse, revised):
    with patch.object(Table, "refresh", Mock(side_effect=Stopped)), pytest.raises(
        Stopped
    ):
        revised.compact()
    assert_same_rows(
        collect_tuples(warehouse.table(VERSIONED_SPEC).read().drop("deleted")),
        CURRENT_ROWS,
    )


def test_null_partition_of_numeric_column_can_be_rewritten_and_emptied(
    spark, warehouse
):
    numeric_schema = columns(item=BIGINT, shelf=BIGINT)
    table = warehouse.table(replace(UNVERSIONED_SPEC, schema=numeric_schema))
    table.append(create_df(spark, numeric_schema, [(1, None), (2, None), (3, 7)]))
    table.rewrite(table.read().where("item = 1"), [None])
    assert_same_rows(collect_tuples(table.read()), [(1, None), (3, 7)])
    table.replace_all(create_df(spark, numeric_schema, [(4, 8)]))
    assert (
        collect_tuples(table.read()) == [(4, 8)]
        and len(list_data_files(table.folder.path)) == 1
    )


def test_table_missing_from_catalog_is_recovered_from_existing_files(
    spark, warehouse, revised
):
    new_warehouse = Warehouse(
        spark, warehouse.folder.path, database=f"{warehouse.database}_anew"
    )
    assert_same_rows(
        collect_tuples(new_warehouse.table(VERSIONED_SPEC).current()), CURRENT_ROWS
    )


def test_files_are_partitioned_and_sorted(spark, warehouse):
    rows = [((i * 37) % 101, ["a", "b", None][i % 3], "x") for i in range(101)]
    warehouse.table(UNVERSIONED_SPEC).append(
        create_df(spark, ITEM_SCHEMA, rows).repartition(4)
    )
    files = list_data_files(warehouse.folder.path)
    assert sorted(file.parent.name for file in files) == [
        "shelf=__HIVE_DEFAULT_PARTITION__",
        "shelf=a",
        "shelf=b",
    ]
    for file in files:
        items = pq.ParquetFile(file).read()["item"].to_pylist()
        assert items == sorted(items)


def test_failed_overwrite_preserves_existing_rows(spark, warehouse):
    table = warehouse.table(UNVERSIONED_SPEC)
    old_rows = [(1, "a", "old"), (2, None, "old")]
    table.replace_all(create_df(spark, ITEM_SCHEMA, old_rows))
    new_df = create_df(spark, ITEM_SCHEMA, [(3, "a", "new")]).repartition(2)
    with pytest.raises(Exception, match="disk full"):
        table.replace_all(
            new_df.withColumn("label", F.raise_error("disk full").cast("string"))
        )
    assert_same_rows(collect_tuples(table.read()), old_rows)
    table.replace_all(new_df)
    assert collect_tuples(table.read()) == [(3, "a", "new")]


def test_append_missing_completes_partial_write(spark, warehouse):
    table = warehouse.table(UNVERSIONED_SPEC)
    rows = [(1, "a", "x"), (None, None, "x"), (3, "b", "x")]
    table.append(create_df(spark, ITEM_SCHEMA, rows[:2]))
    table.append_missing(create_df(spark, ITEM_SCHEMA, rows), F.col("label") == "x")
    assert_same_rows(collect_tuples(table.read()), rows)


def test_task_output_from_killed_write_is_not_committed_by_next_write(
    spark, warehouse, tmp_path
):
    orphan_file = (
        tmp_path
        / "warehouse/items/_temporary/0/task_202601010000_0001_m_000000/shelf=a/part.parquet"
    )
    write_table(orphan_file, columns(item=BIGINT, label=STRING), [(1, "x")])
    table = warehouse.table(UNVERSIONED_SPEC)
    table.append_missing(create_df(spark, ITEM_SCHEMA, [(1, "a", "x")]), F.lit(True))
    assert collect_tuples(table.read()) == [(1, "a", "x")]


def test_unregistered_partition_from_killed_write_is_discovered(
    spark, warehouse, tmp_path
):
    warehouse.table(UNVERSIONED_SPEC)
    write_table(
        tmp_path / "warehouse/items/shelf=a/part.parquet",
        columns(item=BIGINT, label=STRING),
        [(1, "x")],
    )
    table = warehouse.table(UNVERSIONED_SPEC)
    table.append_missing(
        create_df(spark, ITEM_SCHEMA, [(1, "a", "x"), (2, "a", "x")]), F.lit(True)
    )
    assert sorted(collect_tuples(table.read(), "item")) == [(1,), (2,)]


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "Ann's warehouse")).table(UNVERSIONED_SPEC)
    table.append(create_df(spark, ITEM_SCHEMA, [(1, "a", "x")]))
    assert (
        table.read().count() == len(list_data_files(tmp_path / "Ann's warehouse")) == 1
    )


@pytest.mark.parametrize("name", ["../outside", "a.b", "", "x; DROP TABLE y"])
def test_unsafe_table_names_are_rejected(spark, warehouse, name):
    # The malicious names are synthetic test inputs.
    with pytest.raises(ValueError):
        warehouse.replace_table(name, spark.range(1))
    with pytest.raises(ValueError):
        warehouse.table(UNVERSIONED_SPEC.named(name))


def test_scratch_tables_are_written_to_shared_checkpoint_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_folder.removeprefix("file:") in file for file in files)


def test_create_scratch_folder_raises_on_cluster_without_shared_folder():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(mock_spark, "rows")
