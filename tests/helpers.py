"""Test helpers to build small inputs, run DuckDB SQL, compare results and inject job failures."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.sources.datasets import TABLES
from orderlake.warehouse.tables import Table


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_table(path: Path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def collect_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as tuples in row order, optionally selecting only `columns`."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*[table[name].to_pylist() for name in columns or table.column_names])
    )


def sort_rows(rows):
    """Sort rows with nulls first, comparing doubles last because they may differ in the last digit."""

    def sort_key(row):
        values = [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]
        return [
            (not_null, 0 if isinstance(value, float) else value)
            for not_null, value in values
        ] + values

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two lists contain the same rows, ignoring order and comparing floats approximately."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-12, abs=0) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_matches_sql(df, sql: str, data_dir: str):
    actual = df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def list_data_files(folder) -> set[Path]:
    return set(Path(str(folder).removeprefix("file:")).rglob("*.parquet"))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at_write(table_name: str, after_writing: bool = False):
    """Inject a failure just before or just after a write to `table_name`, and assert that the job raises it."""

    def inject_failure(write):
        def failing_write(table, *args, **kwargs):
            if table.spec.name != table_name or after_writing:
                write(table, *args, **kwargs)
            if table.spec.name == table_name:
                raise Stopped(f"Stopped at {table_name}")

        return failing_write

    patched_writes = patch.multiple(
        Table,
        _insert=inject_failure(Table._insert),
        publish=inject_failure(Table.publish),
    )
    with patched_writes, pytest.raises(Exception, match="Stopped at"):
        yield
