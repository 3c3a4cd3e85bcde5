"""Saved reports: a folder with one Spark SQL query per `.sql` file, written against the warehouse tables.

The tables are `bronze_orders_raw`, `silver_orders_clean`, `gold_daily_revenue` and `dq_orders_report`.
Silver and gold expose only the current row for each key.
"""

import logging
from collections.abc import Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from orderlake.support.files import Folder
from orderlake.support.parallel import run_concurrently
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.layers import open_layers

log = logging.getLogger(__name__)

STANDARD_REPORTS = Path(__file__).parent / "sql"


def run_reports(
    warehouse: Warehouse, folder: str | Path = STANDARD_REPORTS
) -> dict[str, DataFrame]:
    """Run every report in `folder` and return the results keyed by file stem, in file-name order.

    A `Path` refers to the local file system; a string may refer to any file system that Spark can access.
    """
    open_layers(warehouse)
    location = Folder(
        warehouse.spark,
        f"file:{folder.absolute()}" if isinstance(folder, Path) else folder,
    )
    if not location.exists():
        raise FileNotFoundError(f"there is no report folder at {location.path}")
    sql_files = {
        file.name.removesuffix(".sql"): file
        for file in location.files()
        if file.name.endswith(".sql")
    }
    if not sql_files:
        log.warning("no .sql files in %s", folder)
    catalog = warehouse.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(warehouse.database)
    try:
        return {
            name: warehouse.spark.sql(_strip_sql_terminator(file.read_text()))
            for name, file in sql_files.items()
        }
    finally:
        catalog.setCurrentDatabase(previous_database)


def deliver(reports: Mapping[str, DataFrame], folder: Folder) -> dict[str, DataFrame]:
    """Write each report's full result to a new Parquet folder `<folder>/<name>` and read the results back."""
    paths = {name: (folder / name).path for name in reports}
    run_concurrently(
        folder.spark,
        *[partial(df.write.parquet, paths[name]) for name, df in reports.items()],
    )
    return {
        name: folder.spark.read.schema(df.schema).parquet(paths[name])
        for name, df in reports.items()
    }


def run_standard_report(report_name: str, table_name: str, df: DataFrame) -> DataFrame:
    """Run a standard report, substituting `df` for its source table `table_name`."""
    query = _strip_sql_terminator(
        (STANDARD_REPORTS / f"{report_name}.sql").read_text(encoding="utf-8")
    )
    return df.sparkSession.sql(
        f"WITH {table_name} AS (SELECT * FROM {{rows}}) (\n{query}\n)", rows=df
    )


def _strip_sql_terminator(query: str) -> str:
    return query.rstrip("; \t\r\n")
