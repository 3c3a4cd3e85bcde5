"""Manage a warehouse: a folder of tables registered as a database in the Spark catalog."""

import hashlib
import logging
import re

from pyspark.sql import DataFrame, SparkSession

from orderlake.support.files import Folder
from orderlake.support.scratch import create_scratch_folder
from orderlake.warehouse.tables import DELETED_COLUMN, Table, TableSpec

log = logging.getLogger(__name__)


class Warehouse:
    """A collection of tables stored under `location`.

    The files are the source of truth: a session without a persistent metastore re-registers tables when it
    opens them. The database name defaults to one derived from the location. A `read_only` warehouse must
    already exist and never resumes an unfinished rewrite, since another job may still be running it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        read_only: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, location).absolute()
        self.read_only = read_only
        if read_only and not self.folder.exists():
            raise FileNotFoundError(f"there is no warehouse at {self.folder.path}")
        digest = hashlib.sha256(self.folder.path.encode()).hexdigest()
        self.database = _checked(database or f"orders_{digest[:16]}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :path",
            {"path": self.folder.path},
        )

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if it does not exist. An existing definition is left unchanged.

        A versioned table is stored as `<name>_versions`, and `<name>` is a view of its current rows.
        """
        physical_name = _checked(f"{spec.name}_versions" if spec.version else spec.name)
        folder = self.folder / physical_name
        rewrites_folder = self.folder / "_rewrites" / physical_name
        table = Table(
            self.spark,
            spec,
            f"{self.database}.{physical_name}",
            folder,
            rewrites_folder,
        )
        self._register(table)
        if spec.version:
            self._create_view_of_current_rows(table)
        for rewrite in table.unfinished_rewrites():
            if self.read_only:
                raise RuntimeError(
                    f"{table.name} is being rewritten from {rewrite.path} and may lack rows"
                )
            log.warning(
                "finishing the interrupted rewrite %s, which can be deleted afterwards",
                rewrite.path,
            )
            table.publish(rewrite)
        return table

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's schema and data with `df` and return the new table.

        The old table stays in place until all new files are staged, so the swap only has to move files.
        """
        qualified_name = f"{self.database}.{_checked(name)}"
        folder = self.folder / name
        staging_folder = (self.folder / "_replacements").new_subfolder(name)
        try:
            df.write.parquet(staging_folder.path, mode="append")
        except Exception:
            staging_folder.remove()
            raise
        empty_df = (
            self.spark.read.schema(df.schema).parquet(staging_folder.path).limit(0)
        )
        empty_df.write.saveAsTable(
            qualified_name, format="parquet", mode="overwrite", path=folder.path
        )
        staging_folder.hand_over(folder)
        staging_folder.remove()
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def _register(self, table: Table) -> None:
        spec = table.spec
        folder = table.folder
        has_files = table.has_files()
        folder.create()
        schema_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in spec.schema
        )
        partition_clause = (
            f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} ({schema_ddl}) USING parquet {partition_clause} LOCATION :path",
            {"path": folder.path},
        )
        # The catalog may be missing files from another session or from a write killed just before completion.
        if has_files:
            table.refresh()

    def _create_view_of_current_rows(self, table: Table) -> None:
        spec = table.spec
        version_ordering = ", ".join(f"{name} DESC NULLS LAST" for name in spec.version)
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {self.database}.{spec.name} AS
            SELECT {", ".join(name for name in spec.schema.names if name != DELETED_COLUMN)}
            FROM (
                SELECT *, row_number() OVER (PARTITION BY {", ".join(spec.key)} ORDER BY {version_ordering}) AS age
                FROM {table.name}
            )
            WHERE age = 1 {f"AND NOT {DELETED_COLUMN}" if spec.takes_deletes else ""}
        """)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch storage. It is deleted when the application exits."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path)


def _checked(name: str) -> str:
    """Validate and return `name`. It is used in SQL and folder paths, so it must be a plain identifier."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name made of lower-case letters, digits and underscores"
        )
    return name
