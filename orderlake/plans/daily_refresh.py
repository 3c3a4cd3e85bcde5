"""Daily full refresh, split into extract, transform and load tasks that a scheduler can run and retry separately.

Each task stages its output for the next one. Every attempt writes to a new folder and adds a completion marker,
so a failed attempt is never read and never corrupts the output of an earlier one.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.dates import format_iso_date
from orderlake.functions.money import exact_sum
from orderlake.operators.cleaning import LENIENT, deduplicate_and_filter
from orderlake.plans.snapshots import CLEAN_ORDERS, to_clean_orders
from orderlake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    SHOP_EXPORTS,
    SHOP_RECORD,
    TAX_AND_MONTH,
    TIMESTAMP,
    columns,
)
from orderlake.sources.exports import list_export_dates, filter_by_export_date
from orderlake.support.files import Folder
from orderlake.support.parallel import run_concurrently
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.tables import Table, TableSpec

FINISHED = "FINISHED"
CLEAN_RECORDS = columns(SHOP_RECORD, TAX_AND_MONTH)
REFRESH_LOG = TableSpec(
    "refresh_log",
    columns(
        export_date=DATE,
        extracted_rows=BIGINT,
        dropped_rows=BIGINT,
        table_rows=BIGINT,
        table_months=BIGINT,
        taxed_total=DOUBLE,
        logged_at=TIMESTAMP,
    ),
    key=("export_date",),
    version=("logged_at",),
)


@dataclass(frozen=True)
class DailyRefresh:
    """ETL tasks that fully refresh one target table."""

    warehouse: Warehouse
    target: str = CLEAN_ORDERS.name

    def extract(self, exports: DataFrame, day: date) -> None:
        """Stage the day's raw export. Raises `LookupError` if there is none, to avoid emptying the target."""
        export = filter_by_export_date(exports, day)
        if export.isEmpty():
            raise LookupError(f"there is no export of {day}")
        self._hand_over(export, day, "extract")

    def transform(self, day: date) -> None:
        """Clean the staged raw records using the lenient rules, and stage the result with ISO date strings."""
        orders = to_clean_orders(
            deduplicate_and_filter(
                self._take_over(day, "extract", SHOP_EXPORTS), LENIENT
            )
        )
        self._hand_over(
            orders.withColumn("order_date", format_iso_date(F.col("order_date"))),
            day,
            "transform",
        )

    def load(self, day: date) -> None:
        """Overwrite the target with the staged clean records, and upsert load metrics into the refresh log."""
        orders = self._take_over(day, "transform", CLEAN_RECORDS)
        extracted_rows = F.lit(self._take_over(day, "extract", SHOP_EXPORTS).count())
        table = self.warehouse.table(CLEAN_ORDERS.named(self.target))
        table.replace_all(
            orders.withColumn("order_date", F.col("order_date").cast("date"))
        )

        monthly_totals = (
            table.read()
            .groupBy("month")
            .agg(
                F.count("*").alias("orders"),
                exact_sum(F.col("amount_with_tax")).alias("taxed"),
            )
        )
        table_rows = F.zeroifnull(F.sum("orders"))
        load_metrics = monthly_totals.agg(
            F.lit(day).alias("export_date"),
            extracted_rows.alias("extracted_rows"),
            (extracted_rows - table_rows).alias("dropped_rows"),
            table_rows.alias("table_rows"),
            F.count("month").alias("table_months"),
            F.zeroifnull(F.sum("taxed")).cast("double").alias("taxed_total"),
        )
        self._log().upsert(load_metrics, logged_at=F.current_timestamp())

    def catch_up(self, exports: DataFrame) -> None:
        """Backfill all exports: extract and transform the days concurrently, then load them oldest first."""

        def extract_and_transform(day: date) -> None:
            self.extract(exports, day)
            self.transform(day)

        export_dates = list_export_dates(exports)
        run_concurrently(
            self.warehouse.spark,
            *[partial(extract_and_transform, day) for day in export_dates],
        )
        for day in export_dates:
            self.load(day)

    def outcomes(self) -> DataFrame:
        """Return the metrics from the latest load of each export date."""
        return self._log().current().drop("logged_at")

    def _log(self) -> Table:
        return self.warehouse.table(
            REFRESH_LOG.named(f"{self.target}_{REFRESH_LOG.name}")
        )

    def _attempts(self, day: date, task: str) -> Folder:
        return self.warehouse.folder / "_tasks" / self.target / day.isoformat() / task

    def _hand_over(self, df: DataFrame, day: date, task: str) -> None:
        attempt_dir = self._attempts(day, task).new_subfolder("attempt")
        df.write.parquet((attempt_dir / "rows").path)
        attempt_dir.mark(FINISHED)

    def _take_over(self, day: date, task: str, schema: StructType) -> DataFrame:
        for attempt_dir in reversed(self._attempts(day, task).subfolders()):
            if attempt_dir.is_marked(FINISHED):
                return self.warehouse.spark.read.schema(schema).parquet(
                    (attempt_dir / "rows").path
                )
        raise FileNotFoundError(f"the {task} task of {day} has not finished")
