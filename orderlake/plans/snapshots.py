"""Jobs that rebuild the shop's clean orders table from a full snapshot of its orders."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import parse_iso_date
from orderlake.operators.cleaning import (
    LENIENT,
    clean_orders,
    apply_pricing,
    deduplicate_and_filter,
)
from orderlake.schemas import (
    BIGINT,
    INT,
    SHOP_EXPORTS,
    SHOP_ORDER,
    STRING,
    TAX_AND_MONTH,
    columns,
)
from orderlake.sources.api_pages import parse_page_records
from orderlake.sources.exports import bad_date, list_export_dates, filter_by_export_date
from orderlake.support.parallel import run_concurrently
from orderlake.support.scratch import cached
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.tables import Table, TableSpec

log = logging.getLogger(__name__)

CLEAN_ORDERS = TableSpec(
    "orders_clean",
    columns(SHOP_ORDER, TAX_AND_MONTH),
    key=("order_id",),
    partition_by="month",
    sort_by=("order_date", "city"),
)
BAD_DATES = TableSpec("bad_dates", SHOP_EXPORTS, key=("ingest_seq", "export_date"))
BAD_RECORDS = TableSpec(
    "bad_records",
    columns(page_id=BIGINT, position=INT, problem=STRING, text=STRING),
    key=("page_id", "position"),
)


@dataclass(frozen=True)
class RowCounts:
    """Row counts before and after cleaning. The dropped count includes quarantined rows."""

    before: int
    after: int
    quarantined: int

    @property
    def dropped(self) -> int:
        return self.before - self.after

    def __str__(self) -> str:
        return f"{self.before} rows before, {self.after} after, {self.dropped} dropped ({self.quarantined} quarantined)"


def full_refresh(
    export: DataFrame, warehouse: Warehouse, target: str = CLEAN_ORDERS.name
) -> RowCounts:
    """Overwrite `target` with a single export, cleaned under the lenient rules.

    The table definition is preserved, and an export with no clean rows leaves the table empty. Orders that
    pass the rules but have an unparsable date are quarantined in `<target>_bad_dates`. Write failures
    propagate to the caller.
    """
    table = warehouse.table(CLEAN_ORDERS.named(target))
    quarantine = warehouse.table(BAD_DATES.named(f"{target}_{BAD_DATES.name}"))
    with cached(deduplicate_and_filter(export, LENIENT)) as filtered_orders:
        (input_count, export_dates), (passed_count, quarantined_count) = (
            run_concurrently(
                warehouse.spark,
                export.agg(F.count("*"), F.collect_set("export_date")).first,
                filtered_orders.agg(F.count("*"), F.count_if(bad_date())).first,
            )
        )
        if len(export_dates) > 1:
            raise ValueError(f"expected one export, found {len(export_dates)}")
        writes = [lambda: table.replace_all(to_clean_orders(filtered_orders))]
        if quarantined_count:
            writes.append(
                lambda: quarantine.append_missing(
                    filtered_orders.where(bad_date()),
                    F.col("export_date").isin(export_dates),
                )
            )
        run_concurrently(warehouse.spark, *writes)
    counts = RowCounts(input_count, passed_count - quarantined_count, quarantined_count)
    log.info("%s: %s", table.name, counts)
    return counts


def refresh_from_exports(
    exports: DataFrame, warehouse: Warehouse, target: str = CLEAN_ORDERS.name
) -> Table:
    """Run `full_refresh` for each export, oldest first."""
    for export_date in list_export_dates(exports):
        full_refresh(filter_by_export_date(exports, export_date), warehouse, target)
    return warehouse.table(CLEAN_ORDERS.named(target))


def to_clean_orders(filtered_orders: DataFrame) -> DataFrame:
    """Convert deduplicated, filtered export rows to the clean orders schema, dropping rows with unparsable dates."""
    parsed_orders = filtered_orders.where(~bad_date()).withColumn(
        "order_date", parse_iso_date(F.col("order_date"))
    )
    return apply_pricing(parsed_orders, LENIENT).select(*CLEAN_ORDERS.schema.names)


def replace_from_listing(
    pages: DataFrame, warehouse: Warehouse, target: str
) -> RowCounts:
    """Overwrite the schema and data of `target` with the clean orders from one crawl of the order listing.

    Order dates are cast to `timestamp_ntz` at midnight. Invalid response bodies and elements are quarantined
    before cleaning in `<target>_bad_records`, which is also overwritten on each crawl.
    """
    quarantine = warehouse.table(BAD_RECORDS.named(f"{target}_{BAD_RECORDS.name}"))
    with cached(parse_page_records(pages)) as records:
        input_count, quarantined_count = records.agg(
            F.count("*"), F.count("problem")
        ).first()
        orders = (
            clean_orders(
                records.where(F.col("problem").isNull()),
                LENIENT,
                arrival=["page_id", "position"],
            )
            .withColumn("order_date", F.col("order_date").cast("timestamp_ntz"))
            .select(*CLEAN_ORDERS.schema.names)
        )
        output_count, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_table(target, orders).count(),
            lambda: quarantine.replace_all(records.where(F.col("problem").isNotNull())),
        )
    counts = RowCounts(input_count, output_count, quarantined_count)
    log.info("%s.%s: %s", warehouse.database, target, counts)
    return counts
