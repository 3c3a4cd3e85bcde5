"""Order change history derived from consecutive raw records or exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.orders import KNOWN_STATUSES, amount_nan_to_null, has_status
from orderlake.operators.dedup import first_per_key
from orderlake.operators.ordered_groups import (
    OrderedGroups,
    next_row_struct,
    group_size,
    position,
    previous_non_null,
)
from orderlake.operators.runs import inner_join_run_metadata, join_run_metadata
from orderlake.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    ORDER_VALUE_COLUMNS,
    STRING,
    TIMESTAMP,
    columns,
)
from orderlake.warehouse.tables import TableSpec

MICROSECONDS_PER_HOUR = 3_600_000_000

ORDER_VERSIONS = TableSpec(
    "order_history",
    columns(
        order_id=BIGINT,
        version=BIGINT,
        customer_id=BIGINT,
        order_date=DATE,
        city=STRING,
        amount=DOUBLE,
        status=STRING,
        row_count=BIGINT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    key=("order_id", "version"),
    sort_by=("order_id",),
    rebalance=False,
)


def order_versions(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order, with each version's raw row count and validity period.

    Consecutive records with identical values form one version. It is valid from the start of the run that
    loaded it until the start of the run that loaded the next version.
    """
    records = join_run_metadata(
        feed.where(F.col("order_id").isNotNull()), runs
    ).withColumn("amount", amount_nan_to_null())
    order_values = F.struct(*ORDER_VALUE_COLUMNS)
    versions = (
        OrderedGroups.of(
            records, ["order_id"], ["ingest_seq"], like=feed, store_hot=True
        )
        .with_columns(
            before=previous_non_null(order_values),
            record_no=position(),
            records=group_size(),
        )
        .where(~F.col("before").eqNullSafe(order_values))
        .with_columns(
            version=position(), successor=next_row_struct("record_no", "started_at")
        )
    )
    return versions.rows.select(
        "order_id",
        "version",
        *ORDER_VALUE_COLUMNS,
        (
            F.coalesce("successor.record_no", F.col("records") + 1) - F.col("record_no")
        ).alias("row_count"),
        F.col("started_at").alias("valid_from"),
        F.col("successor.started_at").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
    )


def status_transitions(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Count transitions between order states and compute the mean hours spent in the source state.

    Statuses other than the three known ones map to 'other'. Durations are based on load run start times.
    """
    records = inner_join_run_metadata(
        feed.where(F.col("order_id").isNotNull()), runs
    ).withColumn(
        "state", F.when(has_status(*KNOWN_STATUSES), F.col("status")).otherwise("other")
    )
    transitions = (
        OrderedGroups.of(
            records, ["order_id"], ["ingest_seq"], like=feed, store_hot=True
        )
        .with_columns(from_state=previous_non_null(F.col("state")))
        .where(~F.col("from_state").eqNullSafe(F.col("state")))
        .with_columns(since=previous_non_null(F.col("started_at")))
        .rows.where(F.col("from_state").isNotNull())
    )
    elapsed_micros = (F.unix_micros("started_at") - F.unix_micros("since")).cast(
        "decimal(20,0)"
    )
    return transitions.groupBy("from_state", F.col("state").alias("to_state")).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("orders"),
        (
            F.sum(elapsed_micros).cast("double") / F.count("*") / MICROSECONDS_PER_HOUR
        ).alias("mean_hours"),
    )


def diff_exports(exports: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive full exports.

    Each export is deduplicated to the first row per order, without cleaning. Deletes carry the last known values.
    """
    value_columns = ("city", "amount", "status", "order_date")
    snapshots = first_per_key(
        exports.where(F.col("order_id").isNotNull()).withColumn(
            "amount", amount_nan_to_null()
        ),
        ["order_id", "export_date"],
        ["ingest_seq"],
    )
    export_dates = exports.agg(F.sort_array(F.collect_set("export_date"))).scalar()

    # An order has at most one row per export, which bounds the window partition size.
    order_window = Window.partitionBy("order_id").orderBy("export_no")
    export_no = F.col("export_no")
    order_values = F.struct(*value_columns)
    is_new = ~F.lag(export_no).over(order_window).eqNullSafe(export_no - 1)
    flagged_rows = snapshots.withColumn(
        "export_no", F.array_position(export_dates, F.col("export_date")).cast("int")
    ).withColumns(
        {
            "arrival": F.when(is_new, "insert").when(
                ~F.lag(order_values).over(order_window).eqNullSafe(order_values),
                "update",
            ),
            "leaves": ~F.lead(export_no).over(order_window).eqNullSafe(export_no + 1),
        }
    )
    events = F.array(
        F.struct(
            F.when(export_no > 1, F.col("export_date")).alias("export_date"),
            F.col("arrival").alias("change"),
        ),
        F.struct(
            F.get(export_dates, export_no).alias("export_date"),
            F.when(F.col("leaves"), "delete").alias("change"),
        ),
    )
    return (
        flagged_rows.select("order_id", *value_columns, events.alias("events"))
        .select("order_id", *value_columns, F.inline("events"))
        .dropna(subset=["export_date", "change"])
        .select("export_date", "order_id", "change", *value_columns)
    )
