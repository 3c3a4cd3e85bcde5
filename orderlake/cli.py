"""Run an order warehouse job. A failed job reports its error and exits with a non-zero status."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.named_queries import discover_queries
from orderlake.operators.cleaning import RULE_SETS, Rules
from orderlake.plans import gold_refresh, live_orders, medallion, silver, snapshots
from orderlake.plans.daily_refresh import DailyRefresh
from orderlake.plans.reprocess import reprocess_bronze
from orderlake.quality.run_report import EXTRACT_QUALITY, append_extract_quality_reports
from orderlake.reports import saved
from orderlake.sources import order_files, topics
from orderlake.sources.datasets import read_validated_parquet
from orderlake.streaming import (
    feed_files,
    ingest,
    landing,
    order_state,
    timeouts,
    windows,
)
from orderlake.streaming.count_batches import DEFAULT_BATCH_SIZE
from orderlake.streaming.runner import StreamTarget
from orderlake.support.files import Folder
from orderlake.support.literals import create_single_column_df
from orderlake.warehouse.catalog import Warehouse
from orderlake.warehouse.layers import BRONZE, GOLD, SILVER

TOPIC_JOBS = {
    "bronze": landing.land_messages,
    "dead-letters": landing.divert_dead_letters,
    "distinct-records": landing.drop_repeats,
    "order-states": order_state.track_orders,
    "daily-revenue": order_state.track_daily_revenue,
    "city-hours": windows.track_city_hours,
    "quality": windows.track_quality,
    "sessions": windows.track_sessions,
    "overdue-orders": timeouts.track_overdue_orders,
}


def load_extract(spark: SparkSession, args: Namespace) -> None:
    """Load one raw extract into bronze, silver, gold and the quality table."""
    extract = read_validated_parquet(spark, args.source, schemas.EXTRACT)
    warehouse = _build_warehouse(spark, args)
    medallion.load_extract(
        extract,
        warehouse,
        args.run_time,
        args.source_system,
        args.run_id,
        _build_rules(args),
    )


def load_runs(spark: SparkSession, args: Namespace) -> None:
    """Load all listed runs that the warehouse has not loaded yet."""
    feed = read_validated_parquet(spark, args.source, schemas.ORDER_FEED)
    runs = read_validated_parquet(spark, args.runs, schemas.LOAD_RUNS)
    medallion.load_runs(
        feed, runs, _build_warehouse(spark, args), _build_rules(args), args.log_sizes
    )


def reprocess(spark: SparkSession, args: Namespace) -> None:
    """Reprocess bronze into silver and gold with different cleaning rules, and report each day before and after."""
    warehouse = _build_warehouse(spark, args)
    _write_results(
        {"reprocessed_days": reprocess_bronze(warehouse, _build_rules(args))},
        args,
        warehouse.folder,
    )


def score_extract(spark: SparkSession, args: Namespace) -> None:
    """Score a raw order extract against each rule set and append the reports to the quality history table."""
    history = _build_warehouse(spark, args).table(EXTRACT_QUALITY)
    append_extract_quality_reports(
        spark.read.parquet(args.source), F.lit(args.label), RULE_SETS, history
    )


def ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest a folder of CSV or JSON Lines files into the typed raw orders table."""
    order_files.ingest_order_files(
        {args.source: args.format}, _build_warehouse(spark, args)
    )


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Import the row versions of an exported silver table into this warehouse's silver table."""
    history = read_validated_parquet(spark, args.source, schemas.SILVER_HISTORY)
    silver.import_history(history, _build_warehouse(spark, args).table(SILVER))


def merge_runs(spark: SparkSession, args: Namespace) -> None:
    """Upsert the listed runs into silver only."""
    feed = read_validated_parquet(spark, args.source, schemas.ORDER_FEED)
    runs = read_validated_parquet(spark, args.runs, schemas.LOAD_RUNS)
    silver.merge_runs(feed, runs, _build_warehouse(spark, args).table(SILVER))


def merge_with_deletes(spark: SparkSession, args: Namespace) -> None:
    """Apply a feed's corrections and cancellations to the live orders table."""
    warehouse = _build_warehouse(spark, args)
    if args.history:
        live_orders.initialize_from_history(
            read_validated_parquet(spark, args.history, schemas.SILVER_HISTORY),
            warehouse,
        )
    live_orders.merge_with_deletes(
        read_validated_parquet(spark, args.source, schemas.ORDER_FEED), warehouse
    )


def refresh_gold(spark: SparkSession, args: Namespace) -> None:
    """Merge a feed into silver and recompute daily revenue for the affected dates."""
    warehouse = _build_warehouse(spark, args)
    silver_table = warehouse.table(SILVER)
    gold_table = warehouse.table(gold_refresh.GOLD_FROM_SILVER)
    if gold_table.read().isEmpty():
        gold_refresh.rebuild_gold(silver_table, gold_table)
    gold_refresh.merge_and_refresh(
        read_validated_parquet(spark, args.source, schemas.ORDER_FEED),
        silver_table,
        gold_table,
    )


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back runs in silver, restoring the versions they replaced from bronze."""
    warehouse = _build_warehouse(spark, args)
    bronze_df = warehouse.table(BRONZE).read()
    runs = (
        create_single_column_df(spark, "run_id", args.run_ids)
        if args.run_ids
        else silver.find_low_quality_runs(bronze_df)
    )
    silver.mark_runs_for_rollback(runs, warehouse)
    _write_results(
        {"rollbacks": silver.roll_back(bronze_df, warehouse, _build_rules(args))},
        args,
        warehouse.folder,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Remove superseded versions from silver and gold."""
    warehouse = _build_warehouse(spark, args)
    for spec in (SILVER, GOLD):
        warehouse.table(spec).compact()


def full_refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite all rows of the target with each shop export in sequence."""
    exports = read_validated_parquet(spark, args.source, schemas.SHOP_EXPORTS)
    snapshots.refresh_from_exports(exports, _build_warehouse(spark, args), args.target)


def replace_table(spark: SparkSession, args: Namespace) -> None:
    """Replace the schema and rows of the target with the shop's cleaned order listing."""
    pages = read_validated_parquet(spark, args.source, schemas.SHOP_API_PAGES)
    snapshots.replace_from_listing(pages, _build_warehouse(spark, args), args.target)


def daily_extract(spark: SparkSession, args: Namespace) -> None:
    """First task of the daily refresh: store the day's raw export."""
    exports = read_validated_parquet(spark, args.source, schemas.SHOP_EXPORTS)
    DailyRefresh(_build_warehouse(spark, args), args.target).extract(exports, args.day)


def daily_transform(spark: SparkSession, args: Namespace) -> None:
    """Second task of the daily refresh: clean the stored export."""
    DailyRefresh(_build_warehouse(spark, args), args.target).transform(args.day)


def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Third task of the daily refresh: overwrite all rows of the target and log the outcome."""
    DailyRefresh(_build_warehouse(spark, args), args.target).load(args.day)


def reports(spark: SparkSession, args: Namespace) -> None:
    """Run every saved SQL report in a folder, in file-name order."""
    warehouse = Warehouse(spark, args.warehouse, args.database, read_only=True)
    _write_results(saved.run_reports(warehouse, args.folder), args, warehouse.folder)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of orders as JSON messages."""
    orders = spark.read.parquet(args.source)
    topic = _resolve_topic(args.destination, args)
    topics.publish(
        orders, topic, partition_by=args.partition_by, order_by=args.order_by
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the order topic in batches and append the cleaned records to the target."""
    job = ingest.ingest_without_waiting if args.no_wait else ingest.ingest_full_batches
    job(
        _read_message_stream(spark, args),
        _build_stream_target(spark, args),
        args.batch_size,
    )


def track(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that maintains one of the tables derived from the order topic."""
    TOPIC_JOBS[args.job](
        _read_message_stream(spark, args), _build_stream_target(spark, args)
    )


def track_silver(spark: SparkSession, args: Namespace) -> None:
    """Keep a silver table up to date as raw order files land in a folder."""
    feed = feed_files.watch_feed(spark, args.source, args.max_per_trigger)
    feed_files.track_silver(feed, _build_stream_target(spark, args))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result_df = discover_queries()[args.name](spark, args.data)
    _write_results(
        {args.name: result_df},
        args,
        Folder(spark, spark.conf.get("spark.sql.warehouse.dir")),
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTIONS = {
    "job": {"choices": TOPIC_JOBS},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--batch-size": {"type": int, "default": DEFAULT_BATCH_SIZE},
    "--data": {"required": True, "help": "folder that holds the input tables"},
    "--database": {"help": "name in the catalog; derived from the location by default"},
    "--day": {"required": True, "type": date.fromisoformat, "help": "export date"},
    "--destination": {"required": True, "help": "folder, or topic if --kafka is given"},
    "--every": {
        "help": "keep running with this trigger interval, such as '30 seconds'"
    },
    "--folder": {"default": saved.STANDARD_REPORTS, "help": "folder of .sql files"},
    "--format": {"required": True, "choices": order_files.FORMAT_OPTIONS},
    "--history": {"help": "exported silver table to start afresh from"},
    "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "--label": {"required": True, "help": "name of the extract in the history"},
    "--log-sizes": {
        "action": "store_true",
        "help": "also log each layer's size, which reads all of silver's keys",
    },
    "--max-bytes": {
        "type": int,
        "help": "bound a folder's triggers by bytes instead of files",
    },
    "--max-per-trigger": {
        "type": int,
        "help": "messages of a topic, or files of a folder",
    },
    "--no-wait": {"action": "store_true", "help": "write incomplete batches too"},
    "--order-by": {
        "nargs": "+",
        "default": (),
        "help": "columns that order the messages of a partition",
    },
    "--output": {
        "help": "folder for the full results, one Parquet folder each; by default a new one under _results"
    },
    "--partition-by": {
        "help": "integer column that names each message's partition in a folder"
    },
    "--rules": {"choices": RULE_SETS, "default": "strict"},
    "--run-id": {"type": int},
    "--run-ids": {
        "type": int,
        "nargs": "+",
        "help": "by default, runs with under 30 percent accepted",
    },
    "--run-time": {
        "type": _instant,
        "help": "ISO timestamp, in UTC unless it says otherwise",
    },
    "--runs": {"required": True, "help": "Parquet table of load runs"},
    "--source": {
        "required": True,
        "help": "input file or folder, or topic if --kafka is given",
    },
    "--source-system": {},
    "--statuses": {
        "nargs": "+",
        "help": "statuses to accept instead of those of the rules",
    },
    "--target": {"required": True, "help": "table name"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
}
LOAD_OPTIONS = "--source --warehouse --database"
STREAMING_OPTIONS = f"{LOAD_OPTIONS} --target --every --max-per-trigger"
COMMANDS: dict[Callable[[SparkSession, Namespace], None], str] = {
    load_extract: f"{LOAD_OPTIONS} --run-time --run-id --source-system --rules --statuses",
    load_runs: f"{LOAD_OPTIONS} --runs --rules --statuses --log-sizes",
    reprocess: "--warehouse --database --rules --statuses --output",
    score_extract: f"{LOAD_OPTIONS} --label",
    ingest_files: f"{LOAD_OPTIONS} --format",
    import_history: LOAD_OPTIONS,
    merge_runs: f"{LOAD_OPTIONS} --runs",
    merge_with_deletes: f"{LOAD_OPTIONS} --history",
    refresh_gold: LOAD_OPTIONS,
    roll_back: "--warehouse --database --run-ids --rules --statuses --output",
    compact: "--warehouse --database",
    full_refresh: f"{LOAD_OPTIONS} --target",
    replace_table: f"{LOAD_OPTIONS} --target",
    daily_extract: f"{LOAD_OPTIONS} --target --day",
    daily_transform: "--warehouse --database --target --day",
    daily_load: "--warehouse --database --target --day",
    reports: "--warehouse --database --folder --output",
    publish: "--source --destination --kafka --partition-by --order-by",
    consume: f"{STREAMING_OPTIONS} --kafka --max-bytes --batch-size --no-wait",
    track: f"job {STREAMING_OPTIONS} --kafka --max-bytes",
    track_silver: STREAMING_OPTIONS,
    query: "name --data --output",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    args.run(SparkSession.builder.appName("orderlake").getOrCreate(), args)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _build_rules(args: Namespace) -> Rules:
    rules = RULE_SETS[args.rules]
    return replace(rules, statuses=tuple(args.statuses or rules.statuses))


def _write_results(
    results: dict[str, DataFrame], args: Namespace, base_dir: Folder
) -> None:
    """Write each result in full and print its row count and output path."""
    output_dir = (
        Folder(base_dir.spark, args.output)
        if args.output
        else (base_dir / "_results").new_subfolder(args.run.__name__)
    )
    for name, result_df in saved.deliver(results, output_dir).items():
        print(f"{name}: {result_df.count()} rows in {(output_dir / name).path}")


def _resolve_topic(name: str, args: Namespace) -> topics.KafkaTopic | str:
    return topics.KafkaTopic(args.kafka, name) if args.kafka else name


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return topics.subscribe(
        spark, _resolve_topic(args.source, args), args.max_per_trigger, args.max_bytes
    )


def _build_stream_target(spark: SparkSession, args: Namespace) -> StreamTarget:
    return StreamTarget(_build_warehouse(spark, args), args.target, args.every)
