"""Registry of the runs that a warehouse has started loading, used to detect run id conflicts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.runs import DEFAULT_SOURCE_SYSTEM, source_system_or_default
from orderlake.schemas import BOOLEAN, LOAD_RUNS, columns
from orderlake.warehouse.tables import Table, TableSpec

# `by_clock` is true if the run id was generated from the start timestamp rather than supplied explicitly.
RUN_REGISTRY = TableSpec(
    "run_register",
    columns(LOAD_RUNS, by_clock=BOOLEAN),
    key=("run_id",),
    rebalance=False,
)


class RunConflictError(ValueError):
    """Raised when loading a run would skip its rows or order them incorrectly relative to earlier runs."""


def resolve_timestamp_run_id(
    registry: Table, run_time: datetime, source_system: str | None
) -> int:
    """Return the id registered for this timestamp and source, or the first unused id from its epoch microseconds."""
    run_id = (run_time.astimezone(UTC) - datetime.fromtimestamp(0, UTC)) // timedelta(
        microseconds=1
    )
    is_same_run = (F.col("started_at") == run_time) & (
        source_system_or_default() == (source_system or DEFAULT_SOURCE_SYSTEM)
    )
    while not registry.lacks((F.col("run_id") == run_id) & ~is_same_run):
        run_id += 1
    return run_id


def register_runs(runs: DataFrame, registry: Table, by_clock: bool) -> None:
    """Add new runs to the registry.

    Raises `RunConflictError` if an id is already registered with a different timestamp or source, or if
    explicit and timestamp-based ids would be mixed.
    """
    registered_runs = registry.read()
    if registry.has_files():
        if not registry.lacks(F.col("by_clock") != by_clock):
            incoming_kind, existing_kind = (
                ("without", "with") if by_clock else ("with", "without")
            )
            raise RunConflictError(
                f"a run {incoming_kind} an id cannot be ranked against this warehouse's runs {existing_kind} ids"
            )
        metadata = F.struct("started_at", source_system_or_default())
        matched_runs = runs.select("run_id", metadata.alias("given")).join(
            registered_runs.select("run_id", metadata.alias("known")), "run_id"
        )
        if conflict := matched_runs.where(F.col("given") != F.col("known")).first():
            raise RunConflictError(
                f"run {conflict.run_id} is known as {tuple(conflict.known)}, not as {tuple(conflict.given)}"
            )
    registry.append_missing(
        runs.withColumn("by_clock", F.lit(by_clock)), F.lit(True), skip_if_none=True
    )
