"""Cache and materialize intermediate results in a way that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.support.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a folder under the shared checkpoint directory. It is deleted when the application exits."""
    folder = Folder(spark, _get_checkpoint_dir(spark)).new_subfolder(prefix)
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    path = (create_scratch_folder(rows.sparkSession, prefix) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, at_once: bool = False) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost blocks are recomputed from the lineage.

    Set `at_once` to populate the cache eagerly, so concurrent actions do not each compute the rows.
    """
    rows.persist()
    try:
        if at_once:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
    return sc.getCheckpointDir()
