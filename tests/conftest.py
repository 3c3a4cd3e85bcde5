import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderlake.operators.hot_keys import MIN_SLICE_ROWS_SETTING
from orderlake.sources.datasets import TABLES
from orderlake.warehouse.catalog import Warehouse
from tests.helpers import settings, write_table
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables().items():
        for part in range(3):
            write_table(
                folder / f"{name}.parquet" / f"part-{part}.parquet",
                TABLES[name],
                rows[part::3],
            )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        write_table(folder / f"{name}.parquet", schema, [])
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths for large data: sliced windows and salted shuffle joins."""
    with settings(
        spark,
        {MIN_SLICE_ROWS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def unusual_session(spark):
    """Apply non-default session settings that must not affect any result."""
    overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.crossJoin.enabled": "false",
    }
    with settings(spark, overrides):
        yield
