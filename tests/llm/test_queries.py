"""Tests that queries run from the CLI, match their reference SQL, and don't need the package installed on executors."""

import subprocess
import sys

import duckdb
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from orderlake.llm import (
    expected_sql,
    html_text,
    jaccard,
    language,
    quality,
    shingles,
    tokens,
    toxicity,
)
from orderlake.llm.__main__ import main
from orderlake.llm.corpus import TABLE_SCHEMAS
from tests.helpers import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        ("near-duplicates", expected_sql.NEAR_DUPLICATES),
        ("urls", expected_sql.URL_VERDICTS),
    ],
    ids=["near-duplicates", "urls"],
)
def test_cli_output_matches_reference_sql(spark, small_dir, tmp_path, query, sql):
    main([query, "--data", small_dir, "--output", f"{tmp_path}/result"])
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    result = spark.read.parquet(f"{tmp_path}/result")
    assert result.columns == expected.column_names
    assert_same_rows(collect_tuples(result), collect_tuples(expected))


def test_executor_code_unpickles_without_package_installed():
    kernels = [
        html_text.main_text,
        jaccard._find_cell_links,
        language._identify_batch,
        quality._compute_metrics,
        shingles._order_block_shingles,
        tokens._CachingEncoder,
        toxicity.ToxicityModel,
    ]
    script = "import pickle, sys; sys.modules['orderlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(kernels), check=True
    )
