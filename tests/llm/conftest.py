import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df
from tests.llm.texts import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS

# Column names used by the operators, added to test inputs to check for name collisions.
CLASHING_NAMES = """block component_id content_start contaminated count digest host ids kept lane length offset path
piece row row_key rule score sequence_id shard slice slot spans toxic verdict wave words""".split()


@pytest.fixture(scope="session")
def with_clashes():
    return lambda df: df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


@pytest.fixture(scope="session")
def odd_docs(spark, with_clashes, tmp_path_factory):
    """Documents with nulls in every column, empty and very long texts, duplicate rows and IDs, and name collisions."""
    path = str(tmp_path_factory.mktemp("odd-documents") / "rows")
    with_clashes(create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS)).repartition(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, DOCUMENTS_SCHEMA, [])
