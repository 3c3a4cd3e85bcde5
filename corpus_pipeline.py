"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Stages read the five columns
of `documents` and ignore any others. Rows with null ids or with null, empty or very long text are processed like
any other row, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import DOCUMENT_COLUMNS, is_held_out, read_corpus
from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.jaccard import drop_near_duplicates
from orderlake.llm.packing import pack_pieces
from orderlake.llm.pii import fit_pii, redact
from orderlake.llm.queries import SEQUENCE_TOKENS, training_pieces
from orderlake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from orderlake.support.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled `docs`. Duplicate rows get the same result."""
    model = fit_toxicity(
        docs, read_corpus(spark, sf_dir, "labels").where(~is_held_out())
    )
    return docs.select(*DOCUMENT_COLUMNS).where(
        model.score("text") < TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicate rows get the same result."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    text = F.col("text")
    redacted = docs.select(*DOCUMENT_COLUMNS).withColumn(
        "text", redact(text, fit_pii(docs).spans(text))
    )
    return redacted.withColumn("n_chars", F.length(text).cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a training sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
