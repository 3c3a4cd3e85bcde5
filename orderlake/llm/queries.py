"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.corpus import is_held_out, read_corpus
from orderlake.llm.decontamination import flag_contamination
from orderlake.llm.html_text import extract_text, fit_weights, label_by_markup
from orderlake.llm.jaccard import find_near_duplicate_groups
from orderlake.llm.language import fit_languages, identify_language
from orderlake.llm.packing import pack_pieces
from orderlake.llm.pii import find_pii, fit_pii
from orderlake.llm.pii_signals import BASE_PII_KINDS
from orderlake.llm.quality import fit_references, evaluate_quality
from orderlake.llm.sharding import assign_shards, link_exact_duplicates
from orderlake.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from orderlake.llm.toxicity import fit_toxicity, score_toxicity
from orderlake.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from orderlake.support.scratch import materialize

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% held-out split."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus(spark, data_dir, "labels").where(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances to the nearest language reference, and filter result."""
    docs = read_corpus(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    distance_cols = ["nearest_lang", "char_distance", "word_distance"]
    return evaluate_quality(docs, fit_references(docs)).select(
        "doc_id", *count_cols, "base_failed", "kept", *distance_cols
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and identify the matching benchmark item."""
    return flag_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, and the rule that allows or blocks it."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    docs = read_corpus(spark, data_dir, "documents")
    return find_pii(docs, fit_pii(docs)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the main content."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_text(pages, fit_weights(label_by_markup(pages)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using references fitted without the 25% held-out split."""
    docs = read_corpus(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_languages(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating exact duplicates."""
    doc_stats = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (
            F.zeroifnull(F.octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    doc_stats = materialize(doc_stats, "measured")
    sharded = assign_shards(
        doc_stats.drop("digest"), link_exact_duplicates(doc_stats, "digest"), SHARDS
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return pack_pieces(
        training_pieces(read_corpus(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into pieces with the production vocabulary and add the `ids_crc32` checksum."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(VOCABULARY), END_ID, SEQUENCE_TOKENS, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
