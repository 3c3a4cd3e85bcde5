"""Tests that shard assignment keeps shards balanced while co-locating linked documents."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.llm import queries
from orderlake.llm.corpus import read_corpus
from orderlake.llm.sharding import assign_shards, link_exact_duplicates, write_shards
from orderlake.schemas import BIGINT, STRING, columns
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    create_df,
    get_physical_plan,
    collect_tuples,
)

SIZED = columns(doc_id=BIGINT, size=BIGINT)
LINKS = columns(a=BIGINT, b=BIGINT)


def assert_shards_balanced(result, n_shards, slack=0.01):
    loads = Counter()
    slots_by_shard = defaultdict(list)
    rows = collect_tuples(result, "size", "shard", "slot")
    for size, shard, slot in rows:
        loads[shard] += size or 0
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    mean_load = loads.total() / n_shards
    max_doc_size = max(size or 0 for size, *_ in rows)
    assert all(
        abs(loads[shard] - mean_load) <= slack * mean_load + max_doc_size
        for shard in range(n_shards)
    )


def test_label_propagation_reduces_edge_cut_within_shard_quotas(spark):
    rng = random.Random(0)
    ids = rng.sample(range(10_000), 600)
    cliques = [
        link
        for start in range(0, 600, 6)
        for link in combinations(ids[start : start + 6], 2)
    ]
    links = cliques + [tuple(rng.sample(ids, 2)) for _ in range(50)]
    docs = create_df(spark, SIZED, [(doc_id, rng.randrange(5, 15)) for doc_id in ids])

    def count_cut_edges(passes):
        result = assign_shards(
            docs, create_df(spark, LINKS, links), 4, slack=0.25, max_passes=passes
        ).toArrow()
        assert_shards_balanced(result, 4, slack=0.25)
        shard_by_doc = dict(collect_tuples(result, "doc_id", "shard"))
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links)

    assert count_cut_edges(6) < 0.25 * count_cut_edges(0)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_group_is_split_independently_of_partitioning(spark):
    rows = [
        (doc_id, 10, "hot" if doc_id % 3 == 0 else f"{min(doc_id, 900 - doc_id)}")
        for doc_id in range(600)
    ]
    docs = create_df(spark, columns(SIZED, text=STRING), rows)
    result, repartitioned_result = (
        assign_shards(df, link_exact_duplicates(df, "text"), 10, max_passes=2).toArrow()
        for df in (docs, docs.repartition(5))
    )
    assert_shards_balanced(result, 10)
    assert_same_rows(collect_tuples(result), collect_tuples(repartitioned_result))


def test_corpus_shards_are_balanced_and_colocate_duplicates(spark, large_dir):
    result = queries.document_shards(spark, large_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    result, texts = result.toArrow(), dict(
        collect_tuples(read_corpus(spark, large_dir, "documents"), "doc_id", "text")
    )
    assert_shards_balanced(result, 40)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_tuples(result, "doc_id", "size", "text_crc32", "grown_shard"), expected
    )
    text_shard_pairs = {
        (texts[doc_id], shard)
        for doc_id, shard in collect_tuples(result, "doc_id", "shard")
    }
    assert len(text_shard_pairs) == len(set(texts.values()))


def test_small_documents_offset_imbalance_from_large_documents(spark):
    docs = create_df(
        spark,
        SIZED,
        [(doc_id, 1_000 if doc_id < 25 else 10) for doc_id in range(2_525)],
    )
    loads = collect_tuples(
        assign_shards(docs, create_df(spark, LINKS, []), 10)
        .groupBy("shard")
        .sum("size")
    )
    assert [load for _, load in loads] == pytest.approx([5_000] * 10, abs=10)


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    docs = create_df(spark, SIZED, [(doc_id, 1) for doc_id in range(300)])
    write_shards(
        assign_shards(docs, create_df(spark, LINKS, []), 3), f"{tmp_path}/shards"
    )
    for shard in range(3):
        files = sorted(list_data_files(tmp_path / f"shards/shard={shard}"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(100))


def test_edge_case_rows(spark, odd_docs):
    docs = odd_docs.withColumn("size", F.length("text")).drop("text")
    links = create_df(
        spark,
        LINKS,
        [(1, 2), (2, 1), (1, 2), (3, 3), (4, None), (None, None), (4, 99), (98, 99)],
    )
    result = assign_shards(docs, links, 3)
    assert_same_rows(
        collect_tuples(result.drop("shard", "slot")),
        collect_tuples(docs.drop("shard", "slot")),
    )
    assert_shards_balanced(result, 3)
    assert (
        result.select("doc_id", "shard").distinct().count()
        == docs.select("doc_id").distinct().count()
    )


def test_empty_tables(spark):
    no_links = create_df(spark, LINKS, [])
    assert assign_shards(create_df(spark, SIZED, []), no_links, 3).collect() == []
    assert_shards_balanced(
        assign_shards(
            create_df(spark, SIZED, [(doc_id, 1) for doc_id in range(30)]), no_links, 3
        ),
        3,
        slack=0,
    )
