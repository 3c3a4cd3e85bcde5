"""Word shingle sets, ordered by ascending corpus-wide frequency (rare-first).

Counting shingles is the expensive part of a similarity join. Documents are hash-partitioned into blocks and shingles
into buckets, both of bounded size. Each block sends pre-aggregated counts to the buckets, which return totals only for
shingles that occur at least twice. A shingle is therefore shuffled as four bytes, once per block, whatever its frequency.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import (
    split_into_chunks,
    distinct,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    apply_text_kernel,
    concat_ranges,
    to_struct_array,
)
from orderlake.llm.corpus import row_key
from orderlake.llm.words import TokenizedTexts, hash_windows

HASH_BITS, SHORT_BITS = 56, 32
BLOCK_SHINGLES = 1_000_000
# Fixed per-row overhead used when sizing blocks, measured in shingles.
ROW_SHINGLES = 32
EMPTY_SHINGLES = np.zeros(0, np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    counts = words.counts()
    offsets = lengths_to_offsets(np.maximum(counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = words.hashes()
    window_hashes = (
        hash_windows(padded, range(width)) >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)
    ends = np.where(counts > 0, offsets[1:] - width + 1, offsets[:-1])
    return [
        distinct(window_hashes[start:end])
        for start, end in zip(offsets.tolist(), ends.tolist())
    ]


def compute_set_membership(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `row_key`, `n_bytes`, shingle set `digest` and set size `n_shingles`."""

    def summarize(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, width)
        return to_struct_array(
            digest=pa.array(map(_hash_shingle_set, sets), pa.binary()),
            n_shingles=pa.array(map(len, sets), "int64"),
        )

    summary = apply_text_kernel(summarize, "text", "digest binary, n_shingles long")
    n_bytes = F.zeroifnull(F.octet_length("text")).alias("n_bytes")
    return docs.select(row_key(), n_bytes, summary.alias("set")).select(
        "row_key", "n_bytes", "set.*"
    )


def rare_first_sets(
    docs: DataFrame, members: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return each distinct set that shares at least `min_shared_percent` of its shingles with other sets.

    Each row has the set's `digest`, `copies` and `size`, and its `n_shared` shared shingles as sorted `tokens`.
    A token's high bits hold the logarithm of the number of sets containing it, so ascending order is rare-first.
    Shingles unique to one set would sort first and can never match, so they only count towards `size`. `shape` is
    a hash of the size and tokens.
    """
    spark = docs.sparkSession
    total_load = (
        members.agg(
            F.sum(F.greatest("n_shingles", F.shiftright("n_bytes", 3)) + ROW_SHINGLES)
        ).first()[0]
        or 0
    )
    n_partitions = max(
        math.ceil(total_load / BLOCK_SHINGLES), spark.sparkContext.defaultParallelism
    )

    # Each distinct set is assigned to one block, which holds a representative row for it alongside the block's texts.
    block = F.pmod(F.xxhash64("row_key"), n_partitions).cast("int")
    texts = docs.select(row_key(), "text").select(
        block.alias("block"), F.make_valid_utf8("text").alias("text")
    )
    representatives = members.groupBy("digest").agg(
        F.min(block).alias("block"), F.count("*").alias("copies")
    )
    blocks = texts.unionByName(
        representatives, allowMissingColumns=True
    ).repartitionById(n_partitions, "block")

    def count_shingles(rows: pa.Table) -> pa.Table:
        return _count_block_shingles(rows, width, n_partitions)

    def order_shingles(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _order_block_shingles(
            rows, replies, width, n_partitions, min_shared_percent
        )

    message_schema = "sender int, bucket int, shorts array<int>, counts array<int>"
    partial_counts = (
        blocks.groupBy("block")
        .applyInArrow(count_shingles, message_schema)
        .repartitionById(n_partitions, "bucket")
    )
    replies = (
        partial_counts.groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, message_schema)
        .repartitionById(n_partitions, "sender")
    )
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("sender"))
    ordered = cogrouped.applyInArrow(
        order_shingles,
        "digest binary, shape binary, copies long, size long, tokens array<long>",
    )
    return ordered.withColumn("n_shared", F.size("tokens").cast("long"))


def _count_block_shingles(rows: pa.Table, width: int, n_buckets: int) -> pa.Table:
    shingles = np.concatenate(
        [
            EMPTY_SHINGLES,
            *(
                shingle_set
                for _, _, shingle_set in _get_representative_sets(rows, width)
            ),
        ]
    )
    slots, counts = np.unique(
        _compute_counter_slots(shingles, n_buckets), return_counts=True
    )
    buckets, lengths = np.unique(slots >> SHORT_BITS, return_counts=True)
    return pa.table(
        {
            "sender": np.full(len(buckets), rows["block"][0].as_py(), np.int32),
            "bucket": buckets.astype(np.int32),
            "shorts": to_list_array(slots.astype(np.int32), lengths),
            "counts": to_list_array(counts.astype(np.int32), lengths),
        }
    )


def _sum_bucket_counts(messages: pa.Table) -> pa.Table:
    (short_hashes, lengths), (counts, _) = flatten_list_array(
        messages["shorts"]
    ), flatten_list_array(messages["counts"])
    _, inverse = np.unique(short_hashes, return_inverse=True)
    totals = np.bincount(inverse, counts).clip(max=2**31 - 1).astype(np.int32)[inverse]
    is_shared = totals > 1
    lengths = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])
    replies = messages.select(["sender", "bucket"]).append_column(
        "shorts", to_list_array(short_hashes[is_shared], lengths)
    )
    return replies.append_column(
        "counts", to_list_array(totals[is_shared], lengths)
    ).filter(lengths > 0)


def _order_block_shingles(
    rows: pa.Table,
    replies: pa.Table,
    width: int,
    n_buckets: int,
    min_shared_percent: int,
) -> pa.Table:
    (short_hashes, lengths), (totals, _) = flatten_list_array(
        replies["shorts"]
    ), flatten_list_array(replies["counts"])
    slots = np.repeat(
        replies["bucket"].to_numpy().astype(np.int64), lengths
    ) << SHORT_BITS | short_hashes.view(np.uint32)
    sort_order = np.argsort(slots)
    slots = np.append(slots[sort_order], np.iinfo(np.int64).max)
    log_freqs = (4 * np.log2(totals[sort_order])).astype(np.int64)

    records = []
    for digest, copies, shingles in _get_representative_sets(rows, width):
        set_slots = _compute_counter_slots(shingles, n_buckets)
        indices = np.searchsorted(slots, set_slots)
        is_shared = slots[indices] == set_slots
        if 100 * np.count_nonzero(is_shared) >= min_shared_percent * len(shingles):
            tokens = np.sort(
                log_freqs[indices[is_shared]] << HASH_BITS | shingles[is_shared]
            )
            records.append(
                (
                    digest,
                    _hash_shingle_set(np.append(tokens, len(shingles))),
                    copies,
                    len(shingles),
                    tokens,
                )
            )
    binary, long = pa.binary(), pa.int64()
    fields = {
        "digest": binary,
        "shape": binary,
        "copies": long,
        "size": long,
        "tokens": pa.list_(long),
    }
    return pa.Table.from_struct_array(pa.array(records, pa.struct(fields)))


def _get_representative_sets(
    rows: pa.Table, width: int
) -> list[tuple[bytes, int, np.ndarray]]:
    """Return the digest, copy count and shingles of each non-empty set assigned to this block."""
    copies_by_digest = dict(
        zip(
            rows["digest"].drop_null().to_pylist(),
            rows["copies"].drop_null().to_pylist(),
        )
    )
    texts = rows["text"].drop_null().combine_chunks()
    sets = (
        shingles
        for chunk in split_into_chunks(texts)
        for shingles in build_shingle_sets(texts[chunk], width)
        if len(shingles)
    )
    return [
        (digest, copies_by_digest.pop(digest), shingles)
        for shingles in sets
        if (digest := _hash_shingle_set(shingles)) in copies_by_digest
    ]


def _compute_counter_slots(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return each shingle's counter slot: its bucket followed by its low bits. Collisions only overestimate frequency."""
    return (shingles >> SHORT_BITS) % n_buckets << SHORT_BITS | shingles & (
        2**SHORT_BITS - 1
    )


def _hash_shingle_set(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())
