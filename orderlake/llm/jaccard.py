"""Exact Jaccard self-join on word shingles using PPJoin+ (Xiao, Wang, Lin and Yu, "Efficient similarity joins for
near duplicate detection", 2008).

Duplicates are collapsed into one shingle set, and sets that differ only in unshared shingles, such as templated
pages, into one record. Two records can be similar only if their rare-first prefixes share a shingle. Records are
partitioned into tiles of bounded size, co-locating similar ones, and an equi-join on prefix shingles finds the
candidates to compare across tiles. Each pair of tiles forms one cell, so a large near-duplicate cluster is spread
over many tasks and each candidate pair is compared in exactly one cell. Within a cell, candidates are pruned by
the length, positional and suffix filters and then verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from orderlake.llm.batches import flatten_list_array, lengths_to_offsets, concat_ranges
from orderlake.llm.corpus import row_key
from orderlake.llm.shingles import rare_first_sets, compute_set_membership
from orderlake.operators.components import connected_components
from orderlake.operators.dedup import first_per_key
from orderlake.operators.joins import lookup
from orderlake.support.parallel import spread_by
from orderlake.support.scratch import materialize

TOKENS_PER_SEAT, CROWDED_TILES = 1_024, 0.25
SUFFIX_PARTS = 8
MAX_REPEATS = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Sets of `width`-word shingles are linked if their Jaccard similarity is at least `percent`%.

    A tile holds about `tile_seats` sets, or fewer if they are long. This only affects partitioning, not the result.
    """

    width: int = 5
    percent: int = 80
    tile_seats: int = 512


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for every row.

    `component_id` is the minimum id in the row's connected component, and `n_links` counts its direct neighbors.
    Full texts are compared. A text shorter than the shingle width forms a single shingle; a null or wordless text
    matches nothing. Repeated rows count as duplicates of each other. Rows with a null id are matched as usual, but
    `component_id` is null only if the component has no other id. Other columns are ignored, and empty input
    produces empty output.
    """
    grouped = _assign_row_components(
        *_prepare_texts_and_members(docs, similarity), similarity
    )
    return grouped.select(
        "row_key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each component, with all its columns. Repeated rows are deduplicated."""
    docs, members = _prepare_texts_and_members(docs, similarity)
    canonical_keys = (
        _assign_row_components(docs, members, similarity)
        .where(F.col("row_key") == F.col("first"))
        .select("row_key")
    )
    return _deduplicate_by_row_key(
        _with_row_key(docs).join(
            materialize(canonical_keys, "firsts"), "row_key", "semi"
        )
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct sets: their minimum doc ids `a` <= `b`, `overlap` and `jaccard`."""
    docs, members = _prepare_texts_and_members(docs, similarity)
    sets = _assign_tiles(
        rare_first_sets(docs, members, similarity.width, similarity.percent), similarity
    )

    def find_cell_pairs(cell: pa.Table) -> pa.Table:
        cell = _sort_by_size(cell)
        matches = [np.zeros((4, 0), np.int64)]
        record_ids = cell["seat"].to_numpy()
        sizes = cell["size"].to_numpy()
        for probe, neighbors, overlaps in _find_cell_links(cell, similarity.percent):
            unions = sizes[probe] + sizes[neighbors] - overlaps
            matches.append(
                np.stack(
                    [
                        np.full(len(neighbors), record_ids[probe]),
                        record_ids[neighbors],
                        overlaps,
                        unions,
                    ]
                )
            )
        return pa.table(
            dict(zip(("seat_a", "seat_b", "overlap", "union"), np.hstack(matches)))
        )

    pairs = _cells(sets, similarity).applyInArrow(
        find_cell_pairs, "seat_a long, seat_b long, overlap long, union long"
    )
    doc_ids = (
        members.groupBy("digest")
        .agg(F.min("row_key.doc_id"))
        .join(sets.select("digest", "seat"), "digest")
    )
    for side in "ab":
        pairs = pairs.join(
            doc_ids.drop("digest").toDF(side, f"seat_{side}"), f"seat_{side}"
        )
    jaccard = (F.col("overlap") / F.col("union")).alias("jaccard")
    sorted_ids = F.array_sort(F.array("a", "b"))
    return pairs.select(
        sorted_ids[0].alias("a"), sorted_ids[1].alias("b"), "overlap", jaccard
    )


def _prepare_texts_and_members(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return `docs` with heavily repeated rows deduplicated, and the set membership of every input row.

    Hash partitioning cannot spread identical rows, so leaving them in would cause skew.
    """
    members = materialize(compute_set_membership(docs, similarity.width), "members")
    hot_keys = (
        members.groupBy("row_key")
        .count()
        .where(F.col("count") > MAX_REPEATS)
        .select("row_key")
    )
    if not hot_keys.count():
        return docs, members
    keyed_docs = _with_row_key(docs)
    hot_keys = materialize(hot_keys, "repeated")
    unskewed_docs = keyed_docs.join(hot_keys, "row_key", "anti").select("row.*")
    return (
        unskewed_docs.union(
            _deduplicate_by_row_key(keyed_docs.join(hot_keys, "row_key", "semi"))
        ),
        members,
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), F.struct("*").alias("row"))


def _deduplicate_by_row_key(keyed_docs: DataFrame) -> DataFrame:
    return first_per_key(
        keyed_docs, ["row_key"], [F.xxhash64(F.col("row").cast("string"))]
    ).select("row.*")


def _assign_row_components(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's `row_key`, `n_shingles`, `n_links` and the key of its component's canonical row (`first`)."""
    linked_sets = _cluster_sets(
        rare_first_sets(docs, members, similarity.width, similarity.percent), similarity
    )

    doc_id = F.col("row_key.doc_id")
    digest_groups = (
        members.where(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(F.struct(doc_id.isNull(), doc_id, "row_key")).alias("least"),
            F.count("*").alias("copies"),
        )
        .join(linked_sets, "digest", "left")
        .select(
            "digest",
            "least",
            "component",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        .where(F.col("n_links") > 0)
    )
    digest_groups = materialize(digest_groups, "classes")
    clustered = digest_groups.where(F.col("component").isNotNull())
    min_keys = clustered.groupBy("component").agg(F.min("least").alias("least"))
    canonical_keys = lookup(
        clustered.drop("least"), min_keys, ["component"]
    ).unionByName(digest_groups.where(F.col("component").isNull()))
    return lookup(members, canonical_keys, ["digest"]).select(
        "row_key",
        "n_shingles",
        F.coalesce("least.row_key", "row_key").alias("first"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _cluster_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `digest`, `component` and number of neighboring rows (`links`) for each linked set.

    Sets with the same `shape` have identical links to all other sets, and are linked to each other if their shared
    shingles meet the similarity threshold.
    """
    sets = materialize(sets, "sets")
    records = sets.groupBy("shape", "size", "n_shared", "tokens").agg(
        F.sum("copies").alias("copies")
    )
    records = _assign_tiles(records, similarity)
    shapes = records.select("shape", "seat", F.col("copies").alias("rows"))
    shapes = materialize(
        shapes.join(_cluster_records(records, similarity), "seat", "left"), "shapes"
    )
    matches_same_shape = 100 * F.col("n_shared") >= similarity.percent * (
        2 * F.col("size") - F.col("n_shared")
    )
    link_count = F.zeroifnull("links") + F.when(
        matches_same_shape, F.col("rows") - F.col("copies")
    ).otherwise(0)
    return (
        lookup(sets.drop("tokens"), shapes, ["shape"], "inner")
        .select(
            "digest",
            link_count.alias("links"),
            F.coalesce("component", "seat").alias("component"),
        )
        .where(F.col("links") > 0)
    )


def _cluster_records(records: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the id (`seat`), `component` and number of neighboring rows (`links`) for each linked record."""

    def find_local_components(cell: pa.Table) -> pa.Table:
        cell = _sort_by_size(cell)
        record_ids = cell["seat"].to_numpy()
        row_counts = cell["copies"].to_numpy()
        roots = np.arange(len(cell))
        link_counts = np.zeros(len(cell), np.int64)
        for probe, neighbors, _ in _find_cell_links(cell, similarity.percent):
            link_counts[probe] += row_counts[neighbors].sum()
            link_counts[neighbors] += row_counts[probe]
            merge_mask = np.zeros(len(cell), bool)
            merge_mask[roots[neighbors]] = merge_mask[probe] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
        return pa.table(
            {"seat": record_ids, "root": record_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    # Cells emit one root per record instead of pairs. Connecting a record's roots merges components across cells.
    local_roots = _cells(records, similarity).applyInArrow(
        find_local_components, "seat long, root long, links long"
    )
    local_roots = materialize(local_roots, "roots")
    linked_records = local_roots.groupBy("seat").agg(
        F.min("root").alias("node"), F.sum("links").alias("links")
    )
    edges = local_roots.join(linked_records, "seat").select(
        F.col("root").alias("a"), F.col("node").alias("b")
    )
    root_nodes = local_roots.select(F.col("root").alias("node"))
    labelled = lookup(
        linked_records, connected_components(edges), ["node"], like=root_nodes
    )
    return labelled.select(
        "seat", "links", F.coalesce("component", "node").alias("component")
    )


def _assign_tiles(records: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each record a unique id (`seat`) and a `tile`.

    Near duplicates share their more frequent tokens, so they tend to have the same `anchor`, the MinHash of those
    tokens. A skewed anchor is salted across dedicated tiles; every other anchor is hashed to a single shared tile.
    """
    frequent_tokens = F.slice(
        "tokens", F.shiftright(F.size("tokens"), 1) + 1, F.size("tokens")
    )
    tiling_columns = {
        "seat": F.monotonically_increasing_id(),
        "anchor": F.array_min(
            F.transform(frequent_tokens, lambda token: F.xxhash64(token))
        ),
        "tiles": F.greatest(F.size("tokens") / TOKENS_PER_SEAT, F.lit(1))
        / similarity.tile_seats,
    }
    materialized = materialize(records.withColumns(tiling_columns), "records")
    n_tiles = F.ceil(F.sum("tiles"))
    skewed_anchors = (
        materialized.groupBy("anchor")
        .agg(F.when(F.sum("tiles") > CROWDED_TILES, n_tiles).alias("own_tiles"))
        .dropna()
    )
    salted_tile = F.xxhash64("anchor", F.pmod(F.xxhash64("seat"), "own_tiles"))
    shared_tile = F.pmod("anchor", materialized.agg(n_tiles).first()[0] or 1)
    tile = (
        F.when(F.col("own_tiles").isNull(), shared_tile)
        .otherwise(salted_tile)
        .alias("tile")
    )
    return lookup(
        materialized, materialize(skewed_anchors, "anchors"), ["anchor"]
    ).select(*records.columns, "seat", tile)


def _cells(records: DataFrame, similarity: SimilarityConfig) -> GroupedData:
    """Group records into cells, one per pair of tiles.

    A same-tile cell holds all of the tile's records. A cross-tile cell holds only those that share a prefix shingle
    with a record in the other tile.
    """
    records = records.select("seat", "tile", "copies", "size", "tokens")
    prefix = F.slice(
        "tokens",
        1,
        F.size("tokens")
        - F.ceil(F.col("size") * similarity.percent / 100).cast("int")
        + 1,
    )
    postings = (
        records.select("tile", "seat", F.explode(prefix).alias("token"))
        .groupBy("token", "tile")
        .agg(F.array_sort(F.collect_list("seat")).alias("seats"))
    )
    target_tiles = (
        postings.join(postings.select("token", F.col("tile").alias("host")), "token")
        .where(F.col("tile") != F.col("host"))
        .groupBy("tile", "host")
        .agg(F.array_distinct(F.flatten(F.collect_set("seats"))).alias("seats"))
        .select("host", F.explode("seats").alias("seat"))
    )
    replicated = records.join(target_tiles, "seat").unionByName(
        records.withColumn("host", F.col("tile"))
    )
    cells = replicated.withColumns(
        {"low": F.least("tile", "host"), "high": F.greatest("tile", "host")}
    )
    return spread_by(cells, "low", "high").groupBy("low", "high")


def _sort_by_size(cell: pa.Table) -> pa.Table:
    return cell.sort_by([("size", "ascending"), ("seat", "ascending")])


def _find_cell_links(
    cell: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set index, indices of earlier matching sets, overlaps). `cell` must be sorted by size."""
    tokens, lengths = flatten_list_array(cell["tokens"])
    sizes, tiles, target_tiles = (
        cell[name].to_numpy() for name in ("size", "tile", "host")
    )
    vocabulary, ranks = np.unique(tokens, return_inverse=True)
    n_sets = len(cell)
    offsets = lengths_to_offsets(lengths)
    set_ids = np.repeat(np.arange(n_sets), lengths)
    positions = concat_ranges(0, lengths)
    set_token_keys = set_ids * len(vocabulary) + ranks
    in_probe = np.zeros(len(vocabulary), bool)

    def min_overlap(size, other_size):
        return -(-percent * (size + other_size) // (100 + percent))

    # A set is only probed by sets at least as large, so indexing a shorter prefix is sufficient.
    indexed = np.flatnonzero(
        positions <= (lengths - min_overlap(sizes, sizes))[set_ids]
    )
    indexed = indexed[np.argsort(ranks[indexed], kind="stable")]
    postings = ranks[indexed] * n_sets + set_ids[indexed]
    min_size = -(-percent * sizes // 100)
    first_candidate = np.searchsorted(sizes, min_size)

    for probe in range(n_sets):
        # Prefix and length filters: look up postings for the prefix tokens, restricted to sets within the size bounds.
        probe_tokens = ranks[offsets[probe] : offsets[probe + 1]]
        prefix = probe_tokens[: len(probe_tokens) - min_size[probe] + 1] * n_sets
        starts = np.searchsorted(postings, prefix + first_candidate[probe])
        hits = np.sort(
            indexed[
                concat_ranges(
                    starts, np.searchsorted(postings, prefix + probe) - starts
                )
            ]
        )
        hits = hits[tiles[set_ids[hits]] == target_tiles[probe]]
        if not len(hits):
            continue
        run_ends = np.flatnonzero(np.diff(set_ids[hits], append=n_sets))
        last_hit = hits[run_ends]
        prefix_overlap = np.diff(run_ends, prepend=-1)
        candidates = set_ids[last_hit]
        suffix_start = np.searchsorted(probe_tokens, ranks[last_hit]) + 1
        min_suffix_overlap = (
            min_overlap(sizes[probe], sizes[candidates]) - prefix_overlap
        )

        # Positional filter: only tokens after the last common token can still match.
        active = np.flatnonzero(
            np.minimum(
                len(probe_tokens) - suffix_start, offsets[candidates + 1] - last_hit - 1
            )
            >= min_suffix_overlap
        )

        # Suffix filter: pivot tokens split both suffixes into ranges, and tokens can only match within a range.
        splits = np.arange(SUFFIX_PARTS + 1) * len(probe_tokens) // SUFFIX_PARTS
        pivots = np.append(probe_tokens, len(vocabulary))[splits]
        candidate_splits = np.searchsorted(
            set_token_keys, candidates[active, None] * len(vocabulary) + pivots
        )
        probe_range_sizes = np.diff(np.maximum(splits, suffix_start[active, None]))
        candidate_range_sizes = np.diff(
            np.maximum(candidate_splits, last_hit[active, None] + 1)
        )
        active = active[
            np.minimum(probe_range_sizes, candidate_range_sizes).sum(axis=1)
            >= min_suffix_overlap[active]
        ]

        suffix_lengths = offsets[candidates[active] + 1] - last_hit[active] - 1
        in_probe[probe_tokens] = True
        suffix_overlap = np.diff(
            lengths_to_offsets(
                in_probe[ranks[concat_ranges(last_hit[active] + 1, suffix_lengths)]]
            )[lengths_to_offsets(suffix_lengths)]
        )
        in_probe[probe_tokens] = False
        if (verified := suffix_overlap >= min_suffix_overlap[active]).any():
            yield probe, candidates[active][verified], (
                prefix_overlap[active] + suffix_overlap
            )[verified]
