"""Size-balanced sharding that co-locates linked documents using balanced label propagation (Ugander and Backstrom,
"Balanced label propagation for partitioning massive graphs", 2013). Rows are processed only by built-in Spark functions.

Linked documents start evenly distributed. Each pass joins documents to their neighbours' shards, proposes the move
that most reduces the edge cut for each document, and accepts moves by descending gain within each shard's inbound
and outbound byte quotas. Unlinked documents do not affect the edge cut, so they are assigned last to balance the
shards: large ones first for a coarse balance, then small ones to refine it.
"""

from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import join_nulls_equal, lookup
from orderlake.support.parallel import get_shuffle_task_count
from orderlake.support.scratch import materialize


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_passes: int = 10,
    convergence_tol: float = 0.002,
) -> DataFrame:
    """Add `shard` and a contiguous, zero-based `slot` to `docs` (`doc_id`, `size`), replacing them if present.

    `links` (`a`, `b`) are undirected and deduplicated; self-loops and links to null or unknown ids are ignored.
    A shard deviates from the mean size by at most the `slack` fraction plus the largest and the average document
    size, so a group too large for one shard is split. With enough small unlinked documents, the largest document
    drops out of that bound. Ties are broken by id hash, so the result does not depend on input order or partitioning.
    Propagation converges once the fraction of linked documents moved in a pass is at most `convergence_tol`.

    Rows with the same id, including null, share a shard but get distinct slots. Null sizes count as 0, extra columns
    are preserved, and empty input produces empty output. `docs` is read several times, so materialize it if it is
    expensive to compute.
    """
    nodes = docs.groupBy("doc_id").agg(F.zeroifnull(F.sum("size")).alias("size"))
    symmetric_links = (
        links.select("a", "b").union(links.select("b", "a")).toDF("doc_id", "neighbour")
    )
    links = materialize(
        symmetric_links.where(F.col("doc_id") != F.col("neighbour")).distinct(), "links"
    )
    linked_ids = links.select("doc_id", F.lit(True).alias("linked")).distinct()
    nodes = materialize(
        nodes.join(linked_ids, "doc_id", "left").fillna({"linked": False}), "nodes"
    )
    size_by_linked = {False: 0, True: 0} | dict(
        nodes.groupBy("linked").sum("size").collect()
    )

    # Linked bytes may deviate from their mean by this margin either way, since unlinked bytes offset the skew later.
    mean_load = size_by_linked[True] / n_shards
    margin = (size_by_linked[False] + slack * sum(size_by_linked.values())) / n_shards
    labels = _water_fill_shards(
        nodes.where("linked"), size_by_linked[True], [0] * n_shards
    ).withColumn("moved", F.lit(True))
    for pass_index in count():
        labels = materialize(labels, "labels")
        loads, moved_fraction = _compute_shard_loads(labels, n_shards)
        if moved_fraction <= convergence_tol or pass_index == max_passes:
            break
        in_quotas = [mean_load + margin - load for load in loads]
        out_quotas = [load - mean_load + margin for load in loads]
        moves = materialize(
            _propose_moves(labels, links, pass_index, in_quotas, out_quotas), "requests"
        )
        if moves.isEmpty():
            break
        accepted_moves = _filter_within_quota(moves, "target", "room")
        if margin < mean_load:
            accepted_moves = accepted_moves.join(
                _filter_within_quota(moves, "shard", "spare"), "doc_id", "semi"
            )
        updated_cols = [
            F.coalesce("target", "shard").alias("shard"),
            F.col("target").isNotNull().alias("moved"),
        ]
        labels = labels.join(accepted_moves, "doc_id", "left").select(
            "doc_id", "size", *updated_cols
        )

    assignments = (
        labels.drop("moved")
        .union(
            _balance_shards(nodes.where(~F.col("linked")), size_by_linked[False], loads)
        )
        .drop("size")
    )
    rows = docs.drop("shard", "slot").select(
        "doc_id", F.lit(1).alias("size"), F.struct("*").alias("row")
    )
    rows = rows.withColumn("row_hash", F.xxhash64(F.col("row").cast("string")))
    sharded = materialize(
        join_nulls_equal(rows, assignments, ["doc_id"], "inner"), "shards"
    )
    return _with_preceding_size(sharded, ["shard"], "slot", ties=["row_hash"]).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def link_exact_duplicates(docs: DataFrame, key_col: str) -> DataFrame:
    """Link each document to the lowest id with the same non-null `key_col`, producing one link per duplicate."""
    keyed = docs.select(
        F.col("doc_id").alias("a"), F.col(key_col).alias("key")
    ).dropna()
    canonical_ids = (
        keyed.groupBy("key")
        .agg(F.min("a").alias("b"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        lookup(keyed, canonical_ids, ["key"], "inner")
        .where(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def _propose_moves(
    labels: DataFrame,
    links: DataFrame,
    pass_index: int,
    in_quotas: Sequence[float],
    out_quotas: Sequence[float],
) -> DataFrame:
    """Return the best `target` shard for each document whose move has positive gain and fits both quotas.

    Two neighbours moving to each other's shard would just swap places. To break the symmetry, a document only moves
    towards neighbours that precede it in an ordering that changes every pass.
    """
    doc_rank, neighbour_rank = (
        F.xxhash64(name, F.lit(pass_index)) if pass_index else F.col(name)
        for name in ("doc_id", "neighbour")
    )
    is_current_shard = F.col("target") == F.col("shard")
    target_quota = F.lit(list(in_quotas))[F.col("target")]
    source_quota = F.lit(list(out_quotas))[F.col("shard")]
    is_eligible = (
        ~is_current_shard
        & F.col("led")
        & (F.col("size") <= F.least(target_quota, source_quota))
    )
    best_move = F.max(
        F.when(is_eligible, F.struct("votes", F.xxhash64("doc_id", "target"), "target"))
    )
    gain = best_move["votes"] - F.sum(
        F.when(is_current_shard, F.col("votes")).otherwise(0)
    )
    return (
        lookup(
            links,
            labels.select("doc_id", "shard").toDF("neighbour", "target"),
            ["neighbour"],
            "inner",
        )
        .groupBy("doc_id", "target")
        .agg(
            F.count("*").alias("votes"),
            F.bool_or(neighbour_rank < doc_rank).alias("led"),
        )
        .join(labels, "doc_id")
        .groupBy("doc_id", "size", "shard")
        .agg(best_move["target"].alias("target"), gain.alias("gain"))
        .where(F.col("gain") > 0)
        .withColumns(
            {
                "urgency": -F.floor(F.log2("gain")),
                "room": target_quota,
                "spare": source_quota,
            }
        )
    )


def _filter_within_quota(moves: DataFrame, shard_col: str, quota_col: str) -> DataFrame:
    """Keep the moves that fit their shard's quota even if every move queued before them is accepted."""
    queue = _with_preceding_size(moves, [shard_col], "queued", first=["urgency"])
    return queue.where(F.col("queued") + F.col("size") <= F.col(quota_col)).select(
        "doc_id", "target"
    )


def _balance_shards(
    nodes: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Balance the shards by assigning larger-than-average `nodes` first, then the rest to reduce the remaining skew."""
    is_large = F.col("size") > total_size / max(nodes.count(), 1)
    large_total = nodes.where(is_large).agg(F.zeroifnull(F.sum("size"))).first()[0]
    large_assignments = materialize(
        _water_fill_shards(nodes.where(is_large), large_total, loads), "large"
    )
    added_loads = dict(large_assignments.groupBy("shard").sum("size").collect())
    loads = [load + added_loads.get(shard, 0) for shard, load in enumerate(loads)]
    return large_assignments.union(
        _water_fill_shards(nodes.where(~is_large), total_size - large_total, loads)
    )


def _water_fill_shards(
    nodes: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Assign `nodes` totalling `total_size` by water-filling, raising the least loaded shards to a common load."""
    target_load = min(
        (total_size + cumulative_load) / n_lowest
        for n_lowest, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    boundaries = F.lit(list(accumulate(max(target_load - load, 0.0) for load in loads)))
    midpoint = F.col("poured") + F.col("size") / 2
    shard = F.least(
        F.size(F.filter(boundaries, lambda boundary: boundary <= midpoint)),
        F.lit(len(loads) - 1),
    )
    return _with_preceding_size(nodes, [], "poured").select(
        "doc_id", "size", shard.alias("shard")
    )


def _compute_shard_loads(labels: DataFrame, n_shards: int) -> tuple[list[int], float]:
    """Return the size of each shard and the fraction of documents moved in the last pass."""
    totals = (
        labels.groupBy("shard")
        .agg(F.sum("size"), F.count_if("moved"), F.count("*"))
        .collect()
    )
    sizes = {shard: size for shard, size, _, _ in totals}
    moved_fraction = sum(n_moved for _, _, n_moved, _ in totals) / max(
        sum(n_rows for *_, n_rows in totals), 1
    )
    return [sizes.get(shard, 0) for shard in range(n_shards)], moved_fraction


def _with_preceding_size(
    df: DataFrame,
    key_cols: Sequence[str],
    output_col: str,
    first: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum of `size` per key, ordered by the low-cardinality columns `first` and then by hash.

    Each key's rows are split into hash slices so that no single task processes them all. Only the slice totals are
    summed per key.
    """
    df = df.withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), get_shuffle_task_count(df.sparkSession))
    )
    slice_cols = [*key_cols, *first, "slice"]
    preceding_frame = (Window.unboundedPreceding, -1)
    key_window = (
        Window.partitionBy(*key_cols)
        .orderBy(*first, "slice")
        .rowsBetween(*preceding_frame)
    )
    slice_window = (
        Window.partitionBy(*slice_cols)
        .orderBy(F.xxhash64("doc_id"), *ties)
        .rowsBetween(*preceding_frame)
    )
    slice_totals = df.groupBy(*slice_cols).agg(F.sum("size").alias("size"))
    slice_offsets = slice_totals.select(
        *slice_cols, F.zeroifnull(F.sum("size").over(key_window)).alias("carried")
    )
    preceding_size = F.col("carried") + F.zeroifnull(F.sum("size").over(slice_window))
    return (
        df.join(slice_offsets, slice_cols)
        .withColumn(output_col, preceding_size)
        .drop("slice", "carried")
    )
