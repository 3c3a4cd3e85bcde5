"""Pack document chunks into training sequences by bounded-space best fit (Csirik and Johnson, "Bounded space
on-line bin packing: best is better than first", 2001).

Chunks are hashed into partitions of bounded size (`lane`), and one task streams each partition through a fixed
number of open bins. A partition is processed in hash buckets (`wave`), each sorted by descending length, so that
short chunks arrive while the bins they fit into are still open.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.support.scratch import materialize

WAVES_PER_LANE = 8
LANE_STRIDE = 2**32


class OpenBins:
    """Up to `max_open` open bins, indexed by a bitset where bit `n` is set if some bin has remaining capacity `n`."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.by_room, self.rooms = defaultdict(list), 0
        self.n_open = self.n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fitting open bin, and return the bin id and the chunk's offset.

        If no bin fits, open a new one, first closing the fullest bin if `max_open` has been reached.
        """
        if fit_mask := self.rooms >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self.n_open == self.max_open:
                self._take(_lowest_set_bit(self.rooms))
            free_space, bin_id = self.capacity, self.n_made
            self.n_made += 1
        if remaining := free_space - length:
            self.by_room[remaining].append(bin_id)
            self.rooms |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        if len(self.by_room[free_space]) == 1:
            self.rooms ^= 1 << free_space
        self.n_open -= 1
        return self.by_room[free_space].pop()


def pack_pieces(chunks: DataFrame, capacity: int, open_bins: int = 512) -> DataFrame:
    """Add `sequence_id` and `offset` to chunks (`doc_id`, `piece`, `length`), overwriting them if present.

    Every row is assigned exactly once, including duplicates and null ids, and other columns are preserved. Sequences
    are filled contiguously from offset 0. Ties on length are broken by id, so the result is independent of input
    partitioning and deterministic across task retries. Empty input produces empty output. Raises `ValueError` if a
    length is null, below 1 or above `capacity`.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    is_valid_length = F.col("length").between(1, capacity).eqNullSafe(True)
    total_length, n_invalid = chunks.agg(
        F.sum("length"), F.count_if(~is_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")
    n_buckets = math.ceil((total_length or 1) / (capacity * open_bins))
    n_partitions = math.ceil(n_buckets / WAVES_PER_LANE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            assignments = [
                bins.place(length)
                for length in batch["row"].field("length").to_pylist()
            ]
            bin_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
            sequence_ids = (
                batch["lane"].to_numpy().astype(np.int64) * LANE_STRIDE + bin_ids
            )
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    bucket = F.pmod(F.xxhash64("doc_id", "piece"), n_buckets)
    partition_id = (bucket % n_partitions).cast("int")
    tiebreakers = ["row.doc_id", "row.piece", F.col("row").cast("string")]
    bucketed = chunks.select(
        partition_id.alias("lane"), bucket.alias("wave"), F.struct("*").alias("row")
    )
    sorted_chunks = bucketed.repartitionById(n_partitions, "lane").sortWithinPartitions(
        "wave", F.desc("row.length"), *tiebreakers
    )
    schema = (
        sorted_chunks.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_chunks.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its chunks' `doc_ids` and `offsets` for the attention mask."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
