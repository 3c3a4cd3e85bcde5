"""A Bloom filter of existing order ids, stored as a table so that it need not fit in one node's memory.

It is a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters",
2007): all bits of an id lie in one block, so a lookup is an equi-join on the block index. A block is a
row of eight 64-bit words, and an id sets one bit in each word.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import BIGINT, columns
from orderlake.warehouse.tables import Table, TableSpec

WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# Two bytes per id, which gives a false positive rate of about 0.1 percent.
IDS_PER_BLOCK = 32

ORDER_BLOOM_FILTER = TableSpec(
    "known_order_filter",
    columns(block_count=BIGINT, block=BIGINT, **dict.fromkeys(WORD_COLUMNS, BIGINT)),
    key=("block",),
    sort_by=("block",),
    rebalance=False,
)


def write_bloom_filter(orders: DataFrame, table: Table) -> None:
    """Overwrite `table` with a Bloom filter of the order ids in `orders`, sized by the input row count."""
    block_count = orders.count() // IDS_PER_BLOCK + 1
    blocks = orders.groupBy(_compute_block_index(block_count).alias("block")).agg(
        *[F.bit_or(mask).alias(word) for word, mask in _compute_bit_masks().items()]
    )
    table.replace_all(blocks.withColumn("block_count", F.lit(block_count)))


def probe_bloom_filter(feed: DataFrame, table: Table) -> DataFrame:
    """Return each order id in the feed with its row count and a `maybe_known` flag; false means definitely new."""
    size_row = table.read().select("block_count").first()
    all_bits_set = reduce(
        and_,
        [
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _compute_bit_masks().items()
        ],
    )
    return (
        feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("feed_rows"))
        .withColumn(
            "block", _compute_block_index(size_row.block_count if size_row else 1)
        )
        .join(table.read(), "block", "left")
        .select(
            "order_id",
            "feed_rows",
            F.coalesce(all_bits_set, F.lit(False)).alias("maybe_known"),
        )
    )


def _compute_block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64(F.col("order_id").cast("bigint")), F.lit(block_count))


def _compute_bit_masks() -> dict[str, Column]:
    """Return a single-bit mask per word column, derived from successive six-bit slices of a second hash of the id."""
    second_hash = "xxhash64(1, CAST(order_id AS BIGINT))"
    return {
        word: F.expr(
            f"shiftleft(1L, CAST(shiftright({second_hash}, {6 * index}) & 63 AS INT))"
        )
        for index, word in enumerate(WORD_COLUMNS)
    }
