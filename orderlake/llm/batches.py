"""Apply vectorized kernels to a text column in size-bounded chunks. Invalid UTF-8 is replaced with U+FFFD."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def split_into_chunks(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices of about `CHUNK_BYTES` of text each. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Run `kernel` per chunk in an Arrow UDF. It receives nulls as empty strings and must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk].fill_null("")) for chunk in split_into_chunks(texts)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text))


def map_chunks(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map `kernel` over chunks of `df`, which must have a `text` column. The kernel returns arrays by column name."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_into_chunks(batch["text"]):
                yield pa.record_batch(kernel(batch[chunk]))

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(apply, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since both the JVM and Python hold each batch in memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list array. Inverse of `to_list_array`."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
