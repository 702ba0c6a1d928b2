"""Helpers for running NumPy code over text columns in size-bounded batches."""

from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text. This batch size keeps them near the CPU cache size.
BATCH_BYTES = 1 << 20


def sanitize_text(text: Column | str) -> Column:
    """Coerce a text column to valid UTF-8, replacing null with the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns can't collide with intermediate ones."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows with about ``batch_bytes`` of text each. A single text is never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive entries whose sizes, excluding the first entry, sum to less than ``target_size``."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column in size-bounded batches with an Arrow UDF, producing one value per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(texts[chunk])
            for texts in batches
            for chunk in slice_by_bytes(texts, batch_bytes)
        )

    return F.arrow_udf(process_batches, result_type)(sanitize_text(text))


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of ``df``, whose ``text`` column must be non-null.

    ``func`` may return any number of rows, as a dict of arrays keyed by column name.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch[chunk]))
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        )

    return df.mapInArrow(process_batches, schema)


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy object array of UTF-8 ``bytes``."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sum_groups(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each group of consecutive values. Empty groups sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class BoundedCache(dict):
    """Memoization cache that stores results only for short keys and evicts all entries when full."""

    def __init__(
        self, compute: Callable, capacity: int = 1_000_000, longest_key: int = 64
    ):
        super().__init__()
        self.compute = compute
        self.capacity = capacity
        self.longest_key = longest_key

    def __missing__(self, key: Hashable):
        value = self.compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value
