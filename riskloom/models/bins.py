"""Pack examples into compact blocks for tree training: one word per three features and one sample bit per tree.

Bin edges and all random draws match MLlib's for the same seed, so a given seed always produces the same model.
"""

import json
import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TREES_PER_BYTE = 8
# Number of features whose bin indices are packed as the digits of one two-byte word.
FEATURES_PER_WORD = 3

_NUM_BINS = 32
# Approximate sample size for the quantile bin edges. Binning and training still use all rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000
# Each block has a fixed call overhead per node and feature, which takes many rows to amortise.
_BLOCK_ROWS = 100_000
# Task startup costs as much as scanning many rows, so tasks are large. Large fits use a multiple of 12 tasks, which
# balances well on most core counts while keeping the task count, and so the summation order, independent of the cluster.
_FEWEST_ROWS_PER_TASK = 400_000
_MOST_ROWS_PER_TASK = 4_000_000
_DOZEN = 12

# A block of examples: packed bins (one row per three features), labels, and sample bitmasks (one row per eight trees).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Maps a feature index to that feature's bin indices for a set of examples.
BinLookup = Callable[[int], np.ndarray]


class JvmRandom:
    """Wrapper around the JVM's random number generators."""

    def __init__(self, spark: SparkSession):
        self.seeds = getattr(spark._jvm, "java.util.Random")
        self.numbers = getattr(
            spark._jvm, "org.apache.spark.util.random.XORShiftRandom"
        )
        self._as_text = getattr(spark._jvm, "java.util.Arrays").toString

    def subset(self, seed: int, size: int, total: int) -> list[int]:
        """Return a reservoir sample of ``size`` indices from ``range(total)``."""
        reservoir = list(range(size))
        draws = (
            json.loads(
                self._as_text(self.numbers(seed).doubles(total - size).toArray())
            )
            if size < total
            else []
        )
        for index, draw in enumerate(draws, size):
            if (slot := int(draw * (index + 1))) < size:
                reservoir[slot] = index
        return reservoir


def compute_bin_edges(
    features: DataFrame, num_rows: int, seed: int
) -> list[np.ndarray]:
    """Compute approximate equal-frequency bin edges for each column of a DataFrame in training layout."""
    spark = features.sparkSession
    fraction = min(_BIN_EDGE_SAMPLE_ROWS / num_rows, 1.0)
    if fraction < 1:
        java_rdd = features._jdf.queryExecution().toRdd().toJavaRDD()
        sampled = java_rdd.sample(
            False, fraction, JvmRandom(spark).numbers(seed).nextInt()
        ).rdd()
        features = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                sampled, features._jdf.schema(), False
            ),
            spark,
        )
    columns = (
        _require_finite(column.to_numpy()) for column in features.toArrow().columns
    )
    return [
        _bin_edges_from_sample(column, fraction * num_rows, min(_NUM_BINS, num_rows))
        for column in columns
    ]


def _bin_edges_from_sample(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        zero_index = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_index, 0.0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    edges = []
    target_count = expected_size / num_bins
    cumulative_counts = np.cumsum(counts).tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += expected_size / num_bins
    return np.array(edges)


def _require_finite(values: np.ndarray) -> np.ndarray:
    if not np.isfinite(values).all():
        raise ValueError("Features and labels must be finite and not null")
    return values


def build_blocks(
    examples: DataFrame,
    num_rows: int,
    bin_edges: Sequence[np.ndarray],
    tree_seeds: Sequence[int],
    subsample_rate: float,
) -> RDD:
    """Pack examples in training layout (feature columns, then the label) into evenly partitioned blocks."""
    num_partitions = examples.rdd.getNumPartitions()
    num_tasks = min(
        math.ceil(num_rows / _FEWEST_ROWS_PER_TASK),
        _DOZEN * math.ceil(num_rows / _MOST_ROWS_PER_TASK / _DOZEN),
    )
    blocks_per_partition = math.ceil(num_rows / num_partitions / _BLOCK_ROWS)
    # Start each input partition at a different task so that the short final blocks are also spread evenly.
    stride = next(
        step
        for step in range(blocks_per_partition, blocks_per_partition + num_tasks)
        if math.gcd(step, num_tasks) == 1
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, table in enumerate(_batches_to_tables(batches)):
            *features, labels = (
                _require_finite(table[0].combine_chunks().flatten().to_numpy(False))
                .reshape(len(table), -1)
                .T
            )
            bins = np.array(
                [
                    _bin_values(values, edges)
                    for values, edges in zip(features, bin_edges, strict=True)
                ]
            )
            sample_bits = np.array(
                [column.to_numpy() for column in table.columns[1:]], np.uint8
            )
            block = pickle.dumps(
                (pack_bins(bins, get_radix(bin_edges)), labels.copy(), sample_bits)
            )
            task_id = pa.array(
                [(partition_id * stride + block_index) % num_tasks], pa.int32()
            )
            yield pa.record_batch(
                {
                    "task": task_id,
                    "part": [partition_id],
                    "number": [block_index],
                    "block": [block],
                }
            )

    input_df = with_sample_bits(examples, tree_seeds, subsample_rate)
    packed_df = input_df.mapInArrow(
        pack_partition, "task int, part bigint, number bigint, block binary"
    )
    partitioned_df = packed_df.repartitionById(num_tasks, "task").sortWithinPartitions(
        "part", "number"
    )
    return partitioned_df.rdd.map(lambda row: pickle.loads(row.block))


def with_sample_bits(
    examples: DataFrame, tree_seeds: Sequence[int], subsample_rate: float
) -> DataFrame:
    """Return each example as a ``numbers`` array, with one sample bitmask column per eight trees."""
    starts = range(0, len(tree_seeds), TREES_PER_BYTE) if subsample_rate < 1 else ()
    bitmasks = [
        _sample_bitmask(tree_seeds[start:][:TREES_PER_BYTE], subsample_rate).alias(
            f"from_{start}"
        )
        for start in starts
    ]
    *features, label = examples.columns
    if bitmasks:
        # Whole-stage codegen would put all random draws in one method, too large for the JVM to compile. A projection
        # containing a lambda is excluded from it and split into short methods.
        label = F.transform(F.array(label), lambda value: value)[0]
    return examples.select(F.array(*features, label).alias("numbers"), *bitmasks)


def get_radix(bin_edges: Sequence[np.ndarray]) -> int:
    """Return the largest bin count of any feature. A large sample can yield one or two more bins than requested."""
    return max(map(len, bin_edges)) + 1


def pack_bins(bins: np.ndarray, radix: int) -> np.ndarray:
    """Pack the bin indices of every three features into one word, with the first as the least significant digit."""
    words = np.zeros(
        (math.ceil(len(bins) / FEATURES_PER_WORD), bins.shape[1]),
        np.min_scalar_type(radix**FEATURES_PER_WORD),
    )
    for feature, feature_bins in enumerate(bins):
        words[feature // FEATURES_PER_WORD] += feature_bins.astype(
            words.dtype
        ) * radix ** (feature % FEATURES_PER_WORD)
    return words


def unpack_bins(words: Sequence[np.ndarray], radix: int) -> BinLookup:
    """Return a cached lookup that unpacks a feature's bin indices from ``words`` on first access."""

    @cache
    def get_bins(feature: int) -> np.ndarray:
        shifted = words[feature // FEATURES_PER_WORD] // radix ** (
            feature % FEATURES_PER_WORD
        )
        # NumPy vectorises division by a constant, but not modulo.
        return (shifted - shifted // radix * radix).astype(np.uint8)

    return get_bins


def _sample_bitmask(tree_seeds: Sequence[int], subsample_rate: float) -> Column:
    """Build a bitmask with one bit per tree, set if the row is in that tree's training sample."""
    bits = (
        f"if(rand({seed + 1}) < {subsample_rate}D, {1 << bit}, 0)"
        for bit, seed in enumerate(tree_seeds)
    )
    return F.expr(" | ".join(bits))


def _bin_values(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return (values.copy() > edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)


def _batches_to_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
