"""Candidate pair generation for families of templated texts, in which even the rarest shingles are frequent.

No shingle is selective for such texts, so they are compared by parity sketches: each shingle flips one bit, and the
Hamming distance between two sketches is a lower bound on the symmetric difference of their sets (Sandes et al., 2020).
Each family is partitioned into blocks of bounded size, and each pair of blocks (a tile) is compared once, in a single
task. Only the pairs that pass the sketch filter are emitted as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import to_list_array, lengths_to_offsets
from riskloom.llm.components import connected_components
from riskloom.llm.shuffles import aggregate_for_skew_join, step

# The variant is a hash of the shingle set, and distinguishes different texts that share an id.
SET_KEY_COLUMNS = ["doc_id", "variant"]
# Minimum sketch width and target total sketch size per block, both in 64-bit words.
LEAST_WORDS, BLOCK_WORDS = 8, 8192

# Enough bits that few flips cancel out: at a threshold of 0.8, only pairs with similarity above about 0.79 pass.
_BITS_PER_SHINGLE = 4
# Number of sketches compared against a block at a time, chosen to fit in the CPU cache.
_SKETCHES_PER_BATCH = 16


def sketch_widths(sizes: np.ndarray) -> np.ndarray:
    """Return the sketch width in words for each set size, as a power of two so a sketch folds to any smaller width."""
    return 2 ** np.ceil(
        np.log2(np.maximum(sizes * _BITS_PER_SHINGLE / 64, LEAST_WORDS))
    ).astype(np.int64)


def build_parity_sketches(
    names: np.ndarray, sizes: np.ndarray, words: np.ndarray
) -> pa.ListArray:
    """Build a parity sketch per set from concatenated shingle hashes (``names``), with widths given by ``words``."""
    offsets = lengths_to_offsets(words)
    bit_positions = names.view(np.int64) % np.repeat(64 * words, sizes)
    sketches = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        sketches,
        np.repeat(offsets[:-1], sizes) + (bit_positions >> 6),
        1 << (bit_positions & 63),
    )
    return to_list_array(sketches, words)


def find_family_pairs(postings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return id pairs (``one``, ``other``) of sets in different components whose similarity may reach ``percent``.

    ``postings`` has one row per frequent ``shingle`` of a set, with the set's ``component``. At a minimum, every pair
    that shares a shingle marked ``early`` in either set is checked. ``sets`` holds each set's ``component``, ``size``
    and ``sketch``.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            yield _find_close_pairs(
                tile["members"].values, tile["other_members"].values, percent
            )

    bucketed = postings.join(step(_assign_buckets(postings)), "shingle")
    members = bucketed.groupBy("place", *SET_KEY_COLUMNS).agg(
        F.bool_or("early").alias("early")
    )
    blocks = step(
        _assign_blocks(
            step(
                members.join(
                    sets.select(*SET_KEY_COLUMNS, "component", "size", "sketch"),
                    SET_KEY_COLUMNS,
                )
            )
        )
    )

    # Tile rows are tiny but expensive to process, so fix the partition count instead of sizing partitions by bytes.
    num_partitions = sets.sparkSession.sparkContext.defaultParallelism
    tiles = _tiles(blocks.drop("members"), percent).repartition(
        num_partitions, "block", "other_block"
    )
    block_members = blocks.select("block", "members")
    tiles = tiles.join(block_members, "block").join(
        prefix_with_other(block_members), "other_block"
    )
    return tiles.mapInArrow(compare_tiles, "one long, other long")


def prefix_with_other(rows: DataFrame, *keys: str) -> DataFrame:
    """Prefix every column except the join ``keys`` with ``other_``, for use as the right side of a self-join."""
    return rows.toDF(
        *(name if name in keys else f"other_{name}" for name in rows.columns)
    )


def _assign_buckets(postings: DataFrame) -> DataFrame:
    """Assign each ``shingle`` to the bucket (``place``) in which the sets containing it are compared.

    Shingles that occur in the same components form a family. A family shares one bucket, so each pair is compared once,
    unless it is so sparsely connected that one bucket per shingle requires fewer comparisons.
    """
    any_early = F.bool_or("early").alias("early")
    num_comparisons = F.count("*").cast("double") * F.count_if("early")
    shingle_components = step(postings.groupBy("shingle", "component").agg(any_early))
    min_shingles = aggregate_for_skew_join(
        shingle_components, ["component"], F.min("shingle").alias("other")
    )
    roots = connected_components(
        shingle_components.join(min_shingles, "component").withColumnRenamed(
            "shingle", "one"
        )
    )
    shingle_components = shingle_components.join(
        roots.withColumnRenamed("node", "shingle"), "shingle", "left"
    )
    shingle_components = shingle_components.withColumn(
        "family", F.coalesce("root", "shingle")
    )

    shingle_costs = shingle_components.groupBy("family", "shingle").agg(
        num_comparisons.alias("work")
    )
    split_costs = shingle_costs.groupBy("family").agg(F.sum("work").alias("apart"))
    merged_costs = (
        shingle_components.groupBy("family", "component")
        .agg(any_early)
        .groupBy("family")
        .agg(num_comparisons.alias("together"))
    )
    costs = shingle_costs.join(step(split_costs.join(merged_costs, "family")), "family")
    return costs.selectExpr(
        "shingle", "IF(together <= apart, family, shingle) AS place"
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Split each bucket's ``members`` into numbered blocks. An oversized component is the ``owner`` of its own blocks."""
    members = members.withColumn("words", F.size("sketch"))
    group_cols = ["place", "early", "words"]
    component_loads = aggregate_for_skew_join(
        members, [*group_cols, "component"], F.sum("words").alias("load")
    )
    owner = F.when(F.col("load") > BLOCK_WORDS, F.col("component"))
    members = members.join(component_loads, [*group_cols, "component"]).withColumns(
        {"owner": owner, "lot": F.xxhash64(*group_cols, owner)}
    )

    slot_counts = aggregate_for_skew_join(
        members, ["lot"], F.ceil(F.sum("words") / BLOCK_WORDS).alias("slots")
    )
    slotted = members.join(slot_counts, "lot").withColumn(
        "slot", F.pmod(F.xxhash64(*SET_KEY_COLUMNS), "slots")
    )
    blocks = slotted.groupBy(*group_cols, "owner", "slot").agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.collect_list(F.struct("doc_id", "component", "size", "sketch")).alias(
            "members"
        ),
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _tiles(blocks: DataFrame, percent: int) -> DataFrame:
    """Return the (``block``, ``other_block``) pairs within each bucket that could produce a new edge."""
    same_component = F.coalesce(F.col("owner") == F.col("other_owner"), F.lit(False))
    sizes_compatible = 100 * F.least(
        "largest", "other_largest"
    ) >= percent * F.greatest("smallest", "other_smallest")
    tiles = blocks.join(prefix_with_other(blocks, "place"), "place").filter(
        "block <= other_block AND (early OR other_early)"
    )
    return tiles.filter(sizes_compatible & ~same_component).select(
        "block", "other_block"
    )


def _find_close_pairs(
    members: pa.StructArray, other_members: pa.StructArray, percent: int
) -> pa.RecordBatch:
    ids, components, sizes = (
        [block.field(name).to_numpy() for block in (members, other_members)]
        for name in ("doc_id", "component", "size")
    )
    max_distances = (100 - percent) * np.add.outer(*sizes) // (100 + percent)
    is_close = (
        _hamming_distances(members.field("sketch"), other_members.field("sketch"))
        <= max_distances
    )
    rows, columns = np.nonzero(is_close & np.not_equal.outer(*components))
    return pa.record_batch({"one": ids[0][rows], "other": ids[1][columns]})


def _hamming_distances(
    sketches: pa.ListArray, other_sketches: pa.ListArray
) -> np.ndarray:
    """Return the pairwise Hamming distances between two blocks of sketches, folded to the smaller of their widths."""
    width = min(len(sketches[0]), len(other_sketches[0]))
    rows, columns = (
        np.bitwise_xor.reduce(
            block.flatten().to_numpy().view(np.uint64).reshape(len(block), -1, width),
            axis=1,
        )
        for block in (sketches, other_sketches)
    )
    columns, batches = np.ascontiguousarray(columns.T), np.array_split(
        rows, math.ceil(len(rows) / _SKETCHES_PER_BATCH)
    )
    return np.concatenate(
        [
            np.bitwise_count(batch[:, :, None] ^ columns).sum(axis=1, dtype=np.int32)
            for batch in batches
        ]
    )
