"""Near-duplicate detection with an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by its own sequence of MinHash digits. Documents with the same leading digits share a
bucket (the ``region`` column), and oversized buckets are split by longer prefixes into small leaves. A document's
candidates are the neighbours with the longest common prefix in any tree, plus the representative of its largest bucket.
Candidates are verified on full shingle sets, so even a huge group is connected with three comparisons per member.

This pruning does not reduce recall: documents in any bucket that still spans several groups get an exact search.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    as_bytes,
    to_list_array,
    select_id_and_text,
    map_rows,
    lengths_to_offsets,
)
from riskloom.llm.components import connected_components
from riskloom.llm.shingles import (
    JaccardSimilarity,
    confirm,
    find_candidate_pairs,
    distinct_unordered_pairs,
)
from riskloom.llm.shuffles import broadcast_if_few_rows, aggregate_for_skew_join, step
from riskloom.llm.words import hash_pairs, mix_hashes

# Digits after the bucket prefix are truncated to this many bits and packed into one sortable integer.
_DIGIT_BITS = 12
# Factor by which the sample of candidate pairs grows in each verification round of ``merge_groups``.
_ROUND_GROWTH = 4


@dataclass(frozen=True)
class LshForestConfig:
    """Settings for an LSH forest of ``trees`` trees.

    Buckets use a prefix of ``depths[0]`` digits and are split at each further depth while larger than ``leaf_size``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** depths[0]) ** trees``. With the defaults,
    that is 3 in a million at 0.8, and less than 1 in a hundred million at 0.85.
    """

    trees: int = 32
    depths: tuple[int, ...] = (5, 7, 10)
    leaf_size: int = 64
    seed: int = 0

    def __post_init__(self):
        if (
            list(self.depths) != sorted(set(self.depths))
            or (self.depths[-1] - self.depths[0]) * _DIGIT_BITS > 63
        ):
            raise ValueError("The depths must ascend, by at most five digits in all")

    def labels(self, shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Compute the bucket key (``region``) and remaining digits (``path``) per non-empty shingle set and tree."""
        depth = self.depths[-1]
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.trees * depth, dtype=np.uint32
            )
            | 1
        )
        keys = (shingles >> 32).astype(np.uint32) | 1
        minhashes = np.array(
            [
                np.minimum.reduceat(keys * multiplier, starts)
                for multiplier in multipliers
            ],
            np.uint64,
        )
        digits = (
            minhashes.reshape(depth, self.trees, len(starts))
            .transpose(0, 2, 1)
            .reshape(depth, -1)
        )

        bucket = np.tile(np.arange(self.trees, dtype=np.uint64), len(starts))
        path = np.zeros_like(digits[0])
        for digit in digits[: self.depths[0]]:
            bucket = hash_pairs(bucket, digit)
        for digit in digits[self.depths[0] :]:
            path = path << _DIGIT_BITS | mix_hashes(digit) >> (64 - _DIGIT_BITS)
        labels = pa.StructArray.from_arrays(
            [bucket.view(np.int64), path.view(np.int64)], ["region", "path"]
        )
        return to_list_array(labels, np.where(sizes > 0, self.trees, 0))

    def prefix(self, path: Column, depth: int) -> Column:
        """Truncate a path to the digits up to ``depth``."""
        return F.shiftright(path, (self.depths[-1] - depth) * _DIGIT_BITS)

    def common_depth(self, path: Column, other: Column) -> Column:
        """Return the common prefix length of two labels in the same bucket."""
        path_depths = range(self.depths[0] + 1, self.depths[-1] + 1)
        matches = (
            (self.prefix(path, depth) == self.prefix(other, depth)).cast("int")
            for depth in path_depths
        )
        return sum(matches, F.lit(self.depths[0]))


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    forest: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Group near-duplicate documents and return ``doc_id, n_shingles, component_id, kept`` per input row.

    ``component_id`` is the smallest id in the connected component of similar texts, and that document is ``kept``. The
    similarity threshold is inclusive. Null, empty and blank texts match nothing. Rows with a null id also match nothing
    and are kept with a null component. Rows with the same id count as one document with the matches of all its texts.
    Long texts are compared in full, empty input returns no rows, and other columns are ignored.
    """
    input_df = select_id_and_text(docs, id_col, text_col)
    signatures = step(_compute_signatures(input_df, similarity, forest))

    # Deduplicate identical texts so that only the one with the smallest id is indexed in the forest.
    eligible_docs = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_docs = step(
        eligible_docs.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("labels").alias("labels")
        )
    )
    entries = step(_find_shared_buckets(unique_docs))
    # Upper bound on the row count of any per-document, per-bucket or per-leaf aggregate of the entries.
    n_entries = entries.count()
    texts = step(
        input_df.join(
            entries.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )

    exact_pairs = eligible_docs.selectExpr("digest", "doc_id AS one")
    exact_pairs = exact_pairs.join(
        unique_docs.selectExpr("digest", "doc_id AS other"), "digest"
    ).drop("digest")
    groups = connected_components(
        confirm(
            _generate_candidate_pairs(entries, n_entries, forest), texts, similarity
        ).union(exact_pairs)
    )

    unresolved_docs = texts.join(
        _find_docs_in_mixed_buckets(entries, n_entries, groups), "doc_id"
    )
    merged_groups = merge_groups(
        groups, find_candidate_pairs(unresolved_docs, similarity), texts, similarity
    )

    result = signatures.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    result = _map_to_root(
        _map_to_root(result, "component_id", groups), "component_id", merged_groups
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return result.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    similarity: JaccardSimilarity = JaccardSimilarity(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id of each ``find_near_duplicates`` group with all its columns."""
    duplicates = find_near_duplicates(
        docs, id_col, text_col, similarity=similarity
    ).filter(~F.col("kept"))
    return docs.join(
        duplicates.select(F.col("doc_id").alias(id_col)), id_col, "left_anti"
    ).select(docs["*"])


def merge_groups(
    groups: DataFrame, pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the connected components of the roots of ``groups``, linked by the ``pairs`` whose ``texts`` are similar.

    Pairs are verified in random samples of increasing size, starting at the number of texts. Pairs whose groups have
    already merged are skipped, so each round finds only a few edges per text regardless of the total number of edges
    (the sampling lemma of Karger, Klein and Tarjan, 1995).
    """
    pairs = step(pairs)
    merged_groups = groups.limit(0)
    n_pairs = pairs.count()
    start = 0
    end = max(texts.count(), 1)
    sample_key = F.pmod(F.xxhash64("one", "other"), F.lit(n_pairs))
    while start < n_pairs:
        sample = pairs.filter(sample_key.between(start, end - 1))
        edges = confirm(
            _filter_unmerged_pairs(sample, groups, merged_groups) if start else sample,
            texts,
            similarity,
        )
        edges = _map_to_root(_map_to_root(edges, "one", groups), "other", groups)
        merged_groups = connected_components(edges.union(merged_groups))
        start, end = end, end * _ROUND_GROWTH
    return merged_groups


def _filter_unmerged_pairs(
    pairs: DataFrame, groups: DataFrame, merged_groups: DataFrame
) -> DataFrame:
    for id_col, root_col in (("one", "one_root"), ("other", "other_root")):
        pairs = _map_to_root(
            _map_to_root(pairs.withColumn(root_col, F.col(id_col)), root_col, groups),
            root_col,
            merged_groups,
        )
    return pairs.filter("one_root != other_root").select("one", "other")


def _compute_signatures(
    df: DataFrame, similarity: JaccardSimilarity, forest: LshForestConfig
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        shingles, sizes = similarity.named_sets(batch["text"])
        digests = pa.array(
            [sha256(text).digest() for text in as_bytes(batch["text"])], pa.binary()
        )
        labels = forest.labels(shingles, sizes)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": digests,
            "labels": labels,
        }

    schema = "doc_id long, n_shingles long, digest binary, labels array<struct<region: long, path: long>>"
    return map_rows(df, hash_batch, schema)


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return one row per document and tree where the bucket has multiple documents, with its size as ``population``.

    ``company`` is the total size of a document's shared buckets, so it is highest for the original of many near copies.
    """
    entries = signatures.select("doc_id", F.inline("labels"))
    bucket_sizes = entries.groupBy("region").agg(F.count("*").alias("population"))
    shared_entries = entries.join(
        step(bucket_sizes.filter(F.col("population") > 1)), "region"
    )
    return shared_entries.withColumn(
        "company", F.sum("population").over(Window.partitionBy("doc_id"))
    )


def _assign_leaves(
    entries: DataFrame, n_entries: int, forest: LshForestConfig
) -> DataFrame:
    """Assign each entry the ``leaf`` of its shortest prefix with at most ``leaf_size`` entries.

    Leaves that are still oversized at the maximum depth are salted by document id.
    """
    entries = entries.select(
        "doc_id",
        "path",
        F.col("region").alias("leaf"),
        F.col("population").alias("count"),
    )
    for depth in forest.depths[1:]:
        child_key = F.xxhash64("leaf", forest.prefix(F.col("path"), depth))
        entries = entries.withColumn(
            "leaf",
            F.when(F.col("count") > forest.leaf_size, child_key).otherwise(
                F.col("leaf")
            ),
        )
        counts = aggregate_for_skew_join(entries, ["leaf"], F.count("*").alias("count"))
        entries = entries.drop("count").join(
            broadcast_if_few_rows(counts, n_entries), "leaf"
        )
    salt = F.pmod(
        F.xxhash64("leaf", "doc_id"), F.ceil(F.col("count") / forest.leaf_size)
    )
    return entries.withColumn("leaf", F.xxhash64("leaf", salt))


def _generate_candidate_pairs(
    entries: DataFrame, n_entries: int, forest: LshForestConfig
) -> DataFrame:
    """Pair each document with its nearest neighbour on each side and the representative of its largest bucket."""
    window = Window.partitionBy("leaf").orderBy("path", "doc_id")
    entry = F.struct("doc_id", "path")
    prev_and_next = F.array(F.lag(entry).over(window), F.lead(entry).over(window))
    adjacent_df = _assign_leaves(entries, n_entries, forest).withColumn(
        "beside", prev_and_next
    )
    adjacent_df = adjacent_df.select(
        "doc_id", "path", F.posexplode("beside").alias("side", "next")
    ).dropna(subset="next")
    match_score = F.struct(
        forest.common_depth(F.col("path"), F.col("next.path")),
        F.col("next.doc_id").alias("other"),
    )
    neighbor_pairs = (
        adjacent_df.groupBy("doc_id", "side")
        .agg(F.max(match_score)["other"].alias("other"))
        .drop("side")
    )

    bucket_reps = aggregate_for_skew_join(
        entries,
        ["region"],
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("head"),
    )
    largest_bucket_rep = F.max(F.struct("population", "head"))["head"]
    rep_pairs = (
        entries.join(broadcast_if_few_rows(bucket_reps, n_entries), "region")
        .groupBy("doc_id")
        .agg(largest_bucket_rep)
    )
    return distinct_unordered_pairs(neighbor_pairs.union(rep_pairs), "doc_id", "other")


def _find_docs_in_mixed_buckets(
    entries: DataFrame, n_entries: int, groups: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` and ``component`` of documents that share a bucket with another component."""
    entries = _map_to_root(
        entries.select("region", "doc_id", F.col("doc_id").alias("component")),
        "component",
        groups,
    )
    buckets = aggregate_for_skew_join(
        entries, ["region"], (F.min("component") < F.max("component")).alias("divided")
    )
    entries = entries.join(
        broadcast_if_few_rows(buckets.filter("divided"), n_entries),
        "region",
        "left_semi",
    )
    return entries.select("doc_id", "component").distinct()


def _map_to_root(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``id_col`` with the root (smallest id) of its component."""
    df = df.join(components.withColumnRenamed("node", id_col), id_col, "left")
    return df.withColumn(id_col, F.coalesce("root", id_col)).drop("root")
