"""Word shingle sets: hashing, exact Jaccard comparison and an exact set similarity join."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    as_bytes,
    to_list_array,
    map_rows,
    lengths_to_offsets,
    concat_ranges,
)
from riskloom.llm.families import (
    LEAST_WORDS,
    SET_KEY_COLUMNS,
    prefix_with_other,
    find_family_pairs,
    build_parity_sketches,
    sketch_widths,
)
from riskloom.llm.shuffles import aggregate_for_skew_join, step
from riskloom.llm.words import distinct_per_text, hash_ngrams, split_words

# A shingle in the index prefix of more components than this is a hot key: joining on it would pair all of them.
MAX_SHINGLE_FANOUT = 32
# Number of shingle sets cached during pair verification, enough to retain the representatives of hot groups.
_SET_CACHE_SIZE = 64


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words forms a
    single shingle. A text with no words has no shingles and never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the percentage must be from 1 to 100"
            )

    def named_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, concatenated, and the size of each set."""
        words = split_words(pc.ascii_lower(texts))
        padded_lengths = np.where(
            words.counts > 0, np.maximum(words.counts, self.width), 0
        )
        starts = lengths_to_offsets(padded_lengths)[:-1]
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.names()
        counts = np.maximum(padded_lengths - self.width + 1, 0)
        return distinct_per_text(
            hash_ngrams(padded, self.width)[concat_ranges(starts, counts)], counts
        )

    def alike(self, left: bytes, right: bytes) -> bool:
        """Return whether two texts are similar, comparing their full shingle sets by words rather than by hashes."""
        return self._overlap_enough(self._word_set(left), self._word_set(right))

    def each_alike(
        self, left_texts: Iterable[bytes], right_texts: Iterable[bytes]
    ) -> list[bool]:
        """Compare texts pairwise. Recurring texts, such as group representatives, are tokenized once and cached."""
        cached_word_set = lru_cache(_SET_CACHE_SIZE)(self._word_set)
        return list(
            map(
                self._overlap_enough,
                map(cached_word_set, left_texts),
                map(cached_word_set, right_texts),
            )
        )

    def _overlap_enough(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _word_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.width, len(words)))),
                strict=False
            )
        )


def confirm(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify candidate id pairs (``one``, ``other``), keeping those whose ``texts`` are similar."""

    def filter_similar(batch: pa.RecordBatch) -> dict:
        is_similar = pa.array(
            similarity.each_alike(
                as_bytes(batch["text"]), as_bytes(batch["other_text"])
            ),
            pa.bool_(),
        )
        return {
            "one": batch["one"].filter(is_similar),
            "other": batch["other"].filter(is_similar),
        }

    pairs = pairs.join(texts.select(F.col("doc_id").alias("one"), "text"), "one")
    pairs = pairs.join(
        texts.select(F.col("doc_id").alias("other"), F.col("text").alias("other_text")),
        "other",
    )
    return map_rows(pairs, filter_similar, "one long, other long")


def find_candidate_pairs(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Find every potentially similar pair across different components, given rows of ``doc_id, component, text``.

    With every set ordered rarest shingle first, two similar sets must share a shingle in their prefixes (prefix and
    positional filtering; Xiao et al., 2008). Boilerplate sorts last, so it only pairs texts that contain little else.
    Sets are joined on shingles that occur in the index prefixes of few components, which bounds the join fan-out.
    Sets with hot shingles, typically from templated text, are screened in blocks by ``find_family_pairs``.
    """
    percent = similarity.percent
    sets = step(_build_shingle_sets(texts, similarity))
    # The overlap must cover a larger fraction of the smaller set, so its (index) prefix is shorter than the probe prefix.
    in_index_prefix = (100 + percent) * F.col("rest") >= 2 * percent * F.col("size")
    probe_prefixes = step(
        _order_shared_shingles(sets).filter(
            100 * F.col("rest") >= percent * F.col("size")
        )
    )
    index_prefixes = prefix_with_other(
        probe_prefixes.filter(in_index_prefix), "shingle"
    )

    bound_aggs = F.min("other_size").alias("least_size"), F.max("other_rest").alias(
        "most_rest"
    )
    component_bounds = step(
        index_prefixes.groupBy("shingle", "other_component").agg(*bound_aggs)
    )
    hot_shingles = step(
        component_bounds.groupBy("shingle")
        .count()
        .filter(F.col("count") > MAX_SHINGLE_FANOUT)
    )
    pairs = _join_on_shingles(
        probe_prefixes,
        component_bounds.join(hot_shingles, "shingle", "left_anti"),
        index_prefixes,
        percent,
    )
    if not hot_shingles.isEmpty():
        hot_postings = probe_prefixes.join(
            hot_shingles, "shingle", "left_semi"
        ).withColumn("early", in_index_prefix)
        pairs = pairs.union(find_family_pairs(hot_postings, sets, percent))
    return distinct_unordered_pairs(pairs, "doc_id", "other_doc_id")


def distinct_unordered_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Deduplicate unordered id pairs into columns ``one`` and ``other``, dropping self-pairs and null ids."""
    df = df.filter(F.col(left_col) != F.col(right_col))
    return df.select(
        F.greatest(left_col, right_col).alias("one"),
        F.least(left_col, right_col).alias("other"),
    ).distinct()


def _join_on_shingles(
    probe_prefixes: DataFrame,
    component_bounds: DataFrame,
    index_prefixes: DataFrame,
    percent: int,
) -> DataFrame:
    """Return the potentially similar pairs of sets that share a shingle in ``component_bounds``.

    The join matches components before their members, which avoids a self-join within a large group of duplicates.
    Parity sketches then prune the group's members for a text that is close to the group but not part of it.
    """

    def can_meet_threshold(other_size_col: str, other_rest_col: str) -> Column:
        enough_overlap = (100 + percent) * F.least(
            "rest", other_rest_col
        ) >= percent * (F.col("size") + F.col(other_size_col))
        return enough_overlap & (F.col(other_size_col) <= F.col("size"))

    probes = probe_prefixes.join(component_bounds, "shingle").filter(
        F.col("component") != F.col("other_component")
    )
    pairs = probes.filter(can_meet_threshold("least_size", "most_rest")).join(
        index_prefixes, ["shingle", "other_component"]
    )
    parity_diffs = (
        F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])
        for i in range(LEAST_WORDS)
    )
    within_hamming_bound = (100 + percent) * sum(map(F.bit_count, parity_diffs)) <= (
        100 - percent
    ) * (F.col("size") + F.col("other_size"))
    return pairs.filter(
        can_meet_threshold("other_size", "other_rest") & within_hamming_bound
    ).select("doc_id", "other_doc_id")


def _build_shingle_sets(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Compute each text's ``shingles`` and two sketches: a fixed-width ``parity`` and a ``sketch`` sized to the set."""

    def hash_shingles(batch: pa.RecordBatch) -> dict:
        hashes, sizes = similarity.named_sets(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "component": batch["component"],
            "size": sizes,
            "parity": build_parity_sketches(
                hashes, sizes, np.full(len(sizes), LEAST_WORDS)
            ),
            "sketch": build_parity_sketches(hashes, sizes, sketch_widths(sizes)),
            "shingles": to_list_array(hashes.view(np.int64), sizes),
        }

    schema = "doc_id long, component long, size long, parity array<long>, sketch array<long>, shingles array<long>"
    return map_rows(texts, hash_shingles, schema).withColumn(
        "variant", F.xxhash64("shingles")
    )


def _order_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return the shingles found in multiple sets, with ``rest`` as the inclusive suffix length in rarest-first order."""
    exploded = sets.select(*SET_KEY_COLUMNS, F.explode("shingles").alias("shingle"))
    shared = aggregate_for_skew_join(
        exploded, ["shingle"], F.count("*").alias("count")
    ).filter(F.col("count") > 1)
    suffix_length = (
        F.row_number()
        .over(Window.partitionBy(*SET_KEY_COLUMNS).orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    ordered = exploded.join(shared, "shingle").select(
        *SET_KEY_COLUMNS, "shingle", suffix_length.alias("rest")
    )
    return ordered.join(sets.drop("shingles", "sketch"), SET_KEY_COLUMNS)
