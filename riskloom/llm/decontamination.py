"""Find and drop documents that contain a benchmark item, verbatim or lightly edited.

The benchmark is indexed in blocks of bounded size. Each block's index is broadcast and probed with every window of every
document, and each hit is verified by exact edit distance. The corpus is never copied: for every block but the last, only
the matches are materialized, keyed by text digest, and they are joined back once.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_texts, lengths_to_offsets, sanitize_text
from riskloom.llm.edit_search import (
    Index,
    MatchTolerance,
    Witnesses,
    build_index,
    closest_match,
)
from riskloom.llm.shuffles import broadcast_if_small, step
from riskloom.llm.words import TokenizedTexts, split_normalized_words
from riskloom.session import materialize

# Target bytes of benchmark text per block; the index is about ten times larger. An oversized item gets its own block.
BLOCK_BYTES = 4_000_000

# Matches one character from a script that is written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_MATCHES_TYPE = "array<struct<item_id: long, distance: int, end: long>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "end": pa.int64()})
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, contaminated, matches`` for each input row, given a benchmark with ``item_id`` and ``text``.

    Each match holds the ``item_id``, its minimum word-level edit ``distance``, and the ``end`` word offset of the first
    passage at that distance. Case, punctuation and whitespace are ignored, and in scripts without spaces each character
    is treated as a word. There are no false positives.

    Every item with at least one word is searched for, regardless of length, so exclude bare answers such as "yes" from
    the benchmark. Items without words and duplicate items are ignored, but identical items with different ids are all
    reported. Null or empty texts are never contaminated, and long texts are not truncated. Rows are processed
    independently, regardless of id. Empty input returns no rows, an empty benchmark produces no matches, and other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = _with_matches(rows, "text", benchmark, tolerance, block_bytes).withColumn(
        "matches", F.sort_array("matches")
    )
    return rows.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    *,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_benchmark_items`` finds no match, preserving all columns."""
    rows = _with_matches(docs, text_col, benchmark, tolerance, block_bytes)
    return rows.filter(F.size("matches") == 0).select("row.*")


def _with_matches(
    docs: DataFrame,
    text_col: str,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    block_bytes: int,
) -> DataFrame:
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    no_matches = F.array().cast(_MATCHES_TYPE)
    digest = F.sha2(sanitize_text(text), 256)
    match_dfs = []
    block_matches = no_matches
    previous_block = None
    for block in _broadcast_block_indexes(benchmark, tolerance, block_bytes):
        if previous_block:
            # Scan once per block, then destroy its broadcast so that memory doesn't grow with the benchmark.
            match_dfs.append(
                step(
                    rows.select(
                        digest.alias("digest"), F.explode(block_matches).alias("match")
                    ).distinct()
                )
            )
            previous_block.destroy()
        block_matches = map_texts(
            text, partial(_search_block, block, tolerance), _MATCHES_TYPE
        )
        previous_block = block
    if not match_dfs:
        return rows.withColumn("matches", block_matches)
    matches = reduce(lambda left, right: left.union(right), match_dfs)
    matches_by_digest = broadcast_if_small(
        step(matches.groupBy("digest").agg(F.collect_list("match").alias("known")))
    )
    rows = rows.withColumn("digest", digest).join(matches_by_digest, "digest", "left")
    return rows.select(
        "row", F.concat(F.coalesce("known", no_matches), block_matches).alias("matches")
    )


def _broadcast_block_indexes(
    benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes = F.octet_length("text")
    item_hash = F.xxhash64("item_id", "text")
    num_shared_blocks = max(
        math.ceil(
            (
                items.filter(item_bytes <= block_bytes)
                .agg(F.sum(item_bytes))
                .first()[0]
                or 0
            )
            / block_bytes
        ),
        1,
    )
    items = materialize(
        items.withColumn(
            "block",
            F.when(item_bytes > block_bytes, item_hash).otherwise(
                F.pmod(item_hash, num_shared_blocks)
            ),
        )
    )
    for (block_id,) in items.select("block").distinct().collect():
        block = items.filter(F.col("block") == block_id).toArrow().sort_by("text")
        words = _tokenize_for_search(block["text"].combine_chunks())
        if len(words.codes):
            word_hashes = words.names()
            sizes = words.counts[words.counts > 0]
            item_ids = block["item_id"].filter(words.counts > 0)
            index = build_index(word_hashes, sizes, tolerance)
            witnesses = Witnesses.of(word_hashes, sizes, tolerance)
            payload = (
                tuple(index),
                tuple(witnesses),
                item_ids.to_pylist(),
                word_hashes,
                lengths_to_offsets(sizes),
            )
            yield benchmark.sparkSession.sparkContext.broadcast(payload)


def _tokenize_for_search(texts: pa.Array) -> TokenizedTexts:
    words = split_normalized_words(texts)
    if pc.any(
        pc.match_substring_regex(words.distinct, _UNSPACED_SCRIPT_PATTERN)
    ).as_py():
        return split_normalized_words(
            pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
    return words


def _search_block(
    block: Broadcast, tolerance: MatchTolerance, texts: pa.Array
) -> pa.Array:
    index, witnesses, item_ids, item_words, item_offsets = block.value
    words = _tokenize_for_search(texts)
    word_hashes = words.names()
    text_offsets = lengths_to_offsets(words.counts).tolist()
    candidates = set()
    for rows in Witnesses(*witnesses).screen(
        word_hashes, words.owners(), Index(*index).hits(word_hashes)
    ):
        candidates.update(map(tuple, rows.tolist()))

    matches = [[] for _ in range(len(texts))]
    for (text_idx, item_idx), hits in groupby(sorted(candidates), lambda hit: hit[:2]):
        pattern = item_words[item_offsets[item_idx] : item_offsets[item_idx + 1]]
        text = word_hashes[text_offsets[text_idx] : text_offsets[text_idx + 1]]
        starts = [start - text_offsets[text_idx] for *_, start in hits]
        if match := _verify_candidate(
            pattern, text, starts, tolerance.edits(len(pattern))
        ):
            matches[text_idx].append((item_ids[item_idx], *match))
    return pa.array(matches, _MATCHES_ARROW_TYPE)


def _verify_candidate(
    item: np.ndarray, text: np.ndarray, starts: list[int], max_edits: int
) -> tuple[int, int] | None:
    """Return ``(distance, end)`` of the earliest best match near the sorted ``starts``, or None if over ``max_edits``."""
    for start in starts:
        if start >= 0 and np.array_equal(text[start : start + len(item)], item):
            return 0, start + len(item)

    pattern, matches = item.tolist(), []
    for _, nearby_starts in groupby(
        starts, lambda start: (start - starts[0]) // (2 * max_edits + 1)
    ):
        nearby_starts = list(nearby_starts)
        window_start = max(nearby_starts[0] - max_edits, 0)
        window = text[window_start : nearby_starts[-1] + len(item) + max_edits].tolist()
        if sum(map(set(pattern).__contains__, window)) >= len(item) - max_edits:
            distance, end = closest_match(pattern, window)
            matches += [(distance, window_start + end)] if distance <= max_edits else []
    return min(matches, default=None)
