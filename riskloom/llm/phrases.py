"""Exact counts of all frequent phrases (n-grams) in a corpus, computed one length at a time.

Frequent words are ranked, and the corpus is encoded as sequences of ranks, with a gap marker for everything else.
Adjacent ranks are counted as pairs using tiles. The frequent pairs are then ranked and replace the words. Adjacent
ranks now represent phrases that overlap in all but one word, so each pair is a phrase one word longer, and the corpus
shrinks every round. No frequent phrase is missed, because all its subphrases are also frequent (the Apriori property).
"""

import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import to_list_array, slice_by_bytes
from riskloom.llm.pair_tiles import ID_BITS, count_pairs, pack_pair_keys
from riskloom.llm.shuffles import MAX_BROADCAST_ROWS, step
from riskloom.llm.words import split_words
from riskloom.operators.ordering import with_row_number
from riskloom.session import release_materialized

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + "." * len(PHRASE_DELIMITERS)).encode(),
)
_GAP_RANK = 0
_MAX_BROADCAST_KEY_LENGTH = 64
_IDS_PER_BATCH = 1 << 21

# Returns a chunk's keys and, for each position in the chunk, the index of its key or -1 for a gap.
KeyExtractor = Callable[[pa.StructScalar], tuple[np.ndarray, np.ndarray]]


def word_chunks(texts: DataFrame) -> DataFrame:
    """Tokenize rows of non-null ``lang`` and ``text`` into single-language chunks of whole texts.

    Each chunk has a unique id, its ``n_words``, its distinct words as ``keys`` (the word, a space and the language) and
    their ``counts``.
    """

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            for lang in sub_batch["lang"].unique():
                yield _build_word_chunk(
                    lang.as_py(),
                    sub_batch["text"].filter(pc.equal(sub_batch["lang"], lang)),
                )

    chunks = texts.mapInArrow(
        build_chunks,
        "lang string, n_words long, keys array<string>, counts array<long>, codes binary",
    )
    return step(chunks.withColumn("chunk", F.monotonically_increasing_id()))


def frequent_phrases(
    chunks: DataFrame,
    min_count: int,
    max_words: int,
    max_broadcast_ranks: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find all phrases of 1 to ``max_words`` words that occur at least ``min_count`` times in a language.

    Each row has ``lang, words, count`` and its ``rank`` among phrases of the same length. ``first`` and ``last`` are
    the ranks of the phrase without its last word and without its first word. ``head_counts`` holds the counts of its
    prefixes, shortest first, and ``tail_counts`` holds the counts of its suffixes, longest first.

    Only the top ``max_broadcast_ranks`` phrases of each length are broadcast; the rest are looked up with a join.
    Each encoding of the corpus, including the input ``chunks``, is released once the next one is materialized.
    """
    ranked = _rank_frequent_keys(
        chunks.select(F.inline(F.arrays_zip("keys", "counts")).alias("key", "count")),
        min_count,
    )
    word = F.substring_index("key", " ", 1)
    phrases = all_phrases = ranked.select(
        *(
            "rank",
            "count",
            F.substr("key", F.length(word) + 2).alias("lang"),
            F.array(word).alias("words"),
        ),
        *(F.array("count").alias(name) for name in ("head_counts", "tail_counts")),
        *(F.lit(None).cast("long").alias(name) for name in ("first", "last")),
    )
    extract_keys = _word_keys
    for _ in range(max_words - 1):
        if not (n_phrases := ranked.count()):
            break
        if n_phrases >> ID_BITS:
            raise ValueError(
                f"{n_phrases} frequent phrases of one length cannot be numbered; raise min_count"
            )
        prev_chunks = chunks
        chunks = _encode_as_ranks(chunks, extract_keys, ranked, max_broadcast_ranks)
        extract_keys = _pair_keys
        release_materialized(prev_chunks)
        ranked = _rank_frequent_keys(
            chunks.select("ranks").mapInArrow(
                _count_adjacent_pairs, "key long, count long"
            ),
            min_count,
        )
        phrases = step(_extend_phrases(phrases, ranked))
        all_phrases = all_phrases.unionByName(phrases)
    release_materialized(chunks)
    return all_phrases


def _build_word_chunk(lang: str, texts: pa.Array) -> pa.RecordBatch:
    normalized = (
        b".".join(texts.cast(pa.large_binary()).to_pylist())
        .translate(_NORMALIZATION_TABLE)
        .replace(b".", b" . ")
    )
    words = split_words(
        pa.array([normalized], pa.large_binary()).view(pa.large_string())
    )
    counts = np.bincount(words.codes, minlength=len(words.distinct))
    is_word = (counts > 0) & pc.not_equal(words.distinct, ".").to_numpy(
        zero_copy_only=False
    )
    codes = np.where(is_word, np.cumsum(is_word) - 1, -1).astype(np.int32)[words.codes]
    keys = pc.binary_join_element_wise(
        words.distinct.filter(is_word).cast(pa.string()), lang, " "
    )
    return pa.record_batch(
        {
            "lang": [lang],
            "n_words": [counts[is_word].sum()],
            "keys": to_list_array(keys, [len(keys)]),
            "counts": to_list_array(counts[is_word], [len(keys)]),
            "codes": [codes.tobytes()],
        }
    )


def _word_keys(chunk: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    return chunk["keys"].values.to_numpy(zero_copy_only=False), np.frombuffer(
        chunk["codes"].as_buffer(), np.int32
    )


def _pair_keys(chunk: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    ranks = np.frombuffer(chunk["ranks"].as_buffer(), np.uint32)
    is_start = _pair_start_mask(ranks)
    return pack_pair_keys(ranks[is_start], ranks[np.roll(is_start, 1)]), np.where(
        is_start, np.cumsum(is_start) - 1, -1
    )


def _pair_start_mask(ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a pair of non-gap ranks. The sequence must end with a gap."""
    return (ranks != _GAP_RANK) & (np.roll(ranks, -1) != _GAP_RANK)


def _compact_runs(ranks: np.ndarray) -> np.ndarray:
    """Keep only runs of two or more ranks, each terminated by a single gap."""
    ranks = np.append(ranks, np.uint32(_GAP_RANK))
    is_start = _pair_start_mask(ranks)
    return ranks[is_start | np.roll(is_start, 1) | np.roll(is_start, 2)]


def _count_adjacent_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["ranks"], _IDS_PER_BATCH * ID_BITS // 8):
            ranks = np.frombuffer(b"".join(batch["ranks"][rows].to_pylist()), np.uint32)
            is_start = _pair_start_mask(ranks)
            yield pa.record_batch(
                list(count_pairs(ranks[is_start], ranks[np.roll(is_start, 1)])),
                ["key", "count"],
            )


def _rank_frequent_keys(partial_counts: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent keys with their total ``count`` and ``rank``, where rank 1 is the most frequent."""
    totals = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    frequent = step(totals.where(F.col("count") >= min_count))
    return with_row_number(frequent, [F.desc("count"), "key"]).withColumnRenamed(
        "position", "rank"
    )


def _encode_as_ranks(
    chunks: DataFrame,
    extract_keys: KeyExtractor,
    ranked: DataFrame,
    max_broadcast_ranks: int,
) -> DataFrame:
    """Encode each chunk as the ``ranks`` of its keys, with gaps for unranked keys."""
    is_short = F.octet_length(F.col("key").cast("string")) <= _MAX_BROADCAST_KEY_LENGTH
    in_head = (F.col("rank") <= max_broadcast_ranks) & is_short
    head_table = ranked.where(in_head).select("key", "rank").toArrow()
    tail_df = ranked.where(~in_head)
    head_broadcast = chunks.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in head_table.columns]
    )

    def lookup_head_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        lookup_ranks = _build_rank_lookup(*head_broadcast.value)
        for chunk in (chunk for batch in batches for chunk in batch.to_struct_array()):
            keys, codes = extract_keys(chunk)
            yield chunk, keys, codes, lookup_ranks(keys)

    def find_unmatched_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, keys, _, ranks in lookup_head_ranks(batches):
            if len(unmatched := pa.array(keys[ranks == _GAP_RANK]).unique()):
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(chunk["chunk"], len(unmatched)),
                        "key": unmatched,
                    }
                )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, keys, codes, ranks in lookup_head_ranks(batches):
            if "answers" in chunk.keys() and chunk["answers"].is_valid:
                tail_arrays = (
                    column.to_numpy(zero_copy_only=False)
                    for column in chunk["answers"].values.flatten()
                )
                ranks |= _build_rank_lookup(*tail_arrays)(keys)
            if len(
                sequence := _compact_runs(np.append(ranks, np.uint32(_GAP_RANK))[codes])
            ):
                yield pa.record_batch(
                    {"chunk": [chunk["chunk"].as_py()], "ranks": [sequence.tobytes()]}
                )

    chunks = chunks.drop("lang", "n_words", "counts")
    if not tail_df.isEmpty():
        unmatched_df = chunks.mapInArrow(
            find_unmatched_keys, f"chunk long, key {dict(ranked.dtypes)['key']}"
        )
        tail_ranks = F.collect_list(F.struct("key", "rank")).alias("answers")
        chunks = chunks.join(
            unmatched_df.join(tail_df, "key").groupBy("chunk").agg(tail_ranks),
            "chunk",
            "left",
        )
    encoded_df = step(chunks.mapInArrow(encode_chunks, "chunk long, ranks binary"))
    head_broadcast.destroy()
    return encoded_df


def _build_rank_lookup(
    keys: np.ndarray, ranks: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    index, ranks = pd.Index(keys, keys.dtype), np.append(ranks, _GAP_RANK).astype(
        np.uint32
    )
    return lambda query_keys: ranks[
        index.get_indexer(pd.Index(query_keys, query_keys.dtype))
    ]


def _extend_phrases(phrases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build phrases one word longer from ranked pairs of overlapping ``phrases``."""
    rank_cols = {
        "first": F.shiftrightunsigned("key", ID_BITS),
        "last": F.col("key").bitwiseAND((1 << ID_BITS) - 1),
    }
    prefixes = phrases.selectExpr("rank AS first", "lang", "words", "head_counts")
    suffixes = phrases.selectExpr(
        "rank AS last", "element_at(words, -1) AS word", "tail_counts"
    )
    return (
        pairs.withColumns(rank_cols)
        .join(prefixes, "first")
        .join(suffixes, "last")
        .withColumn("words", F.array_append("words", F.col("word")))
        .withColumn("head_counts", F.array_append("head_counts", F.col("count")))
        .withColumn("tail_counts", F.array_prepend("tail_counts", F.col("count")))
        .drop("key", "word")
    )
