"""Exact substring deduplication using corpus-wide recompression.

The corpus is stored as chunks of whole documents. Each step is one Spark round against a distributed dictionary:

1. Assign each word a corpus-wide symbol ID.
2. Assign IDs to the runs and pairs inside the windows, one level per round. Duplicate windows have the same interior
   symbols, so a window containing a symbol that occurs only once is unique and is pruned. The rest are candidates.
3. Encode each candidate window as a sequence of its top-level symbols, and find the smallest document ID per sequence.

Hash collisions cannot affect the result: a symbol ID maps to exactly one word sequence, and encoded sequences are
compared in full.
"""

import math
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    as_bytes,
    to_list_array,
    select_id_and_text,
    map_rows,
    lengths_to_offsets,
    concat_ranges,
    sum_groups,
)
from riskloom.llm.claims import (
    NO_CLAIM,
    KeyClaims,
    ResolvedClaims,
    compress_ints,
    settle_claims,
    decompress_ints,
)
from riskloom.llm.recompression import Grammar, range_mask, estimate_rounds
from riskloom.llm.shuffles import step
from riskloom.llm.words import run_start_mask, split_words
from riskloom.session import release_materialized

_SPANS_TYPE = "array<struct<start: long, length: long>>"
# The variant is a digest of the text, which distinguishes different texts with the same document ID.
_CHUNK_SCHEMA = """
    chunk long, text_bytes long, n_words long, n_windows long, doc_ids array<long>, variants array<binary>,
    counts array<long>, words binary, places binary, depth long, names binary
"""
_REPEATS_SCHEMA = f"owner long, digest binary, removed {_SPANS_TYPE}"
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, removed {_SPANS_TYPE}, text string"
)

# Bytes of input text per dictionary bucket.
_BUCKET_BYTES = 8 << 20
# Sequences are compared in shards about the size of the corpus to bound disk usage. This is the minimum target size.
_LEAST_SHARE_BYTES = 64 << 20


class IdAllocator(NamedTuple):
    """Reserves a disjoint range of ``stride`` candidate symbol IDs per chunk, for its words and for each round."""

    window: int
    rounds: int
    chunks: int
    stride: int

    @property
    def name_bytes(self) -> int:
        """The number of bytes needed to store any symbol ID."""
        return math.ceil(
            (self.chunks * self.stride * (self.rounds + 1)).bit_length() / 8
        )

    def proposals(self, chunk: int, depth: int, count: int) -> np.ndarray:
        """Return ``count`` candidate IDs that are unique to this chunk and round."""
        return (chunk * (self.rounds + 1) + depth) * self.stride + np.arange(count)


@dataclass(frozen=True)
class Chunk:
    """A batch of documents with their word ``counts`` and a ``grammar`` of their candidate duplicate windows."""

    number: int
    doc_ids: pa.Array
    variants: pa.Array
    counts: np.ndarray
    grammar: Grammar

    @classmethod
    def from_row(cls, row: pa.StructScalar, window: int) -> Self:
        """Deserialize a chunk written by ``to_row``."""
        positions = np.flatnonzero(
            np.unpackbits(np.frombuffer(row["places"].as_buffer(), np.uint8)).view(bool)
        )
        symbol_ids = decompress_ints(row["names"].as_buffer()).reshape(
            row["depth"].as_py(), -1
        )
        doc_fields = (
            row["doc_ids"].values,
            row["variants"].values,
            row["counts"].values.to_numpy(),
        )
        return cls(
            row["chunk"].as_py(), *doc_fields, Grammar(window, positions, symbol_ids)
        )

    def to_row(self, words: bytes = b"", text_bytes: int = 0) -> pa.RecordBatch:
        """Serialize to one row. Until word IDs are assigned, ``words`` holds the space-separated distinct words."""
        start_mask = np.zeros(self.counts.sum(), bool)
        start_mask[self.grammar.places] = True
        list_columns = {
            "doc_ids": self.doc_ids,
            "variants": self.variants,
            "counts": self.counts,
        }
        return pa.record_batch(
            {
                "chunk": [self.number],
                "text_bytes": [text_bytes],
                "n_words": [len(start_mask)],
                "n_windows": [len(self.grammar.places)],
                **{
                    field: to_list_array(values, [len(values)])
                    for field, values in list_columns.items()
                },
                "words": [words],
                "places": [np.packbits(start_mask).tobytes()],
                "depth": [len(self.grammar.names)],
                "names": [compress_ints(self.grammar.names)],
            }
        )

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Return the index of the document that contains each word position."""
        return np.searchsorted(lengths_to_offsets(self.counts), places, "right") - 1


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    window: int = 50,
    rounds: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the same text or under a smaller ID.

    Returns one row per input row: ``doc_id, n_words, n_removed``, the ``removed`` spans as 0-based ``start`` and
    ``length`` in words, and the remaining ``text`` joined by single spaces. Words are split on ASCII whitespace and
    compared without normalization. Windows are matched against the original input. By default, recompression
    ``rounds`` continue while most windows have an interior; fewer rounds leave more and longer sequences to compare.

    Null or empty texts have no words, texts shorter than a window lose no words, and long texts are not truncated.
    Rows with the same ID are not deduplicated against each other, and a row with a null ID is compared only with
    itself. Empty input returns no rows, and other columns are ignored.
    """
    if window < 1 or (rounds or 0) < 0:
        raise ValueError(
            "A window needs at least one word, and the rounds cannot be negative"
        )
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "variant", F.unhex(F.sha2("text", 256))
    )
    chunks = map_rows(texts, partial(_build_chunk, window), _CHUNK_SCHEMA)
    materialized = step(chunks.withColumn("chunk", F.monotonically_increasing_id()))
    chunks, max_chunks, max_words, text_bytes = _renumber_chunks(materialized)
    allocator = IdAllocator(
        window,
        estimate_rounds(window) if rounds is None else rounds,
        max_chunks,
        max_words + 1,
    )
    num_buckets = max(
        text_bytes // _BUCKET_BYTES, docs.sparkSession.sparkContext.defaultParallelism
    )
    resolve = partial(settle_claims, buckets=num_buckets, only_for_claims=("words",))

    for claim_fn, assign_fn in [
        (_claim_words, _assign_word_ids),
        *[(_claim_blocks, _assign_block_ids)] * allocator.rounds,
    ]:
        chunks = resolve(
            chunks,
            partial(claim_fn, allocator),
            partial(assign_fn, allocator),
            _CHUNK_SCHEMA,
        )
        release_materialized(materialized)
        materialized = chunks

    sequence_bytes = (
        (chunks.agg(F.sum("n_windows")).first()[0] or 1)
        * (window // 2 + 2)
        * allocator.name_bytes
    )
    num_shards = math.ceil(sequence_bytes / max(text_bytes, _LEAST_SHARE_BYTES))
    shard_results = [
        resolve(
            chunks,
            *(
                partial(task, allocator, shard, num_shards)
                for task in (_claim_sequences, _find_repeated_spans)
            ),
            _REPEATS_SCHEMA,
        )
        for shard in range(num_shards)
    ]
    release_materialized(materialized)
    spans = F.flatten(F.collect_set("removed")).alias("removed")
    duplicates = step(
        reduce(lambda acc, df: acc.union(df), shard_results)
        .groupBy("owner", "digest")
        .agg(spans)
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("owner")) & (
        F.col("variant") == F.col("digest")
    )
    return map_rows(
        texts.join(duplicates, join_condition, "left").select(
            "doc_id", "text", "removed"
        ),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _renumber_chunks(chunks: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Renumber chunks compactly to keep symbol IDs short.

    Returns the chunks, an upper bound on their numbers, the maximum words per chunk, and the total text bytes.
    """
    partition_id = F.shiftright("chunk", 33)
    row_index = F.col("chunk") % (1 << 33)
    stats = chunks.agg(
        F.max(partition_id) + 1,
        F.max(row_index) + 1,
        F.max("n_words"),
        F.sum("text_bytes"),
    ).first()
    num_partitions, max_rows, max_words, text_bytes = (stat or 1 for stat in stats)
    return (
        chunks.withColumn("chunk", partition_id * max_rows + row_index),
        num_partitions * max_rows,
        max_words,
        text_bytes,
    )


def _build_chunk(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build a chunk from a batch of texts, with every window as a candidate and chunk-local word codes."""
    words = split_words(batch["text"])
    window_starts = concat_ranges(
        words.starts(), np.maximum(words.counts - window + 1, 0)
    )
    codes = words.codes[np.repeat(words.counts >= window, words.counts)]
    grammar = Grammar(window, window_starts, codes[None].astype(np.uint64))
    chunk = Chunk(0, batch["doc_id"], batch["variant"], words.counts, grammar)
    return chunk.to_row(
        b" ".join(as_bytes(words.distinct)),
        pc.sum(pc.binary_length(batch["text"])).as_py(),
    )


def _claim_words(naming: IdAllocator, row: pa.StructScalar) -> KeyClaims:
    words = row["words"].as_py().split(b" ")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    counts = np.bincount(
        decompress_ints(row["names"].as_buffer()).view(np.int64), minlength=len(words)
    )
    return KeyClaims(
        pa.array(words, pa.binary()),
        hashes,
        naming.proposals(row["chunk"].as_py(), 0, len(words)),
        counts,
    )


def _assign_word_ids(
    naming: IdAllocator, row: pa.StructScalar, rulings: ResolvedClaims
) -> pa.RecordBatch:
    chunk = Chunk.from_row(row, naming.window)
    codes = chunk.grammar.names[0].view(np.int64)
    grammar = chunk.grammar.with_words(
        rulings.least[codes].view(np.uint64), rulings.shared[codes]
    )
    return replace(chunk, grammar=grammar).to_row()


def _claim_blocks(naming: IdAllocator, row: pa.StructScalar) -> KeyClaims:
    chunk = Chunk.from_row(row, naming.window)
    keys, hashes = chunk.grammar.new_blocks().as_keys(naming.name_bytes)
    return KeyClaims(
        keys,
        hashes,
        naming.proposals(chunk.number, len(chunk.grammar.names), len(keys)),
    )


def _assign_block_ids(
    naming: IdAllocator, row: pa.StructScalar, rulings: ResolvedClaims
) -> pa.RecordBatch:
    chunk = Chunk.from_row(row, naming.window)
    return replace(
        chunk,
        grammar=chunk.grammar.with_blocks(
            rulings.least.view(np.uint64), rulings.shared
        ),
    ).to_row()


def _claim_sequences(
    naming: IdAllocator, share: int, shares: int, row: pa.StructScalar
) -> KeyClaims:
    chunk = Chunk.from_row(row, naming.window)
    shard_grammar = chunk.grammar.only(chunk.grammar.shares(shares) == share)
    doc_ids = chunk.doc_ids.fill_null(NO_CLAIM).to_numpy()[
        chunk.owners(shard_grammar.places)
    ]
    return KeyClaims(*shard_grammar.spellings().as_keys(naming.name_bytes), doc_ids)


def _find_repeated_spans(
    naming: IdAllocator,
    share: int,
    shares: int,
    row: pa.StructScalar,
    rulings: ResolvedClaims,
) -> pa.RecordBatch:
    """Return the documents with duplicate windows in one shard, each with the word spans those windows cover."""
    chunk = Chunk.from_row(row, naming.window)
    window_starts = chunk.grammar.places[chunk.grammar.shares(shares) == share]
    doc_indices = chunk.owners(window_starts)
    seen_in_earlier_doc = pc.less(
        rulings.least, chunk.doc_ids.take(doc_indices)
    ).fill_null(False)
    seen_in_same_doc = pd.Index(
        doc_indices * len(doc_indices) + rulings.codes
    ).duplicated()
    duplicate_starts = window_starts[
        seen_in_earlier_doc.to_numpy(zero_copy_only=False) | seen_in_same_doc
    ]

    spans = _mask_to_spans(
        range_mask(
            duplicate_starts, duplicate_starts + naming.window, chunk.counts.sum()
        ),
        chunk.counts,
    )
    doc_spans = pa.record_batch(
        {"owner": chunk.doc_ids, "digest": chunk.variants, "removed": spans}
    )
    return doc_spans.filter(pc.greater(spans.value_lengths(), 0))


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    spans = batch["removed"].flatten()
    span_starts = (
        np.repeat(words.starts(), batch["removed"].value_lengths().fill_null(0))
        + spans.field("start").to_numpy()
    )
    removed_mask = range_mask(
        span_starts, span_starts + spans.field("length").to_numpy(), len(words.codes)
    )

    n_removed = sum_groups(removed_mask.astype(np.int64), words.counts)
    remaining_words = to_list_array(
        words.distinct.cast(pa.string()).take(words.codes[~removed_mask]),
        words.counts - n_removed,
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": _mask_to_spans(removed_mask, words.counts),
        "text": pc.binary_join(remaining_words, " "),
    }


def _mask_to_spans(mask: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Convert a flat word mask to per-document spans, given each document's word count."""
    is_run_start = run_start_mask(mask)
    offsets = lengths_to_offsets(counts)
    is_run_start[offsets[:-1][counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_starts, lengths = (
        run_starts[mask[run_starts]],
        np.diff(run_starts, append=len(mask))[mask[run_starts]],
    )
    doc_indices = np.searchsorted(offsets, run_starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [run_starts - offsets[doc_indices], lengths], ["start", "length"]
    )
    return to_list_array(spans, np.bincount(doc_indices, minlength=len(counts)))
