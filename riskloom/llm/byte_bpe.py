"""Byte-level BPE encoding and decoding using tiktoken rank files.

Merges are selected with a segment tree, so encoding an n-byte piece takes O(n log n) time at any length. Most pieces
are short, so their trees are packed into shared arrays and each vectorized step applies one merge per piece.
"""

import base64
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    as_bytes,
    to_list_array,
    map_texts,
    slice_by_size,
    concat_ranges,
    sum_groups,
)
from riskloom.llm.pieces import build_splitter

# Pre-tokenization regex of the public GPT-2 tokenizer family. Each matched piece is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The vocabulary is broadcast, so its size is capped. The largest public ones are a quarter of this size.
MAX_TOKENS = 1 << 20

_NO_RANK = MAX_TOKENS + 1
# Longer pieces are too rare to amortize the vectorization overhead, so they are merged individually.
_MAX_BATCHED_TREE_WIDTH = 64
_LEAVES_PER_BATCH = 1 << 15
# Pieces are deduplicated within a batch of this size, so each distinct piece is merged only once.
_TEXT_BYTES_PER_BATCH = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Load token ranks from a ``.tiktoken`` file local to the driver. A token's rank is also its id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a non-empty piece as token ids by merging adjacent tokens, lowest rank first and leftmost on ties.

    Leaf ``size + i`` of the segment tree stores ``rank * size + i`` for the pair whose left token starts at byte ``i``.
    Each internal node stores the minimum of its children, so the root identifies the next merge.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    no_merge = _NO_RANK * size
    tree = [no_merge] * (2 * size)
    tree[size:-1] = [
        get_rank(piece[start : start + 2], _NO_RANK) * size + start
        for start in range(size - 1)
    ]
    for node in range(2 * size - 2, 0, -2):
        left, right = tree[node], tree[node + 1]
        tree[node >> 1] = left if left < right else right

    next_pos = [*range(1, size + 1)]
    prev_pos = [*range(-1, size)]
    while tree[1] < no_merge:
        start = tree[1] % size
        prev_start = prev_pos[start]
        right_start = next_pos[start]
        end = next_pos[start] = next_pos[right_start]
        prev_pos[end] = start
        if prev_start >= 0:
            _set_leaf(
                tree,
                size + prev_start,
                get_rank(piece[prev_start:end], _NO_RANK) * size + prev_start,
            )
        if end < size:
            _set_leaf(tree, size + right_start, no_merge)
            _set_leaf(
                tree,
                size + start,
                get_rank(piece[start : next_pos[end]], _NO_RANK) * size + start,
            )
        else:
            _set_leaf(tree, size + start, no_merge)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    """Update a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != value:
        tree[node] = value
        if (sibling := tree[node ^ 1]) < value:
            value = sibling
        node >>= 1


class Vocabulary(NamedTuple):
    """Token ranks, plus lookup arrays for the id of each byte and the merge rank of each pair of token ids."""

    ranks: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build the lookup arrays by enumerating every split of a token into two other tokens."""
        merge_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        # ``get_indexer`` returns -1 for unknown pairs, which selects the trailing ``_NO_RANK`` sentinel.
        return cls(
            ranks,
            byte_ids,
            pd.Index(list(merge_ranks), np.int64),
            np.array([*merge_ranks.values(), _NO_RANK]),
        )

    def encode(self, pieces: np.ndarray) -> pa.ListArray:
        """Encode an array of byte strings as lists of token ids. Equivalent to calling ``merge_bytes`` on each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        piece_ranks = np.array(
            [self.ranks.get(piece, _NO_RANK) for piece in pieces], np.int64
        )
        # Each id is stored at the offset of its token's first byte.
        starts = np.cumsum(sizes) - sizes
        in_vocab = piece_ranks < _NO_RANK
        ids = np.full(sizes.sum(), _NO_RANK, np.int32)
        ids[starts[in_vocab]] = piece_ranks[in_vocab]

        widths = 1 << np.frexp(sizes)[1].astype(np.int64)
        for index in np.flatnonzero(~in_vocab & (widths > _MAX_BATCHED_TREE_WIDTH)):
            token_ids = merge_bytes(pieces[index], self.ranks)
            ids[starts[index] : starts[index] + len(token_ids)] = token_ids
        for width in np.unique(widths[widths <= _MAX_BATCHED_TREE_WIDTH]):
            bucket = np.flatnonzero(~in_vocab & (widths == width))
            for batch in map(
                bucket.__getitem__, slice_by_size(widths[bucket], _LEAVES_PER_BATCH)
            ):
                tokens = np.full(len(batch) * width, _NO_RANK)
                positions = concat_ranges(np.arange(len(batch)) * width, sizes[batch])
                tokens[positions] = self.byte_ids[
                    np.frombuffer(b"".join(pieces[batch]), np.uint8)
                ]
                self._merge_side_by_side(tokens, width)
                ids[concat_ranges(starts[batch], sizes[batch])] = tokens[positions]
        return to_list_array(
            ids[ids < _NO_RANK], sum_groups((ids < _NO_RANK).astype(np.int32), sizes)
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[self.pairs.get_indexer(left << 32 | right)]

    def _merge_side_by_side(self, tokens: np.ndarray, width: int) -> None:
        """Apply BPE merges in place to a batch of pieces, each padded to ``width``, a power of two above its length.

        Each tree level stores the pairwise minima of the level below, so the top level holds one root per piece.
        """
        positions = np.arange(len(tokens))
        levels = [self._rank_of(tokens, np.roll(tokens, -1)) << 32 | positions]
        while len(levels[-1]) * width > len(tokens):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels.pop()

        def set_leaves(nodes: np.ndarray, ranks: np.ndarray | int) -> None:
            values = ranks << 32 | nodes
            for level in levels:
                level[nodes] = values
                values = np.minimum(values, level[nodes ^ 1])
                nodes = nodes >> 1
            roots[nodes] = values

        next_pos, prev_pos = positions + 1, positions - 1
        while len(best_merges := roots[roots < _NO_RANK << 32]):
            merged_ids = best_merges >> 32
            start = best_merges & 0xFFFFFFFF
            right_start = next_pos[start]
            has_prev = start % width > 0
            end = next_pos[start] = next_pos[right_start]
            prev_pos[end], prev_start = start, prev_pos[start[has_prev]]
            tokens[start], tokens[right_start] = merged_ids, _NO_RANK
            set_leaves(right_start, _NO_RANK)
            set_leaves(start, self._rank_of(merged_ids, tokens[end]))
            set_leaves(
                prev_start, self._rank_of(tokens[prev_start], merged_ids[has_prev])
            )


class BytePairCodec:
    """Column functions for BPE encoding and decoding with a single vocabulary. Special tokens are not supported.

    Rows are processed independently without a shuffle, so duplicate rows get identical results, other columns are
    ignored and empty input gives empty output. Null and empty texts yield no ids. Long texts are not truncated.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        if max(len(ranks), max(ranks.values())) > MAX_TOKENS:
            raise ValueError(f"A vocabulary may hold at most {MAX_TOKENS} tokens")
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = spark.sparkContext.broadcast(
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
        )
        self._vocabulary = spark.sparkContext.broadcast(tuple(Vocabulary.of(ranks)))
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        return map_texts(text, self._encoder(), "array<int>", _TEXT_BYTES_PER_BATCH)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        tokens = self._tokens

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return _decode(id_lists, tokens.value)

        return F.arrow_udf(decode_batch, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode a text column in a single UDF, returning a struct of ``ids`` and ``decoded`` bytes."""
        encode, tokens = self._encoder(), self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(ids, tokens.value)], ["ids", "decoded"]
            )

        return map_texts(
            text,
            encode_and_decode,
            "struct<ids: array<int>, decoded: binary>",
            _TEXT_BYTES_PER_BATCH,
        )

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        vocabulary = self._vocabulary
        split = build_splitter(self._pattern)

        def encode(texts: pa.Array) -> pa.Array:
            piece_lists = pa.concat_arrays(
                [
                    pa.array([split(text)], pa.list_(pa.string()))
                    for text in texts.to_pylist()
                ]
            )
            pieces = piece_lists.flatten().dictionary_encode()
            ids = (
                Vocabulary(*vocabulary.value)
                .encode(as_bytes(pieces.dictionary))
                .take(pieces.indices)
            )
            token_counts = sum_groups(
                ids.value_lengths().to_numpy(), piece_lists.value_lengths().to_numpy()
            )
            return to_list_array(ids.flatten(), token_counts)

        return encode


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    token_lists = to_list_array(
        tokens.take(valid_ids), id_lists.value_lengths().fill_null(0).to_numpy()
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)
