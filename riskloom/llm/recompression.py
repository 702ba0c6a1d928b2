"""Recompression (Jeż, 2015) of a single corpus chunk: each round merges runs and pairs into new symbols.

Each round classifies every symbol as left or right by hashing its id. Equal adjacent symbols merge into a run, and a
left run merges with the right run that follows it, so whether two neighbours merge depends only on those two. Only a
window's first and last symbols can merge with symbols outside it. The blocks containing them are trimmed, and the rest
is the window's interior in the next round. Equal windows have equal interiors in every round, regardless of context.

The trimmed symbols and the final interior form the window's signature (I, 2017). Two windows are equal if and only if
their signatures are. Symbol ids are assigned by the caller, because they must be consistent across the whole corpus.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import (
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    sum_groups,
)
from riskloom.llm.words import run_start_mask, hash_pairs

_SYMBOLS_PER_BATCH = 1 << 16


class GrammarLevel(NamedTuple):
    """The symbols after a round. Symbol ``i`` starts at word ``starts[i]`` and merges ``sizes[i]`` earlier symbols.

    ``windows`` lists the windows that still have an interior. The ``j``-th interior is ``symbols[first[j]:end[j]]``.
    """

    symbols: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    end: np.ndarray


class SymbolSequences(NamedTuple):
    """A batch of sequences. Each row of ``starts`` and ``lengths`` lists the ranges of ``symbols`` in one sequence."""

    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def as_keys(self, bytes_per_id: int) -> tuple[pa.Array, np.ndarray]:
        """Return each sequence as a binary key and a partitioning hash. Symbol ids must fit in ``bytes_per_id`` bytes."""
        sizes = self.lengths.sum(axis=1)
        offsets = lengths_to_offsets(sizes)
        hashes = np.empty(len(sizes), np.uint64)
        data = np.empty((offsets[-1], bytes_per_id), np.uint8)
        for rows in slice_by_size(sizes, _SYMBOLS_PER_BATCH):
            symbol_ids = self.symbols[
                concat_ranges(self.starts[rows].ravel(), self.lengths[rows].ravel())
            ]
            for byte in range(bytes_per_id):
                data[offsets[rows.start] : offsets[rows.stop], byte] = (
                    symbol_ids >> 8 * byte
                )
            hashes[rows] = sum_groups(
                hash_pairs(
                    symbol_ids, concat_ranges(np.zeros_like(sizes[rows]), sizes[rows])
                ),
                sizes[rows],
            )
        buffers = [
            None,
            pa.py_buffer(offsets * bytes_per_id),
            pa.py_buffer(data.ravel()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers), hashes


@dataclass(frozen=True)
class Grammar:
    """The windows starting at the positions in ``places``, and the symbol ids assigned so far to the words they cover.

    ``names[0]`` holds each covered word's id, and ``names[r]`` the id of the round ``r`` block starting at that word.
    """

    window: int
    places: np.ndarray
    names: np.ndarray

    @cached_property
    def levels(self) -> list[GrammarLevel]:
        """The word level, followed by one level per completed round."""
        first = self._first_words()
        starts = np.arange(self.names.shape[1])
        levels = [
            GrammarLevel(
                self.names[0],
                starts,
                np.ones_like(starts),
                np.arange(len(first)),
                first,
                first + self.window,
            )
        ]
        for block_ids in self.names[1:]:
            merged = _merge(levels[-1], len(levels))
            levels.append(
                merged._replace(
                    symbols=np.where(
                        merged.sizes > 1, block_ids[merged.starts], merged.symbols
                    )
                )
            )
        return levels

    def new_blocks(self) -> SymbolSequences:
        """Return the runs and pairs that the next round merges inside any window."""
        merged, new_idx = self._next_round
        return SymbolSequences(
            self.levels[-1].symbols,
            lengths_to_offsets(merged.sizes)[new_idx, None],
            merged.sizes[new_idx, None],
        )

    def with_words(self, word_ids: np.ndarray, is_shared: np.ndarray) -> Self:
        """Assign new word ids, and drop windows containing a word that occurs nowhere else."""
        words = self.levels[0]
        return replace(self, names=word_ids[None]).only(
            ~_any_in_ranges(~is_shared, words.first, words.end)
        )

    def with_blocks(self, block_ids: np.ndarray, is_shared: np.ndarray) -> Self:
        """Finish a round by assigning ids to new blocks, and drop windows containing a block that occurs nowhere else."""
        merged, new_idx = self._next_round
        round_ids = np.zeros_like(self.names[0])
        is_unique = np.zeros(len(merged.symbols), bool)
        round_ids[merged.starts[new_idx]], is_unique[new_idx] = block_ids, ~is_shared
        keep_mask = np.ones(len(self.places), bool)
        keep_mask[merged.windows] = ~_any_in_ranges(is_unique, merged.first, merged.end)
        return replace(self, names=np.vstack([self.names, round_ids])).only(keep_mask)

    def only(self, keep_mask: np.ndarray) -> Self:
        """Filter windows by ``keep_mask`` and drop the words no longer covered, which leaves all interiors unchanged."""
        first = self._first_words()[keep_mask]
        is_covered = range_mask(first, first + self.window, self.names.shape[1])
        return Grammar(
            self.window, self.places[keep_mask], self.names.compress(is_covered, axis=1)
        )

    def shares(self, n_buckets: int) -> np.ndarray:
        """Hash each window into one of ``n_buckets`` buckets. Equal windows get the same bucket."""
        first = self._first_words()
        return (
            hash_pairs(self.names[0, first], self.names[0, first + self.window - 1])
            % n_buckets
        )

    def spellings(self) -> SymbolSequences:
        """Return each window's signature: the trimmed prefix symbols, final interior and trimmed suffix symbols."""
        shape = 2 * len(self.levels), len(self.places)
        starts = np.zeros(shape, np.int64)
        lengths = np.zeros(shape, np.int32)
        offset = 0
        for depth, (level, next_level) in enumerate(
            zip(self.levels, [*self.levels[1:], None], strict=True)
        ):
            interior = np.zeros((2, len(self.places)), np.int64)
            interior[:, level.windows] = level.end
            if next_level:
                interior[:, next_level.windows] = lengths_to_offsets(next_level.sizes)[
                    np.stack([next_level.first, next_level.end])
                ]
            interior_first, interior_end = interior[:, level.windows]
            for segment, first, end in (depth, level.first, interior_first), (
                -depth - 1,
                interior_end,
                level.end,
            ):
                starts[segment, level.windows], lengths[segment, level.windows] = (
                    offset + first,
                    end - first,
                )
            offset += len(level.symbols)
        return SymbolSequences(
            np.concatenate([level.symbols for level in self.levels]),
            starts.T,
            lengths.T,
        )

    @cached_property
    def _next_round(self) -> tuple[GrammarLevel, np.ndarray]:
        merged = _merge(self.levels[-1], len(self.levels))
        return merged, np.flatnonzero(
            (merged.sizes > 1) & range_mask(merged.first, merged.end, len(merged.sizes))
        )

    def _first_words(self) -> np.ndarray:
        return np.cumsum(
            np.diff(self.places, prepend=self.places[:1]).clip(max=self.window)
        )


def estimate_rounds(window_size: int) -> int:
    """Estimate the rounds until a typical interior is empty. Each trims 2.5 symbols and shrinks the rest by 25%."""
    rounds, n_symbols = 0, window_size
    while (n_symbols := 0.75 * (n_symbols - 2.5)) >= 1:
        rounds += 1
    return rounds


def range_mask(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the ``[first, end)`` ranges."""
    return (
        np.cumsum(
            np.bincount(first, minlength=size + 1)
            - np.bincount(end, minlength=size + 1)
        )[:-1]
        > 0
    )


def _any_in_ranges(mask: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    prefix_sums = lengths_to_offsets(mask)
    return prefix_sums[end] > prefix_sums[first]


def _merge(level: GrammarLevel, round_number: int) -> GrammarLevel:
    """Merge symbols into blocks for one round. Each block temporarily keeps the id of its first symbol."""
    is_left = hash_pairs(level.symbols, round_number).view(np.int64) < 0
    is_block_start = run_start_mask(level.symbols)
    is_block_start[1:] &= ~is_left[:-1] | is_left[1:]
    boundaries = np.flatnonzero(is_block_start)
    block_idx = np.cumsum(is_block_start) - 1
    first = block_idx[level.first] + 1
    end = block_idx[level.end - 1]
    sizes = np.diff(boundaries, append=len(is_block_start))
    nonempty = first < end
    return GrammarLevel(
        level.symbols[boundaries],
        level.starts[boundaries],
        sizes,
        level.windows[nonempty],
        first[nonempty],
        end[nonempty],
    )
