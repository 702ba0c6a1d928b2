"""Edit-distance search over word sequences, using the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016).

A sequence is embedded by a random walk: each step emits the current word and then advances or stays, based on a random
bit derived from the step and the word. Walks over similar sequences resynchronize after an edit, which maps edit
distance to Hamming distance. Each key hashes a few sampled coordinates of the embedding. Mismatches come in bursts, so
each key is sampled from a single band of consecutive steps.

A walk starts at every word of a text. The embedding of a shorter window is a prefix of that of a longer one, so one
walk covers items of all sizes, each using the bands that fit inside it. Walks that reach the same position at the same
step are identical from then on and are merged.

Items that are too short for a band, or allow no edits, use pigeonhole partitioning instead. An item that allows k edits
is split into k + 1 parts, at least one of which is intact in any match, and those parts are its keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from riskloom.llm.batches import (
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    sum_groups,
)
from riskloom.llm.words import run_start_mask, hash_pairs, hash_ngrams

_BAND_STEPS = 10
_SAMPLED_STEPS = 5
# A walk can stay on one word for several steps. Keys covering fewer words than this are too unselective to index.
_MIN_KEY_WORDS = 3
_MIN_WALK_WORDS = 8
# Longer items are embedded in segments, so that walks over the texts don't have to be as long as the item.
_SEGMENT_WORDS = 256
_TRIALS_PER_SIZE = 1000
_MAX_TRIAL_WORDS = 500_000
_MAX_REPETITIONS = 200
# Hits and the witness words that filter them are processed in batches of this size; none are dropped.
_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MatchTolerance:
    """Matching thresholds: up to ``edit_percent`` percent of an item's words may be inserted, deleted or replaced.

    Exact copies are always found. ``recall`` is the target for copies with the maximum number of randomly placed edits.
    """

    edit_percent: int = 10
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.edit_percent < 50:
            raise ValueError("Edits may affect less than half of an item's words")

    def edits(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum number of edits allowed for an item of ``size`` words."""
        return size * self.edit_percent // 100


class Band(NamedTuple):
    """Consecutive walk steps, each with a multiplier for its random bit (``coins``) and a key weight (0 if unsampled)."""

    coins: list[int]
    weights: list[int]

    @classmethod
    def draw(cls, rng: np.random.Generator) -> "Band":
        """Create a band with random multipliers and randomly sampled steps."""
        multipliers, weights = (
            rng.integers(1 << 64, size=(2, _BAND_STEPS), dtype=np.uint64) | 1
        )
        weights[rng.permutation(_BAND_STEPS)[_SAMPLED_STEPS:]] = 0
        return cls(multipliers.tolist(), weights.tolist())

    def walk(
        self, words: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Advance the walks from ``positions`` and return the keys, the final positions and the sampled positions."""
        keys = np.zeros(len(positions), np.uint64)
        sampled = []
        for multiplier, weight in zip(self.coins, self.weights, strict=True):
            current = words.take(positions, mode="clip")
            if weight:
                keys += current * weight
                sampled.append(positions)
            current *= multiplier
            current >>= 63
            positions = positions + current.view(np.int64)
        return keys, positions, sampled


class Index(NamedTuple):
    """Inverted index from sorted ``keys`` to items and offsets, with the walks and part widths that generated them."""

    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    occupied: np.ndarray
    walks: list[list[tuple]]
    widths: list[int]

    @classmethod
    def of(
        cls,
        entries: list[tuple[np.ndarray, ...]],
        walks: list[list[Band]],
        widths: Iterable[int] = (),
    ) -> "Index":
        """Build a sorted index from the keys, items and offsets of several bands."""
        keys, items, offsets = map(np.concatenate, zip(*entries, strict=True))
        order = np.argsort(keys)
        num_bits = min(len(keys).bit_length() + 6, 26)
        occupied = np.zeros(1 << num_bits, bool)
        occupied[keys >> (64 - num_bits)] = True
        walk_tuples = [list(map(tuple, walk)) for walk in walks]
        return cls(
            keys[order],
            items[order],
            offsets[order],
            occupied,
            walk_tuples,
            list(widths),
        )

    def hits(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (item, key position, implied item start) for windows that share a key with an item."""
        shift = 65 - len(self.occupied).bit_length()
        for keys, positions in self._window_keys(words):
            candidates = np.flatnonzero(
                self.occupied.take((keys >> shift).view(np.int64))
            )
            start, end = (
                np.searchsorted(self.keys, keys[candidates], side)
                for side in ("left", "right")
            )
            key_positions, start, counts = (
                column[end > start]
                for column in (positions[candidates], start, end - start)
            )
            for batch in slice_by_size(counts, _BATCH_SIZE):
                entries = concat_ranges(start[batch], counts[batch])
                hit_positions = np.repeat(key_positions[batch], counts[batch])
                yield self.items[entries], hit_positions, hit_positions - self.offsets[
                    entries
                ]

    def _window_keys(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for width in self.widths:
            yield hash_ngrams(words, width), np.arange(len(words))
        for walk in self.walks:
            positions = np.arange(len(words))
            for band in walk:
                keys, next_positions, _ = Band(*band).walk(words, positions)
                yield keys, positions
                positions = next_positions[
                    run_start_mask(next_positions) & (next_positions < len(words))
                ]


class Witnesses(NamedTuple):
    """Candidate filter on each item's 2k + 1 rarest ``words``: any match within k edits contains a majority of them.

    Items generated from the same template share keys, so a text containing that boilerplate hits all of them. This
    filter prunes such hits in bulk and has no false negatives.
    """

    words: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, sizes: np.ndarray, tolerance: MatchTolerance
    ) -> "Witnesses":
        """Select each item's witness words, given the items' concatenated ``words`` and their ``sizes``."""
        _, codes, frequencies = np.unique(
            words, return_inverse=True, return_counts=True
        )
        rarest_first = np.lexsort(
            (frequencies[codes], np.repeat(np.arange(len(sizes)), sizes))
        )
        counts = 2 * tolerance.edits(sizes) + 1
        return cls(
            words[rarest_first[concat_ranges(lengths_to_offsets(sizes)[:-1], counts)]],
            lengths_to_offsets(counts)[:-1],
            counts,
        )

    def screen(
        self, words: np.ndarray, text_indices: np.ndarray, hits: Iterable[tuple]
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, start) rows for the ``hits`` whose text may contain most of the item's witness words."""
        num_bits = len(words).bit_length() + 4

        def hash_to_slots(word_hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
            return (hash_pairs(word_hashes, texts) >> (64 - num_bits)).view(np.int64)

        bloom_filter = np.zeros(1 << num_bits, bool)
        bloom_filter[hash_to_slots(words, text_indices)] = True
        for items, positions, starts in hits:
            # A long item has many witness words and many hits per match, so check each (text, item) pair only once.
            pair_codes, pairs = pd.factorize(
                text_indices[positions] * len(self.counts) + items
            )
            pair_texts, pair_items = np.divmod(pairs, len(self.counts))
            is_candidate = np.zeros(len(pairs), bool)
            for batch in slice_by_size(self.counts[pair_items], _BATCH_SIZE):
                texts, counts = pair_texts[batch], self.counts[pair_items[batch]]
                witness_words = self.words[
                    concat_ranges(self.starts[pair_items[batch]], counts)
                ]
                num_present = sum_groups(
                    bloom_filter[
                        hash_to_slots(witness_words, np.repeat(texts, counts))
                    ].astype(np.int64),
                    counts,
                )
                is_candidate[batch] = 2 * num_present > counts
            yield np.column_stack([text_indices[positions], items, starts])[
                is_candidate[pair_codes]
            ]


def build_index(
    words: np.ndarray, sizes: np.ndarray, tolerance: MatchTolerance
) -> Index:
    """Build an index of non-empty items, given their concatenated ``words`` and their ``sizes``."""
    num_parts = tolerance.edits(sizes) + 1
    is_embedded = (num_parts > 1) & (sizes >= _MIN_WALK_WORDS)
    entries, walks = (
        _sample_walks(words, sizes, np.flatnonzero(is_embedded), tolerance)
        if is_embedded.any()
        else ([], [])
    )

    part_widths = np.where(
        is_embedded, 0, np.minimum(sizes // num_parts, _MIN_WALK_WORDS)
    )
    widths = np.unique(part_widths[~is_embedded]).tolist()
    for width in widths:
        selected = np.flatnonzero(part_widths == width)
        items = np.repeat(selected, num_parts[selected])
        offsets = width * concat_ranges(np.zeros_like(selected), num_parts[selected])
        entries.append(
            (
                hash_ngrams(words, width)[lengths_to_offsets(sizes)[items] + offsets],
                items,
                offsets,
            )
        )
    return Index.of(entries, walks, widths)


def _sample_walks(
    words: np.ndarray,
    sizes: np.ndarray,
    embedded_items: np.ndarray,
    tolerance: MatchTolerance,
) -> tuple[list[tuple[np.ndarray, ...]], list[list[Band]]]:
    """Sample independent walks until ``embedded_items`` reach the target recall; return the index entries and walks.

    Recall is estimated on randomly edited copies, per power-of-two size class. Long items span more bands and so need
    fewer walks; each new walk indexes only the items that are below the target or have no key yet.
    """
    rng = np.random.default_rng(tolerance.seed)
    starts = lengths_to_offsets(sizes)[:-1]
    max_edits = tolerance.edits(sizes)
    size_class = np.full(len(sizes), -1)
    size_class[embedded_items] = np.unique(
        np.log2(sizes[embedded_items]).astype(int), return_inverse=True
    )[1]
    items_by_class = (
        np.flatnonzero(size_class == class_id)
        for class_id in range(size_class.max() + 1)
    )
    trial_items = np.concatenate(
        [_sample_trial_items(items, sizes, rng) for items in items_by_class]
    )
    copies = [
        _apply_random_edits(words[starts[item] :][: sizes[item]], max_edits[item], rng)
        for item in trial_items
    ]
    copy_starts = lengths_to_offsets([len(copy) for copy in copies])[:-1]
    copy_words = np.concatenate(copies)

    entries, walks = [], []
    is_found = np.zeros(len(trial_items), bool)
    has_key = np.zeros(len(sizes), bool)
    pending_items = embedded_items
    while len(pending_items):
        if len(walks) == _MAX_REPETITIONS:
            raise ValueError(
                f"{tolerance} is out of reach; allow fewer edits or a lower recall"
            )
        walk, new_entries = _embed_items(words, starts, sizes, pending_items, rng)
        entries += new_entries
        walks.append(walk)
        walk_index = Index.of(new_entries, [walk])
        has_key[walk_index.items] = True
        for items, positions, implied_starts in walk_index.hits(copy_words):
            copy_idx = np.searchsorted(copy_starts, positions, "right") - 1
            is_found[
                copy_idx[
                    (items == trial_items[copy_idx])
                    & (abs(implied_starts - copy_starts[copy_idx]) <= max_edits[items])
                ]
            ] = True
        recalls = np.bincount(size_class[trial_items], is_found) / np.bincount(
            size_class[trial_items]
        )
        pending_items = embedded_items[
            ~has_key[embedded_items]
            | (recalls[size_class[embedded_items]] < tolerance.recall)
        ]
    return entries, walks


def closest_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and its earliest end (Myers, 1999)."""
    masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << position
    last_row_mask = 1 << len(pattern) - 1
    all_rows_mask = (1 << len(pattern)) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        match_mask = masks.get(word, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
    return best


def _embed_items(
    words: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    items: np.ndarray,
    rng: np.random.Generator,
) -> tuple[list[Band], list[tuple[np.ndarray, ...]]]:
    """Sample one walk long enough to cover every segment of the given items, and return it with its index entries."""
    num_segments = -(-sizes[items] // _SEGMENT_WORDS)
    items = np.repeat(items, num_segments)
    offsets = _SEGMENT_WORDS * concat_ranges(np.zeros_like(num_segments), num_segments)
    walk = []
    entries = []
    positions = starts[items] + offsets
    ends = np.minimum(positions + _SEGMENT_WORDS, starts[items] + sizes[items])
    while len(items):
        walk.append(Band.draw(rng))
        keys, next_positions, sampled = walk[-1].walk(words, positions)
        is_valid = (sampled[-1] < ends) & (
            np.count_nonzero(np.diff(sampled, axis=0), axis=0) + 1 >= _MIN_KEY_WORDS
        )
        entries.append(
            (keys[is_valid], items[is_valid], (positions - starts[items])[is_valid])
        )
        is_active = next_positions + _MIN_KEY_WORDS <= ends
        items = items[is_active]
        positions = next_positions[is_active]
        ends = ends[is_active]
    return walk, entries


def _sample_trial_items(
    items: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    return rng.choice(
        items, min(_TRIALS_PER_SIZE, _MAX_TRIAL_WORDS // sizes[items].max() + 1)
    )


def _apply_random_edits(
    item: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``item`` with ``num_edits`` words inserted, deleted or replaced, and a random word appended."""
    positions = rng.choice(len(item), num_edits, replace=False)
    random_words = rng.integers(1 << 63, size=num_edits + 1)
    # Each edited word is deleted (length 0), replaced (length 1), or preceded by an inserted random word (length 2).
    lengths = np.ones(len(item), np.int64)
    lengths[positions] = rng.integers(3, size=num_edits)
    edited = np.append(np.repeat(item, lengths), item[:1])
    fill_positions = lengths_to_offsets(lengths)[positions[lengths[positions] > 0]]
    edited[[*fill_positions, -1]] = random_words[: len(fill_positions) + 1]
    return edited
