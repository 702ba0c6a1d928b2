"""SWAR (SIMD within a register) bitmasks and rank/select queries over UTF-8 text, eight bytes per 64-bit word.

A mask flags a byte by setting its high bit. Words are little-endian, so a word's lowest byte comes first in the text.
"""

import numpy as np

from riskloom.llm.batches import lengths_to_offsets

_LSB_PER_BYTE = 0x0101010101010101
_HIGH_BITS = 0x80 * _LSB_PER_BYTE
_LOW_BITS = 0x7F * _LSB_PER_BYTE


def to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Pack bytes into 64-bit words, padded with at least one trailing zero byte."""
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    return words


def line_ends(words: np.ndarray) -> np.ndarray:
    """Return a mask that flags each line feed."""
    diff = words ^ (ord("\n") * _LSB_PER_BYTE)
    # The addition sets a byte's high bit if any lower bit is set, and never carries into the next byte.
    return ~((diff & _LOW_BITS) + _LOW_BITS | diff) & _HIGH_BITS


def character_ends(words: np.ndarray) -> np.ndarray:
    """Return a mask that flags the last byte of each code point: one not followed by a continuation byte (``10xxxxxx``)."""
    start_mask = (~words | words << 1) & _HIGH_BITS
    return start_mask >> 8 | np.roll(start_mask, -1) << 56


class RankSelectIndex:
    """Index that answers rank and select queries over the flagged bytes of a mask."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the flagged bytes before each position."""
        word_index, byte_offset = np.divmod(positions, 8)
        prefix_mask = (1 << 8 * byte_offset.astype(np.uint64)) - 1
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] & prefix_mask
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the flagged byte with each 1-based rank."""
        word_index = np.searchsorted(self._before, ranks) - 1
        rank_in_word = (ranks - self._before[word_index]).astype(np.uint64)
        # The multiplication computes a prefix sum: each byte holds the number of flags up to and including itself.
        prefix_counts = (self._words[word_index] >> 7) * _LSB_PER_BYTE
        at_least_rank = (
            (prefix_counts | _HIGH_BITS) - rank_in_word * _LSB_PER_BYTE
        ) & _HIGH_BITS
        return 8 * word_index + 8 - np.bitwise_count(at_least_rank)
