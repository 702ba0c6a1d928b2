"""Tokenization of text batches into NumPy arrays, and 64-bit hashing of words and n-grams.

Hashes depend only on content, so they are consistent across tasks without a shared dictionary.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.batches import as_bytes, lengths_to_offsets, sum_groups

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII quotes, dashes and sentence punctuation.
_NON_ASCII_PUNCTUATION = "¡«·»¿–—‘’‚“”„•…‹›、。「」！（），：；？"


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    Word ``i`` is ``distinct[codes[i]]``, and text ``t`` has ``counts[t]`` words.
    """

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def distinct_names(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct)),
            np.uint64,
            len(self.distinct),
        )

    def names(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.distinct_names()[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def starts(self) -> np.ndarray:
        """Return the offset of each text's first word."""
        return lengths_to_offsets(self.counts)[:-1]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalization."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return _drop_empty_words(
        TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.value_lengths().to_numpy(),
        )
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words with punctuation stripped."""
    cleaned_texts = pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in as_bytes(texts)],
        pa.large_binary(),
    )
    words = split_words(cleaned_texts.view(pa.large_string()))
    return _drop_empty_words(
        words._replace(
            distinct=pc.utf8_trim(pc.utf8_lower(words.distinct), _NON_ASCII_PUNCTUATION)
        )
    )


def _drop_empty_words(words: TokenizedTexts) -> TokenizedTexts:
    non_empty = (pc.binary_length(words.distinct).to_numpy() > 0)[words.codes]
    return TokenizedTexts(
        words.distinct,
        words.codes[non_empty],
        sum_groups(non_empty.astype(np.int64), words.counts),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which maps distinct inputs to uncorrelated hashes."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair. ``right`` may hold hashes or plain integers."""
    return mix_hashes(
        left * 0x9E3779B97F4A7C15 + np.asarray(right).astype(np.uint64, copy=False)
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-shift], hashes[shift:])
        current_width += shift
    return hashes


def distinct_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct hashes and the number of distinct hashes per text."""
    hashes, is_first = _sort_per_text(hashes, counts)
    return hashes[is_first], sum_groups(is_first.astype(np.int64), counts)


def count_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct hashes, their term frequencies, and the number of distinct hashes per text."""
    hashes, is_first = _sort_per_text(hashes, counts)
    return (
        hashes[is_first],
        np.diff(np.flatnonzero(is_first), append=len(hashes)),
        sum_groups(is_first.astype(np.int64), counts),
    )


def _sort_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes sorted within each text, and a mask of each hash's first occurrence in its text."""
    hashes = hashes.copy()
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes, is_first


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_in_sorted(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``sorted_hashes``, or -1 if it is not found."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    indices = np.searchsorted(sorted_hashes, hashes).clip(max=len(sorted_hashes) - 1)
    return np.where(sorted_hashes[indices] == hashes, indices, -1)
