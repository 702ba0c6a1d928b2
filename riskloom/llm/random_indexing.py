"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000) and per-document pooling.

Every word has a sparse random index vector. Its context vector is the sum of the index vectors of all its neighbours in
the corpus. Words are hashed into a fixed number of buckets, so no word is dropped and the table has a fixed size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import slice_by_bytes, sanitize_text
from riskloom.llm.words import TokenizedTexts, run_start_mask, split_words

BUCKETS = 1 << 15
DIMENSIONS = 64
# A document's features are its mean word vector and three scalar statistics of its words.
POOLED_SIZE = DIMENSIONS + 3

# A word's shape is a bitmask of the patterns it matches.
_SHAPE_PATTERNS = (
    r"^\p{Lu}",
    r"\p{Ll}",
    r"\p{N}",
    r"[^\p{L}\p{N}]$",
    r"[^\p{L}\p{N}]{2}",
)
_INDEX_SIGNS = (1, 1, -1, -1)
_WORDS_PER_BATCH = 1 << 13
_SUM_COLUMNS = [f"d{dimension}" for dimension in range(DIMENSIONS)]


def _nonzero_dimensions(count: int, seed: int) -> np.ndarray:
    """Choose the random dimensions that hold ``_INDEX_SIGNS`` in each of ``count`` index vectors."""
    return (
        np.random.default_rng(seed)
        .random((count, DIMENSIONS))
        .argsort(axis=1)[:, : len(_INDEX_SIGNS)]
        .copy()
    )


def _index_vectors(count: int, seed: int) -> np.ndarray:
    vectors = np.zeros((count, DIMENSIONS), np.float32)
    np.put_along_axis(
        vectors, _nonzero_dimensions(count, seed), np.array(_INDEX_SIGNS), axis=1
    )
    return _l2_normalize(vectors)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-12)[:, None]
    )


def _distinct_buckets(words: TokenizedTexts) -> np.ndarray:
    return (words.distinct_names() % BUCKETS).astype(np.int64)


def build_word_vectors(
    docs: DataFrame, text_col: str = "text", seed: int = 0
) -> np.ndarray:
    """Build the embedding table: each bucket's context vector plus its index vector, then one index vector per shape.

    Contexts are summed over all texts as integers, so the result doesn't depend on how the rows are partitioned.
    """

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BUCKETS, DIMENSIONS), np.int64)
        nonzero_dims = _nonzero_dimensions(BUCKETS, seed).T.copy()
        for words in (
            split_words(batch["text"][chunk])
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        ):
            buckets = _distinct_buckets(words)[words.codes]
            right_idx = np.flatnonzero(~run_start_mask(words.owners()))
            for word, neighbor in (
                (buckets[right_idx - 1], buckets[right_idx]),
                (buckets[right_idx], buckets[right_idx - 1]),
            ):
                for dims, sign in zip(nonzero_dims, _INDEX_SIGNS, strict=True):
                    np.add.at(sums.ravel(), word * DIMENSIONS + dims[neighbor], sign)
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["bucket", *_SUM_COLUMNS]
        )

    schema = ", ".join(f"{name} long" for name in ("bucket", *_SUM_COLUMNS))
    partial_sums = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        sum_contexts, schema
    )
    totals = partial_sums.groupBy("bucket").agg(*map(F.sum, _SUM_COLUMNS)).toArrow()
    contexts = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    contexts[totals["bucket"].to_numpy()] = _l2_normalize(
        np.column_stack(totals.columns[1:]).astype(float)
    )
    shape_vectors = _index_vectors(1 << len(_SHAPE_PATTERNS), seed + 1)
    return np.vstack([contexts + _index_vectors(BUCKETS, seed), shape_vectors])


def pool_word_vectors(texts: pa.Array, embeddings: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, its squared norm, the mean cosine similarity of adjacent words, and
    ``1 / (word count + 1)``, which indicates how much of the previous two statistics is sampling noise.

    A word's vector is the sum of its bucket and shape vectors, so out-of-vocabulary words still carry signal.
    """
    words = split_words(texts)
    matches = (
        pc.match_substring_regex(words.distinct, pattern) for pattern in _SHAPE_PATTERNS
    )
    shape_ids = sum(
        match.to_numpy(zero_copy_only=False).astype(int) << bit
        for bit, match in enumerate(matches)
    )
    vectors = _l2_normalize(
        embeddings[_distinct_buckets(words)] + embeddings[BUCKETS + shape_ids]
    )

    sums = np.zeros((len(texts), DIMENSIONS))
    cosines = np.zeros(len(texts))
    for text_idx, codes in enumerate(np.split(words.codes, words.starts()[1:])):
        for start in range(0, len(codes), _WORDS_PER_BATCH):
            batch = vectors.take(codes[start : start + _WORDS_PER_BATCH + 1], axis=0)
            sums[text_idx] += np.einsum("ij->j", batch[:_WORDS_PER_BATCH])
            cosines[text_idx] += np.einsum("ij,ij->", batch[:-1], batch[1:])
    means = sums / words.counts.clip(min=1)[:, None]
    cosines = cosines / (words.counts - 1).clip(min=1)
    return np.column_stack(
        [means, (means**2).sum(axis=1), cosines, 1 / (words.counts + 1)]
    )
