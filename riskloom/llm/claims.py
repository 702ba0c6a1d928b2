"""A distributed dictionary that assigns each key one consistent value across all chunks of a corpus.

Each chunk proposes a value (a claim) for each of its keys, and the minimum wins. Keys are compared in full; hashes are
only used for bucketing. Each chunk deduplicates its keys before the shuffle, so even a key that occurs in every text
adds just one entry per chunk to its bucket. The result is independent of row order, so task retries are safe.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.shuffles import step
from riskloom.session import release_materialized

# One row per (chunk, bucket). Each row carries a slice of the memo, the compressed mapping from the chunk's claims to
# their positions in its requests, which is passed through to the response.
_REQUEST_SCHEMA = "chunk long, bucket long, memo binary, keys binary, sizes binary, least binary, counts binary"
_RESPONSE_SCHEMA = "chunk long, bucket long, memo binary, least binary"

# Sentinel that never wins the minimum. Also the resolved value of a key that occurs only once.
NO_CLAIM = np.iinfo(np.int64).max


class KeyClaims(NamedTuple):
    """Binary ``keys``, which may repeat, each with its hash, claimed value and occurrence count."""

    keys: pa.Array
    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray | None = None


class ResolvedClaims(NamedTuple):
    """For each claim, the minimum value claimed for its key (``least``) and the key's chunk-local dictionary code."""

    least: np.ndarray
    codes: np.ndarray

    @property
    def shared(self) -> np.ndarray:
        """Boolean mask of the claims whose key occurs more than once in the corpus."""
        return self.least != NO_CLAIM


def settle_claims(
    chunks: DataFrame,
    claim: Callable[[pa.StructScalar], KeyClaims],
    conclude: Callable[[pa.StructScalar, ResolvedClaims], pa.RecordBatch],
    schema: str,
    buckets: int,
    only_for_claims: tuple[str, ...] = (),
) -> DataFrame:
    """Resolve the claims of all chunks, apply ``conclude`` to each chunk and materialize the result.

    ``chunks`` must already be materialized and keyed by ``chunk``. Columns listed in ``only_for_claims`` are dropped
    before the shuffle that cogroups chunks with their responses.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if len((claims := claim(row)).keys):
                yield _build_requests(row["chunk"], claims, buckets)

    def apply_responses(chunk_table: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        codes = decompress_ints(_concat_to_numpy(responses["memo"], np.uint8)).view(
            np.int64
        )
        resolved = ResolvedClaims(
            _concat_to_numpy(responses["least"], np.int64)[codes], codes
        )
        return pa.Table.from_batches(
            [conclude(chunk_table.to_struct_array()[0], resolved)]
        )

    responses = step(
        chunks.mapInArrow(emit_requests, _REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_resolve_requests, _RESPONSE_SCHEMA)
    )
    cogrouped = (
        chunks.drop(*only_for_claims)
        .groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
    )
    result = step(cogrouped.applyInArrow(apply_responses, schema))
    release_materialized(responses)
    return result


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, omitting leading zero planes. Empty input yields empty bytes."""
    if not values.size:
        return b""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = (
        values.astype("<u8", copy=False)
        .ravel()
        .view(np.uint8)
        .reshape(-1, 8)
        .T[:width]
        .ravel()
    )
    return np.array([width, values.size], "<u8").tobytes() + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress_ints(compressed: np.ndarray | pa.Buffer) -> np.ndarray:
    """Decode the output of ``compress_ints`` into a one-dimensional array."""
    if not len(compressed):
        return np.zeros(0, np.uint64)
    width, count = np.frombuffer(compressed, "<u8", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(compressed[16:], width * count, "zstd"), np.uint8
    ).reshape(width, count)
    values = np.zeros(count, "<u8")
    for byte_index, plane in enumerate(planes):
        values.view(np.uint8)[byte_index::8] = plane
    return values


def _build_requests(
    chunk_id: pa.Scalar, claims: KeyClaims, buckets: int
) -> pa.RecordBatch:
    keys, codes, min_values, counts = _aggregate_by_key(
        claims.keys, claims.numbers, claims.counts
    )
    bucket_ids = np.empty(len(keys), np.min_scalar_type(buckets))
    bucket_ids[codes] = claims.hashes % buckets
    order = np.argsort(bucket_ids, kind="stable")
    positions = np.empty(len(keys), np.uint64)
    positions[order] = np.arange(len(keys))
    used_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)

    keys = keys.take(order)
    offsets = lengths_to_offsets(bucket_sizes)
    memo = np.frombuffer(compress_ints(positions[codes]), np.uint8)
    key_lengths = pc.binary_length(keys).to_numpy().astype(np.int32)
    return pa.record_batch(
        {
            "chunk": pa.repeat(chunk_id, len(used_buckets)),
            "bucket": used_buckets.astype(np.int64),
            "memo": _split_to_binary(memo, np.linspace(0, len(memo), len(offsets))),
            "keys": _split_to_binary(
                np.frombuffer(keys.buffers()[2] or b"", np.uint8),
                lengths_to_offsets(key_lengths)[offsets],
            ),
            "sizes": _split_to_binary(key_lengths, offsets),
            "least": _split_to_binary(min_values[order], offsets),
            "counts": _split_to_binary(counts[order], offsets),
        }
    )


def _resolve_requests(questions: pa.Table) -> pa.Table:
    keys = _split_to_binary(
        _concat_to_numpy(questions["keys"], np.uint8),
        lengths_to_offsets(_concat_to_numpy(questions["sizes"], np.int32)),
    )
    values = _concat_to_numpy(questions["least"], np.int64)
    occurrences = _concat_to_numpy(questions["counts"], np.int8)
    _, codes, min_values, counts = _aggregate_by_key(keys, values, occurrences)
    offsets = lengths_to_offsets(pc.binary_length(questions["counts"]).to_numpy())
    resolved = _split_to_binary(
        np.where(counts > 1, min_values, NO_CLAIM)[codes], offsets
    )
    return questions.select(["chunk", "bucket", "memo"]).append_column(
        "least", resolved
    )


def _aggregate_by_key(
    keys: pa.Array, values: np.ndarray, counts: np.ndarray | None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each input key's dictionary code, and the per-key minimum and count (capped at 2)."""
    encoded = keys.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_values = np.full(len(encoded.dictionary), NO_CLAIM)
    np.minimum.at(min_values, codes, values)
    return (
        encoded.dictionary,
        codes,
        min_values,
        np.bincount(codes, counts).clip(max=2).astype(np.int8),
    )


def _split_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at the given element offsets and return each slice's bytes as one binary value."""
    byte_offsets = pa.array(offsets.astype(np.int64) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def _concat_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
