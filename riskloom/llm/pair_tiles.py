"""Count pairs of frequency-ranked ids by partitioning the co-occurrence matrix into square tiles.

Ranking concentrates most occurrences in a few dense tiles near the origin. These are counted by direct addressing,
without hashing or sorting. Occurrences in the remaining sparse tiles are sorted into a coordinate list.
"""

import numpy as np

ID_BITS = 32

# Sized so that one tile's counters fit in the CPU cache.
_TILE_SIZE = 256
_CELLS_PER_TILE = _TILE_SIZE**2
# Tiles per axis. Ids beyond the grid are too rare to form a dense tile.
_GRID_SIZE = 256
# A dense tile has at least one occurrence per four cells, which caps the counters at four times the input size.
_DENSE_TILE_THRESHOLD = _CELLS_PER_TILE // 4


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of unsigned 32-bit ids into a signed 64-bit key."""
    return (left.astype(np.uint64) << ID_BITS | right.astype(np.uint64)).view(np.int64)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed key and count of each distinct pair."""
    tile_rows = left // _TILE_SIZE
    tile_cols = right // _TILE_SIZE
    overflow_tile = _GRID_SIZE**2
    tiles = np.where(
        np.maximum(tile_rows, tile_cols) < _GRID_SIZE,
        tile_rows * _GRID_SIZE + tile_cols,
        overflow_tile,
    )
    is_dense = np.bincount(tiles, minlength=overflow_tile + 1) >= _DENSE_TILE_THRESHOLD
    is_dense[overflow_tile] = False

    dense_mask = is_dense[tiles]
    dense = _count_dense(
        left[dense_mask], right[dense_mask], tiles[dense_mask], is_dense
    )
    sparse = np.unique(
        pack_pair_keys(left[~dense_mask], right[~dense_mask]), return_counts=True
    )
    return tuple(map(np.concatenate, zip(dense, sparse, strict=True)))


def _count_dense(
    left: np.ndarray, right: np.ndarray, tiles: np.ndarray, is_dense: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count pairs in a single array that stores the dense tiles contiguously."""
    slots = np.cumsum(is_dense) - 1
    counts = np.bincount(
        slots[tiles] * _CELLS_PER_TILE
        + left % _TILE_SIZE * _TILE_SIZE
        + right % _TILE_SIZE
    )
    nonzero_indices = np.flatnonzero(counts)
    slot, cell = np.divmod(nonzero_indices, _CELLS_PER_TILE)
    tile_coords = np.divmod(np.flatnonzero(is_dense)[slot], _GRID_SIZE)
    cell_coords = np.divmod(cell, _TILE_SIZE)
    return (
        pack_pair_keys(*(np.stack(tile_coords) * _TILE_SIZE + np.stack(cell_coords))),
        counts[nonzero_indices],
    )
