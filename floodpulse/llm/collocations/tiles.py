"""Count ID pairs by direct addressing.

The co-occurrence matrix is partitioned into square tiles. IDs are ranked by frequency, so a few
tiles near the origin account for a large share of all occurrences. These dense tiles are counted in
arrays with one cell per pair. The remaining tiles are sparse and are stored as sorted coordinates
with their counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

_TILE_SIDE = 256
_CELLS_PER_TILE = _TILE_SIDE * _TILE_SIDE
# With at least this many occurrences in a tile, scanning a dense array is cheaper than sorting.
_DENSE_TILE_THRESHOLD = _CELLS_PER_TILE // 8


@dataclass(frozen=True)
class Tiling:
    """Maps ID pairs to addresses in tile-major order, for right IDs up to ``last_right``."""

    last_right: int

    def has_room_for(self, max_left_id: int) -> bool:
        """Return whether all addresses fit in a signed 64-bit integer."""
        return (max_left_id // _TILE_SIDE + 1) * self._cells_across < 1 << 63

    def left_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the address offset for each left ID."""
        return ids // _TILE_SIDE * self._cells_across + ids % _TILE_SIDE * _TILE_SIDE

    def right_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the address offset for each right ID."""
        return ids // _TILE_SIDE * _CELLS_PER_TILE + ids % _TILE_SIDE

    def right_ids(self, addresses: np.ndarray) -> np.ndarray:
        """Decode the right ID from each address."""
        return (
            addresses % self._cells_across // _CELLS_PER_TILE * _TILE_SIDE
            + addresses % _TILE_SIDE
        )

    def pair_at(self, address: Column) -> tuple[Column, Column]:
        """Decode an address column into left and right ID columns."""

        def int_div(value: Column, divisor: int) -> Column:
            return call_function("div", value, lit(divisor))

        tile_row = int_div(address, self._cells_across)
        tile_col = int_div(address % self._cells_across, _CELLS_PER_TILE)
        return (
            tile_row * _TILE_SIDE + int_div(address % _CELLS_PER_TILE, _TILE_SIDE),
            tile_col * _TILE_SIDE + address % _TILE_SIDE,
        )

    @property
    def _cells_across(self) -> int:
        return (self.last_right // _TILE_SIDE + 1) * _CELLS_PER_TILE


def count_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct addresses and their counts, with dense-tile addresses first."""
    encoded = pa.array(addresses // _CELLS_PER_TILE).dictionary_encode()
    tiles = encoded.dictionary.to_numpy()
    tile_indices = encoded.indices.to_numpy()
    is_dense = np.bincount(tile_indices) >= _DENSE_TILE_THRESHOLD
    in_dense_tile = is_dense[tile_indices]

    # Dense tiles are stored contiguously in a single array.
    tile_offsets = (np.cumsum(is_dense) - 1) * _CELLS_PER_TILE
    cell_counts = np.bincount(
        tile_offsets[tile_indices[in_dense_tile]]
        + addresses[in_dense_tile] % _CELLS_PER_TILE
    )
    nonzero = np.flatnonzero(cell_counts)
    dense_addresses = (
        tiles[is_dense][nonzero // _CELLS_PER_TILE] * _CELLS_PER_TILE
        + nonzero % _CELLS_PER_TILE
    )

    sparse_addresses, sparse_counts = np.unique(
        addresses[~in_dense_tile], return_counts=True
    )
    return np.append(dense_addresses, sparse_addresses), np.append(
        cell_counts[nonzero], sparse_counts
    )
