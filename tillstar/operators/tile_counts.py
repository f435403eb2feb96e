"""Vectorised per-task processing of tiles of the item-by-item co-occurrence matrix.

A tile is a set of patches. Each patch is a weighted cross product: each of its ``lefts`` co-occurs
``weight`` times with each of its ``rights``. Both are structs of equal-length lists, one of which
is ``item``.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of cells aggregated per step, small enough to fit in the CPU cache.
CELLS_PER_STEP = 2**16

TileProcessor = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tile_by_tile(
    process_tile: TileProcessor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``process_tile`` to each tile. Patches must be sorted by ``row`` and ``column``."""

    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["row"].to_numpy() << 32 | batch["column"].to_numpy()
            for start, stop in pairwise(
                np.flatnonzero(np.diff(tile_ids, prepend=-1, append=-1))
            ):
                yield tile_ids[start], batch.slice(start, stop - start)

    for _, tile_slices in groupby(
        iter_tile_slices(), key=lambda tile_slice: tile_slice[0]
    ):
        yield from process_tile(batch for _, batch in tile_slices)


class TileAxis:
    """The distinct members along one axis of a tile, with their fields accessible by name.

    ``index`` maps each list entry to its member, and ``lengths`` holds the entry count per patch.
    """

    def __init__(self, member_lists: pa.StructArray):
        entries = {
            name: member_lists.field(name).flatten().to_numpy()
            for name in member_lists.type.names
        }
        items = pa.array(entries["item"]).dictionary_encode()
        self.index = items.indices.to_numpy().astype(np.int64)
        self.size = len(items.dictionary)
        self.lengths = member_lists.field("item").value_lengths().to_numpy()
        representative_indices = np.empty(self.size, np.int64)
        representative_indices[self.index] = np.arange(len(self.index))
        self._fields = {
            name: values[representative_indices] for name, values in entries.items()
        }

    def __getitem__(self, field: str) -> np.ndarray:
        return self._fields[field]


class Tile:
    """A sparse matrix that sums a set of patches, computed a few rows at a time."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        patches = pa.concat_batches(list(batches))
        self.left = TileAxis(patches["lefts"])
        self.right = TileAxis(patches["rights"])
        self._weights = patches["weight"].to_numpy()

    def cells(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the left indices, right indices and total weights of the cells covered by patches."""
        # A segment is one row of one patch: a left entry and the range of that patch's right entries.
        row_order = np.argsort(self.left.index)
        rows = self.left.index[row_order]
        lengths = self.right.lengths
        patch_ids = np.repeat(np.arange(len(lengths)), self.left.lengths)[row_order]
        starts = (np.cumsum(lengths) - lengths)[patch_ids]
        widths = lengths[patch_ids]

        # Never split a row across steps: all its segments go to the step in which it begins.
        step_ids = np.cumsum(widths)[np.searchsorted(rows, rows)] // CELLS_PER_STEP
        for segments in np.split(
            np.arange(len(rows)), np.flatnonzero(np.diff(step_ids)) + 1
        ):
            segment_widths = widths[segments]
            columns = self.right.index[_concat_ranges(starts[segments], segment_widths)]
            flat_indices = (
                np.repeat(rows[segments] * self.right.size, segment_widths) + columns
            )
            cells, totals = _sum_weights_by_key(
                flat_indices, self._weights[patch_ids[segments]], segment_widths
            )
            yield *np.divmod(cells, self.right.size), totals


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - np.cumsum(lengths), lengths
    )


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys and their total weights. ``weights`` is run-length encoded."""
    values, codes = np.unique(weights, return_inverse=True)
    # Pack the key and weight code into one integer, as a direct sort is much faster than argsort.
    keys, codes = np.divmod(
        np.sort(keys * len(values) + np.repeat(codes, run_lengths)), len(values)
    )
    key_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[key_starts], np.add.reduceat(values[codes], key_starts)


def strong_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield item pairs ``a``, ``b`` whose ``shared`` group count meets both ``needed`` thresholds."""
    tile = Tile(batches)
    left, right = tile.left, tile.right
    for a, b, cooccurrences in tile.cells():
        overlap = cooccurrences + np.bitwise_count(
            left["giants"][a] & right["giants"][b]
        )
        matches = np.flatnonzero(
            overlap >= np.maximum(left["needed"][a], right["needed"][b])
        )
        if len(matches):
            columns = (
                left["item"][a[matches]],
                right["item"][b[matches]],
                overlap[matches],
            )
            yield pa.record_batch(list(columns), ["a", "b", "shared"])


def partner_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each left ``item``, count the co-occurring items outside its oversized ``home`` group."""
    tile = Tile(batches)
    counts = np.zeros(tile.left.size, np.int64)
    for a, b, _ in tile.cells():
        is_outside_home = (tile.left["home"][a] & tile.right["giants"][b]) == 0
        np.add.at(counts, a[is_outside_home], 1)
    yield pa.record_batch([tile.left["item"], counts], ["item", "partners"])
