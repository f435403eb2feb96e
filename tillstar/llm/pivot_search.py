"""Pivot-based similarity search over 64-bit fingerprints using Hamming distance.

By the triangle inequality, two fingerprints at most *r* bits apart have distances to any pivot
that differ by at most *r*. Each fingerprint therefore gets a vector of pivot distances. A pair is
pruned if the largest difference between its vectors exceeds *r*, and the exact Hamming distance is
computed only for the remaining candidates.

Pivot distances also serve as blocking keys. Take *r* + 1 pivot families, where the members of a
family differ only within that family's band of bits. A matching pair agrees on at least one whole
band, so its distances to that family differ by a constant offset. Fingerprints with the same
distances to a family, relative to its centre, form a *cell*, and every matching pair shares at
least one cell. Oversized cells are split recursively on their remaining bits. This handles both
corpus growth and skew from large near-duplicate groups, with no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize

# Enough pivots per family to distinguish nearly all values of a 16-bit band.
_PIVOT_FAMILY_SIZE = 12


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    num_pivots: int = 32,
    cell_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each connected component of near-duplicate fingerprints.

    The ``fingerprint`` values must be distinct. A cell yields fewer edges than it has rows, however
    many pairs match. ``num_pivots``, ``cell_rows`` and ``seed`` affect cost, not the components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    rng = np.random.default_rng(seed)
    distances = F.array(
        *(_hamming_distance(pivot) for pivot in _random_long_literals(rng, num_pivots))
    )
    bands = _band_masks(F.col("free"), max_distance + 1)
    distances_df = fingerprints_df.select(
        "fingerprint", distances.cast("array<tinyint>").alias("distances")
    )
    root_cell = {"cell": F.lit(0), "free": F.lit(-1).cast("long")}
    pending_df = distances_df.withColumns(root_cell).withColumn("bands", bands)
    leaf_dfs = []
    while True:
        split_df = materialize(_split_cells(pending_df, rng))
        should_split = (F.col("count") > cell_rows) & (
            F.bit_count("free") > max_distance
        )
        oversized_df = materialize(
            split_df.groupBy("cell", "free").count().where(should_split).drop("count")
        )
        leaf_dfs.append(
            lookup_join(split_df.drop("free"), oversized_df, "cell", how="anti")
        )
        if oversized_df.isEmpty():
            break
        pending_df = lookup_join(
            split_df.drop("free"), oversized_df.withColumn("bands", bands), "cell"
        )
    cells_df = union_all(leaf_dfs).repartition("cell")
    sorted_df = cells_df.sortWithinPartitions("cell", F.col("distances")[0])
    return sorted_df.mapInArrow(
        partial(_search_cells, max_distance=max_distance), "a long, b long"
    )


def _random_long_literals(rng: np.random.Generator, size: int) -> list[Column]:
    values = rng.integers(-(2**63), 2**63, size)
    return [F.lit(value).cast("long") for value in values.tolist()]


def _hamming_distance(pivot: Column) -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(pivot))


def _band_masks(free_mask: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``free_mask`` round-robin across ``num_bands`` masks."""
    one = F.lit(1).cast("long")
    all_bits = F.transform(
        F.lit(list(range(64))), lambda i: F.call_function("shiftleft", one, i)
    )
    free_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(free_mask) != 0)

    def build_mask(band_index: Column) -> Column:
        band_bits = F.filter(free_bits, lambda _, i: i % num_bands == band_index)
        return F.aggregate(band_bits, one - 1, lambda mask, bit: mask.bitwiseOR(bit))

    return F.transform(F.lit(list(range(num_bands))), build_mask)


def _split_cells(df: DataFrame, rng: np.random.Generator) -> DataFrame:
    """Assign each row to one child cell per band of its current cell."""
    band = F.col("band")
    centre, *patterns = _random_long_literals(rng, 1 + _PIVOT_FAMILY_SIZE)
    pivots = (centre.bitwiseXOR(pattern.bitwiseAND(band)) for pattern in patterns)
    relative_distances = (
        _hamming_distance(pivot) - _hamming_distance(centre) for pivot in pivots
    )
    return df.withColumn("band", F.explode("bands")).select(
        "fingerprint",
        "distances",
        F.xxhash64("cell", band, *relative_distances).alias("cell"),
        F.col("free").bitwiseXOR(band).alias("free"),
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_cells(batches):
        fingerprints = batch["fingerprint"].to_numpy()
        distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
        roots = np.arange(len(batch))
        for left, right in candidate_pairs(
            batch["cell"].to_numpy(), distances, max_distance
        ):
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            is_match = np.bitwise_count(diff_bits) <= max_distance
            roots = _union_components(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no cell crosses a batch boundary."""
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        cell_ids = combined["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cell_ids, cell_ids[-1]))
        buffered = [combined[last_cell_start:]]
        if last_cell_start:
            yield combined[:last_cell_start]
    yield from buffered


def candidate_pairs(
    cell_ids: np.ndarray, distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-cell index pairs that pass the pivot filter, in batches no larger than the input.

    Rows must be sorted by cell and first pivot distance, which lets each forward scan stop early.
    """
    left = np.arange(len(cell_ids))
    for offset in count(1):
        left = left[left + offset < len(cell_ids)]
        in_range = distances[left + offset, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (cell_ids[left + offset] == cell_ids[left])]
        if not len(left):
            return
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1)
            <= max_distance
        ]
        yield candidates, candidates + offset


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair using union-find and return each row's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
