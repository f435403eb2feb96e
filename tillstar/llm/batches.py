"""Convert Arrow text columns to flat NumPy byte arrays, in slices that bound task memory."""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2**20
# Spark's default of 10,000 rows suits narrow rows, not whole documents.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a non-null string or binary array."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array; the inverse of :func:`to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows holding roughly ``target_bytes`` each."""
    _, offsets = to_bytes_and_offsets(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def dictionary_encode(
    chunks: list[pa.DictionaryArray],
) -> tuple[pa.Array, Iterator[np.ndarray]]:
    """Return a unified large-string dictionary and each chunk's indices into it."""
    dictionaries = [chunk.dictionary for chunk in chunks]
    unified = pa.concat_arrays(
        [pa.array([], pa.large_string()), *dictionaries]
    ).dictionary_encode()
    mappings = np.split(
        unified.indices.to_numpy(), list(accumulate(map(len, dictionaries)))
    )
    return unified.dictionary, (
        mapping[chunk.indices.to_numpy()] for mapping, chunk in zip(mappings, chunks)
    )


def release_memory() -> None:
    """Release unused Arrow memory that an idle worker would otherwise hold until its next task."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sliding_windows(
    offsets: np.ndarray, width: int, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute sliding windows over each segment between ``offsets``; empty segments get one window.

    Returns the start and stop of every window, and each segment's offsets into the window array.
    """
    counts = 1 + np.maximum(np.diff(offsets) - width + stride - 1, 0) // stride
    window_offsets = np.r_[0, np.cumsum(counts)]
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    starts = (
        offsets[segment_ids]
        + (np.arange(len(segment_ids)) - window_offsets[segment_ids]) * stride
    )
    return (
        np.column_stack([starts, np.minimum(starts + width, offsets[segment_ids + 1])]),
        window_offsets,
    )


def gather_windows(
    values: np.ndarray, spans: np.ndarray, width: int, padding: int
) -> np.ndarray:
    """Return the values in each window, padded to ``width``, with one column per window."""
    indices = spans[:, 0] + np.arange(width)[:, None]
    gathered = values.take(indices, mode="clip") if len(values) else padding
    return np.where(indices < spans[:, 1], gathered, np.int32(padding))
