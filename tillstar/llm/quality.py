"""Document quality classification with a byte-level convolutional network.

Each text is split into overlapping chunks. A chunk is encoded by byte embedding, convolution, max
pooling and a hidden layer. The hidden activations are then mean- and max-pooled across all chunks
to predict one probability per document.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillstar.llm.batches import to_bytes_and_offsets, gather_windows, sliding_windows
from tillstar.llm.training import (
    Adam,
    Examples,
    Weights,
    fit_on_sample,
    init_weight_matrix,
    sigmoid,
    with_scores,
)

CHUNK_BYTES = 101
FILTER_BYTES = 6
# Use the minimum overlap that keeps every FILTER_BYTES window entirely within one chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1

_PADDING_ID = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 48, 24
_CHUNK_BATCH_SIZE = 64
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 * 2**20,
    steps: int = 2000,
    seed: int = 0,
) -> "ByteConvolution":
    """Train the network on a sample drawn by :func:`fit_on_sample` within the row and byte limits.

    If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    fit = partial(ByteConvolution.fit, steps=steps, seed=seed)
    return fit_on_sample(docs_df, labels_df, fit, max_rows, max_bytes)


def score_quality(docs_df: DataFrame, model: "ByteConvolution") -> DataFrame:
    """Return each row's ``doc_id`` and quality ``score``, which depends only on its text.

    Null or empty text is scored as one chunk of padding. Null and duplicate IDs are preserved.
    """
    return with_scores(docs_df.select("doc_id", "text"), model).drop("text")


@dataclass
class ByteConvolution:
    """Byte-level CNN trained on class-balanced batches; ``prior`` corrects for the resampling."""

    weights: Weights
    prior: float

    @classmethod
    def fit(cls, examples: Examples, steps: int, seed: int) -> "ByteConvolution":
        rng = np.random.default_rng(seed)
        weights = {
            "bytes": 2 * init_weight_matrix(rng, _PADDING_ID + 1, _EMBEDDING),
            "filters": init_weight_matrix(rng, _FILTERS, FILTER_BYTES * _EMBEDDING),
            "filter_bias": np.full(_FILTERS, -1.5, np.float32),
            "hidden": init_weight_matrix(rng, _HIDDEN, _FILTERS),
            "hidden_bias": np.zeros(_HIDDEN, np.float32),
            "output": np.zeros(2 * _HIDDEN, np.float32),
            "output_bias": np.zeros(1, np.float32),
        }
        model = cls(weights, examples.prior())
        optimiser = Adam(weights, 0.01, steps)
        data, byte_offsets = to_bytes_and_offsets(examples.texts)
        spans, chunk_offsets = sliding_windows(byte_offsets, CHUNK_BYTES, STRIDE)
        for batch_indices in examples.balanced_batches(rng, _TEXTS_PER_STEP, steps):
            # Resample a subset of each text's chunks at every step, similar to dropout.
            sampled_spans = [
                rng.permutation(spans[chunk_offsets[i] : chunk_offsets[i + 1]])[
                    :_CHUNKS_PER_TEXT
                ]
                for i in batch_indices
            ]
            chunks = gather_windows(
                data, np.concatenate(sampled_spans), CHUNK_BYTES, _PADDING_ID
            )
            batch_offsets = np.cumsum([0, *map(len, sampled_spans)])
            optimiser.step(
                model.gradients(chunks, batch_offsets, examples.labels[batch_indices])[
                    1
                ]
            )
        return model

    def logits(self, texts: pa.Array) -> np.ndarray:
        data, byte_offsets = to_bytes_and_offsets(texts)
        spans, chunk_offsets = sliding_windows(byte_offsets, CHUNK_BYTES, STRIDE)
        conv_max = [
            self._responses(
                gather_windows(data, batch_spans, CHUNK_BYTES, _PADDING_ID)
            ).max(axis=0)
            for batch_spans in np.split(
                spans, range(_CHUNK_BATCH_SIZE, len(spans), _CHUNK_BATCH_SIZE)
            )
        ]
        return self._combine(np.concatenate(conv_max), chunk_offsets)[-1] + self.prior

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (positions, chunks, filters)."""
        embedded = (
            self.weights["bytes"].take(chunks.T, axis=0).reshape(chunks.shape[1], -1)
        )
        windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        flat_windows = windows.swapaxes(0, 1).reshape(-1, FILTER_BYTES * _EMBEDDING)
        return (flat_windows @ self.weights["filters"].T).reshape(STRIDE, -1, _FILTERS)

    def _combine(
        self, conv_max: np.ndarray, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return features and hidden activations per chunk, and pooled values and logits per text."""
        w = self.weights
        features = np.tanh(conv_max + w["filter_bias"])
        hidden = np.tanh(features @ w["hidden"].T + w["hidden_bias"])
        mean = np.add.reduceat(hidden, chunk_offsets[:-1]) / np.diff(chunk_offsets)[
            :, None
        ].astype(hidden.dtype)
        pooled = np.hstack([mean, np.maximum.reduceat(hidden, chunk_offsets[:-1])])
        return features, hidden, pooled, pooled @ w["output"] + w["output_bias"]

    def gradients(
        self, chunks: np.ndarray, chunk_offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy and gradients for texts delimited by ``chunk_offsets``."""
        w, counts = self.weights, np.diff(chunk_offsets)
        conv_output = self._responses(chunks)
        conv_max = conv_output.max(axis=0)
        features, hidden, pooled, logits = self._combine(conv_max, chunk_offsets)

        d_logits = (sigmoid(logits) - labels) / len(labels)
        d_mean, d_max = np.split(np.outer(d_logits, w["output"]), 2, axis=1)
        is_max = hidden == pooled[:, _HIDDEN:].repeat(counts, axis=0)
        tie_counts = np.add.reduceat(is_max, chunk_offsets[:-1], dtype=hidden.dtype)
        d_hidden = (d_mean / counts[:, None].astype(hidden.dtype)).repeat(
            counts, axis=0
        )
        d_hidden = (d_hidden + is_max * (d_max / tie_counts).repeat(counts, axis=0)) * (
            1 - hidden**2
        )
        d_conv_max = d_hidden @ w["hidden"] * (1 - features**2)

        # Only the argmax window receives a gradient. Accumulate by filter, offset and byte value.
        positions = (conv_output == conv_max).argmax(axis=0)[:, :, None] + np.arange(
            FILTER_BYTES
        )
        argmax_bytes = chunks[
            positions, np.arange(len(conv_max))[:, None, None]
        ].reshape(len(conv_max), -1)
        num_taps = _FILTERS * FILTER_BYTES
        vocab_size = len(w["bytes"])
        flat_indices = (np.arange(num_taps) * vocab_size + argmax_bytes).ravel()
        grad_sums = np.bincount(
            flat_indices, d_conv_max.repeat(FILTER_BYTES), num_taps * vocab_size
        )
        grad_sums = grad_sums.reshape(num_taps, vocab_size).astype(hidden.dtype)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), {
            "bytes": grad_sums.T @ w["filters"].reshape(num_taps, _EMBEDDING),
            "filters": (grad_sums @ w["bytes"]).reshape(_FILTERS, -1),
            "filter_bias": d_conv_max.sum(axis=0),
            "hidden": d_hidden.T @ features,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ pooled,
            "output_bias": d_logits.sum(keepdims=True),
        }
