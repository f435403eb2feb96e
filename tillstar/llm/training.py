"""Shared text classifier utilities: training on a bounded sample and distributed scoring."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import release_memory, slice_by_bytes
from tillstar.llm.columns import index_range, let, text_or_empty, words

Weights = dict[str, np.ndarray]
Model = TypeVar("Model")


class Classifier(Protocol):
    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds of label 1 for each non-null text."""


class Examples(NamedTuple):
    texts: pa.Array
    labels: np.ndarray

    def prior(self) -> float:
        """Return the smoothed log odds of label 1."""
        return float(
            np.log((self.labels.sum() + 0.5) / ((1 - self.labels).sum() + 0.5))
        )

    def has_both_labels(self) -> bool:
        return 0 < self.labels.sum() < len(self.labels)

    def balanced_batches(
        self, rng: np.random.Generator, batch_size: int, steps: int
    ) -> Iterator[np.ndarray]:
        """Yield class-balanced batches of row indices, or nothing if a class is missing."""
        class_indices = [np.flatnonzero(self.labels == label) for label in (0, 1)]
        for _ in range(steps if self.has_both_labels() else 0):
            yield np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in class_indices]
            )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[Examples], Model],
    max_rows: int,
    max_bytes: int,
) -> Model:
    """Fit a model on a hash-based sample of full texts, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns. Null IDs and labels other than 0 and 1 are
    ignored, and conflicting labels resolve to 1. Exact duplicates and most near-duplicates are
    removed to avoid overfitting to a repeated text. If the total size exceeds ``max_bytes``, the
    longest texts are dropped.

    Training runs in a single retryable task, and only the model is returned to the driver.
    """
    label = F.col("label").cast("int")
    text_bytes = F.octet_length("text")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    hash_order = F.xxhash64("doc_id"), "doc_id"
    sampled = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*hash_order)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    duplicate_groups = texts.groupBy(_min_shingle_hash().alias("draw"), "label")
    deduplicated = duplicate_groups.agg(F.min("text").alias("text"))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit(_take_examples(batches, max_rows, max_bytes))
        release_memory()
        yield pa.record_batch({"model": [cloudpickle.dumps(model)]})

    # Add an unused placeholder row, since Spark would not run any task for an empty sample.
    sample = deduplicated.unionByName(
        docs.sparkSession.range(1).select(), allowMissingColumns=True
    )
    sorted_sample = sample.repartition(1).sortWithinPartitions(
        text_bytes, "draw", "label"
    )
    return cloudpickle.loads(
        sorted_sample.mapInArrow(fit_partition, "model binary").first().model
    )


def _take_examples(
    batches: Iterator[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Examples:
    texts, labels, remaining_bytes = [], [], max_bytes
    for batch in map(pa.RecordBatch.drop_null, batches):
        for text, label in zip(batch["text"], batch["label"]):
            remaining_bytes -= text.as_buffer().size
            if remaining_bytes >= 0 and len(texts) < max_rows:
                texts.append(text.as_buffer().to_pybytes())
                labels.append(label.as_py())
    return Examples(pa.array(texts, pa.large_string()), np.array(labels, np.float32))


def _min_shingle_hash() -> Column:
    """Compute a MinHash over five-word shingles, which near-duplicates usually share."""

    def min_hash(terms: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(*(terms[start + offset] for offset in range(5)))

        return F.array_min(F.transform(index_range(F.size(terms) - 4), hash_shingle))

    return F.coalesce(let(words(F.col("text")), min_hash), F.xxhash64("text"))


def with_scores(df: DataFrame, model: Classifier) -> DataFrame:
    """Add a ``score`` between 0 and 1 for each full ``text``, treating null as empty.

    Requires no shuffle. The model is serialised with the tasks; its size is fixed by its settings.
    """

    def predict_proba(texts: pa.Array) -> pa.Array:
        logits = np.concatenate(
            [model.logits(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )
        return pa.array(sigmoid(logits.astype(np.float64)))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(predict_proba, batches)
        release_memory()

    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    return df.withColumn("score", score.asNondeterministic()(text_or_empty()))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weight_matrix(
    rng: np.random.Generator, fan_out: int, fan_in: int
) -> np.ndarray:
    """Initialise a weight matrix ``W`` so that ``W @ x`` preserves the variance of ``x``."""
    return rng.normal(0, fan_in**-0.5, (fan_out, fan_in)).astype(np.float32)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        step_size = self._rate * (1 - self._done / self._steps)
        self._done += 1
        step_size *= (1 - 0.99**self._done) ** 0.5 / (1 - 0.9**self._done)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
