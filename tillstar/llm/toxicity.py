"""A toxicity classifier that reads every overlapping window of a document.

Each word enters as its own embedding beside that of its runs of characters. A bidirectional GRU
with attention pooling gives each window a logit. A document is judged by its few worst windows, so
a long text does not dilute one passage. Labels are per document; training finds the windows itself.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm import gru
from tillstar.llm.batches import gather_windows, release_memory, sliding_windows
from tillstar.llm.columns import with_positional_names
from tillstar.llm.training import (
    Adam,
    Examples,
    Weights,
    fit_on_sample,
    sigmoid,
    with_scores,
)
from tillstar.llm.word_inputs import Vocabulary, Words, learn_vocabularies

WINDOW_WORDS = 32
STRIDE = 24
TOP_K_WINDOWS = 3

_EMBEDDING, _UNITS = 4, 8
_WINDOW_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 32
# Scales the log odds with which the first unit of each embedding starts.
_POLARITY_SCALE = 0.4


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 7000,
    max_bytes: int = 20 * 2**20,
    steps: int = 200,
    seed: int = 0,
) -> "WindowGru":
    """Fit the network to the sample that :func:`fit_on_sample` takes within these bounds.

    Without examples of both labels, every text gets the smoothed share of label 1.
    """
    fit = partial(WindowGru.fit, steps=steps, seed=seed)
    return fit_on_sample(docs, labels, fit, max_rows, max_bytes)


def score_toxicity(docs: DataFrame, model: "WindowGru") -> DataFrame:
    """Each row's ``doc_id`` and ``score``, which depends on its text alone.

    A text without words, or null, is read as one empty word. Null and repeated ids pass through.
    """
    return with_scores(docs.select("doc_id", "text"), model).drop("text")


def drop_toxic(docs: DataFrame, model: "WindowGru", threshold: float) -> DataFrame:
    """The rows whose :func:`score_toxicity` stays below the threshold, unchanged."""
    scored = with_scores(with_positional_names(docs, "text"), model)
    return scored.where(F.col("score") < threshold).drop("score").toDF(*docs.columns)


class SubwordIndices(NamedTuple):
    """Each distinct word's embedding row, and between ``run_bounds`` row 0 and its runs' rows."""

    word_rows: np.ndarray
    run_rows: np.ndarray
    run_bounds: np.ndarray

    def runs_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For all runs of these words, the word's place among them and the run's row."""
        starts = self.run_bounds[numbers]
        counts = self.run_bounds[numbers + 1] - starts
        places = np.arange(len(numbers)).repeat(counts)
        shifts = starts - np.cumsum(counts) + counts
        return places, self.run_rows[np.arange(len(places)) + shifts[places]]


@dataclass
class WindowGru:
    """The weights learn from both labels equally often, and ``prior`` restores their true odds."""

    known_words: Vocabulary
    known_runs: Vocabulary
    weights: Weights
    prior: float

    @classmethod
    def fit(cls, examples: Examples, steps: int, seed: int) -> "WindowGru":
        random = np.random.default_rng(seed)
        words = Words.of(examples.texts)
        release_memory()
        vocabularies = learn_vocabularies(words, examples)
        network = gru.init_weights(random, 2 * _EMBEDDING, _UNITS)
        network["ranks"] = np.full(TOP_K_WINDOWS, 1 / TOP_K_WINDOWS, np.float32)
        embeddings = {}
        for name, known in zip(("words", "runs"), vocabularies):
            embeddings[name] = np.zeros((len(known.codes), _EMBEDDING), np.float32)
            embeddings[name][:, 0] = _POLARITY_SCALE * known.leanings
        if examples.has_both_labels():
            # One unit starts out attending to those odds, so the first steps pick sensible windows.
            network["input"][:, -_UNITS, ::_EMBEDDING] = 1
            network["attention"][::_UNITS] = network["output"][::_UNITS] = 3
        model = cls(*vocabularies, network | embeddings, examples.prior())
        optimiser = Adam(network, 0.02, steps)
        spelling = model.spell(words)

        spans, firsts = sliding_windows(words.bounds, WINDOW_WORDS, STRIDE)
        for rows in examples.balanced_batches(random, _TRAIN_BATCH_SIZE, steps):
            own = [spans[firsts[row] : firsts[row + 1]] for row in rows]
            grid = gather_windows(words.numbers, np.concatenate(own), WINDOW_WORDS, -1)
            logits = model._read(spelling, grid)[0].logits
            worst = _top_k_windows(logits, np.cumsum([0, *map(len, own)])).ravel()
            _, gradients = model.gradients(
                spelling, grid[:, worst], examples.labels[rows]
            )
            # Plain steps move an embedding by how often it matters, so rare ones memorise little.
            for name, table in embeddings.items():
                table -= 0.05 * gradients.pop(name)
            optimiser.step(gradients)
            np.maximum(network["ranks"], 0, out=network["ranks"])
        return model

    def logits(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts)
        vectors = self._embed(self.spell(words), np.arange(len(words.distinct)))
        spans, firsts = sliding_windows(words.bounds, WINDOW_WORDS, STRIDE)
        logits = []
        for some in np.split(
            spans, range(_WINDOW_BATCH_SIZE, len(spans), _WINDOW_BATCH_SIZE)
        ):
            grid = gather_windows(words.numbers, some, WINDOW_WORDS, -1)
            inputs = vectors.take(grid, axis=0).mT
            logits.append(gru.forward(self.weights, inputs, grid >= 0).logits)
        logits = np.concatenate(logits)
        return (
            logits[_top_k_windows(logits, firsts)] @ self.weights["ranks"] + self.prior
        )

    def spell(self, words: Words) -> SubwordIndices:
        everyone = np.arange(len(words.distinct), dtype=np.int32)
        found = [(everyone, np.zeros(len(everyone), np.int16))]
        for owners, codes in words.run_codes():
            rows = self.known_runs.rows(codes)
            found.append((owners[rows > 0], rows[rows > 0]))
        owners, rows = map(np.concatenate, zip(*found))
        return SubwordIndices(
            self.known_words.rows(words.word_codes()),
            rows[np.argsort(owners, kind="stable")],
            np.cumsum(np.r_[0, np.bincount(owners)]),
        )

    def _embed(self, spelling: SubwordIndices, numbers: np.ndarray) -> np.ndarray:
        """Each word's own embedding, beside those of its runs after max pooling."""
        places, rows = spelling.runs_of(numbers)
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        pooled = [
            np.maximum.reduceat(unit.take(rows), firsts)
            for unit in self.weights["runs"].T
        ]
        return np.column_stack(
            [self.weights["words"][spelling.word_rows[numbers]], *pooled]
        )

    def _read(
        self, spelling: SubwordIndices, grid: np.ndarray
    ) -> tuple[gru.ForwardPass, np.ndarray, np.ndarray, np.ndarray]:
        """A pass over a few windows, their distinct words, where those stand and their vectors."""
        numbers, places = np.unique(np.maximum(grid, 0), return_inverse=True)
        vectors = self._embed(spelling, numbers)
        return (
            gru.forward(self.weights, vectors[places].mT, grid >= 0),
            numbers,
            places,
            vectors,
        )

    def gradients(
        self, spelling: SubwordIndices, grid: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """The mean cross-entropy of texts and its gradients, given each text's worst windows.

        The ``grid`` has their word numbers in columns, with -1 for padding.
        """
        w = self.weights
        done, numbers, places, vectors = self._read(spelling, grid)
        ranked = done.logits.reshape(-1, TOP_K_WINDOWS)
        logits = ranked @ w["ranks"]
        d_logits = (sigmoid(logits) - labels) / len(labels)
        gradients, d_inputs = gru.backward(
            w, done, np.outer(d_logits, w["ranks"]).ravel()
        )
        gradients["ranks"] = d_logits @ ranked
        d_vectors = _sum_by_group(
            places.ravel(), d_inputs.mT.reshape(places.size, -1), len(numbers)
        )
        d_own, d_runs = np.split(d_vectors, 2, axis=1)
        owners, rows = spelling.runs_of(numbers)
        is_max = (w["runs"][rows] == vectors[owners, _EMBEDDING:]).astype(d_runs.dtype)
        d_runs = is_max * (d_runs / _sum_by_group(owners, is_max, len(numbers)))[owners]
        gradients["words"] = _sum_by_group(
            spelling.word_rows[numbers], d_own, len(w["words"])
        )
        gradients["runs"] = _sum_by_group(rows, d_runs, len(w["runs"]))
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradients


def _top_k_windows(logits: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each text's windows with the highest logits, worst first. A short text repeats its last."""
    texts = np.arange(len(firsts) - 1).repeat(np.diff(firsts))
    places = np.minimum(
        firsts[:-1, None] + np.arange(TOP_K_WINDOWS), firsts[1:, None] - 1
    )
    return np.lexsort((-logits, texts))[places]


def _sum_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    sums = [np.bincount(groups, column, count) for column in values.T]
    return np.column_stack(sums).astype(values.dtype)
