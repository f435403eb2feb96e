"""Tests for the quality and toxicity classifiers. All toxic and low-quality examples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, executed_plan
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.shop import create_df
from tillstar.llm import quality, queries, toxicity
from tillstar.llm.batches import to_bytes_and_offsets, gather_windows, sliding_windows
from tillstar.llm.training import Examples, fit_on_sample
from tillstar.llm.word_inputs import Words

INSULT = " you worthless idiot "
# (query, label column index, number of folds, held-out fold, decision threshold)
QUERIES = [
    (queries.quality_scores, 1, 5, 0, 0.3),
    (queries.toxicity_scores, 2, 3, 1, 0.7),
]
PARAMETRIZE_QUERIES = pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "threshold"), QUERIES
)


def make_examples(positives: list[str], negatives: list[str]) -> Examples:
    labels = np.repeat(np.float32([1, 0]), [len(positives), len(negatives)])
    return Examples(pa.array(positives + negatives), labels)


@pytest.fixture(scope="module")
def convolution():
    high_quality = [generate_text(seed, 20 + seed) for seed in range(100)]
    low_quality = [text.replace(" ", "$$$ ") for text in high_quality[:40]]
    return quality.ByteConvolution.fit(
        make_examples(high_quality, low_quality), steps=100, seed=0
    )


@pytest.fixture(scope="module")
def recurrent():
    toxic = [
        generate_text(seed, seed) + INSULT + generate_text(-seed, 60 - seed)
        for seed in range(60)
    ]
    clean = [generate_text(seed, seed - 99) for seed in range(100, 300)]
    return toxicity.WindowGru.fit(make_examples(toxic, clean), steps=200, seed=0)


def is_held_out(doc_id: int | None, num_folds: int, held_out_fold: int) -> bool:
    return (
        doc_id is not None
        and zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
    )


@PARAMETRIZE_QUERIES
def test_scores_every_row(spark, data_dir, query, column, folds, fold, threshold):
    rows = query(spark, data_dir).collect()
    docs = read_rows(data_dir)
    assert_rows(
        [row[:2] for row in rows],
        [(d[0], is_held_out(d[0], folds, fold)) for d in docs],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )


@PARAMETRIZE_QUERIES
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, column, folds, fold, threshold
):
    rows = query(spark, medium_dir).collect()
    labels = read_rows(medium_dir, "labels")
    true_labels = {label[0]: label[column] for label in labels}
    for class_label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_label
        ]
        assert predictions.count(class_label) >= 0.8 * len(predictions) > 0

    held_out_ids = {
        doc_id for doc_id in true_labels if is_held_out(doc_id, folds, fold)
    }
    flipped_labels = [
        (i, 1 - a, 1 - b) if i in held_out_ids else (i, a, b) for i, a, b in labels
    ]
    text_only_docs = [(doc_id, text) for doc_id, text, *_ in read_rows(medium_dir)]
    rerun_df = query(
        spark,
        write_corpus(spark, tmp_path, documents=text_only_docs, labels=flipped_labels),
    )
    scores = {row.doc_id: row.score for row in rows}
    assert {row.doc_id: row.score for row in rerun_df.collect()} == pytest.approx(
        scores, abs=1e-4
    )


def test_detects_toxicity_anywhere_in_long_text(recurrent):
    words = generate_text(1000, 20_000).split()
    positions = [*range(0, 40), 9_999, 20_000]
    texts = [" ".join([*words[:i], INSULT.upper(), *words[i:]]) for i in positions]
    *toxic_logits, clean_logit, empty_logit = recurrent.logits(
        pa.array([*texts, " ".join(words), ""])
    )
    assert min(toxic_logits) > 1 and max(clean_logit, empty_logit) < -1


def test_character_features_generalize_to_unseen_word_forms(recurrent):
    assert recurrent.logits(pa.array(["such worthlessness, idiots"]))[0] > 1


def test_quality_model_does_not_truncate_long_text(convolution):
    text = generate_text(1000, 20_000)
    texts = [text, text + "$$$ an$$$", text[:2000] + text.replace(" ", "$$$ ")]
    clean_logit, noisy_suffix_logit, low_quality_logit = convolution.logits(
        pa.array(texts)
    )
    assert (
        clean_logit > 1 and clean_logit > noisy_suffix_logit and low_quality_logit < -1
    )


def test_scores_are_independent_of_batching(convolution, recurrent):
    texts = pa.array([row[1] or "" for row in edge_case_documents()[:14]])
    for model in (convolution, recurrent):
        unbatched_logits = [
            model.logits(texts[i : i + 1])[0] for i in range(len(texts))
        ]
        assert model.logits(texts) == pytest.approx(unbatched_logits, abs=1e-3)


def test_extra_columns_are_ignored_or_preserved(clashing, convolution, recurrent):
    assert quality.score_quality(clashing, convolution).count() == len(
        edge_case_documents()
    )
    subset_df = clashing.where(F.col("doc_id").between(34, 100))
    is_toxic = F.col("doc_id") == 40
    docs = subset_df.withColumn(
        "text", F.concat("text", F.when(is_toxic, INSULT).otherwise(""))
    )
    filtered_df = toxicity.drop_toxic(docs, recurrent, 0.7)
    assert filtered_df.columns == clashing.columns
    assert_rows(filtered_df, subset_df.where(~is_toxic))
    plan = executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_single_class_training_predicts_prior():
    for model_cls in (quality.ByteConvolution, toxicity.WindowGru):
        model = model_cls.fit(make_examples([], ["a b", "c", ""]), steps=5, seed=0)
        assert model.logits(pa.array(["a b", "", "new"])) == pytest.approx(
            [np.log(0.5 / 3.5)] * 3
        )


def test_training_sample_respects_row_and_byte_limits(spark):
    texts = [generate_text(seed, 30) for seed in range(300)] + [
        generate_text(0, 30)
    ] * 100
    docs = documents(spark, texts)
    labels = create_df(
        spark, [(n, 1) for n in range(1000)] + [(1, 0)], "doc_id long, label int"
    )

    def sample_texts(max_rows: int, max_bytes: int) -> list[str]:
        return fit_on_sample(
            docs,
            labels,
            lambda examples: examples.texts.to_pylist(),
            max_rows,
            max_bytes,
        )

    assert sorted(sample_texts(400, 10**6)) == sorted(texts[:300])
    assert 20 < len(sample_texts(50, 10**6)) <= 50
    assert 2500 < len("".join(sample_texts(400, 3000)).encode()) <= 3000


def assert_gradients_match_finite_differences(model, *batch) -> None:
    rng = np.random.default_rng(0)
    model.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in model.weights.items()
    }
    _, gradients = model.gradients(*batch)
    for name, weights in model.weights.items():
        delta = rng.normal(0, 1e-7, weights.shape)
        weights += delta
        loss_plus, _ = model.gradients(*batch)
        weights -= 2 * delta
        loss_minus, _ = model.gradients(*batch)
        weights += delta
        assert (gradients[name] * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-3
        ), name


def test_backpropagation_matches_finite_differences():
    sample = make_examples([generate_text(1, 150), ""], [generate_text(2, 40), "ab"])
    data, offsets = to_bytes_and_offsets(sample.texts)
    spans, first_window_indices = sliding_windows(
        offsets, quality.CHUNK_BYTES, quality.STRIDE
    )
    chunks = gather_windows(data, spans, quality.CHUNK_BYTES, 256)
    model = quality.ByteConvolution.fit(sample, 0, 0)
    assert_gradients_match_finite_differences(
        model, chunks, first_window_indices, sample.labels
    )

    words = Words.of(sample.texts)
    model = toxicity.WindowGru.fit(sample, 0, 0)
    spans, _ = sliding_windows(words.bounds, toxicity.WINDOW_WORDS, toxicity.STRIDE)
    windows = gather_windows(
        words.numbers, spans[-3 * toxicity.TOP_K_WINDOWS :], toxicity.WINDOW_WORDS, -1
    )
    assert_gradients_match_finite_differences(
        model, model.spell(words), windows, sample.labels[:3]
    )
