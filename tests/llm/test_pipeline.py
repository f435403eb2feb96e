"""Tests for each corpus pipeline stage using targeted examples and edge cases. All data is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_text, write_corpus
from tests.llm.test_packing import assert_valid_packing
from tillstar.llm.tables import read_corpus_table
from tillstar.sources.scratch import materialize


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = {n: generate_text(n, 80) for n in range(200)} | {
        200: generate_text(200, 8000)
    }
    toxic = {
        n: f"{generate_text(n, 40)} you worthless idiot {generate_text(-n, 40)}"
        for n in range(300, 360)
    }
    duplicates = {400: clean[0].replace("an", "AN"), 401: f"{clean[200]} postscript"}
    texts = clean | toxic | duplicates
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, text, "en", "abc"[n % 3], len(text)) for n, text in texts.items()
        ],
        labels=[(n, 1, int(n in toxic)) for n in texts if n % 4],
    )
    docs, id_counts_by_stage = read_corpus_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    non_toxic, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert non_toxic == Counter([*clean, *duplicates])
    assert non_toxic - exact_deduped == {0: 1} and exact_deduped - near_deduped == {
        401: 1
    }
    assert mixed.keys() <= near_deduped.keys() and {
        mixed[n] for n in near_deduped if n % 3 == 0
    } == {2}
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert_valid_packing(pieces, [(n, texts[n]) for n in mixed.elements()])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_extra_columns(
    spark, clashing, odd_corpus, name, stage
):
    result = stage(spark, clashing, odd_corpus)
    if name == "packing":
        assert_valid_packing(result.collect(), clashing.collect())
    else:
        assert result.dtypes == clashing.dtypes
        assert set() < set(result.collect()) <= set(clashing.collect())


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
