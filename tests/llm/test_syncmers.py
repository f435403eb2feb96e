"""Test closed syncmers against a brute-force reference, and their guarantees for shared passages."""

import re
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.compare import assert_rows, executed_plan
from tests.llm.corpus import documents, edge_case_documents, generate_text
from tests.shop import create_df
from tillstar.llm import syncmers
from tillstar.llm.syncmers import (
    KMER_LENGTH,
    SMER_LENGTH,
    anchors,
    fingerprint_documents,
)


def hash_text(text: str) -> int:
    return int.from_bytes(
        xxhash.xxh64_digest(text.encode("utf-32-be"), 42), signed=True
    )


def closed_syncmers(
    text: str, k: int = KMER_LENGTH, s: int = SMER_LENGTH
) -> list[tuple[int, int]]:
    smer_hashes = [hash_text(text[pos : pos + s]) for pos in range(len(text) - s + 1)]
    return [
        (pos, hash_text(text[pos : pos + k]))
        for pos in range(len(text) - k + 1)
        if min(smer_hashes[pos : pos + k - s + 1])
        in (smer_hashes[pos], smer_hashes[pos + k - s])
    ] or [(0, hash_text(text))]


@pytest.mark.parametrize(("k", "s"), [(KMER_LENGTH, SMER_LENGTH), (4, 2), (2, 1)])
def test_anchors_match_brute_force(clashing, k, s):
    actual = fingerprint_documents(clashing, k, s)
    expected = [
        (row[0], closed_syncmers(row[1] or "", k, s)) for row in edge_case_documents()
    ]
    assert_rows(
        [(row.doc_id, list(map(tuple, row.anchors))) for row in actual.collect()],
        expected,
    )
    assert not re.search("Python|Arrow|Exchange", executed_plan(actual))


def test_empty_table_has_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_only_equal_texts_share_a_fingerprint(spark):
    text = generate_text(1, 20_000)
    docs = documents(
        spark, [text, text, text + generate_text(2, 10), None, "", "short", "shirt"]
    )
    groups = (
        fingerprint_documents(docs).groupBy("fingerprint").agg(F.collect_list("doc_id"))
    )
    assert sorted(sorted(ids) for _, ids in groups.collect()) == [
        [0, 1],
        [2],
        [3, 4],
        [5],
        [6],
    ]


def test_passage_anchors_are_context_independent(spark):
    passage = generate_text(1, 200)
    left_prefix = generate_text(2, 30)
    right_prefix = generate_text(3, 70)
    texts = [
        (left_prefix + passage, right_prefix + passage + left_prefix),
        (passage, passage),
        (left_prefix, right_prefix),
    ]
    left = anchors(F.col("a"))
    right = anchors(F.col("b"))
    shifted, identical, unrelated = (
        create_df(spark, texts, "a string, b string")
        .select(
            syncmers.jaccard_similarity(left, right),
            syncmers.matching_positions(left, right),
        )
        .collect()
    )
    assert 0.6 < shifted[0] < 0.9 and identical[0] == 1 and tuple(unrelated) == (0, [])
    passage_positions = [
        i for i, j in shifted[1] if j - i == len(right_prefix) - len(left_prefix)
    ]
    assert passage_positions == [
        len(left_prefix) + pos for pos, _ in closed_syncmers(passage)
    ]
    assert (
        max(next_pos - pos for pos, next_pos in pairwise(passage_positions))
        <= KMER_LENGTH - SMER_LENGTH
    )
