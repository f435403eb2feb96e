"""Tests that line deduplication removes only later occurrences of three-line spans."""

from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_matches_definition,
    documents,
    with_conflicting_columns,
)
from tillstar.llm import queries
from tillstar.llm.line_dedup import remove_repeated_lines


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_definition(spark, queries.repeated_lines, data_dir)


def test_query_matches_reference_sql_with_shuffle_joins(spark, odd_corpus, at_scale):
    assert_matches_definition(spark, queries.repeated_lines, odd_corpus)


def test_removes_expected_spans(spark):
    # Each character represents one line.
    cases = [
        ("abcde", "abcde", []),
        ("xbcdey", "xy", [(1, 5)]),
        ("abxde", "abxde", []),
        ("abccde", "", [(0, 6)]),
        ("abcqcde", "q", [(0, 3), (4, 7)]),
        ("klmnklm", "klmn", [(4, 7)]),
        ("zzzzz", "z", [(1, 5)]),
        ("      ", "      ", []),
    ]
    docs = with_conflicting_columns(
        documents(spark, ["\n".join(before) for before, _, _ in cases])
    )
    cleaned = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(row.text, row.removed) for row in cleaned] == [
        ("\n".join(after), spans) for _, after, spans in cases
    ]


def test_keeps_only_first_occurrence_of_frequent_span(spark, at_scale):
    texts = [
        f"own {n}\nshared\nlegal\nnotice" if n % 3 == 0 else f"own {n}"
        for n in range(3000)
    ]
    cleaned = remove_repeated_lines(documents(spark, texts)).select("text")
    assert_rows(cleaned, [(texts[0],), *((f"own {n}",) for n in range(1, 3000))])
