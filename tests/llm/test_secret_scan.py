"""Test secret scan rules against Python regexes, and models on unseen strings. All credentials are fake."""

import hashlib
import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest

from tests.compare import assert_rows, executed_plan
from tests.llm.corpus import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.shop import create_df
from tillstar.llm import queries, secret_scan
from tillstar.llm.tables import read_corpus_table

SECRET_KEY_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
RULES = [
    (
        "assign",
        SECRET_KEY_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
TEXTS_WITH_SECRETS = [
    f'\U0001f9f5é API_KEY" : "{"0f" * 16}" then {"a" * 31} and {"b" * 32}',
    "token=short passwd='made-up.value' token=token: abcdefghij apikey=12345678",
    f"AKIA{'X' * 11} xAKIAAKIA{'0' * 8}z toKen=abcdefghij secret =\tabcdefghij",
    f"{generate_text(1, 30_000)} password=not-a-real-one",
    "secret=abcdefgh " * 20_000,
]


def expected_scan_row(doc_id: int | None, text: str | None) -> tuple:
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in matches) for i in range(3)]
    spans = ",".join(span for *_, span in matches)
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def assert_matches_reference_scan(spark, data_dir: str) -> None:
    actual = [
        (
            *row[:5],
            ",".join(span for span in row.spans.split(",") if "random" not in span),
        )
        for row in queries.secret_spans(spark, data_dir).collect()
    ]
    assert_rows(actual, [expected_scan_row(*row[:2]) for row in read_rows(data_dir)])


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_corpus_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def models(corpus):
    return secret_scan.train(
        secret_scan.generate_labelled_samples(with_conflicting_columns(corpus))
    )


def test_query_matches_reference_scan(spark, data_dir):
    assert_matches_reference_scan(spark, data_dir)


def test_rules_match_reference_on_edge_cases(spark, tmp_path):
    assert_matches_reference_scan(
        spark, write_corpus(spark, tmp_path, documents=[*enumerate(TEXTS_WITH_SECRETS)])
    )


def test_models_detect_random_keys_not_covered_by_rules(spark, models):
    rng = random.Random(0)
    alphabets = [
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
        ascii_lowercase + digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    docs = with_conflicting_columns(documents(spark, [f"é {key}." for key in keys]))
    scanned = secret_scan.scan_secrets(docs, models)
    assert sum(
        row.spans == [("random", 2, 34)] for row in scanned.collect()
    ) >= 0.95 * len(keys)


def test_models_do_not_flag_identifiers_or_prose(spark, models, corpus):
    names = """internationalization getElementsByTagName AbstractSingletonProxyFactoryBean
        MAXIMUM_RETRY_ATTEMPTS parse_http_response_v2 /usr/local/share/documentation
        state-of-the-art-results quarterly_report_2019 Donaudampfschifffahrt ----------------"""
    assert_rows(secret_scan.scan_secrets(documents(spark, [names]), models), [(0, [])])
    scanned = secret_scan.scan_secrets(corpus, models)
    texts = dict(corpus.select("doc_id", "text").collect())
    flagged = [
        texts[i][start:end] for i, spans in scanned.collect() for _, start, end in spans
    ]
    assert flagged and all(re.search(r"\d|AKIA", secret) for secret in flagged)
    assert not re.search("Python|Arrow|Exchange", executed_plan(scanned))


def test_training_labels_determine_flagged_documents(spark):
    def get_flagged_doc_ids(samples: list[tuple]) -> list[int]:
        models = secret_scan.train(
            create_df(spark, samples * 50, "sample string, secret boolean")
        )
        docs = documents(spark, ["ab" * 12, "cd" * 12])
        return [
            row.doc_id
            for row in secret_scan.scan_secrets(docs, models).collect()
            if row.spans
        ]

    assert get_flagged_doc_ids(
        [("ababa", True), ("cdcdc", False), (None, True), ("é", None)]
    ) == [0]
    assert get_flagged_doc_ids([("ababa", False), ("cdcdc", True), ("", True)]) == [1]
    assert get_flagged_doc_ids([]) == []
