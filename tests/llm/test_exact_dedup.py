"""Tests for streaming exact deduplication, including restarts and hash collisions."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_matches_definition
from tests.shop import create_df
from tillstar.llm import exact_dedup, queries


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends an input file, runs both streams and returns all decisions."""

    def ingest_batch(rows: list[tuple], **options):
        source_dir = f"{tmp_path}/arrivals"
        output_dir = f"{tmp_path}/output"
        if rows:
            batch_df = create_df(spark, rows, "doc_id long, text string")
            batch_df.coalesce(1).write.parquet(source_dir, "append")
        exact_dedup.start_digest_stream(
            spark, source_dir, output_dir, **options
        ).awaitTermination()
        exact_dedup.start_match_stream(spark, output_dir).awaitTermination()
        decisions = exact_dedup.read_decisions(spark, output_dir)
        return decisions.select("doc_id", "keep_id", "group_size", "kept", "first_id")

    return ingest_batch


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_definition(spark, queries.exact_copies, data_dir)


def test_state_survives_restarts_and_batch_replay(spark, deliver, tmp_path, at_scale):
    assert_rows(
        deliver([(5, "Red"), (6, "blue")]), [(5, 5, 1, True, 5), (6, 6, 1, True, 6)]
    )
    expected = [
        (5, 9, 3, False, 5),
        (6, 6, 1, True, 6),
        (1, 9, 3, False, 5),
        (9, 9, 3, True, 5),
    ]
    assert_rows(deliver([(1, "RED"), (9, "red")]), expected)
    checkpoint_dir = Path(tmp_path, "output", "progress")
    for commit_file in checkpoint_dir.glob("commits/*1*"):
        commit_file.unlink()
    assert_rows(deliver([]), expected)
    assert "RocksDB" in (checkpoint_dir / "offsets" / "1").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_hash_collisions_are_resolved_by_byte_comparison(deliver):
    def length_digest(text):
        return F.length(text).cast("string").cast("binary")

    deliver([(1, "one")], digest=length_digest)
    decisions = deliver(
        [(2, "two"), (3, "ONE"), (4, "Two"), (5, "six")], digest=length_digest
    )
    expected = [(1, 3, 2), (2, 4, 2), (3, 3, 2), (4, 4, 2), (5, 5, 1)]
    assert_rows(decisions.select("doc_id", "keep_id", "group_size"), expected)


def test_fails_when_digest_match_cannot_be_verified(deliver, tmp_path):
    deliver([(1, "one")])
    for source_file in Path(tmp_path, "arrivals").glob("*.parquet"):
        source_file.unlink()
    with pytest.raises(StreamingQueryException):
        deliver([(2, "one")])


def test_drop_exact_duplicates_preserves_all_columns(spark, clashing, odd_corpus):
    deduped_df = exact_dedup.drop_exact_duplicates(clashing)
    assert (
        deduped_df.dtypes == clashing.dtypes
        and deduped_df.exceptAll(clashing).isEmpty()
    )
    expected = queries.exact_copies(spark, odd_corpus).where("kept").collect()
    assert_rows(
        deduped_df.select("doc_id", *CONFLICTING_COLUMNS),
        [(row.doc_id, *CONFLICTING_COLUMNS) for row in expected],
    )
