"""Test that WARC archives deduplicate payloads and round-trip every page. All pages are synthetic."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_matches_definition,
    edge_case_pages,
    with_conflicting_columns,
)
from tests.shop import create_df
from tillstar.llm import queries, revisits
from tillstar.llm.tables import SCHEMAS
from tillstar.llm.warc_files import read_archives, write_archives
from tillstar.operators import sieve

DATE = "2020-01-02T03:04:05Z"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl") / "archives"
    pages = with_conflicting_columns(
        create_df(spark, edge_case_pages(), SCHEMAS["pages"])
    )
    write_archives(
        revisits.deduplicate(revisits.build_response_records(pages, DATE)), str(folder)
    )
    return folder


def test_query_matches_sql_definition(spark, data_dir):
    assert_matches_definition(spark, queries.archive_pages, data_dir)


def test_query_matches_sql_with_saturated_bitmap_and_shuffle_joins(
    spark, odd_corpus, at_scale, monkeypatch
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", 1)
    monkeypatch.setattr(sieve, "_bit", lambda _: F.lit(1).cast("long"))
    assert_matches_definition(spark, queries.archive_pages, odd_corpus)


def test_each_record_is_one_gzip_member_with_correct_content_length(folder):
    records = []
    for archive in folder.glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(records) == len(edge_case_pages())
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"\r\nContent-Length: %d" % (len(block) - 4))


def test_revisits_omit_payload_and_reference_original_response(spark, folder):
    records = {
        row.record_id: row for row in read_archives(spark, str(folder)).collect()
    }
    revisit_records = [row for row in records.values() if row.record_type == "revisit"]
    assert len(records) == len(edge_case_pages()) and len(revisit_records) == 43
    for revisit in revisit_records:
        original = records[revisit.refers_to_id]
        assert (
            not revisit.payload
            and revisit.profile == revisits.IDENTICAL_PAYLOAD_PROFILE
        )
        assert (revisit.refers_to_url, revisit.refers_to_date) == (original.url, DATE)
        assert (
            revisit.payload_digest
            == f"sha256:{hashlib.sha256(original.payload).hexdigest()}"
        )


def test_restored_archives_can_be_deduplicated_again(spark, folder, tmp_path):
    restored = revisits.restore_responses(read_archives(spark, str(folder)))
    write_archives(revisits.deduplicate(restored, min_bytes=1), f"{tmp_path}/again")
    round_tripped = revisits.restore_responses(
        read_archives(spark, f"{tmp_path}/again")
    )
    pages = [(page_id, (html or "").encode()) for page_id, _, html in edge_case_pages()]
    assert_rows(round_tripped.select("page_id", "payload"), pages)
    assert round_tripped.join(restored, "record_id").isEmpty()


def test_orphan_revisits_resolve_to_null_and_fail_to_restore(spark, folder):
    orphans = read_archives(spark, str(folder)).where("record_type = 'revisit'")
    resolved = revisits.resolve_revisits(orphans).select("payload_bytes", "original")
    assert_rows(resolved, [(None, None)] * 43)
    with pytest.raises(PySparkException, match="no response for revisit"):
        revisits.restore_responses(orphans).collect()


def test_large_binary_payload_round_trips(spark, tmp_path):
    payload = bytes(range(256)) * 70_000
    record = revisits.build_response_records(
        create_df(spark, [(70_000,)], SCHEMAS["pages"]), DATE
    )
    payload_col = F.unhex(
        F.repeat(F.lit(payload[:256].hex()), F.col("page_id").cast("int"))
    )
    write_archives(
        record.repartition(1).withColumn("payload", payload_col), f"{tmp_path}/big"
    )
    assert_rows(read_archives(spark, f"{tmp_path}/big").select("payload"), [(payload,)])


def test_reads_third_party_archives_and_rejects_malformed_ones(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type:warcinfo\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    resource = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 12\r\n\r\nhello\r\n\r\nyou\r\n\r\n"
    archive = tmp_path / "crawl.warc.gz"
    archive.write_bytes(gzip.compress(warcinfo + resource))
    actual = read_archives(spark, str(tmp_path)).select(
        "record_type", "page_id", "payload"
    )
    assert_rows(
        actual, [("warcinfo", None, b""), ("resource", None, b"hello\r\n\r\nyou")]
    )
    for content, expected_error in (
        (resource[:-12], "ends inside"),
        (resource + b"junk", "not a WARC"),
    ):
        archive.write_bytes(gzip.compress(content))
        with pytest.raises(PySparkException, match=expected_error):
            read_archives(spark, str(tmp_path)).collect()
