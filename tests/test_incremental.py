"""Test incremental fact loads and dimension upserts on a loaded warehouse."""

from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_rows, parquet_file_mtimes
from tests.shop import day, create_df
from tillstar.plans import incremental
from tillstar.quality.constraints import validate_constraints
from tillstar.schemas import CUSTOMER, CUSTOMER_UPDATES, FEED, TRANSACTIONS

SENT_AT = datetime(2021, 1, 2)
UPDATES = [
    (1, datetime(2020, 5, 1), "001", 26, None),
    (2, datetime(2020, 4, 1), "001", 99, "late but older"),
    (3, datetime(2020, 4, 1), "003", 41, "03000"),
    (4, datetime(2020, 4, 1), "000", 30, "first"),
    (5, datetime(2020, 4, 1), "000", 30, "same time"),
]
EXPECTED_MERGED_ROWS = [
    (1, "001", 26, None, "updated"),
    (2, "002", None, "02000", "unchanged"),
    (3, "003", 41, "03000", "unchanged"),
    (4, "004", 67, "04000", "unchanged"),
    (5, "000", 30, "same time", "inserted"),
]


def test_merge_deduplicates_messages_without_rewriting_files(spark, loaded):
    late = (1, SENT_AT, day("2020-03-01"), "003", 100, 5.0, 1)
    next_year = (2, SENT_AT, day("2021-01-01"), "001", 100, 7.0, 2)
    unknown_customer = (3, SENT_AT, day("2021-01-01"), "999", 100, 7.0, 2)
    before = parquet_file_mtimes(loaded.folder("f_transactions"))

    incremental.merge_delivery(
        loaded, create_df(spark, [late, late, unknown_customer], FEED), "a"
    )
    incremental.merge_delivery(loaded, create_df(spark, [late, next_year], FEED), "b")
    after = parquet_file_mtimes(loaded.folder("f_transactions"))
    incremental.merge_delivery(
        loaded, create_df(spark, [late, next_year], FEED), "again"
    )

    inserted = (
        loaded.table("f_transactions")
        .select("message_id", "delivery", "month_key")
        .dropna()
    )
    assert_rows(inserted, [(1, "a", "2020-03"), (2, "b", "2021-01")])
    assert before.items() < after.items() and len(after) == len(before) + 2
    assert parquet_file_mtimes(loaded.folder("f_transactions")) == after
    validate_constraints(loaded.tables())


def test_date_dimension_adds_only_years_with_loaded_facts(spark, loaded):
    placeholder = (1, SENT_AT, day("9999-12-31"), "001", 100, 1.0, 1)
    unknown_customer = (2, SENT_AT, day("9998-12-31"), "999", 100, 1.0, 1)
    incremental.merge_delivery(loaded, create_df(spark, [unknown_customer], FEED), "a")
    assert loaded.table("d_date").count() == 731
    incremental.merge_delivery(loaded, create_df(spark, [placeholder], FEED), "b")
    assert loaded.table("d_date").count() == 731 + 365


def test_reload_month_leaves_other_partitions_unchanged(spark, loaded):
    def get_other_partition_mtimes() -> dict:
        mtimes = parquet_file_mtimes(loaded.folder("f_transactions"))
        return {path: mtime for path, mtime in mtimes.items() if "2020-03" not in path}

    before = get_other_partition_mtimes()
    rows = [
        (day("2020-03-31"), "001", 100, 1.0, 1),
        (day("2020-04-01"), "001", 100, 2.0, 1),
    ]
    for _ in range(2):
        incremental.reload_month(
            loaded, "2020-03", create_df(spark, rows, TRANSACTIONS)
        )
    assert_rows(loaded.star().totals(), [(113.0, 6)])
    incremental.reload_month(loaded, "2020-03", create_df(spark, [], TRANSACTIONS))
    assert_rows(loaded.star().totals(), [(112.0, 5)])
    assert get_other_partition_mtimes() == before


def test_upsert_preserves_surrogate_keys_and_is_idempotent(spark, loaded):
    updates = create_df(spark, UPDATES, CUSTOMER_UPDATES)
    assert_rows(
        incremental.upsert_dimension(loaded, updates, CUSTOMER), EXPECTED_MERGED_ROWS
    )
    rerun_result = incremental.upsert_dimension(loaded, updates, CUSTOMER)
    assert_rows(rerun_result, [(*row[:4], "unchanged") for row in EXPECTED_MERGED_ROWS])
    assert_rows(
        loaded.star().totals("age"), [(26, 52.0, 3), (None, 45.0, 2), (41, 50.0, 3)]
    )


def test_upsert_retry_after_failed_overwrite_preserves_surrogate_keys(
    spark, loaded, monkeypatch
):
    updates = create_df(spark, UPDATES, CUSTOMER_UPDATES)
    original_replace = loaded.replace
    failing_df = spark.range(1).select(
        F.raise_error("disk lost").cast("int").alias("age")
    )
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setattr(
            loaded, "replace", lambda _: original_replace({"d_customer": failing_df})
        )
        incremental.upsert_dimension(loaded, updates, CUSTOMER)
    incremental.upsert_dimension(loaded, updates, CUSTOMER)
    assert_rows(loaded.table("d_customer"), [row[:4] for row in EXPECTED_MERGED_ROWS])


def test_retry_recovers_matched_purchases_and_keeps_unmatched_pending(
    spark, small, tmp_path
):
    arrived_customers = create_df(
        spark, [("001",), ("999",), ("999",)], "customer_id string"
    )
    pending = incremental.get_pending_purchases(small)
    result = incremental.retry_pending_purchases(
        pending, small.articles, arrived_customers, str(tmp_path)
    )
    assert_rows(result.recovered, [(day("2020-03-21"), "999", 100, 7.0, 1, "customer")])
    assert_rows(result.waiting, [(day("2020-03-22"), "001", 999, 8.0, 1, "article")])
