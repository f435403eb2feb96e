"""Test that compaction reduces the file count and preserves fact rows, even when interrupted."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, parquet_file_mtimes
from tests.shop import day, create_df
from tillstar.plans.compaction import compact, count_files_by_month
from tillstar.plans.incremental import merge_daily_deliveries
from tillstar.schemas import FEED
from tillstar.sources import files
from tillstar.sources.scratch import materialize
from tillstar.warehouse.catalog import Warehouse

COMPACTION_SIZES = {"small_bytes": 20_000, "target_bytes": 40_000}


@pytest.fixture
def scattered(spark, loaded) -> Warehouse:
    """Return a warehouse with one large and four small files for March, and three small for October."""
    messages = [
        (
            10 * sent_day + index,
            datetime(2020, 10, sent_day),
            day(purchase_date),
            "001",
            100,
            1.0,
            1,
        )
        for sent_day in (1, 2, 3)
        for index, purchase_date in enumerate(("2020-03-01", "2020-10-01"))
    ]
    merge_daily_deliveries(loaded, create_df(spark, messages * 2, FEED))
    single_fact = loaded.table("f_transactions").where("month_key = '2020-03'").limit(1)
    replicated_facts = single_fact.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))
    )
    loaded.append(
        "f_transactions", replicated_facts.withColumn("price", F.sqrt("copy"))
    )
    return loaded


def test_compacts_only_small_files_and_preserves_all_columns(spark, scattered):
    facts = scattered.table("f_transactions").collect()
    before = parquet_file_mtimes(scattered.location)
    assert ("2020-03", 5, 4) in count_files_by_month(
        scattered, COMPACTION_SIZES["small_bytes"]
    ).collect()
    narrow_schema_warehouse = Warehouse(
        spark, scattered.location, f"{scattered.schema}_plain"
    )
    assert compact(narrow_schema_warehouse, **COMPACTION_SIZES) == [
        "2020-03",
        "2020-10",
    ]

    spark.catalog.refreshTable(scattered.name("f_transactions"))
    assert_rows(scattered.table("f_transactions"), facts)
    after = parquet_file_mtimes(scattered.location)
    assert (
        len(before.items() - after.items()),
        len(after.items() - before.items()),
    ) == (7, 2)
    assert (
        compact(scattered, **COMPACTION_SIZES) == []
        and parquet_file_mtimes(scattered.location) == after
    )


def test_compressible_rows_leave_at_most_one_small_file_per_partition(scattered):
    tiny_files = files.list_entries(scattered.spark, scattered.folder("d_channel"))
    min_size = min(size for _, size in tiny_files)
    fact = materialize(scattered.table("f_transactions").where("message_id = 11"))
    for _ in range(8):
        scattered.append("f_transactions", fact)
    compact(scattered, small_bytes=5 * min_size, target_bytes=10 * min_size)
    assert all(
        month.small <= 1
        for month in count_files_by_month(scattered, 5 * min_size).collect()
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_facts(
    scattered, monkeypatch
):
    facts = scattered.table("f_transactions").collect()
    original_move = files.move
    failures = 0

    def move_then_fail(*args):
        original_move(*args)
        raise OSError("stopped")

    monkeypatch.setattr(files, "move", move_then_fail)
    while failures < 20:
        try:
            compact(scattered, **COMPACTION_SIZES)
            break
        except OSError:
            failures += 1
    assert 5 <= failures < 20
    assert_rows(scattered.table("f_transactions"), facts)
    assert ("2020-03", 2, 1) in count_files_by_month(
        scattered, COMPACTION_SIZES["small_bytes"]
    ).collect()
    assert not parquet_file_mtimes(f"{scattered.location}/staged/f_transactions")
