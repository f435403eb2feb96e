"""Tests for resuming a month-by-month load after an interruption."""

import pytest

from tests.compare import assert_rows, parquet_file_mtimes
from tests.shop import day, create_df
from tests.test_load import EXPECTED_SMALL_SHOP_FACTS
from tillstar.plans.load import load
from tillstar.plans.resume import LoadCheckpoint, load_missing_months
from tillstar.schemas import TRANSACTIONS
from tillstar.warehouse.catalog import Warehouse


def test_restart_loads_only_missing_months(spark, small, warehouse):
    first_run = load_missing_months(
        small, warehouse, lambda month: month < "2020", months_per_job=3
    )
    assert first_run == ["2019-02", "2019-03"]
    assert any(
        "2020-02" in path
        for path in parquet_file_mtimes(f"{warehouse.location}/staged_months")
    )
    assert_rows(
        spark.read.parquet(warehouse.folder("f_transactions")),
        EXPECTED_SMALL_SHOP_FACTS[:2],
    )
    table_mtimes = {
        name: parquet_file_mtimes(warehouse.folder(name)) for name in warehouse.tables()
    }

    restarted = Warehouse(spark, warehouse.location, f"{warehouse.schema}_restarted")
    second_run = load_missing_months(small, restarted, months_per_job=2)
    assert second_run == ["2020-02", "2020-03", "2020-08"]
    assert_rows(restarted.table("f_transactions"), EXPECTED_SMALL_SHOP_FACTS)
    assert [run for _, run in sorted(LoadCheckpoint(restarted).read().collect())] == [
        1,
        1,
        2,
        2,
        2,
    ]
    for name, mtimes_before in table_mtimes.items():
        assert (
            mtimes_before.items() <= parquet_file_mtimes(warehouse.folder(name)).items()
        )

    final_mtimes = parquet_file_mtimes(warehouse.location)
    assert load_missing_months(small, restarted) == []
    assert (
        parquet_file_mtimes(warehouse.location) == final_mtimes
        and LoadCheckpoint(restarted).runs() == 2
    )


def test_month_published_before_checkpoint_failure_is_not_duplicated(
    small, warehouse, monkeypatch
):
    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LoadCheckpoint, "complete", fail)
        load_missing_months(small, warehouse)
    assert len(load_missing_months(small, warehouse)) == 5
    assert_rows(warehouse.table("f_transactions"), EXPECTED_SMALL_SHOP_FACTS)
    assert not parquet_file_mtimes(f"{warehouse.location}/staged_months")


def test_months_without_facts_are_not_staged_again(
    spark, small, warehouse, monkeypatch
):
    unmatched_rows = [
        (day(date), "999", 100, 1.0, 1) for date in ("2017-01-05", "2021-06-05")
    ]
    raw = small._replace(
        transactions=small.transactions.union(
            create_df(spark, unmatched_rows, TRANSACTIONS)
        )
    )
    assert len(load_missing_months(raw, warehouse)) == 5
    final_mtimes = parquet_file_mtimes(warehouse.location)
    monkeypatch.delattr(Warehouse, "stage")
    assert load_missing_months(raw, warehouse) == []
    assert parquet_file_mtimes(warehouse.location) == final_mtimes
    assert not any(path.startswith("staged") for path in final_mtimes)


def test_placeholder_date_loads_into_regular_month_partition(spark, small, warehouse):
    df = create_df(spark, [(day("0001-01-01"), "001", 100, 1.0, 1)], TRANSACTIONS)
    assert load_missing_months(small._replace(transactions=df), warehouse) == [
        "0001-01"
    ]


def test_full_refresh_clears_checkpoint(small, warehouse):
    load_missing_months(small, warehouse)
    load(small._replace(transactions=small.transactions.limit(0)), warehouse)
    assert len(load_missing_months(small, warehouse)) == 5
    assert_rows(warehouse.table("f_transactions"), EXPECTED_SMALL_SHOP_FACTS)
