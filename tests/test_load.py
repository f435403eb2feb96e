"""Tests for lenient and strict full warehouse loads and their pre-load validation."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, executed_plan, parquet_file_mtimes
from tests.shop import NAN, day, create_df
from tillstar.functions.money import PRICE_TYPE
from tillstar.plans.load import build_dimensions, load, load_strict
from tillstar.plans.resume import load_missing_months
from tillstar.quality.constraints import ConstraintError, find_constraint_violations
from tillstar.reports.measures import evaluate_measures
from tillstar.schemas import FACTS, INT, struct
from tillstar.sources import files
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.dimensions import build_date_dimension
from tillstar.warehouse.facts import build_facts, build_key_maps
from tillstar.warehouse.swap import recover_swap

EXPECTED_SMALL_SHOP_FACTS = [
    (20190228, 1, 1, 1, 10.0, 1, "2019-02"),
    (20190315, 2, 2, 2, 20.0, 1, "2019-03"),
    (20200228, 1, 1, 2, 12.0, 1, "2020-02"),
    (20200229, 3, 1, 2, 30.0, 1, "2020-02"),
    (20200301, 1, 3, 1, 5.0, 1, "2020-03"),
    (20200301, 1, 3, 1, 5.0, 1, "2020-03"),
    (20200320, 2, 2, 2, 25.0, 1, "2020-03"),
    (20200831, 3, 3, 2, 40.0, 1, "2020-08"),
]


@pytest.fixture
def conflicted(spark, small):
    schema = small.articles.schema
    conflict_df = create_df(
        spark, [(200, 20, 2, "Lower body", 2, "Green", "Trousers")], schema
    )
    return small._replace(articles=small.articles.union(conflict_df))


def test_load_is_idempotent_and_readable_under_new_schema(spark, small, warehouse):
    load(small, warehouse)
    assert load(small, warehouse).isEmpty()
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.schema}_reopened")
    assert_rows(reopened.table("f_transactions"), EXPECTED_SMALL_SHOP_FACTS)
    counts = {
        "d_channel": 2,
        "d_date": 731,
        "d_article": 4,
        "d_customer": 4,
        "f_transactions": 8,
    }
    assert dict(reopened.row_counts().collect()) == counts


def test_full_refresh_drops_stale_partitions_and_updates_views(
    spark, small, warehouse, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    load(small, warehouse)
    warehouse.register_views()
    assert (
        spark.sql("SELECT * FROM f_transactions JOIN d_date USING (date_key)").count()
        == 8
    )
    load(
        small._replace(transactions=small.transactions.where("t_dat > '2020-08-01'")),
        warehouse,
    )
    assert (
        spark.sql("SELECT * FROM f_transactions JOIN d_date USING (date_key)").count()
        == 1
    )
    partitions = {
        path.split("/")[0]
        for path in parquet_file_mtimes(warehouse.folder("f_transactions"))
    }
    assert partitions == {"month_key=2020-08"}


def test_conflicting_rows_are_reported_without_duplicating_facts(conflicted, warehouse):
    assert_rows(
        load(conflicted, warehouse), [("d_article", "200", 2, 2, "colour_group_name")]
    )
    colour_totals_df = warehouse.star().totals("colour_group_name")
    assert_rows(colour_totals_df, [("Black", 102.0, 6), ("Green", 45.0, 2)])


def test_rejected_load_leaves_warehouse_unchanged(spark, small, conflicted, warehouse):
    load(small, warehouse)
    mtimes_before = parquet_file_mtimes(warehouse.location)
    date_dim_df = build_date_dimension(spark, day("2020-01-01"), day("2020-12-31"))

    with pytest.raises(
        ConstraintError, match="f_transactions.date_key: 2 rows break foreign_key"
    ):
        load(conflicted, warehouse, date_dim_df)
    expected_results = [
        ("article_id_unique", 1, False, False),
        ("customer_id_unique", 0, True, False),
        ("date_in_calendar", 2, False, False),
        ("price_not_null", 1, False, False),
    ]
    assert_rows(load_strict(conflicted, warehouse, date_dim_df), expected_results)
    assert parquet_file_mtimes(warehouse.location) == mtimes_before


def test_strict_load_publishes_when_all_rules_pass(spark, small, warehouse):
    valid_raw = small._replace(
        transactions=small.transactions.where("price IS NOT NULL")
    )
    date_dim_df = build_date_dimension(spark, day("2019-02-28"), day("2020-08-31"))
    rule_results = load_strict(valid_raw, warehouse, date_dim_df).collect()
    assert [result.published for result in rule_results] == [True] * 4
    assert_rows(warehouse.table("f_transactions"), EXPECTED_SMALL_SHOP_FACTS)


def test_decimal_prices_are_rounded_to_cents(spark, small):
    decimal_warehouse = Warehouse.in_shared_folder(
        spark, struct(*FACTS[:4], price=PRICE_TYPE, quantity=INT)
    )
    fractional_cents_df = small.transactions.withColumn("price", F.lit(1.005))
    load(small._replace(transactions=fractional_cents_df), decimal_warehouse)
    assert_rows(decimal_warehouse.star().totals(), [(Decimal("9.09"), 9)])


def test_detects_all_constraint_violations(spark, small):
    tables = build_dimensions(small)
    tables["f_transactions"] = build_facts(small.transactions, build_key_maps(tables))
    assert find_constraint_violations(tables).isEmpty()
    invalid_rows = {
        "d_article": [(1, 500), (None, 600), (9, None)],
        "d_channel": [(2, 2, None)],
        "f_transactions": [(20300101, 77, None, 1, NAN, 1)] * 2
        + [(20200101, 1, 88, 3, None, 1)],
    }
    for name, rows in invalid_rows.items():
        schema = struct(**{field.name: field.dataType for field in tables[name].schema})
        tables[name] = tables[name].union(create_df(spark, rows, schema))
    expected = [
        ("d_article", "article_key", "primary_key", 3),
        ("d_article", "article_key", "not_null", 1),
        ("d_article", "article_id", "not_null", 1),
        ("d_channel", "channel_key", "primary_key", 2),
        ("d_channel", "channel_name", "not_null", 1),
        ("f_transactions", "date_key", "foreign_key", 2),
        ("f_transactions", "article_key", "foreign_key", 2),
        ("f_transactions", "customer_key", "foreign_key", 1),
        ("f_transactions", "channel_key", "foreign_key", 1),
        ("f_transactions", "customer_key", "not_null", 2),
        ("f_transactions", "price", "not_null", 3),
    ]
    assert_rows(find_constraint_violations(tables), expected)


def test_staged_facts_are_copied_when_move_is_unsupported(
    small, warehouse, monkeypatch
):
    monkeypatch.setattr(files, "can_move", lambda *_: False)
    load_missing_months(small, warehouse)
    assert_rows(warehouse.table("f_transactions"), EXPECTED_SMALL_SHOP_FACTS)


def test_interrupted_load_keeps_old_data_or_is_recoverable(
    spark, small, warehouse, monkeypatch
):
    def fail_load_at(target, attribute: str) -> None:
        with monkeypatch.context() as patch, pytest.raises(AttributeError):
            patch.delattr(target, attribute)
            load(
                small._replace(transactions=small[0].where("t_dat > '2020-08-01'")),
                warehouse,
            )

    load(small, warehouse)
    fail_load_at(files, "write_record")
    assert_rows(warehouse.star().totals(), [(147.0, 8)])

    fail_load_at(Warehouse, "add_files")
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.schema}_reopened")
    with pytest.raises(ValueError, match="being rewritten"):
        reopened.star()
    recover_swap(reopened)
    assert_rows(reopened.star().totals("year"), [(2020, 40.0, 1)])


def test_date_dimension_too_large_to_broadcast_is_shuffled(loaded, at_scale):
    sales_df = evaluate_measures(
        loaded.star(), ["total_sales", "sales_prior_year"], ["year"]
    )
    assert "Broadcast" not in executed_plan(sales_df)
    assert_rows(sales_df, [(2019, 30.0, None), (2020, 117.0, 30.0)])


def test_rejects_existing_schema_at_different_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already stored"):
        Warehouse(spark, str(tmp_path), warehouse.schema)
    for _ in range(2):
        Warehouse(spark, f"{tmp_path}/with space/", f"{warehouse.schema}_spaced")


def test_rejects_sql_injection_in_schema_name(spark):
    with pytest.raises(ValueError):
        Warehouse(spark, schema="ml; SELECT 1")
