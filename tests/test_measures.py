"""Tests for grouped and filtered measures on both the raw tables and a loaded warehouse."""

import pytest

from tests.compare import assert_rows, executed_plan
from tests.shop import day, create_df
from tillstar.baskets import affinity, summary
from tillstar.plans.load import load
from tillstar.reports import channels, customers, dashboard, overview, products
from tillstar.reports.measures import (
    BASE_MEASURES,
    LOYALTY_MEASURES,
    MEASURES,
    evaluate_measures,
)
from tillstar.schemas import TRANSACTIONS
from tillstar.sources.tables import read_raw_tables
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.filters import Above, Between
from tillstar.warehouse.star import LoadedStar, RawStar


def loaded_star(raw) -> LoadedStar:
    warehouse = Warehouse.in_shared_folder(raw.transactions.sparkSession)
    load(raw, warehouse)
    return warehouse.star()


@pytest.fixture(scope="module", params=[RawStar, loaded_star])
def star(request, small):
    return request.param(small)


@pytest.fixture(scope="module")
def both_stars(spark, tiny_dir):
    raw = read_raw_tables(spark, tiny_dir)
    return RawStar(raw), loaded_star(raw)


def test_all_measures_by_month(star):
    expected = [
        ("2019-02", 10.0, 1, 10.0, 1, None, 1, 0, 0.0),
        ("2019-03", 20.0, 1, 20.0, 1, None, 1, 0, 0.0),
        ("2020-02", 42.0, 2, 21.0, 1, 10.0, 0, 1, 1.0),
        ("2020-03", 35.0, 3, 35 / 3, 2, 20.0, 1, 1, 0.5),
        ("2020-08", 40.0, 1, 40.0, 1, None, 0, 1, 1.0),
    ]
    assert_rows(evaluate_measures(star, list(MEASURES), ["month_key"]), expected)
    assert_rows(overview.headline_figures(star), [(147.0, 8, 18.375, 3, 4)])


def test_sales_bridge_reconciles_prior_year_to_current_year(star):
    expected = [
        ("2020-02", 10.0, 0.0, 0.0, 2.0, 30.0, 42.0),
        ("2020-03", 20.0, 0.0, 0.0, 5.0, 10.0, 35.0),
        *((f"2020-0{month}", *[0.0] * 6) for month in (4, 5, 6, 7)),
        ("2020-08", 0.0, 0.0, 0.0, 0.0, 40.0, 40.0),
    ]
    assert_rows(overview.year_over_year_bridge(star), expected)


def test_latest_day_ignores_invalid_transactions(small):
    invalid_tail_df = small.transactions.where("t_dat < '2020-04-01'")
    assert RawStar(small).latest_day() == day("2020-08-31")
    assert RawStar(small._replace(transactions=invalid_tail_df)).latest_day() == day(
        "2020-03-20"
    )


def test_filters_preserve_prior_year_and_first_purchase_history(star):
    filters = {"year": 2020, "channel_name": "Online"}
    result_df = evaluate_measures(
        star, ["total_sales", "sales_prior_year", *LOYALTY_MEASURES], where=filters
    )
    assert_rows(result_df, [(107.0, 20.0, 3, 1, 2, 2 / 3)])


@pytest.mark.parametrize(
    ("where", "expected"),
    [
        ({"age": None}, (45.0, 2, 22.5)),
        ({"age": [None, 41], "colour_group_name": "Black"}, (50.0, 3, 50 / 3)),
        ({"age": Between(high=30), "price": Above(10)}, (42.0, 2, 21.0)),
        (
            {"season": "summer", "customer_id": "003", "article_id": [300, 400]},
            (40.0, 1, 40.0),
        ),
        ({"postal_code": []}, (None, 0, None)),
    ],
)
def test_filters(star, where, expected):
    assert_rows(evaluate_measures(star, BASE_MEASURES, where=where), [expected])


def test_rejects_unknown_measures_and_attributes(star):
    with pytest.raises(ValueError, match="unknown measures"):
        evaluate_measures(star, ["margin"])
    with pytest.raises(ValueError, match="unknown attributes"):
        evaluate_measures(star, BASE_MEASURES, where={"colour": "Red"})


def test_prior_year_includes_leap_day_at_month_grain_but_not_day_grain(spark, small):
    prices = {"2020-02-28": 1.0, "2020-02-29": 10.0, "2021-02-28": 100.0}
    rows = [(day(date_str), "001", 100, price, 1) for date_str, price in prices.items()]
    star = RawStar(small._replace(transactions=create_df(spark, rows, TRANSACTIONS)))
    assert_rows(
        evaluate_measures(star, ["sales_prior_year"], ["month"], {"year": 2021}),
        [(2, 11.0)],
    )
    assert_rows(
        evaluate_measures(star, ["sales_prior_year"], ["day"], {"year": 2021}),
        [(28, 1.0)],
    )


@pytest.mark.parametrize(
    "report",
    [
        overview.year_over_year,
        dashboard.dashboard_summary,
        products.season_matrix,
        products.monthly_bestsellers,
        products.markdown_depth,
        customers.age_distribution,
        customers.cohort_retention,
        customers.purchase_days,
        channels.channel_moves,
        summary.describe_baskets,
        affinity.ordered_together,
    ],
)
def test_reports_match_on_raw_tables_and_loaded_warehouse(both_stars, report):
    assert_rows(*map(report, both_stars))


def test_loaded_warehouse_prunes_partitions_and_unused_dimensions(both_stars):
    plan = executed_plan(
        both_stars[1].totals("colour_group_name", where={"year": 2019})
    )
    assert "dynamicpruningexpression(month_key" in plan
    assert "d_customer" not in plan and "d_channel" not in plan


def test_raw_table_scans_use_predicate_pushdown_and_column_pruning(
    both_stars, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    filters = {"full_date": Between(day("2020-01-01")), "channel_name": "Online"}
    plan = executed_plan(both_stars[0].totals("product_group_name", where=filters))
    assert (
        "GreaterThanOrEqual(t_dat,2020-01-01)" in plan
        and "EqualTo(sales_channel_id,2)" in plan
    )
    assert "description" not in plan and "postal_code" not in plan
