"""Test all eight measures across groupings and filters against a Python reference on edge-case data."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.compare import assert_rows, connect
from tillstar.definitions import with_shared_ctes
from tillstar.reports.measures import MEASURES, evaluate_measures
from tillstar.warehouse.star import open_star


def date_parts(day: date) -> dict:
    season = ["winter", "spring", "summer", "autumn"][day.month % 12 // 3]
    return {
        "year": day.year,
        "day": day.day,
        "week": day.isocalendar().week,
        "season": season,
    }


def brute_force(
    facts: list[dict], by: list[str], where: dict[str, list]
) -> list[tuple]:
    def get_group_key(fact: dict, day: date) -> tuple | None:
        """Return the fact's grouping key as if it were dated `day`, or None if filtered out."""
        row = {**fact, **date_parts(day)}
        is_selected = all(row[name] in values for name, values in where.items())
        return tuple(row[name] for name in by) if is_selected else None

    facts = sorted(facts, key=lambda fact: fact["t_dat"])
    first_purchase_dates = {
        fact["customer_id"]: fact["t_dat"] for fact in reversed(facts)
    }
    prices = defaultdict(list)
    prior_year_prices = defaultdict(list)
    customers = defaultdict(set)
    new_customers = defaultdict(set)
    for fact in facts:
        day, customer_id = fact["t_dat"], fact["customer_id"]
        group_key = get_group_key(fact, day)
        prices[group_key].append(fact["price"])
        customers[group_key].add(customer_id)
        if get_group_key(fact, first_purchase_dates[customer_id]) == group_key:
            new_customers[group_key].add(customer_id)
        if day.year < facts[-1]["t_dat"].year:
            shifted = day.replace(year=day.year + 1)
            comparison_dates = (
                [shifted, shifted + timedelta(1)]
                if shifted == date(2020, 2, 28)
                else [shifted]
            )
            for comparison_key in {
                get_group_key(fact, comparison_date)
                for comparison_date in comparison_dates
            }:
                prior_year_prices[comparison_key].append(fact["price"])

    rows = []
    for key in (prices.keys() | prior_year_prices.keys()) - {None}:
        units = len(prices[key])
        num_returning = len(customers[key] - new_customers[key])
        sales, prior_year_sales = (
            sum(amounts) if amounts else None
            for amounts in (prices[key], prior_year_prices[key])
        )
        avg_price, returning_rate = (
            (sales / units, num_returning / len(customers[key]))
            if units
            else (None, None)
        )
        metrics = (
            len(customers[key]),
            prior_year_sales,
            len(new_customers[key]),
            num_returning,
        )
        rows.append((*key, sales, units, avg_price, *metrics, returning_rate))
    return rows


@pytest.mark.parametrize(
    ("by", "where"),
    [
        ([], {"year": [2020]}),
        (["season", "age"], {}),
        (["year", "week", "colour_group_name"], {"channel_name": ["Store"]}),
        (
            ["day", "postal_code"],
            {"season": ["winter"], "product_group_name": ["Tops", None]},
        ),
        (["customer_id", "article_id"], {"year": [2019, 2020], "price": [5.0, 8.0]}),
        (["article_id", "price"], {"customer_id": ["walk-in", ""], "week": [1, 9, 14]}),
    ],
)
def test_measures_match_brute_force(spark, odd_dir, by, where):
    facts = (
        connect(odd_dir)
        .sql(with_shared_ctes("FROM facts"))
        .to_arrow_table()
        .to_pylist()
    )
    expected = brute_force(facts, by, where)
    assert expected
    assert_rows(
        evaluate_measures(open_star(spark, odd_dir), list(MEASURES), by, where),
        expected,
    )
