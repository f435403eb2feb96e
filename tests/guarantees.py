"""Brute-force checks of the guarantees made by the sampling, approximate and ML queries.

Each check takes the query's result rows and its input data directory.
"""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_rows, connect
from tillstar.definitions import with_shared_ctes


def _query_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    cursor = connect(data_dir).execute(with_shared_ctes(statement))
    return pd.DataFrame(
        cursor.fetchall(), columns=[column[0] for column in cursor.description]
    )


def _load_facts(data_dir: str) -> pd.DataFrame:
    """Load the fact table, adding the product group's repr as a null-safe ``group`` key."""
    facts = _query_to_pandas(data_dir, "SELECT * FROM facts")
    return facts.assign(group=facts.product_group_name.map(repr))


def _assert_ten_percent_sample(sample_size: int, total: int) -> None:
    assert abs(sample_size - total / 10) <= 3 + 1.8 * math.sqrt(total)


def subset_by_fraction(rows: list, data_dir: str) -> None:
    statement = (
        "SELECT *, strftime(t_dat, '%Y-%m') FROM purchase_rows WHERE t_dat IS NOT NULL"
    )
    population = connect(data_dir).execute(with_shared_ctes(statement)).fetchall()
    assert not Counter(repr(tuple(row)) for row in rows) - Counter(
        map(repr, population)
    )
    _assert_ten_percent_sample(len(rows), len(population))
    sample_counts = Counter(row.month_key for row in rows)
    for month, total in Counter(row[-1] for row in population).items():
        _assert_ten_percent_sample(sample_counts[month], total)


def approx_customers_rollup(rows: list, data_dir: str) -> None:
    levels = {"month_channel": 3, "month": 2, "year": 1, "all": 0}
    units, customers = Counter(), {}
    for fact in _load_facts(data_dir).itertuples():
        dimensions = (fact.year, fact.month, fact.channel_name)
        for level, depth in levels.items():
            key = (level, *dimensions[:depth], *[None] * (3 - depth))
            units[key] += 1
            customers.setdefault(key, set()).add(fact.customer_id)
    assert len(rows) == len(units)
    for row in rows:
        exact_count = len(customers[row[:4]])
        assert row.units == units[row[:4]]
        assert abs(row.estimated_customers - exact_count) <= max(2, 0.05 * exact_count)


def approx_price_quantiles(rows: list, data_dir: str) -> None:
    prices_by_group = dict(
        list(_load_facts(data_dir).groupby(["group", "channel_name"]).price)
    )
    assert len(rows) == len(prices_by_group)
    for row in rows:
        prices = np.sort(
            prices_by_group[repr(row.product_group_name), row.channel_name]
        )
        assert (row.units, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        assert row.p25 <= row.p50 <= row.p75 <= row.p95
        for percentile in (25, 50, 75, 95):
            ranks = np.flatnonzero(prices == row[f"p{percentile}"]) + 1
            assert min(abs(ranks - percentile / 100 * row.units)) <= row.units / 100 + 1


def approx_bestsellers(rows: list, data_dir: str) -> None:
    facts = _load_facts(data_dir)
    units_by_channel = Counter(facts.channel_name)
    rows_by_key = {(row.channel_name, row.article_id): row for row in rows}
    assert len(rows_by_key) == len(rows)
    for (channel, article), units in Counter(
        zip(facts.channel_name, facts.article_id)
    ).items():
        total = units_by_channel[channel]
        if row := rows_by_key.pop((channel, article), None):
            assert row.channel_units == total and units >= 0.001 * total
            assert abs(row.estimated_units - units) <= 0.001 * total
        else:
            assert units < 0.002 * total
    assert not rows_by_key


def estimate_sales_from_sample(rows: list, data_dir: str) -> None:
    prices_by_month = dict(list(_load_facts(data_dir).groupby("month_key").price))
    assert sorted(row.month_key for row in rows) == sorted(prices_by_month)
    for row in rows:
        prices = prices_by_month[row.month_key]
        sum_of_squares = (prices**2).sum()
        _assert_ten_percent_sample(row.sampled_units, len(prices))
        assert abs(row.estimated_sales - prices.sum()) <= 18 * math.sqrt(sum_of_squares)
        assert row.standard_error**2 <= 90 * sum_of_squares * (1 + 1e-9)
        # Cauchy-Schwarz lower bound: sum(x**2) >= sum(x)**2 / n.
        sampled_sales = row.estimated_sales / 10
        assert row.standard_error**2 * row.sampled_units >= 90 * sampled_sales**2 * (
            1 - 1e-9
        )


def customer_segments(rows: list, data_dir: str) -> dict | None:
    facts = _load_facts(data_dir)
    assert {row.customer_id: row.units for row in rows} == Counter(facts.customer_id)
    if not rows:
        return None
    profiles = pd.crosstab(facts.customer_id, facts.group, normalize="index")
    points = profiles.loc[[row.customer_id for row in rows]].to_numpy()
    segments = np.array([row.segment for row in rows])
    distances = {
        segment: ((points - points[segments == segment].mean(axis=0)) ** 2).sum(axis=1)
        for segment in set(segments)
    }
    assigned_distances = np.array(
        [distances[segment][index] for index, segment in enumerate(segments)]
    )
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    converged_fraction = np.mean(
        assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-12
    )
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    if len(profiles.drop_duplicates()) >= 1000:
        assert set(segments) == set(range(6))
        assert (
            converged_fraction >= 0.95
            and assigned_distances.sum() <= 0.7 * total_sum_of_squares
        )
    return {
        "settled": converged_fraction,
        "distance": assigned_distances.sum(),
        "one_segment": total_sum_of_squares,
    }


def recommend_articles(rows: list, data_dir: str) -> dict | None:
    facts = _load_facts(data_dir)
    if facts.empty:
        assert not rows
        return None
    is_held_out = facts.t_dat > facts.t_dat.max() - timedelta(28)
    training = facts[~is_held_out]
    held_out = facts[is_held_out]
    units_sold = Counter(training.article_id)
    recommendations = {}
    for row in rows:
        recommendations.setdefault(row.customer_id, {})[row.list_rank] = row.article_id
    top_k = min(10, len(units_sold))
    assert set(recommendations) == set(training.customer_id) and len(
        rows
    ) == top_k * len(recommendations)
    for ranked in recommendations.values():
        assert sorted(ranked) == list(range(1, top_k + 1))
        assert len(set(ranked.values()) & units_sold.keys()) == top_k

    test_purchases = set(zip(held_out.customer_id, held_out.article_id))
    bestsellers = sorted(
        units_sold, key=lambda article: (-units_sold[article], article)
    )[:10]
    hits = sum((row.customer_id, row.article_id) in test_purchases for row in rows)
    baseline_hits = sum(
        (customer, article) in test_purchases
        for customer in recommendations
        for article in bestsellers
    )
    distinct_lists = len(
        {frozenset(ranked.values()) for ranked in recommendations.values()}
    )
    if len(recommendations) >= 1000:
        assert (
            hits >= 0.8 * baseline_hits and distinct_lists >= len(recommendations) / 10
        )
    return {
        "hits": hits,
        "bestseller_hits": baseline_hits,
        "distinct_lists": distinct_lists,
    }


def _area_under_curve(scores: list, labels: list) -> float:
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def predict_repurchase(rows: list, data_dir: str) -> dict | None:
    facts = _load_facts(data_dir)
    if facts.empty:
        assert not rows
        return None
    cutoff = facts.t_dat.max() - timedelta(90)
    last_purchase_dates = (
        facts[facts.t_dat <= cutoff].groupby("customer_id").t_dat.max()
    )
    repurchasers = set(facts[facts.t_dat > cutoff].customer_id)
    expected = [
        (customer, (cutoff - day).days, customer in repurchasers)
        for customer, day in last_purchase_dates.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    return check_repurchase_metrics(rows)


def check_repurchase_metrics(rows: list) -> dict | None:
    assert all(0 <= row.probability <= 1 for row in rows)
    labels = [row.bought_again for row in rows]
    if len(rows) < 1000 or len(set(labels)) < 2:
        return None
    auc = _area_under_curve([row.probability for row in rows], labels)
    recency_auc = _area_under_curve([-row.recency_days for row in rows], labels)
    bias = np.mean([row.probability for row in rows]) - np.mean(labels)
    assert auc >= recency_auc - 0.03 and abs(bias) <= 0.1
    return {"area": auc, "recency_area": recency_auc, "bias": bias}


def forecast_weekly_units(rows: list, data_dir: str) -> dict | None:
    facts = _load_facts(data_dir)
    if facts.empty:
        assert not rows
        return None
    last_sunday = facts.t_dat.max() - timedelta(facts.t_dat.max().isoweekday() % 7)
    week_starts = [
        last_sunday + timedelta(1 - 7 * weeks_ago) for weeks_ago in range(16, 0, -1)
    ]
    baseline_weeks = week_starts[:8]
    test_weeks = week_starts[8:]
    units_sold = Counter(
        zip(facts.group, (day - timedelta(day.weekday()) for day in facts.t_dat))
    )
    groups = set(facts[facts.t_dat < test_weeks[0]].group)
    expected = [
        (group, week, units_sold[group, week])
        for group in groups
        for week in test_weeks
    ]
    assert sorted((repr(row[0]), *row[1:3]) for row in rows) == sorted(expected)
    assert all(0 <= row.forecast_units < math.inf for row in rows)

    error = sum(abs(row.forecast_units - row.actual_units) for row in rows)
    baseline_error = sum(
        abs(np.mean([units_sold[group, week] for week in baseline_weeks]) - units)
        for group, _, units in expected
    )
    total = sum(row.actual_units for row in rows)
    if total >= 1000:
        assert error <= (1 if total >= 10_000 else 2) * baseline_error
    return {"error": error, "flat_error": baseline_error}


def estimate_customer_age(rows: list, data_dir: str) -> dict | None:
    statement = (
        "SELECT DISTINCT customer_id, if(age BETWEEN 16 AND 99, age, NULL) FROM facts"
    )
    customers = connect(data_dir).execute(with_shared_ctes(statement)).fetchall()
    assert len(rows) == len(customers) and {row[:2] for row in rows} == set(customers)
    assert all(16 <= row.estimated_age <= 99 for row in rows)
    labeled_rows = [row for row in rows if row.stated_age is not None]
    if len(labeled_rows) < 1000:
        return None
    ages = np.array([row.stated_age for row in labeled_rows])
    mae = np.mean(abs(ages - [row.estimated_age for row in labeled_rows]))
    baseline_mae = np.mean(abs(ages - np.median(ages)))
    assert mae <= 0.9 * baseline_mae
    return {"error": mae, "median_error": baseline_mae}


def compact_fact_table(rows: list, data_dir: str) -> None:
    statement = """
        SELECT month_key, count(DISTINCT coalesce(sent_at::DATE::VARCHAR, 'log')), count(*),
               sum(price), count(DISTINCT article_id), count(DISTINCT customer_id)
        FROM (SELECT * FROM facts UNION ALL BY NAME SELECT * FROM feed_facts) GROUP BY ALL
    """
    monthly_totals = connect(data_dir).execute(with_shared_ctes(statement)).fetchall()
    assert_rows([row[:6] for row in rows], monthly_totals)
    for row in rows:
        assert (
            row.files_before >= row.deliveries
            and row.files_after >= 1 >= row.small_after
        )
        assert (
            row.rewritten
            == (row.small_before > 1)
            == (row.files_after < row.files_before)
        )
