"""Tests that evaluation data does not leak into models. The named query tests cover accuracy."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import guarantees
from tests.compare import assert_rows
from tests.shop import day, create_df, write_tables
from tillstar.models import features, queries
from tillstar.models.age import estimate_ages
from tillstar.models.forecast import weekly_forecast
from tillstar.models.recommend import recommendations
from tillstar.models.repurchase import repurchase_probabilities
from tillstar.schemas import TRANSACTIONS
from tillstar.sources.tables import read_raw_tables
from tillstar.warehouse.star import RawStar, open_star


@pytest.fixture(scope="module")
def raw(spark, tiny_dir):
    return read_raw_tables(spark, tiny_dir)


@pytest.mark.parametrize(
    ("model", "held_out_days"),
    [
        (lambda star: recommendations(star, holdout_days=28), 28),
        (lambda star: repurchase_probabilities(star).drop("bought_again"), 90),
        (lambda star: weekly_forecast(star).drop("actual_units"), 56),
    ],
    ids=["recommendations", "repurchase", "forecast"],
)
def test_holdout_data_does_not_leak_into_model(raw, model, held_out_days):
    latest = features.latest_day(RawStar(raw))
    in_holdout = F.col("t_dat").between(
        latest - timedelta(held_out_days - 1), latest - timedelta(1)
    )
    without_holdout = raw._replace(transactions=raw.transactions.where(~in_holdout))
    assert_rows(model(RawStar(without_holdout)), model(RawStar(raw)))


def test_stated_age_does_not_leak_into_own_estimate(raw):
    baseline = {row.customer_id: row for row in estimate_ages(RawStar(raw)).collect()}
    target_id = min(
        customer_id for customer_id, row in baseline.items() if row.stated_age
    )
    modified_age = F.when(F.col("customer_id") == target_id, 99).otherwise(F.col("age"))
    modified_star = RawStar(
        raw._replace(customers=raw.customers.withColumn("age", modified_age))
    )
    affected_ids = {
        row.customer_id
        for row in estimate_ages(modified_star).collect()
        if abs(row.estimated_age - baseline[row.customer_id].estimated_age) > 1e-6
    }
    assert affected_ids and target_id not in affected_ids


def test_recommendations_stay_personalized_after_long_inactivity(raw):
    future_df = raw.transactions.withColumn("t_dat", F.lit(day("2090-01-01"))).limit(20)
    star = RawStar(raw._replace(transactions=raw.transactions.union(future_df)))
    grouped = recommendations(star, holdout_days=28).groupBy("customer_id")
    article_sets = [
        frozenset(ids) for _, ids in grouped.agg(F.collect_set("article_id")).collect()
    ]
    assert len(set(article_sets)) > len(article_sets) / 10


def test_ranking_parallelism_scales_with_purchase_count(raw, monkeypatch):
    expected = recommendations(RawStar(raw)).collect()
    purchases_per_task = raw.transactions.count() // 100
    monkeypatch.setattr(
        "tillstar.warehouse.star.PURCHASES_PER_TASK", purchases_per_task
    )
    rows = (
        recommendations(RawStar(raw))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in rows}) > 50
    assert_rows([row[:3] for row in rows], expected)


def test_high_cardinality_groups_get_distinct_feature_indices(spark, tmp_path):
    ids = range(4200)
    data_dir = write_tables(
        tmp_path,
        raw_articles=[(n, n, n, f"group {n}") for n in ids],
        raw_customers=[(str(n), 20 + n % 50) for n in ids],
        raw_transactions=[(day("2020-01-01"), str(n // 2), n, 1.0, 1) for n in ids],
    )
    star = open_star(spark, data_dir)
    profiles_df = features.build_buyer_profiles(star, "product_group_name")
    vectors = [row.features for row in profiles_df.collect()]
    assert sorted(index for vector in vectors for index in vector.indices) == list(ids)
    assert all(
        vector.size == 4200 and list(vector.values) == [0.5, 0.5] for vector in vectors
    )
    assert estimate_ages(star).dropna().count() == 2100


@pytest.mark.parametrize("name", ["customer_segments", "forecast_weekly_units"])
def test_strictest_guarantees_hold_on_large_dataset(spark, large_dir, name):
    getattr(guarantees, name)(
        getattr(queries, name)(spark, large_dir).collect(), large_dir
    )


@pytest.mark.parametrize(
    "dates",
    [
        ("2018-01-01", "2020-12-31"),
        ("2020-03-22", "2020-09-22"),
        ("2020-03-01", "2020-09-01"),
        ("2020-04-15", "2020-09-22"),
    ],
)
def test_repurchase_is_calibrated_on_long_and_short_histories(spark, large_dir, dates):
    raw = read_raw_tables(spark, large_dir)
    subset = raw._replace(
        transactions=raw.transactions.where(F.col("t_dat").between(*dates))
    )
    assert guarantees.check_repurchase_metrics(
        repurchase_probabilities(RawStar(subset)).collect()
    )


def test_forecast_scales_prior_year_seasonality_to_current_level(spark, small):
    def get_weekly_units(week: int) -> int:
        return (150 if 20 <= week % 52 < 30 else 50) * (1 + week // 52)

    sunday = day("2019-01-06")
    rows = [
        (sunday + timedelta(weeks=week), "001", 100, 1.0, 1)
        for week in range(68)
        for _ in range(get_weekly_units(week))
    ]
    star = RawStar(small._replace(transactions=create_df(spark, rows, TRANSACTIONS)))
    forecasts = weekly_forecast(star, backtest=False).orderBy("week_start").collect()
    assert len(forecasts) == 8 and forecasts[0].week_start == sunday + timedelta(
        weeks=67, days=1
    )
    assert forecasts[0].forecast_units == pytest.approx(100, rel=0.05)
    assert forecasts[-1].forecast_units == pytest.approx(300, rel=0.05)
