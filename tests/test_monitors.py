"""Tests that audits and monitors detect errors injected into synthetic data, and nothing else."""

from datetime import timedelta

from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.shop import day, create_df
from tillstar.plans.incremental import reload_month
from tillstar.plans.load import load
from tillstar.quality import monitors
from tillstar.quality.audits import reconcile
from tillstar.schemas import ARTICLE, ARTICLES, TRANSACTIONS
from tillstar.warehouse.star import RawStar


def test_reconcile_detects_row_mismatch_when_monthly_totals_match(small, warehouse):
    load(small, warehouse)
    new_id = F.when(F.col("t_dat") == day("2020-03-20"), "004").otherwise(
        F.col("customer_id")
    )
    corrected = small._replace(
        transactions=small.transactions.withColumn("customer_id", new_id)
    )

    def find_mismatched_months():
        return reconcile(warehouse.star(), corrected).where("NOT in_step")

    assert_rows(find_mismatched_months(), [("2020-03", 3, 35.0, 3, 35.0, False)])
    reload_month(warehouse, "2020-03", corrected.transactions)
    assert find_mismatched_months().isEmpty()


def test_flags_missing_and_duplicate_batches_but_not_sunday_closures(spark, small):
    monday = day("2020-01-06")
    anomalous_counts = {15: 0, 23: 5, 31: 90}
    rows = [
        (monday + timedelta(offset), "001", 100, 1.0, 1)
        for offset in range(70)
        for _ in range(anomalous_counts.get(offset, 0 if offset % 7 == 6 else 30))
    ]
    star = RawStar(small._replace(transactions=create_df(spark, rows, TRANSACTIONS)))
    expected = [
        ("Store", day("2020-01-21"), 0, 30.0, "missing"),
        ("Store", day("2020-01-29"), 5, 30.0, "low"),
        ("Store", day("2020-02-06"), 90, 30.0, "high"),
    ]
    assert_rows(monitors.find_volume_anomalies(star), expected)


def test_flags_every_trading_day_of_long_outage(spark, small):
    days = [
        day("2020-01-06") + timedelta(offset) for offset in range(140) if offset % 7 < 6
    ]
    rows = [(date, "001", 100, 1.0, 2) for date in days[:30] + days[90:]] * 30
    star = RawStar(small._replace(transactions=create_df(spark, rows, TRANSACTIONS)))
    expected = [("Online", date, 0, 30.0, "missing") for date in days[30:90]]
    assert_rows(monitors.find_volume_anomalies(star), expected)


def test_flags_placeholder_prices_but_not_markdowns(spark, small):
    prices = [20.0, 20.0, 20.0, 6.0, 0.01, 0.0, 9999.0, 9999.0]
    df = create_df(
        spark, [(day("2020-01-01"), "001", 100, p, 1) for p in prices], TRANSACTIONS
    )
    expected = [
        (100, 0.01, 1, 20.0, "too_low"),
        (100, 0.0, 1, 20.0, "not_positive"),
        (100, 9999.0, 2, 20.0, "too_high"),
    ]
    assert_rows(
        monitors.find_price_outliers(RawStar(small._replace(transactions=df))), expected
    )


def test_misspelled_id_is_repairable_only_with_unique_match(spark):
    def create_ids_df(*values):
        return create_df(spark, [(value,) for value in values], "id string")

    source_df = create_ids_df("ab", "AB", "AB", " ab ", "12", "7", "0ab", "", None)
    repairs_df = monitors.find_misspelled_ids(
        source_df, create_ids_df("ab", "ab", "0012", "07", "007", None), "id"
    )
    assert_rows(repairs_df, [("AB", "ab", 2), (" ab ", "ab", 1), ("12", "0012", 1)])


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_keep_accents(
    spark,
):
    names = ["Décor", "Décor", "De\u0301cor", "DÉCOR", " Décor", "Decor", None]
    articles_df = create_df(
        spark, [(i, 1, 1, name) for i, name in enumerate(names)], ARTICLES
    )
    expected = [("product_group_name", name, 1, "Décor") for name in names[2:5]]
    assert_rows(monitors.find_spelling_variants(articles_df, ARTICLE), expected)
