"""Tests for reports against hand-calculated values rather than their reference SQL."""

import re

import pytest

from tests.compare import assert_rows, executed_plan
from tests.shop import day, small_shop_tables, write_tables
from tillstar.quality.audits import reconcile
from tillstar.reports import queries
from tillstar.reports.dashboard import dashboard_summary, refresh_dashboard
from tillstar.reports.overview import build_cube
from tillstar.warehouse.star import RawStar


@pytest.fixture
def shop_with(tmp_path):
    """Return a writer for the small shop dataset with custom (date, article, price) purchases."""

    def write_dataset(purchases: list[tuple]) -> str:
        rows = [
            (day(date), "001", article_id, price, 1)
            for date, article_id, price in purchases
        ]
        return write_tables(
            tmp_path, **small_shop_tables() | {"raw_transactions": rows}
        )

    return write_dataset


def test_rfm_scores(spark, small_dir):
    # With three buyers, outranking zero, one or two others scores 1, 2 or 4 respectively.
    expected = [
        ("001", 184, 3, 52.0, 1, 4, 4),
        ("002", 164, 2, 45.0, 2, 1, 1),
        ("003", 0, 2, 50.0, 4, 1, 2),
    ]
    assert_rows(queries.customer_rfm(spark, small_dir), expected)


def test_customer_flows(spark, small_dir):
    monthly_flows = queries.customer_flows(spark, small_dir).collect()
    expected_nonzero = [
        ("2019-02", 1, 1, 0, 0, 0),
        ("2019-03", 1, 1, 0, 0, 1),
        ("2019-04", 0, 0, 0, 0, 1),
        ("2020-02", 1, 0, 0, 1, 0),
        ("2020-03", 2, 1, 0, 1, 1),
        ("2020-04", 0, 0, 0, 0, 2),
        ("2020-08", 1, 0, 0, 1, 0),
    ]
    assert len(monthly_flows) == 19
    assert_rows([row for row in monthly_flows if any(row[1:])], expected_nonzero)


def test_elasticity_is_minus_two_when_units_quadruple_at_half_price(spark, shop_with):
    tops = [
        ("2020-01-05", 100, 10.0),
        *[("2020-01-06", 100, 5.0)] * 4,
        ("2020-01-07", 100, 0.0),
    ]
    shoes = [("2020-01-05", 300, 30.0), *[("2020-01-06", 300, 30.0)] * 2]
    expected = [("Upper body", 1, 2, -2.0), ("Shoes", 1, 2, None)]
    assert_rows(queries.price_elasticity(spark, shop_with(tops + shoes)), expected)


def test_abc_class_uses_cumulative_share_of_higher_ranked_articles(spark, shop_with):
    sales = {400: 65.0, 200: 15.0, 100: 15.0, 300: 5.0}
    data_dir = shop_with([("2020-01-01", *sale) for sale in sales.items()])
    expected = [
        (400, 1, 65.0, 0.65, "A"),
        (100, 2, 15.0, 0.80, "A"),
        (200, 3, 15.0, 0.95, "B"),
        (300, 4, 5.0, 1.0, "C"),
    ]
    assert_rows(queries.article_abc_classes(spark, data_dir), expected)


def test_sales_bridge_includes_months_without_sales(spark, shop_with):
    last_year = [
        ("2019-03-01", 100, 10.0),
        ("2019-03-02", 200, 4.0),
        ("2019-04-01", 100, 9.0),
    ]
    this_year = [*[("2020-03-01", 100, 8.0)] * 3, ("2020-06-01", 300, 30.0)]
    expected = [
        ("2020-03", 14.0, -4.0, 20.0, -6.0, 0.0, 24.0),
        ("2020-04", 9.0, -9.0, 0.0, 0.0, 0.0, 0.0),
        ("2020-05", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("2020-06", 0.0, 0.0, 0.0, 0.0, 30.0, 30.0),
    ]
    assert_rows(queries.sales_bridge(spark, shop_with(last_year + this_year)), expected)


def test_dashboard_refresh_removes_stale_rows(spark, small, tmp_path):
    assert refresh_dashboard(RawStar(small), str(tmp_path)).count() == 19
    august_raw = small._replace(
        transactions=small.transactions.where("t_dat > '2020-08-01'")
    )
    refresh_dashboard(RawStar(august_raw), str(tmp_path))
    labels = ["all", "2020-08", "Online", "Shoes", "Black", "Footwear", "40"]
    stored_df = spark.read.parquet(str(tmp_path)).drop("breakdown")
    assert_rows(stored_df, [(label, 40.0, 1, 40.0, 1) for label in labels])


def test_dashboard_scans_facts_once(small):
    plan = executed_plan(dashboard_summary(RawStar(small)))
    assert (
        len(re.findall(r"FileScan parquet \[t_dat", plan)) == 1 and "Expand" not in plan
    )


def test_skewed_customer_is_split_across_partitions_and_counted_once(
    spark, small, monkeypatch
):
    monkeypatch.setattr("tillstar.warehouse.star.PURCHASES_PER_TASK", 500)
    df = spark.range(20_000, numPartitions=16).selectExpr(
        "date'2020-01-01' AS t_dat",
        "if(id < 3, '002', '001') AS customer_id",
        f"{small.articles.dropna(subset='article_id').first().article_id}L AS article_id",
        "2D AS price",
        "if(id < 10, 2, 1) AS sales_channel_id",
    )
    star = RawStar(small._replace(transactions=df))
    sizes_df = (
        star.facts_by_buyer()
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(size for _, size in sizes_df.collect()) <= 20_000 / 3
    assert_rows(
        build_cube(star, ["channel_name"]).select(
            "channel_name", "total_sales", "customers"
        ),
        [("Store", 39_980.0, 1), ("Online", 20.0, 2), (None, 40_000.0, 2)],
    )


def test_dashboard_shuffles_fact_customer_ids_once(small, at_scale, capsys):
    dashboard_summary(RawStar(small)).explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    fact_shuffles = [
        columns for columns in shuffles if re.search("price|sum|total_sales", columns)
    ]
    assert sum("customer_" in columns for columns in fact_shuffles) == 1


def test_stored_facts_are_shuffled_without_customer_ids(
    loaded, small, at_scale, capsys
):
    loaded.star().facts("customer_id", "article_id", "price").explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*price.*)", capsys.readouterr().out
    )
    assert shuffles and not any("customer_id" in columns for columns in shuffles)
    assert {month.in_step for month in reconcile(loaded.star(), small).collect()} == {
        True
    }


def test_selecting_ids_does_not_shuffle_raw_transactions(spark, small, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20000")
    df = spark.range(20_000).selectExpr(
        "date'2020-01-01' AS t_dat",
        "string(id) AS customer_id",
        "id AS article_id",
        "2D AS price",
        "1 AS sales_channel_id",
    )
    raw = small._make([df, df.where("article_id > 0"), df.where("article_id < 19999")])
    facts_df = RawStar(raw).facts("customer_id", "article_id")
    assert_rows(facts_df, [(str(n), n) for n in range(1, 19_999)])
    assert "hashpartitioning" not in executed_plan(facts_df)
