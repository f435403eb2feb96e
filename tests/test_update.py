"""Tests that a delivery updates the dimensions, facts and pending purchases."""

from datetime import datetime

from tests.compare import assert_rows, parquet_file_mtimes
from tests.shop import day, create_df
from tillstar.plans.incremental import FEED_FACTS, get_pending_purchases
from tillstar.plans.update import Delivery, apply_delivery, load_for_updates
from tillstar.quality.constraints import validate_constraints
from tillstar.schemas import ARTICLE_UPDATES, CUSTOMER_UPDATES, FEED
from tillstar.warehouse import facts
from tillstar.warehouse.catalog import Warehouse

EARLY = datetime(2020, 10, 1)
LATE = datetime(2020, 11, 1)


def test_delivery_handles_late_arriving_dimensions_and_is_idempotent(spark, small):
    def make_delivery(messages, articles, customers) -> Delivery:
        inputs = zip(
            (messages, articles, customers), (FEED, ARTICLE_UPDATES, CUSTOMER_UPDATES)
        )
        return Delivery("test", *(create_df(spark, *args) for args in inputs))

    warehouse = Warehouse.in_shared_folder(spark, FEED_FACTS)
    load_for_updates(
        small._replace(transactions=small.transactions.union(small[0])), warehouse
    )
    initial_mtimes = parquet_file_mtimes(warehouse.folder("f_transactions"))
    early_messages = [(-1, EARLY, day("2021-02-01"), "001", 999, 3.0, 1)] * 2
    first = make_delivery(
        early_messages, [], [(1, EARLY, "999", 50, ""), (2, EARLY, "001", 26, "")]
    )
    second = make_delivery([], [(1, LATE, 999)], [(3, LATE, "001", 27, "")])

    apply_delivery(warehouse, first)
    assert_rows(warehouse.star().totals(), [(308.0, 18)])
    assert warehouse.table("d_date").count() == 731

    apply_delivery(warehouse, second)
    mtimes = {
        name: parquet_file_mtimes(warehouse.folder(name)) for name in warehouse.tables()
    }
    for delivery in (second, first):
        apply_delivery(warehouse, delivery)
    assert {
        name: parquet_file_mtimes(warehouse.folder(name)) for name in mtimes
    } == mtimes
    assert initial_mtimes.items() < mtimes["f_transactions"].items()
    expected = [
        (1, 27, 123.0, 9),
        (2, None, 90.0, 4),
        (3, 41, 100.0, 6),
        (5, 50, 14.0, 2),
    ]
    assert_rows(warehouse.star().totals("customer_key", "age"), expected)
    validate_constraints(warehouse.tables())


def test_get_pending_purchases_joins_only_rows_with_unmatched_ids(
    spark, small, at_scale, monkeypatch
):
    mark_listed = facts.mark_listed
    join_input_counts = []

    def spy_mark_listed(raw):
        join_input_counts.append([table.count() for table in raw])
        return mark_listed(raw)

    monkeypatch.setattr(facts, "mark_listed", spy_mark_listed)
    df = spark.range(5000).selectExpr(
        "date'2020-01-01' AS t_dat",
        "string(nullif(id, 3)) AS customer_id",
        "id AS article_id",
        "2D AS price",
        "1 AS sales_channel_id",
    )
    raw = small._make(
        [df, df.where("article_id > 1"), df.where("article_id NOT IN (1, 2)")]
    )
    pending = get_pending_purchases(raw).select("article_id", "waited_for")
    assert_rows(
        pending, [(0, "article"), (1, "both"), (2, "customer"), (3, "customer")]
    )
    assert join_input_counts == [[4, 2, 2]]
