"""Tests that streaming results do not depend on micro-batch boundaries or where a job stops."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.shop import day, create_df
from tillstar.plans.compaction import count_files_by_month
from tillstar.schemas import BIGINT, CUSTOMER_UPDATES, FACTS, FEED, TRANSACTIONS, struct
from tillstar.streaming import customers, purchases
from tillstar.streaming.runner import read_file_stream, replay_as_stream
from tillstar.streaming.seen_ids import SeenIds
from tillstar.streaming.upserts import UpsertTable

SENT_AT = datetime(2020, 10, 1, 23, 59)
ON_TIME_MESSAGE = (1, SENT_AT, day("2020-10-01"), "004", 100, 7.0, 1)
SAME_PURCHASE_MESSAGE = (2, *ON_TIME_MESSAGE[1:])
LATE_MESSAGE = (3, SENT_AT, day("2019-01-05"), "003", 200, 4.0, 2)
UNKNOWN_CUSTOMER_MESSAGE = (4, SENT_AT, day("2020-10-01"), "999", 100, 7.0, 1)
MESSAGE_BATCHES = [
    [ON_TIME_MESSAGE, ON_TIME_MESSAGE, UNKNOWN_CUSTOMER_MESSAGE],
    [SAME_PURCHASE_MESSAGE, ON_TIME_MESSAGE, LATE_MESSAGE, UNKNOWN_CUSTOMER_MESSAGE],
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a runner that restarts a query per batch, then replays the last as if uncommitted."""

    def run_batches(start_query, batches, schema) -> str:
        input_dir = f"{tmp_path}/arrivals"
        output_dir = f"{tmp_path}/output"
        for rows in batches:
            create_df(spark, rows, schema).write.parquet(input_dir, mode="append")
            start_query(
                read_file_stream(spark, input_dir, schema), output_dir
            ).awaitTermination()
        for commit_file in Path(output_dir, "progress", "commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        replay_query = start_query(
            read_file_stream(spark, input_dir, schema), output_dir
        )
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0]["batchId"] == len(batches) - 1
        return output_dir

    return run_batches


def test_monthly_split_keeps_all_rows_when_month_spans_batches(spark, deliver):
    march = (day("2020-03-01"), "a", 1, 2.0, 9)
    april = (day("2020-04-01"), None, None, None, None)
    undated = (None, "a", 1, 2.0, 1)
    batches = [[march, undated], [april, march]]
    output_dir = deliver(purchases.start_monthly_split, batches, TRANSACTIONS)
    expected = [(*march, "2020-03"), (*march, "2020-03"), (*april, "2020-04")]
    assert_rows(purchases.read_monthly_split(spark, output_dir), expected)


def test_each_message_is_loaded_or_quarantined_exactly_once(spark, loaded, deliver):
    assert_rows(loaded.star().totals(), [(147.0, 8)])

    def start_query(feed, folder):
        return purchases.start_fact_load(feed, loaded, folder, batches_per_compaction=2)

    output_dir = deliver(start_query, MESSAGE_BATCHES, FEED)
    expected = [
        (1, 20201001, 1, 4, 1, 7.0, 1, "2020-10"),
        (2, 20201001, 1, 4, 1, 7.0, 1, "2020-10"),
        (3, 20190105, 2, 3, 2, 4.0, 1, "2019-01"),
    ]
    stored_df = loaded.table("f_transactions").select(
        "message_id", *FACTS.names, "month_key"
    )
    assert_rows(stored_df.dropna(), expected)
    assert_rows(loaded.star().totals("year"), [(2019, 34.0, 3), (2020, 131.0, 8)])
    assert_rows(
        purchases.quarantine(spark, output_dir).read(),
        [(*UNKNOWN_CUSTOMER_MESSAGE, "unknown_customer")],
    )
    assert not Path(output_dir, "progress", "state").exists()
    assert {month.files for month in count_files_by_month(loaded).collect()} == {1}


def test_late_messages_update_historical_daily_sales(spark, small, deliver):
    output_dir = deliver(
        lambda feed, folder: purchases.start_daily_sales(feed, *small[1:], folder),
        MESSAGE_BATCHES,
        FEED,
    )
    expected = [
        (day("2020-10-01"), "Store", 14.0, 2, 7.0, 0),
        (day("2019-01-05"), "Online", 4.0, 1, 4.0, 1),
    ]
    assert_rows(purchases.read_daily_sales(spark, output_dir), expected)


def test_late_message_backdates_first_purchase(spark, small, deliver):
    output_dir = deliver(
        lambda feed, folder: customers.start_first_purchases(feed, small, folder),
        MESSAGE_BATCHES,
        FEED,
    )
    stored_rows = customers.get_first_purchase_table(spark, output_dir).read().collect()
    expected = {
        "001": "2019-02-28",
        "002": "2019-03-15",
        "003": "2019-01-05",
        "004": "2020-10-01",
    }
    assert {row.customer_id: str(row.first_date) for row in stored_rows} == expected
    march_df = customers.read_new_and_returning(spark, output_dir).where(
        "year = 2020 AND month = 3"
    )
    assert_rows(march_df, [(2020, 3, 2, 0, 2, 1.0)])


def test_out_of_order_update_does_not_overwrite_newer_record(spark, small, deliver):
    newer = datetime(2020, 5, 1)
    older = datetime(2020, 4, 1)
    output_dir = deliver(
        lambda updates, folder: customers.start_customer_records(
            updates, small.customers, folder
        ),
        [
            [(1, newer, "001", None, "new")],
            [(2, older, "001", 99, "old"), (3, older, "005", 20, "")],
        ],
        CUSTOMER_UPDATES,
    )
    expected = [
        ("001", None, "new", newer, 2),
        ("002", None, "02000", None, 0),
        ("003", 41, "03000", None, 0),
        ("004", 67, "04000", None, 0),
        ("005", 20, "", older, 1),
    ]
    assert_rows(customers.read_customer_records(spark, output_dir), expected)


def test_upsert_table_compacts_expires_versions_and_ignores_partial_writes(
    spark, tmp_path
):
    schema = struct(key=BIGINT, total=BIGINT)

    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    table = UpsertTable(
        spark, str(tmp_path), schema, sum_by_key, max_changes=2, grace=1
    )
    assert table.read().isEmpty()
    versions_read = []
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        table.upsert(create_df(spark, [(batch_id % 2, 1)], schema), batch_id)
        versions_read.append(
            len({Path(path).parent for path in table.read().inputFiles()})
        )
    assert versions_read == [1, 2, 3, 1, 1, 2, 3, 1, 2]
    assert len(list(tmp_path.iterdir())) == 5
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(1).select(F.raise_error("stopped").cast("long").alias("key")), 8
        )
    assert_rows(table.read(), [(0, 4), (1, 4)])


def test_seen_ids_merge_into_ranges_as_late_ids_fill_gaps(spark, tmp_path):
    seen_ids = SeenIds(spark, str(tmp_path), "id")
    boundary_ids = [-(2**63), 2**63 - 1]
    batches = [
        (0, [1, 2, 2, 4, 7, *boundary_ids], [1, 2, 4, 7, *boundary_ids]),
        (1, [0, 2, 3, 6, *boundary_ids], [0, 3, 6]),
        (1, [0, 2, 3, 6, *boundary_ids], [0, 3, 6]),
        (2, range(9), [5, 8]),
    ]
    for batch_id, ids, expected_ids in batches:
        unseen_df = seen_ids.unseen(
            create_df(spark, [(n,) for n in ids], "id long"), batch_id
        )
        assert_rows(unseen_df, [(n,) for n in expected_ids])
        seen_ids.add(unseen_df, batch_id)
    assert_rows(seen_ids.runs(), [(0, 8), *zip(boundary_ids, boundary_ids)])


def test_batch_limits_output_files_per_month_regardless_of_input_files(
    spark, small, tmp_path
):
    march_df = small.transactions.where("t_dat BETWEEN '2020-03-01' AND '2020-03-31'")
    march_df.repartition(7).write.parquet(f"{tmp_path}/arrivals")
    stream_df = read_file_stream(spark, f"{tmp_path}/arrivals", TRANSACTIONS)
    purchases.start_monthly_split(
        stream_df, f"{tmp_path}/output", lanes=1
    ).awaitTermination()
    assert len(list(tmp_path.glob("output/months/*/*.parquet"))) == 1


def test_replay_splits_table_into_micro_batches(small, tmp_path):
    stream_df = replay_as_stream(small.transactions, f"{tmp_path}/arrivals", batches=3)
    query = purchases.start_monthly_split(stream_df, f"{tmp_path}/output")
    query.awaitTermination()
    batch_sizes = [progress["numInputRows"] for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 12
