"""Test that returns and corrections update, move and delete stored facts."""

from datetime import datetime
from itertools import permutations

import pytest

from tests.compare import assert_rows, parquet_file_mtimes
from tests.shop import day, create_df
from tillstar.plans.corrections import apply_corrections, refused_corrections
from tillstar.plans.incremental import merge_delivery
from tillstar.quality.constraints import validate_constraints
from tillstar.reports.returns import return_rates
from tillstar.schemas import CORRECTIONS, FEED

EARLY = datetime(2020, 10, 5)
LATE = datetime(2020, 10, 11, 23)
MESSAGES = [
    (1, EARLY, day("2020-10-01"), "001", 100, 7.0, 1),
    (2, EARLY, day("2020-10-01"), "002", 100, 8.0, 1),
    (3, EARLY, day("2020-10-02"), "999", 200, 9.0, 2),
    (4, EARLY, day("2020-03-02"), "003", 100, 5.0, 1),
]
FIRST_CORRECTIONS = [
    (10, EARLY, EARLY, 1, "correct", day("2020-10-01"), "001", 100, 6.0, 1),
    (11, EARLY, EARLY, 2, "return"),
    (12, EARLY, EARLY, 3, "correct", day("2020-10-02"), "004", 200, 9.0, 2),
    (13, EARLY, LATE, 4, "Return"),
    (14, EARLY, LATE, 77, "return"),
]
SECOND_CORRECTIONS = [
    (5, LATE, LATE, 1, "return"),
    (15, LATE, EARLY, 2, "correct", day("2021-01-03"), "002", 100, 8.0, 1),
    FIRST_CORRECTIONS[3],
]


@pytest.mark.parametrize(
    "deliveries", [*permutations([FIRST_CORRECTIONS, SECOND_CORRECTIONS])]
)
def test_applies_latest_correction_regardless_of_delivery_order(
    spark, loaded, deliveries
):
    feed = create_df(spark, MESSAGES, FEED)
    merge_delivery(loaded, feed, "feed")
    before = parquet_file_mtimes(loaded.folder("f_transactions"))
    for rows in deliveries:
        apply_corrections(
            loaded, create_df(spark, rows * 2, CORRECTIONS), feed, "changes"
        )

    facts = loaded.table("f_transactions").dropna(subset="message_id")
    expected = [(2, 20210103, 2, 8.0), (3, 20201002, 4, 9.0), (4, 20200302, 3, 5.0)]
    assert_rows(
        facts.select("message_id", "date_key", "customer_key", "price"), expected
    )
    assert_rows(loaded.star().totals(), [(169.0, 11)])
    validate_constraints(loaded.tables())
    rejected = refused_corrections(loaded).read().select("correction_id", "reason")
    assert_rows(rejected, [(13, "unknown_action"), (14, "unknown_message")])

    after = parquet_file_mtimes(loaded.folder("f_transactions"))
    assert {path.split("/")[0] for path in before.keys() - after.keys()} == {
        "month_key=2020-10"
    }
    assert (
        apply_corrections(
            loaded, create_df(spark, FIRST_CORRECTIONS, CORRECTIONS), feed, "again"
        )
        == []
    )
    merge_delivery(loaded, feed, "again")
    assert parquet_file_mtimes(loaded.folder("f_transactions")) == after


def test_return_rates_match_hand_computed_values(spark, small):
    inputs = small._replace(transactions=create_df(spark, MESSAGES * 2, FEED))
    expected = [
        ("Upper body", "Store", 3, 1, 1 / 3, 19.0, 13.0, 10.0),
        ("Lower body", "Online", 1, 0, 0.0, 9.0, 9.0, None),
    ]
    assert_rows(
        return_rates(
            inputs,
            create_df(spark, FIRST_CORRECTIONS + SECOND_CORRECTIONS, CORRECTIONS),
        ),
        expected,
    )
