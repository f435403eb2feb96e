"""Test the date helpers and the channel dimension."""

import pytest

from tests.compare import assert_rows
from tests.shop import day
from tillstar.functions.dates import month_bounds, shift_months
from tillstar.warehouse.dimensions import build_channel_dimension


@pytest.mark.parametrize(
    ("start", "months", "expected"),
    [
        ("2020-08-31", -6, "2020-02-29"),
        ("2020-02-29", 12, "2021-02-28"),
        ("2020-01-15", -1, "2019-12-15"),
    ],
)
def test_shift_months_clamps_to_month_end(start, months, expected):
    assert shift_months(day(start), months) == day(expected)


def test_month_bounds():
    assert month_bounds("2020-02") == (day("2020-02-01"), day("2020-02-29"))
    with pytest.raises(ValueError):
        month_bounds("2020-13")


def test_channel_keys_equal_their_codes(spark):
    assert_rows(build_channel_dimension(spark), [(1, 1, "Store"), (2, 2, "Online")])
