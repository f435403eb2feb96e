"""Tests for parsing CSV exports. All malformed input is synthetic test data."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.shop import create_df
from tillstar.ingest.exports import CUSTOMERS, ingest_exports, parse_exports
from tillstar.schemas import INPUT_TABLES

TEXTS = st.text(alphabet='0a", \r\n\\é\U0001f9f5')


def exports(spark, *contents: str):
    rows = [
        (f"{index}.csv", "customers", content) for index, content in enumerate(contents)
    ]
    return create_df(spark, rows, INPUT_TABLES["csv_exports"])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(st.tuples(TEXTS, st.integers(-5, 200), TEXTS, TEXTS), min_size=20),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    header = ("postal_code", "age", "x", "customer_id")
    csv.writer(buffer, quoting=quoting).writerows([header, *records])
    parsed_df = parse_exports(exports(spark, buffer.getvalue()), CUSTOMERS)
    expected = [
        (cust_id or None, age, code or None, None) for code, age, _, cust_id in records
    ]
    assert_rows(
        parsed_df.select("customer_id", "age", "postal_code", "reason"), expected
    )


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path):
    exports_df = exports(
        spark,
        'customer_id,age,postal_code\n007,25.0,01\na,31.5,1\n\nb,1\nc,2,5" x\nd,3,\n',
        "customer_id,postal_code\ne,1\n",
    )
    for _ in range(2):
        valid_df, quarantined_df = ingest_exports(exports_df, CUSTOMERS, str(tmp_path))
    assert_rows(
        valid_df.drop("file_name"),
        [("007", 25, "01"), ("c", 2, '5" x'), ("d", 3, None)],
    )
    expected_quarantined = [
        ("0.csv", 2, "a,31.5,1", "bad_value:age"),
        ("0.csv", 3, "b,1", "field_count"),
        ("1.csv", 1, "e,1", "missing_column:age"),
    ]
    assert_rows(quarantined_df, expected_quarantined)
