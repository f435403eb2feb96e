"""Input tables for tests. All data is synthetic, including the deliberately malformed CSV text."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.schemas import INPUT_TABLES

NAN, INFINITY = float("nan"), float("inf")

# Names that differ only in case, padding or Unicode form, and that sort differently by code
# point than by UTF-16 unit.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "tops",
    "Tops ",
    "Décor",
    "De\u0301cor",
    "\uff5e",
    "\U0001f9f5",
]
EDGE_CASE_TEXTS = [
    'a,"b"',
    "line\nbreak",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    '\\"',
    "#x",
    "null",
    "\0,",
]
EDGE_CASE_PRICES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -4.5,
    0.004,
    1.005,
    -2.675,
    99_999_999.996,
    1e9,
]


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each input table as three Parquet files. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            arrow_table = _to_arrow_table(tables.get(name, [])[part::3], schema)
            pq.write_table(arrow_table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)


def day(text: str) -> date:
    return date.fromisoformat(text)


def small_shop_tables() -> dict[str, list[tuple]]:
    """Return tables small enough to verify by hand, with eight valid and four invalid purchases."""
    return {
        "raw_articles": [
            (300, 30, 3, "Shoes", 1, "Black", "Footwear", "a"),
            (100, 10, 1, "Upper body", 1, "Black", "Jersey", "b"),
            (100, 10, 1, "Upper body", 1, "Black", "Jersey", "c"),
            (200, 20, 2, "Lower body", 2, "Blue", "Trousers", "d"),
            (400, 40, 4, "Accessories", 2, "Red", "Bags", "e"),
        ],
        "raw_customers": [
            ("001", 25, "01000"),
            ("002", None, "02000"),
            ("003", 41, "03000"),
            ("004", 67, "04000"),
        ],
        "raw_transactions": [
            (day("2019-02-28"), "001", 100, 10.0, 1),
            (day("2019-03-15"), "002", 200, 20.0, 2),
            (day("2020-02-28"), "001", 100, 12.0, 2),
            (day("2020-02-29"), "001", 300, 30.0, 2),
            (day("2020-03-01"), "003", 100, 5.0, 1),
            (day("2020-03-01"), "003", 100, 5.0, 1),
            (day("2020-03-20"), "002", 200, 25.0, 2),
            (day("2020-03-21"), "999", 100, 7.0, 1),
            (day("2020-03-22"), "001", 999, 8.0, 1),
            (day("2020-03-23"), "001", 100, 9.0, 3),
            (day("2020-03-24"), "001", 100, None, 1),
            (day("2020-08-31"), "003", 300, 40.0, 2),
        ],
    }


def edge_case_shop_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with all kinds of invalid data, skewed keys, many duplicates and huge orders."""
    rng = random.Random(seed)

    def maybe_edge_case(default, edge_cases: list):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def make_article(article_id: int | None) -> tuple:
        names = [
            maybe_edge_case(rng.choice(["Tops", "Legwear", "Knits"]), EDGE_CASE_NAMES)
            for _ in range(3)
        ]
        codes = [maybe_edge_case(rng.randrange(5), [None, -1]) for _ in range(3)]
        return article_id, codes[0], codes[1], names[0], codes[2], names[1], names[2]

    def make_customer(customer_id: str | None) -> tuple:
        age = maybe_edge_case(rng.randrange(16, 70), [None, -1, 0, 999])
        return (
            customer_id,
            age,
            maybe_edge_case(
                f"0{rng.randrange(3)}000", [None, "", " 1", *EDGE_CASE_TEXTS]
            ),
        )

    def make_purchase(start_date: date, num_days: int) -> tuple:
        return (
            maybe_edge_case(
                start_date + timedelta(rng.randrange(num_days)),
                [None, day("2020-02-29"), start_date],
            ),
            maybe_edge_case(
                rng.choice(customer_ids + ["walk-in"] * 20),
                [None, "", "C1", "c1 ", "late", "none"],
            ),
            maybe_edge_case(
                rng.choice(article_ids[:40] + article_ids[:1] * 20), [None, -5, 77, 78]
            ),
            maybe_edge_case(rng.choice([5.0, 9.99, 12.5, 19.95]), EDGE_CASE_PRICES),
            maybe_edge_case(rng.choice([1, 2, 2]), [None, 0, 3]),
        )

    def make_timestamp() -> datetime:
        offset = timedelta(days=rng.randrange(8) * 80, hours=rng.randrange(3))
        return datetime(2019, 1, 1) + offset

    article_ids = [2**33 + index for index in range(300)]
    customer_ids = ["", "007", "7", "walk-in", *(f"c{index}" for index in range(40))]
    articles = [
        (
            *make_article(article_id),
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice([*EDGE_CASE_TEXTS, "", 'x"\n' * 9000]),
        )
        for article_id in [*article_ids, *article_ids[:15], None, None]
    ]
    customers = [
        (*make_customer(customer_id), "gold", "")
        for customer_id in [*customer_ids, *customer_ids[:12], None, "idle"]
    ]

    transactions = [make_purchase(day("2018-09-15"), 740) for _ in range(1200)]
    transactions = [
        row for row in transactions if row[0] is None or f"{row[0]:%Y-%m}" != "2019-05"
    ]
    transactions += [(day("2020-04-01"), "walk-in", article_ids[0], 5.0, 1)] * 600
    for offset in range(4):
        bulk_order = rng.sample(article_ids, 140 + 20 * offset)
        transactions += [
            (day("2020-06-01") + timedelta(offset), f"c{offset}", n, 3.0, 2)
            for n in bulk_order
        ]
    for offset in range(240):
        basket = article_ids[100 + offset % 40 : 102 + offset % 40]
        purchase_date, customer_id = day("2019-06-01") + timedelta(offset), rng.choice(
            customer_ids
        )
        transactions += [
            (purchase_date, customer_id, article_id, 8.0, 2) for article_id in basket
        ]
    rng.shuffle(transactions)

    first_sent_at = datetime(2020, 9, 23)
    feed = [
        (
            index,
            first_sent_at + timedelta(hours=9 * index),
            *make_purchase(day("2020-08-20"), 150),
        )
        for index in range(300)
    ]
    feed += [
        (300, datetime(2020, 12, 1), day("2018-01-05"), "c1", article_ids[1], 2.0, 1)
    ] * 100
    feed += rng.sample(feed, 60)

    changed_articles = [
        make_article(rng.choice([*article_ids[:6], 77])) for _ in range(12)
    ]
    changed_customers = [
        make_customer(rng.choice([*customer_ids[:9], "late", "new"])) for _ in range(40)
    ]
    actions = ["correct", "correct", "return"]
    corrections = [
        (
            index,
            first_sent_at + timedelta(hours=11 * index),
            make_timestamp(),
            rng.choice([rng.randrange(320), rng.randrange(20), 5]),
            maybe_edge_case(rng.choice(actions), [None, "Return", ""]),
            *make_purchase(day("2020-08-20"), 500),
        )
        for index in range(250)
    ]
    return {
        "purchase_corrections": corrections + corrections[::4],
        "raw_transactions": transactions,
        "raw_articles": articles + articles[:5],
        "raw_customers": customers + customers[:5],
        "transaction_feed": feed,
        "article_updates": [
            (n, make_timestamp(), *rng.choice(changed_articles)) for n in range(90)
        ],
        "customer_updates": [
            (n, make_timestamp(), *row[:3])
            for n, row in enumerate([*changed_customers, customers[30]])
        ],
        "csv_exports": [
            (f"branch/{n}.csv", *export) for n, export in enumerate(EDGE_CASE_EXPORTS)
        ],
    }


EDGE_CASE_EXPORTS = [
    ("transactions", ""),
    ("transactions", "\ufeff"),
    ("transactions", "t_dat,customer_id,article_id,price,sales_channel_id,unused"),
    ("transactions", "t_dat,customer_id,article_id,price\n2020-01-01,a,1,1\n"),
    (
        "transactions",
        '\ufeff\r\n"price",note,t_dat,customer_id,article_id,sales_channel_id\r\n'
        '1.5,"a,\r\n""b""",2020-02-29,007,0012,1\r\n\r\n'
        "+.5e1,,2020-01-01 23:59:59, a ,-3,02\n"
        '5.,,,"",,\n'
        "1,,2019-02-29,a,1,1\n"
        "1,,2020-1-1,a,1,1\n"
        "1,,2020-01-01 25:00:00,a,1,1\n"
        "NaN,,2020-01-01,a,1,1\n"
        "1e999,,2020-01-01,a,1,1\n"
        "1d,,2020-01-01,a,1,1\n"
        " 1,,2020-01-01,a,1,1\n"
        '1,,2020-01-01,a,"1\n",1\n'
        "1,,2020-01-01,a,1.0,1\n"
        "1,,2020-01-01,a,9223372036854775808,1\n"
        "1,,2020-01-01,a,1,2147483648\n"
        "1,,2020-01-01,a,1\n"
        "1,,2020-01-01,a,1,1,\n"
        " \n"
        "2,,2020-01-02,b,9223372036854775807,-1",
    ),
    (
        "articles",
        "article_id,product_code,product_type_no,product_group_name,graphical_appearance_no,"
        "colour_group_name,garment_group_name,description\n"
        '001,2.0,-1,"Hats, Scarves",,De\u0301cor,back\\,"'
        + 'long ""text""\n' * 9000
        + '"\n'
        '2.0,3,4,"two\nlines",5,"""",  ,\n'
        "3,2.5,4,a,5,b,c,\n"
        "4,2.00,4,a,5,b,c,\n",
    ),
    (
        "customers",
        "postal_code,age,customer_id\n01000,25.0,007\n,999,\n1,31.5,a\n1,-1,b\n1,-1,b\n",
    ),
    ("customers", "Customer_id,age,postal_code\na,1,2\n"),
]
