"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.shop import create_df
from tillstar.llm.definitions import read_reference_sql
from tillstar.llm.tables import SCHEMAS, table_path

# Intermediate and output column names that may collide with input columns.
CONFLICTING_COLUMNS = """key score locator _metadata fingerprint copies copy size start ids label spans anchors
    removed lines weight origin leader payload passed_0 _word _bits _salt _lane""".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 9) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "del",
        "é",
        "fin",
        "ga",
        "hu",
        "is",
        "lo",
        "men",
        "ta",
        "ur",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long text, and duplicate text, rows and IDs."""
    base_text = generate_text(1, 400)
    long_text = generate_text(2, 60_000)
    texts = [
        base_text,
        base_text.replace("an", "AN"),
        base_text.replace("é", "É"),
        base_text + " postscript",
        None,
        "",
        " \t\r\n\n\n\n\x0b",
        "word",
        "Two words",
        "no break \U0001f9f5 é \0 İ K <|endoftext|> it's  done \n",
        "x" * 30_000,
        long_text,
        f"{generate_text(3, 40)}\n{long_text[: long_text.index(chr(10), 900)]}\n{generate_text(4, 20)}",
        *(generate_text(seed, 7 * seed) for seed in range(10, 40)),
        *[generate_text(5, 50)] * 25,
    ]
    sources = ["web", "web", "Books", "", None, "～", "\U0001f9f5"]
    rows = [
        (3 * i - 5, text, None, sources[i % 7], len(text or ""))
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        *rows[7:9],
        rows[20],
        (rows[21][0], generate_text(6, 30), "en", "web", 0),
        (None, generate_text(7, 30), "en", "web", None),
        (None, base_text, "en", "web", None),
        (None, None, None, None, None),
        (2**62, generate_text(8, 30), "en", "tiny", None),
    ]


def edge_case_pages() -> list[tuple]:
    page = f"<html>{generate_text(1, 60)}</html>"
    # The page body contains what looks like a WARC record boundary.
    nested = f"{page}\r\n\r\n\r\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n\0\r\n"
    bodies = [
        None,
        "",
        "",
        "é" * 50,
        "é" * 50,
        "a" * 99,
        "a" * 99,
        nested,
        nested,
        page * 2000,
    ]
    rows = [(10 + i, f"https://example.org/{i}", html) for i, html in enumerate(bodies)]
    duplicates = [(90 - i, "https://example.org/copy", page) for i in range(40)]
    return [
        *rows,
        *duplicates,
        duplicates[-1],
        (None, None, page),
        (-1, "a\r\nWARC-Type: revisit", "\r\n"),
    ]


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    """Write each corpus table as three Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        arrow_table = create_df(spark, tables.get(name, []), schema).toArrow()
        for part in range(3):
            indices = pa.array(range(part, len(arrow_table), 3), pa.int64())
            pq.write_table(arrow_table.take(indices), path / f"part {part}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_matches_definition(spark: SparkSession, query, data_dir: str) -> None:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.register(name, pq.read_table(table_path(data_dir, name)))
    expected = spark.createDataFrame(
        pa.table(connection.sql(read_reference_sql(query)))
    )
    actual = query(spark, data_dir)
    assert actual.dtypes == expected.dtypes
    assert_rows(actual, expected)
