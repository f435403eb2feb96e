"""Parse CSV exports from branch systems into typed tables.

An export is a row of ``file_name``, ``dataset`` and ``content``. Each file has its own header,
with columns in any order. Malformed records are quarantined with a reason, so bad data from one
branch never blocks loading the others.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from tillstar import schemas
from tillstar.functions import csv_text
from tillstar.sources.tables import store


class Dataset(NamedTuple):
    """An export type, with its schema and whether integers may be formatted like 25.0."""

    name: str
    columns: StructType
    allow_point_zero: bool


TRANSACTIONS = Dataset("transactions", schemas.TRANSACTIONS, allow_point_zero=False)
ARTICLES = Dataset("articles", schemas.ARTICLES, allow_point_zero=True)
CUSTOMERS = Dataset("customers", schemas.CUSTOMERS, allow_point_zero=True)
DATASETS = {dataset.name: dataset for dataset in (TRANSACTIONS, ARTICLES, CUSTOMERS)}


class IngestResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def split_exports(exports: DataFrame) -> DataFrame:
    """Return one row per file, with arrays of its ``records`` and ``header`` column names."""
    records = csv_text.split_records(F.col("content")).alias("records")
    header = F.transform(csv_text.split_fields(F.get("records", 0)), csv_text.unquote)
    return exports.select("file_name", "dataset", records).withColumn("header", header)


def parse_exports(exports: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's files into one typed row per record, setting ``reason`` if malformed."""
    names = dataset.columns.names
    # Resolve column positions from the header once per file, before exploding the records.
    missing_cols = F.array_except(F.lit(names), "header")
    with_positions = split_exports(
        exports.where(F.col("dataset") == dataset.name)
    ).select(
        "file_name",
        "records",
        F.size("header").alias("width"),
        F.get(missing_cols, 0).alias("absent"),
        *(
            (F.array_position("header", name) - 1).cast("int").alias(name)
            for name in names
        ),
    )
    records = (
        with_positions.select("*", F.posexplode("records").alias("record_no", "record"))
        .where(F.col("record_no") > 0)
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .withColumns({name: csv_text.unquote(F.get("fields", name)) for name in names})
        .withColumns(
            {
                f"typed_{field.name}": _parse_field(field, dataset)
                for field in dataset.columns
            }
        )
    )
    reason = F.coalesce(
        F.concat(F.lit("missing_column:"), "absent"),
        F.when(F.size("fields") != F.col("width"), "field_count"),
        *(
            F.when(
                (F.col(name) != "") & F.col(f"typed_{name}").isNull(),
                f"bad_value:{name}",
            )
            for name in names
        ),
    )
    typed_cols = (F.col(f"typed_{name}").alias(name) for name in names)
    return records.select(
        "file_name", *typed_cols, "record_no", "record", reason.alias("reason")
    )


def _parse_field(field: StructField, dataset: Dataset) -> Column:
    text = F.col(field.name)
    if isinstance(field.dataType, IntegralType):
        return csv_text.parse_integer(text, field.dataType, dataset.allow_point_zero)
    if field.dataType == schemas.DOUBLE:
        return csv_text.parse_double(text)
    if field.dataType == schemas.DATE:
        return csv_text.parse_date(text)
    return F.nullif(text, F.lit(""))


def ingest_exports(
    exports: DataFrame, dataset: Dataset, output_dir: str
) -> IngestResult:
    """Parse a dataset in one pass and overwrite both partitions of ``<output_dir>/<dataset>``.

    ``outcome=accepted`` holds the typed records. ``outcome=quarantined`` holds the raw text of
    malformed records, with the file name, record number and rejection reason.
    """
    is_malformed = F.col("reason").isNotNull()
    parsed = parse_exports(exports, dataset).withColumns(
        {
            "record": F.when(is_malformed, F.col("record")),
            "outcome": F.when(is_malformed, "quarantined").otherwise("accepted"),
        }
    )
    stored = store(parsed, f"{output_dir}/{dataset.name}", partition_by="outcome")
    outcome = F.col("outcome")
    return IngestResult(
        stored.where(outcome == "accepted").select("file_name", *dataset.columns.names),
        stored.where(outcome == "quarantined").select(
            "file_name", "record_no", "record", "reason"
        ),
    )
