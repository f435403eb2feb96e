"""Ingestion queries over the ``csv_exports`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.ingest.exports import (
    ARTICLES,
    CUSTOMERS,
    TRANSACTIONS,
    Dataset,
    ingest_exports,
)
from tillstar.ingest.profile import profile_columns
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import read_table


def _ingest_accepted_records(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    exports = read_table(spark, data_dir, "csv_exports")
    return ingest_exports(exports, dataset, new_scratch_path(spark, "ingest")).accepted


def ingest_transaction_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction exports into a typed table and quarantine malformed records."""
    return _ingest_accepted_records(spark, data_dir, TRANSACTIONS)


def ingest_article_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse article exports into a typed table, handling quoted multi-line fields."""
    return _ingest_accepted_records(spark, data_dir, ARTICLES)


def ingest_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer exports, preserving leading zeros and accepting ages formatted as floats."""
    return _ingest_accepted_records(spark, data_dir, CUSTOMERS)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported column's type and count values that would lose leading zeros."""
    return profile_columns(read_table(spark, data_dir, "csv_exports"))
