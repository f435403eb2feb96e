"""Parquet I/O for input tables in a data folder and output tables partitioned by month."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.frames import create_empty_df
from tillstar.schemas import INPUT_TABLES, STRING, struct
from tillstar.sources import files

# Override session defaults so an overwrite replaces all partitions and writes a _SUCCESS marker.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
# Spark only splits very large partitions. Salting also parallelizes writes of medium-sized months.
WRITE_BUCKETS_PER_MONTH = 4


class RawTables(NamedTuple):
    """Raw transactions and the article and customer tables they reference."""

    transactions: DataFrame
    articles: DataFrame
    customers: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(
        *(read_table(spark, data_dir, f"raw_{name}") for name in RawTables._fields)
    )


def cluster_by_month(df: DataFrame) -> DataFrame:
    """Rebalance rows for writing, coalescing small months and splitting large ones across tasks."""
    salted_df = df.withColumn("_lane", F.spark_partition_id() % WRITE_BUCKETS_PER_MONTH)
    return salted_df.hint("rebalance", "month_key", "_lane").drop("_lane")


def store(
    rows: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.options(**WRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table's last write completed, based on its ``_SUCCESS`` marker."""
    return files.exists(spark, f"{path}/_SUCCESS")


def store_by_month(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table using :func:`store`, partitioned by ``month_key``."""
    return store(cluster_by_month(rows), path, partition_by="month_key")


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if the path does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_by_month(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a month-partitioned table, with ``month_key`` as the last column."""
    return read_if_present(spark, path, struct(*schema, month_key=STRING))
