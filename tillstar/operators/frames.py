"""DataFrame utility functions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the task count for about ``rows_per_task`` rows each, and at least one per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(ceil(df.count() / rows_per_task), cores)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).to(schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_max_row_per_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the maximum row per key, comparing non-key columns left to right with nulls lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    max_rows = df.groupBy(*key_cols).agg(
        F.max(F.struct(*value_cols)).alias("_greatest")
    )
    return max_rows.select(*key_cols, "_greatest.*")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``a``, ``b``) in both directions, preserving its other columns."""
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(
        F.inline(directions),
        *(name for name in edges.columns if name not in ("a", "b"))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]
