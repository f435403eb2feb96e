"""Aggregate expressions and helpers for pre-aggregated rows."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]


def share(name: str, *partition_cols: str) -> Column:
    """Divide a column by its total within ``partition_cols``, returning null if the total is 0.

    Intended for small, aggregated results, since each window partition runs in a single task.
    """
    return F.try_divide(
        F.col(name), F.sum(name).over(Window.partitionBy(*partition_cols))
    )
