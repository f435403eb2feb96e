"""Basket statistics. A basket is one customer's purchases in one channel on one day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_key, month_start
from tillstar.operators.ordering import get_values_at_ranks
from tillstar.sources.scratch import materialize
from tillstar.warehouse.star import Star


def describe_baskets(star: Star) -> DataFrame:
    """Summarize basket count, size and value by month and channel.

    The median is exact. Spark's built-in median would collect a month's values in a single task.
    """
    group_cols = ["month_start", "channel_name"]
    baskets = materialize(
        star.totals("customer_key", "full_date", "channel_name").select(
            month_start(F.col("full_date")).alias("month_start"),
            "channel_name",
            F.col("total_sales").alias("value"),
            F.col("units").alias("size"),
        )
    )
    median_bounds = get_values_at_ranks(
        baskets,
        group_cols,
        "value",
        lambda n: [F.floor((n + 1) / 2), F.ceil((n + 1) / 2)],
    )
    stats = baskets.groupBy(*group_cols).agg(
        F.count("*").alias("baskets"),
        F.avg("size").alias("mean_size"),
        F.max("size").alias("max_size"),
        F.avg("value").alias("mean_value"),
        F.avg((F.col("size") == 1).cast("int")).alias("single_unit_share"),
    )
    return stats.join(median_bounds, group_cols).select(
        month_key(F.col("month_start")).alias("month_key"),
        "channel_name",
        "baskets",
        "mean_size",
        "max_size",
        "mean_value",
        ((F.col("values")[0] + F.col("values")[1]) / 2).alias("median_value"),
        "single_unit_share",
    )
