"""Approximate aggregations with known error, for when exact results are too expensive."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_columns
from tillstar.functions.dates import date_attributes, month_key
from tillstar.operators.sampling import mark_sample
from tillstar.warehouse.star import Star

# 2^14 registers: about 8 KB per sketch, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14
SKETCH_LEVELS = {
    "month_channel": ["year", "month", "channel_name"],
    "month": ["year", "month"],
    "year": ["year"],
    "all": [],
}

QUANTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def buyer_sketches(star: Star) -> DataFrame:
    """Return exact units and a HyperLogLog sketch of buyers per month and channel.

    Hashing business keys instead of surrogate keys keeps sketches from different loads mergeable.
    """
    sketches_df = (
        star.facts("month_start", "channel_name", "customer_id")
        .groupBy("month_start", "channel_name")
        .agg(
            F.count("*").alias("units"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_PRECISION).alias(
                "buyers"
            ),
        )
    )
    period_columns = date_attributes("month_start", "year", "month")
    return sketches_df.select(*period_columns, "channel_name", "units", "buyers")


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers at each of ``SKETCH_LEVELS`` without scanning the fact table."""
    columns = SKETCH_LEVELS["month_channel"]
    level_name = F.coalesce(
        *(
            F.when(F.grouping_id() == 2 ** (len(columns) - len(grouping_set)) - 1, name)
            for name, grouping_set in SKETCH_LEVELS.items()
        )
    )
    merged_df = sketches_df.groupingSets(list(SKETCH_LEVELS.values()), *columns).agg(
        level_name.alias("level_name"),
        *sum_columns("units"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("estimated_customers"),
    )
    return merged_df.select("level_name", *columns, "units", "estimated_customers")


def price_quantiles(star: Star, by: Sequence[str]) -> DataFrame:
    """Return the exact minimum and maximum price and approximate ``QUANTILES`` for each group."""
    approx_quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped_df = (
        star.facts(*by, "price")
        .groupBy(*by)
        .agg(
            F.count("*").alias("units"),
            F.min("price").alias("min_price"),
            approx_quantiles.alias("found"),
            F.max("price").alias("max_price"),
        )
    )
    quantile_columns = (
        F.col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return grouped_df.select(*by, "units", "min_price", *quantile_columns, "max_price")


def approx_heavy_hitters(star: Star, min_share: float = 0.002) -> DataFrame:
    """Return all articles with at least ``min_share`` of a channel's units, and none below half that.

    The error of a frequent-items sketch with k counters is at most 3.5 / k of the units, which is
    kept under a quarter of ``min_share``. Only one sketch per task and channel is shuffled.
    """
    cutoff = 0.75 * min_share
    top_articles = F.call_function(
        "approx_top_k",
        F.col("article_id"),
        F.lit(ceil(2 / min_share)),
        F.lit(ceil(16 / min_share)),
    )
    channels_df = (
        star.facts("channel_name", "article_id")
        .groupBy("channel_name")
        .agg(top_articles.alias("leaders"), F.count("*").alias("channel_units"))
    )
    return channels_df.select(
        "channel_name",
        F.inline("leaders").alias("article_id", "estimated_units"),
        "channel_units",
    ).where(F.col("estimated_units") >= cutoff * F.col("channel_units"))


def estimate_monthly_sales(
    star: Star, fraction: float = 0.10, seed: int = 42
) -> DataFrame:
    """Estimate monthly sales and their standard error from a random sample of the facts.

    Uses the Horvitz-Thompson estimators of a total and its variance under Bernoulli sampling.
    """
    # Facts with the same month and price are interchangeable here, so only their count is shuffled.
    facts_df = star.facts("month_start", "price")
    sampled_price = F.when(F.col("drawn"), F.col("price")).otherwise(0)
    variance = F.sum(sampled_price * sampled_price) * (1 - fraction) / fraction**2
    return (
        mark_sample(facts_df, fraction, seed)
        .groupBy(F.col("month_start").alias("month_key"))
        .agg(
            F.count_if("drawn").alias("sampled_units"),
            (F.sum(sampled_price) / fraction).alias("estimated_sales"),
            F.sqrt(variance).alias("standard_error"),
        )
        .withColumn("month_key", month_key(F.col("month_key")))
    )
