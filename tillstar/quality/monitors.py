"""Monitors that report, but never correct, anomalies that pass constraints yet distort reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.series import fill_gaps
from tillstar.quality.constraints import find_orphan_keys
from tillstar.reports.products import regular_prices
from tillstar.schemas import STRING, Dimension
from tillstar.sources.scratch import materialize
from tillstar.warehouse.dimensions import deduplicate_by_business_key
from tillstar.warehouse.star import Star

# Significance threshold in standard deviations, each about sqrt(count) for purchase counts.
NOISE_THRESHOLD = 3


def find_volume_anomalies(star: Star, weeks: int = 8, factor: float = 2.0) -> DataFrame:
    """Find days when a channel's volume is zero, or ``factor`` times below or above its baseline.

    These indicate a lost or duplicated delivery. The baseline is the median for the same weekday
    over the nearest ``weeks`` with sales on either side. It is forward-filled on days without sales,
    so outages do not lower it. Weekdays that never have sales are not flagged.
    """
    day = F.col("full_date")
    units = F.col("units")
    baseline = F.col("usual_units")
    daily_units_df = star.totals("channel_name", "full_date").drop("total_sales")
    latest_date = F.max(day).over(Window.partitionBy())
    weekday_window = Window.partitionBy("channel_name", F.weekday(day))
    rolling_median = F.percentile(units, 0.5).over(
        weekday_window.orderBy(day).rowsBetween(-weeks, weeks)
    )
    baseline_df = daily_units_df.withColumn("usual_units", rolling_median)
    last_baseline = F.last(F.when(units > 0, baseline), ignorenulls=True)
    filled_baseline = F.coalesce(
        *(
            last_baseline.over(weekday_window.orderBy(order))
            for order in (day, day.desc())
        )
    )
    finding = (
        F.when(units == 0, "missing")
        .when(units * factor < baseline, "low")
        .when(units > baseline * factor, "high")
    )
    return (
        fill_gaps(baseline_df, "full_date", "day", ["channel_name"], until=latest_date)
        .withColumn("usual_units", filled_baseline)
        .where(
            finding.isNotNull()
            & (F.pow(units - baseline, 2) > NOISE_THRESHOLD**2 * (baseline + 1))
        )
        .withColumn("finding", finding)
    )


def find_price_outliers(star: Star, factor: float = 10.0) -> DataFrame:
    """Find non-positive prices and those ``factor`` times below or above the regular price."""
    price = F.col("price")
    regular_price = F.col("regular_price")
    price_points_df = materialize(
        star.totals("article_id", "price").drop("total_sales")
    )
    finding = (
        F.when(price <= 0, "not_positive")
        .when(price * factor < regular_price, "too_low")
        .when(price > regular_price * factor, "too_high")
    )
    regular_prices_df = regular_prices(price_points_df.where(price > 0), "article_id")
    joined_df = lookup_join(
        price_points_df, regular_prices_df, "article_id", how="left"
    )
    return joined_df.where(finding.isNotNull()).withColumn("finding", finding)


def find_misspelled_ids(
    purchases_df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Find orphan ids matching exactly one ``listed_id``, ignoring case, padding and leading zeros."""

    def normalize_id(name: str) -> Column:
        return F.regexp_replace(F.lower(F.trim(name)), r"\A0+([0-9]+)\z", "$1").alias(
            "plain"
        )

    lookup_df = (
        dimension_df.select(key)
        .distinct()
        .groupBy(normalize_id(key))
        .agg(F.min(key).alias("listed_id"), F.count("*").alias("candidates"))
        .where(F.col("candidates") == 1)
    )
    orphans_df = find_orphan_keys(purchases_df, key, dimension_df).select(
        "*", normalize_id("orphan_value")
    )
    return orphans_df.join(lookup_df, "plain").select(
        F.col("orphan_value").alias(key), "listed_id", "row_count"
    )


def find_spelling_variants(source_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Find values that differ from the most common spelling only in case, padding or Unicode form.

    Reports compare strings exactly, so each variant splits its ``members`` into a separate group.
    """
    string_columns = [
        name
        for name in dimension.attributes
        if dimension.columns[name].dataType == STRING
    ]
    spellings_df = (
        deduplicate_by_business_key(source_df, dimension)
        .unpivot([], string_columns, "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("members"))
    )
    variant_window = Window.partitionBy(
        "column_name", F.collate(F.trim("spelling"), "UNICODE_CI")
    )
    canonical = F.first("spelling").over(
        variant_window.orderBy(F.desc("members"), "spelling")
    )
    return spellings_df.withColumn("usual_spelling", canonical).where(
        "spelling != usual_spelling"
    )


def compute_delivery_delays(feed_df: DataFrame) -> DataFrame:
    """Count messages and redeliveries by the number of days between purchase and send date.

    ``share_so_far`` is the cumulative share of dated messages with at most this delay. It shows how
    long to wait for late-arriving data before treating a day's metrics as final.
    """
    delay = F.datediff(F.col("sent_at").cast("date"), "t_dat").alias("days_late")
    delays_df = (
        feed_df.groupBy("message_id", delay)
        .count()
        .groupBy("days_late")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
        )
    )
    dated_count = F.sum(F.when(F.col("days_late").isNotNull(), F.col("messages")))
    cumulative_share = dated_count.over(Window.orderBy("days_late")) / dated_count.over(
        Window.partitionBy()
    )
    return delays_df.withColumn("share_so_far", cumulative_share)
