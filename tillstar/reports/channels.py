"""Reports for the channel and calendar page: channel mix, seasonality and channel migration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import share, sum_columns
from tillstar.functions.dates import date_attributes, month_key
from tillstar.warehouse.dimensions import channel_name
from tillstar.warehouse.star import Star


def channel_shares(star: Star, period: str = "year") -> DataFrame:
    """Return each channel's share of sales and units per period; all-time rows have a null period."""
    totals_df = (
        star.totals(period, "channel_name")
        .groupingSets(
            [[period, "channel_name"], ["channel_name"]], period, "channel_name"
        )
        .agg(*sum_columns("total_sales", "units"))
    )
    return totals_df.withColumns(
        {
            "sales_share": share("total_sales", period),
            "unit_share": share("units", period),
        }
    )


def seasonality(star: Star, slot: str = "month") -> DataFrame:
    """Return mean sales and a seasonal index for each ``"month"`` or ISO ``"week"`` of the year.

    Each slot is averaged over the years in which it has sales, then indexed to the mean of all
    slots. Weeks are keyed by their Monday, so a week spanning a year boundary counts once.
    """
    period = {"month": "month_start", "week": "week_start"}[slot]
    mean_sales_df = (
        star.totals(period)
        .groupBy(*date_attributes(period, slot))
        .agg(F.count("*").alias("year_count"), F.avg("total_sales").alias("mean_sales"))
    )
    overall_mean = F.avg("mean_sales").over(Window.partitionBy())
    return mean_sales_df.withColumn(
        "seasonal_index", F.try_divide("mean_sales", overall_mean)
    )


def channel_moves(star: Star) -> DataFrame:
    """Count buyers by channel segment transition from one active month to the next."""
    segment = F.when(F.count("*") > 1, "Both").otherwise(
        channel_name(F.min("channel_key"))
    )
    segments_df = (
        star.totals("customer_key", "month_start", "channel_key")
        # Repartition by customer so the aggregation and the following window share one shuffle.
        .repartition("customer_key")
        .groupBy("customer_key", "month_start")
        .agg(segment.alias("to_habit"))
    )
    previous_segment = F.lag("to_habit").over(
        Window.partitionBy("customer_key").orderBy("month_start")
    )
    transitions_df = (
        segments_df.withColumn("from_habit", previous_segment)
        .where(F.col("from_habit").isNotNull())
        .groupBy("month_start", "from_habit", "to_habit")
        .agg(F.count("*").alias("customers"))
    )
    return transitions_df.select(
        month_key(F.col("month_start")).alias("month_key"),
        "from_habit",
        "to_habit",
        "customers",
        share("customers", "month_start", "from_habit").alias("move_share"),
    )
