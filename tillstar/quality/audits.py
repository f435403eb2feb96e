"""Load audits: row counts, source reconciliation, rounding drift and subset representativeness."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import share
from tillstar.functions.dates import month_key, month_start
from tillstar.functions.money import PRICE_TOTAL_TYPE, to_decimal_price
from tillstar.sources.tables import RawTables
from tillstar.warehouse.facts import add_rejection_reason
from tillstar.warehouse.star import RawStar, Star


def count_load_rows(raw: RawTables) -> DataFrame:
    """Count rows read, loaded and dropped per month (or ``undated``), always adding a ``total``."""
    month = F.col("month_start")
    monthly_df = (
        add_rejection_reason(raw)
        .groupBy(month_start(F.col("t_dat")).alias("month_start"))
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
            F.count("reason").alias("rows_dropped"),
        )
    )
    count_columns = ["rows_read", "rows_loaded", "rows_dropped"]
    running_total = F.sum(F.when(month.isNotNull(), F.col("rows_loaded"))).over(
        Window.orderBy(month)
    )
    detail_df = monthly_df.select(
        F.coalesce(month_key(month), F.lit("undated")).alias("month_key"),
        *count_columns,
        running_total.alias("loaded_so_far"),
    )
    total_df = monthly_df.agg(
        F.lit("total").alias("month_key"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns),
    )
    return detail_df.unionByName(total_df, allowMissingColumns=True).orderBy(
        "month_key"
    )


def reconcile(stored: Star, source: RawTables) -> DataFrame:
    """Compare monthly units and sales in a warehouse and its source; ``in_step`` flags a match.

    Each month's checksum is a sum of row hashes, which catches errors that cancel out in the totals
    without a row-level join. A mismatched month needs reloading.
    """

    def checksum(*columns: str) -> Column:
        return F.sum(F.xxhash64(*columns).cast("decimal(28, 0)"))

    def aggregate_by_month(star: Star, prefix: str) -> DataFrame:
        metrics_df = star.aggregate(
            ["month_key"],
            units=(F.sum, "quantity"),
            sales=(F.sum, "price"),
            checksum=(
                checksum,
                "full_date",
                "customer_id",
                "article_id",
                "channel_key",
                "price",
            ),
        )
        return metrics_df.toDF(
            "month_key", *(f"{prefix}_{name}" for name in metrics_df.columns[1:])
        )

    return (
        aggregate_by_month(stored, "stored")
        .join(aggregate_by_month(RawStar(source), "source"), "month_key", "full")
        .fillna(0, ["stored_units", "source_units"])
        .withColumn("in_step", F.equal_null("stored_checksum", "source_checksum"))
        .drop("stored_checksum", "source_checksum")
    )


def compute_rounding_drift(star: Star) -> DataFrame:
    """Compare monthly sales from double prices with sales from prices rounded to cents.

    Prices that overflow the two-decimal column are counted only in ``overflow_units``.
    """
    price = F.col("price")
    decimal_price = F.col("stored")
    return (
        star.facts("month_start", "price")
        .withColumn("stored", to_decimal_price(price))
        .groupBy("month_start")
        .agg(
            month_key(F.col("month_start")).alias("month_key"),
            F.count(decimal_price).alias("units"),
            F.sum(F.when(decimal_price.isNotNull(), price)).alias("double_sales"),
            F.sum(decimal_price).cast(PRICE_TOTAL_TYPE).alias("cent_sales"),
            F.count_if(decimal_price.cast("double") != price).alias("changed_units"),
            F.count_if((decimal_price == 0) & (price != 0)).alias("zeroed_units"),
            F.count_if(decimal_price.isNull()).alias("overflow_units"),
        )
        .drop("month_start")
    )


def compute_representativeness(star: Star, start: date, end: date) -> DataFrame:
    """Measure how well a date range represents the full history, per product group and channel.

    Shares are based on units. Coverage is the fraction of distinct articles sold, or of distinct
    buyers, that appear in the range.
    """
    group_columns = ["product_group_name", "channel_name"]
    facts_df = star.facts(*group_columns, "article_key", "customer_key", "full_date")
    in_range = F.col("full_date").between(start, end)
    key_counts_df = facts_df.groupingSets(
        [[*group_columns, "article_key"], [*group_columns, "customer_key"]],
        *group_columns,
        "article_key",
        "customer_key",
    ).agg(F.count("*").alias("units"), F.count_if(in_range).alias("kept"))

    def sum_units(name: str) -> Column:
        return F.sum(F.when(F.col("article_key").isNotNull(), F.col(name)))

    def compute_coverage(key: str) -> Column:
        return F.count(F.when(F.col("kept") > 0, F.col(key))) / F.count(key)

    grouped_df = key_counts_df.groupBy(*group_columns).agg(
        sum_units("units").alias("full_units"),
        sum_units("kept").alias("subset_units"),
        compute_coverage("article_key").alias("article_coverage"),
        compute_coverage("customer_key").alias("customer_coverage"),
    )
    return grouped_df.select(
        *group_columns,
        "full_units",
        "subset_units",
        share("full_units").alias("full_share"),
        share("subset_units").alias("subset_share"),
        "article_coverage",
        "customer_coverage",
    )
