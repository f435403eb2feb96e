"""Reports for the customer page: demographics, retention and customer value.

Facts are pre-aggregated by customer and day or month before any per-customer window to limit
skew. Even an account with a third of all purchases then has at most one row per calendar day.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import share, sum_columns
from tillstar.functions.dates import (
    date_attributes,
    month_key,
    month_start,
    months_apart,
)
from tillstar.functions.money import round_for_comparison
from tillstar.operators.ordering import get_values_at_ranks
from tillstar.operators.series import fill_gaps
from tillstar.reports.measures import (
    LOYALTY_MEASURES,
    get_first_purchase_dates,
    measure_columns,
)
from tillstar.sources.scratch import materialize
from tillstar.warehouse.star import Star

RFM_SCORE_LEVELS = 5


def age_band(age: Column, width: int = 10) -> Column:
    """Round an age down to a multiple of ``width``."""
    return F.floor(age / width) * width


def age_distribution(star: Star, width: int = 10) -> DataFrame:
    """Return buyer count, buyer share and sales per age band. Null ages form their own band."""
    bands_df = (
        star.totals("customer_key", "age")
        .groupBy(age_band(F.col("age"), width).alias("age_band"))
        .agg(F.count("*").alias("customers"), *sum_columns("total_sales", "units"))
    )
    return bands_df.select(
        F.col("age_band").try_cast("int"),
        "customers",
        share("customers").alias("customer_share"),
        "total_sales",
        "units",
    )


def first_purchases(star: Star) -> DataFrame:
    """Return each buyer's first purchase date and the start of that month."""
    first_dates_df = get_first_purchase_dates(star, "customer_id")
    return first_dates_df.withColumn("first_month", month_start(F.col("first_date")))


def count_new_and_returning(
    buyers_df: DataFrame, by: Sequence[str | Column]
) -> DataFrame:
    """Compute the loyalty measures from one row per group and buyer with an ``is_new`` flag."""
    counts_df = buyers_df.groupBy(*by).agg(
        F.count("*").alias("customers"), F.count_if("is_new").alias("new_customers")
    )
    return counts_df.select(
        *counts_df.columns[: len(by)], *measure_columns(*LOYALTY_MEASURES)
    )


def new_and_returning(
    star: Star, grain: str = "month", by: Sequence[str] = ()
) -> DataFrame:
    """Count new and returning buyers per ``"month"`` or ``"year"``.

    A customer's first period is determined from all of their facts, regardless of ``by``.
    """
    period, period_columns = {
        "month": ("month_start", date_attributes("month_start", "year", "month")),
        "year": ("year", ["year"]),
    }[grain]
    is_new = F.col(period) == F.min(period).over(Window.partitionBy("customer_key"))
    buyers_df = star.totals("customer_key", period, *by).withColumn("is_new", is_new)
    return count_new_and_returning(buyers_df, [*period_columns, *by])


def _aggregate_cohort_months(star: Star) -> DataFrame:
    """Aggregate buyers and sales by first-purchase month and purchase month."""
    cohort_month = F.min("month_start").over(Window.partitionBy("customer_key"))
    return (
        star.totals("customer_key", "month_start")
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month_start")
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("total_sales").alias("month_sales"),
        )
    )


def _add_cohort_age_and_size(monthly_df: DataFrame) -> DataFrame:
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohort_age = months_apart(F.col("cohort_month"), F.col("month_start"))
    return monthly_df.withColumns(
        {"months_since": cohort_age, "cohort_size": cohort_size}
    )


def cohort_retention(star: Star) -> DataFrame:
    """Return monthly retention for each first-purchase cohort."""
    return _add_cohort_age_and_size(_aggregate_cohort_months(star)).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("active_share"),
    )


def cohort_lifetime_value(star: Star) -> DataFrame:
    """Return each cohort's cumulative sales per acquired customer, through the latest month."""
    latest_month = F.max("month_start").over(Window.partitionBy())
    monthly_df = fill_gaps(
        _aggregate_cohort_months(star),
        "month_start",
        "month",
        ["cohort_month"],
        until=latest_month,
    )
    cumulative_sales = F.sum("month_sales").over(
        Window.partitionBy("cohort_month").orderBy("month_start")
    )
    return _add_cohort_age_and_size(monthly_df).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "month_sales",
        cumulative_sales.alias("cumulative_sales"),
        (cumulative_sales / F.col("cohort_size")).alias("value_per_customer"),
    )


def monthly_customer_flows(star: Star) -> DataFrame:
    """Count each month's new, retained and reactivated buyers, and prior-month buyers who lapsed."""
    month = F.col("month_start")
    previous_active_month = F.lag(month).over(
        Window.partitionBy("customer_key").orderBy(month)
    )
    monthly_df = (
        star.totals("customer_key", "month_start")
        .withColumn("previous", previous_active_month)
        .groupBy(month)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("previous").isNull()).alias("new_customers"),
            F.count_if(F.add_months("previous", 1) == month).alias("retained"),
        )
    )
    customers = F.col("customers")
    retained = F.col("retained")
    return fill_gaps(monthly_df, "month_start", "month").select(
        month_key(month).alias("month_key"),
        customers,
        "new_customers",
        retained,
        (customers - F.col("new_customers") - retained).alias("reactivated"),
        (F.lag(customers, default=0).over(Window.orderBy(month)) - retained).alias(
            "lapsed"
        ),
    )


def rolling_buyers(star: Star, window_sizes: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Return daily exact distinct buyers for each trailing window, and sales for the longest.

    A buyer enters the count on a first purchase or after a gap longer than the window, and exits
    once a full window passes without a purchase. This needs one row per buyer and day, instead of
    exploding each purchase into every window that contains it.
    """
    day = F.col("full_date")
    customer_window = Window.partitionBy("customer_key").orderBy(day)
    gaps_df = star.totals("customer_key", "full_date").withColumns(
        {
            "since": F.datediff(day, F.lag(day).over(customer_window)),
            "until": F.datediff(F.lead(day).over(customer_window), day),
        }
    )
    entry_exit_counts = (
        F.count_if(F.col(gap).isNull() | (F.col(gap) > size)).alias(
            f"{direction}_{size}"
        )
        for size in window_sizes
        for direction, gap in (("in", "since"), ("out", "until"))
    )
    daily_df = fill_gaps(
        gaps_df.groupBy(day).agg(*sum_columns("total_sales"), *entry_exit_counts),
        "full_date",
        "day",
    )

    def sum_over_rows(name: str, lower: int, upper: int) -> Column:
        return F.coalesce(
            F.sum(name).over(Window.orderBy(day).rowsBetween(lower, upper)), F.lit(0)
        )

    start = Window.unboundedPreceding
    max_size = max(window_sizes)
    buyer_counts = {
        f"customers_{size}d": sum_over_rows(f"in_{size}", start, 0)
        - sum_over_rows(f"out_{size}", start, -size)
        for size in window_sizes
    }
    metrics = {
        **buyer_counts,
        f"sales_{max_size}d": sum_over_rows("total_sales", 1 - max_size, 0),
    }
    return daily_df.select(
        day, *(metric.alias(name) for name, metric in metrics.items())
    )


def rfm_scores(star: Star) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by quintile.

    A score is 1 plus the number of exact quintile boundaries the metric strictly exceeds, so ties
    get equal scores and buyers do not need to be ranked.
    """
    buyers_df = materialize(
        star.totals("customer_id", "full_date")
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("full_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            round_for_comparison(F.sum("total_sales")).alias("monetary"),
        )
    )
    metrics_df = buyers_df.unpivot(
        [], ["last_day", "frequency", "monetary"], "figure", "value"
    )
    levels = range(1, RFM_SCORE_LEVELS + 1)
    quintiles_df = get_values_at_ranks(
        metrics_df,
        ["figure"],
        "value",
        lambda n: [F.ceil(n * k / RFM_SCORE_LEVELS) for k in levels],
    )
    bounds = defaultdict(lambda: [0], quintiles_df.collect())

    def score(metric: str) -> Column:
        return sum(
            ((F.col(metric) > bound).cast("int") for bound in bounds[metric]), F.lit(1)
        )

    return buyers_df.select(
        "customer_id",
        (int(bounds["last_day"][-1]) - F.col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        score("last_day").alias("r_score"),
        score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )


def purchase_days(star: Star) -> DataFrame:
    """Return each customer's purchase dates, with days since the last one and repurchased units."""
    day = F.col("full_date")
    first_purchase_date = F.min(day).over(
        Window.partitionBy("customer_id", "article_key")
    )
    daily_df = (
        star.totals("customer_id", "article_key", "full_date")
        .withColumn(
            "repeat_units",
            F.when(day > first_purchase_date, F.col("units")).otherwise(0),
        )
        .groupBy("customer_id", day)
        .agg(*sum_columns("total_sales", "units", "repeat_units"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    return daily_df.select(
        "customer_id",
        day.alias("purchase_date"),
        F.row_number().over(customer_window).alias("visit_no"),
        F.datediff(day, F.lag(day).over(customer_window)).alias("gap_days"),
        "total_sales",
        "units",
        "repeat_units",
    )
