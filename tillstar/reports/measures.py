"""The eight star schema measures, computed with arbitrary grouping and filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_columns
from tillstar.functions.dates import DATE_ATTRIBUTES, date_attributes
from tillstar.operators.joins import broadcast_if_small, lookup_join
from tillstar.schemas import CHANNEL, CUSTOMER
from tillstar.warehouse.filters import Between, Filters, matches_all_filters
from tillstar.warehouse.star import Star

MEASURES = {
    "total_sales": "the sum of prices",
    "units": "the number of units sold",
    "avg_price": "total_sales over units",
    "customers": "the exact number of distinct buyers",
    "sales_prior_year": "total_sales on the same dates one year earlier",
    "new_customers": "buyers whose first purchase of any kind falls on the row's dates",
    "returning_customers": "customers minus new_customers",
    "retention_rate": "returning_customers over customers",
}
BASE_MEASURES = ("total_sales", "units", "avg_price")
LOYALTY_MEASURES = (
    "customers",
    "new_customers",
    "returning_customers",
    "retention_rate",
)

# Grouping by only these attributes yields at most two rows per customer per day, which limits skew.
_COARSE_GRAIN_ATTRIBUTES = {
    *DATE_ATTRIBUTES,
    *CHANNEL.schema.names,
    *CUSTOMER.schema.names,
}


def measure_columns(*names: str) -> list[Column]:
    """Return column expressions for the named measures, based on pre-aggregated sums and counts."""
    returning = F.col("customers") - F.col("new_customers")
    derived = {
        "avg_price": F.try_divide("total_sales", "units"),
        "returning_customers": returning,
        "retention_rate": F.try_divide(returning, "customers"),
    }
    return [
        derived[name].alias(name) if name in derived else F.col(name) for name in names
    ]


def evaluate_measures(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Compute the requested measures, grouped by the attributes in ``by``.

    Filters apply to the facts, with two exceptions: first purchase dates are computed over all
    facts, and prior-year dates are derived from the selected dates, so filtering on a year does
    not exclude the previous one. ``sales_prior_year`` also adds rows for groups that only have
    prior-year sales, for dates in ``calendar`` (the star's date dimension by default).
    """
    unknown = [name for name in measures if name not in MEASURES]
    if unknown:
        raise ValueError(
            f"unknown measures {unknown}; choose from {', '.join(MEASURES)}"
        )
    where = where or {}

    if any(name in LOYALTY_MEASURES for name in measures):
        buyers = star.totals(*by, "customer_key", where=where)
        agg_exprs = [
            *sum_columns("total_sales", "units"),
            F.count("*").alias("customers"),
        ]
        if any(name in LOYALTY_MEASURES[1:] for name in measures):
            first_purchases = get_first_purchase_dates(star, "customer_key")
            buyers = lookup_join(
                buyers,
                first_purchases,
                "customer_key",
                balanced=_COARSE_GRAIN_ATTRIBUTES.issuperset(by),
            )
            agg_exprs.append(
                F.count_if(_is_new_customer(by, where)).alias("new_customers")
            )
        aggregated = buyers.groupBy(*by).agg(*agg_exprs)
    else:
        aggregated = star.totals(*by, where=where)

    if "sales_prior_year" in measures:
        prior_sales = _get_prior_year_sales(
            star, by, where, star.calendar() if calendar is None else calendar
        )
        combined = aggregated.unionByName(prior_sales, allowMissingColumns=True)
        aggregated = combined.groupBy(*by).agg(
            *sum_columns(*(name for name in combined.columns if name not in by))
        )
    zero_fill_columns = [
        name for name in ("units", *LOYALTY_MEASURES) if name in aggregated.columns
    ]
    return aggregated.fillna(0, zero_fill_columns).select(
        *by, *measure_columns(*measures)
    )


def aggregate_grouping_sets(
    star: Star, attributes: Sequence[str], grouping_sets: Sequence[Column]
) -> DataFrame:
    """Compute base measures and exact distinct buyers for several grouping sets in one fact scan.

    Each grouping set is a struct of grouping columns derived from ``attributes``. To count
    distinct buyers, Spark's native grouping sets would shuffle one copy of each row per set.
    Here the facts are partitioned by buyer first, so the exploded rows are aggregated locally.
    """
    exploded = star.facts_by_buyer(*attributes, "price", "quantity").select(
        "buyer",
        "lane",
        F.col("price").alias("total_sales"),
        F.col("quantity").alias("units"),
        F.inline(F.array(*grouping_sets)),
    )
    group_columns = exploded.columns[4:]
    # Salted buyers (lane > 0) keep their key until their partial sums merge, so each counts once.
    salted_buyer = F.when(F.col("lane") > 0, F.col("buyer")).alias("split_buyer")
    customer_count = F.when(F.isnull("split_buyer"), F.col("buyers")).otherwise(1)
    return (
        exploded.groupBy(*group_columns, "buyer", "lane")
        .agg(*sum_columns("total_sales", "units"))
        .groupBy(*group_columns, salted_buyer)
        .agg(*sum_columns("total_sales", "units"), F.count("*").alias("buyers"))
        .groupBy(*group_columns)
        .agg(
            *sum_columns("total_sales", "units"),
            F.sum(customer_count).alias("customers"),
        )
        .select(*group_columns, *measure_columns(*BASE_MEASURES, "customers"))
    )


def get_first_purchase_dates(star: Star, customer_column: str) -> DataFrame:
    """Return each buyer's ``first_date``, keyed by ``customer_key`` or ``customer_id``."""
    return star.aggregate([customer_column], first_date=(F.min, "full_date"))


def _date_filter_columns(day: Column, where: Filters) -> dict[str, Column]:
    return {
        name: DATE_ATTRIBUTES[name](day) for name in where if name in DATE_ATTRIBUTES
    }


def _is_new_customer(by: Sequence[str], where: Filters) -> Column:
    """Return whether ``first_date`` matches the date filters and falls in the row's period."""
    first_date = F.col("first_date")
    condition = matches_all_filters(_date_filter_columns(first_date, where), where)
    for name in by:
        if name in DATE_ATTRIBUTES:
            condition &= DATE_ATTRIBUTES[name](first_date) == F.col(name)
    return condition


def _get_prior_year_sales(
    star: Star, by: Sequence[str], where: Filters, calendar: DataFrame
) -> DataFrame:
    """Return daily prior-year sales, mapped to the reporting periods they are compared with."""
    day = F.col("_day")
    period_columns = [name for name in by if name in DATE_ATTRIBUTES]
    non_date_columns = [name for name in by if name not in DATE_ATTRIBUTES]
    days = calendar.select(F.col("full_date").alias("_day"))
    is_selected = matches_all_filters(_date_filter_columns(day, where), where)
    days = days.where(is_selected).select(day, *date_attributes(day, *period_columns))

    # 29 February maps to 28 February of the prior year. Conversely, a multi-day period that runs
    # through the end of February includes the prior year's leap day.
    prior_date = F.add_months(day, -12)
    is_consecutive = F.lag(day).over(
        Window.partitionBy(*period_columns).orderBy(day)
    ) == F.date_sub(day, 1)
    prior_month_end = F.when(
        is_consecutive & (day == F.last_day(day)), F.last_day(prior_date)
    )
    date_mapping = (
        days.withColumn("_prior", F.array_compact(F.array(prior_date, prior_month_end)))
        .select(*period_columns, F.explode("_prior").alias("_prior"))
        .distinct()
    )

    min_date, max_date = date_mapping.agg(F.min("_prior"), F.max("_prior")).first()
    non_date_filters = {
        name: value for name, value in where.items() if name not in DATE_ATTRIBUTES
    }
    daily_sales = star.totals(
        "full_date",
        *non_date_columns,
        where={**non_date_filters, "full_date": Between(min_date, max_date)},
    )
    return (
        daily_sales.withColumnRenamed("full_date", "_prior")
        .join(broadcast_if_small(date_mapping), "_prior")
        .select(*by, F.col("total_sales").alias("sales_prior_year"))
    )
