"""Reports for the overview page: KPIs, monthly trends, year-over-year comparisons and subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import date_attributes, month_key
from tillstar.operators.series import fill_gaps
from tillstar.reports.measures import (
    BASE_MEASURES,
    evaluate_measures,
    aggregate_grouping_sets,
)
from tillstar.warehouse.star import Star


def headline_figures(star: Star) -> DataFrame:
    """Return one row of KPIs: sales, units, average price, buyers and registered customers."""
    registered_count = star.register().agg(F.count_distinct("customer_id")).scalar()
    return evaluate_measures(star, [*BASE_MEASURES, "customers"]).withColumn(
        "registered_customers", registered_count
    )


def monthly(star: Star, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute measures grouped by calendar year, month and the attributes in ``by``."""
    monthly_measures = evaluate_measures(star, measures, ["month_start", *by])
    return monthly_measures.select(
        *date_attributes("month_start", "year", "month", "month_name"), *by, *measures
    )


def year_over_year(star: Star, attribute: str = "channel_name") -> DataFrame:
    """Compare monthly sales with the prior year, per attribute value and overall ("All").

    Each month is emitted under its own date and again 12 months later, so months without sales
    cannot misalign the comparison. The report ends with the year of the latest sale.
    """
    month = F.col("month_start")
    sales = F.col("total_sales")
    label = F.when(F.col("is_all"), "All").otherwise(F.col(attribute).cast("string"))
    monthly_sales = (
        star.totals("month_start", attribute)
        .withColumn("last_year", F.max(F.year(month)).over(Window.partitionBy()))
        .withColumn("is_prior", F.explode(F.lit([False, True])))
        .withColumn("is_all", F.explode(F.lit([False, True])))
        .withColumn(
            "month_start",
            F.add_months(month, F.when(F.col("is_prior"), 12).otherwise(0)),
        )
        .withColumn(attribute, label)
        .where(F.year(month) <= F.col("last_year"))
    )
    comparison = monthly_sales.groupBy(month, "is_all", attribute).agg(
        F.sum(F.when(~F.col("is_prior"), sales)).alias("total_sales"),
        F.sum(F.when(F.col("is_prior"), sales)).alias("sales_prior_year"),
    )
    change = sales - F.col("sales_prior_year")
    return comparison.select(
        *date_attributes(month, "year", "month"),
        attribute,
        "total_sales",
        "sales_prior_year",
        change.alias("sales_change"),
        F.try_divide(change, "sales_prior_year").alias("growth_rate"),
    )


def year_over_year_bridge(star: Star) -> DataFrame:
    """Decompose each month's year-over-year sales change into four components.

    Articles sold in only one of the two months count as dropped or added. For the others, the
    volume effect is the change in units at the prior-year average price, and the price effect is
    the remainder. Every month from a year after the first sale through the last sale has a row,
    including months without sales.
    """
    month = F.col("month_start")
    sales = F.col("total_sales")
    prior_sales = F.col("sales_prior_year")
    is_prior = F.col("is_prior")
    article_sales = (
        star.totals("article_key", "month_start")
        .withColumn("is_prior", F.explode(F.lit([False, True])))
        .groupBy(
            "article_key",
            F.add_months(month, is_prior.cast("int") * 12).alias("month_start"),
        )
        .agg(
            F.sum(F.when(~is_prior, sales)).alias("total_sales"),
            F.sum(F.when(~is_prior, F.col("units"))).alias("units"),
            F.sum(F.when(is_prior, sales)).alias("sales_prior_year"),
            F.sum(F.when(is_prior, F.col("units"))).alias("prior_units"),
        )
    )
    sales_at_prior_price = F.col("units") * prior_sales / F.col("prior_units")
    components = {
        "dropped_articles": F.when(sales.isNull(), -prior_sales),
        "volume_effect": sales_at_prior_price - prior_sales,
        "price_effect": sales - sales_at_prior_price,
        "added_articles": F.when(prior_sales.isNull(), sales),
    }
    measure_exprs = {
        "sales_prior_year": prior_sales,
        **components,
        "total_sales": sales,
    }
    monthly_totals = article_sales.groupBy(month).agg(
        *(F.sum(expr).alias(name) for name, expr in measure_exprs.items())
    )
    last_sales_month = F.max(F.when(sales.isNotNull(), month)).over(
        Window.partitionBy()
    )
    totals_in_range = (
        monthly_totals.withColumn("last", last_sales_month)
        .where(month <= F.col("last"))
        .drop("last")
    )
    first_comparable_month = F.add_months(F.min(month).over(Window.partitionBy()), 12)
    return (
        fill_gaps(totals_in_range, "month_start", "month")
        .withColumn("first", first_comparable_month)
        .where(month >= F.col("first"))
        .select(month_key(month).alias("month_key"), *measure_exprs)
        .fillna(0.0)
    )


def build_cube(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Compute base measures and distinct buyers for every subset of the attributes.

    ``total_level`` is a grouping ID bitmask with a bit set for each rolled-up attribute, the first
    attribute being the most significant. It distinguishes subtotals from groups with a null value.
    """

    def build_grouping_set(grouping_id: int) -> Column:
        group_columns = (
            F.when(F.lit(bit == "0"), F.col(name)).alias(name)
            for name, bit in zip(attributes, f"{grouping_id:0{len(attributes)}b}")
        )
        return F.struct(F.lit(grouping_id).alias("total_level"), *group_columns)

    return aggregate_grouping_sets(
        star, attributes, [*map(build_grouping_set, range(2 ** len(attributes)))]
    )
