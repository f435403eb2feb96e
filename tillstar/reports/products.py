"""Reports for the product page: top sellers, seasonality and pricing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_columns
from tillstar.functions.dates import SEASONS, month_key, month_start
from tillstar.functions.money import COMPARISON_SCALE, round_for_comparison
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import add_running_totals
from tillstar.schemas import ARTICLE
from tillstar.sources.scratch import materialize
from tillstar.warehouse.changes import get_latest_updates
from tillstar.warehouse.filters import Above
from tillstar.warehouse.star import Star

# An article gets the first class whose threshold exceeds the share of all higher-ranked articles.
ABC_THRESHOLDS = {"A": 0.80, "B": 0.95}

_POSITIVE_PRICE_FILTER = {"price": Above(0)}


def top_sellers(star: Star, attribute: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` attribute values by sales, with their share of total sales.

    Ties are broken by ascending attribute value, nulls last.
    """
    # Sort the grand total first so that one pass yields both the top values and their shares.
    groups = star.totals(attribute).rollup(attribute)
    groups = groups.agg(
        F.grouping(attribute).alias("is_total"), *sum_columns("total_sales", "units")
    )
    sales_desc = round_for_comparison(F.col("total_sales")).desc()
    sort_order = [F.desc("is_total"), sales_desc, F.asc_nulls_last(attribute)]
    rank_window = Window.orderBy(*sort_order)
    return (
        groups.orderBy(*sort_order)
        .limit(count + 1)
        .select(
            (F.row_number().over(rank_window) - 1).alias("sales_rank"),
            attribute,
            "total_sales",
            "units",
            F.try_divide("total_sales", F.first("total_sales").over(rank_window)).alias(
                "sales_share"
            ),
        )
        .where(F.col("sales_rank") > 0)
    )


def season_matrix(star: Star, attribute: str = "product_group_name") -> DataFrame:
    """Return sales per attribute value across all years, pivoted by season."""
    sales = F.col("total_sales")
    season_columns = (
        F.sum(F.when(F.col("season") == name, sales)).alias(name) for name in SEASONS
    )
    return (
        star.totals(attribute, "season")
        .groupBy(attribute)
        .agg(*season_columns, *sum_columns("total_sales"))
    )


def monthly_bestsellers(star: Star, count: int = 3) -> DataFrame:
    """Return the top articles by units per month and product group, breaking ties by lowest ID."""
    group_columns = ["month_start", "product_group_name"]
    article_sales = star.totals(*group_columns, "article_id")
    # Each group's subtotal has a null ID and ranks first. Spark applies the rank limit within
    # each partition before the shuffle, so no task has to hold an entire group.
    with_totals = article_sales.groupingSets(
        [[*group_columns, "article_id"], group_columns], *group_columns, "article_id"
    )
    rank_window = Window.partitionBy(*group_columns).orderBy(
        F.desc("units"), "article_id"
    )
    ranked = (
        with_totals.agg(*sum_columns("units", "total_sales"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= count + 1)
    )
    return ranked.select(
        month_key(F.col("month_start")).alias("month_key"),
        "product_group_name",
        (F.col("place") - 1).alias("unit_rank"),
        "article_id",
        "units",
        "total_sales",
        (F.col("units") / F.first("units").over(rank_window)).alias("unit_share"),
    ).where(F.col("unit_rank") > 0)


def abc_classes(star: Star) -> DataFrame:
    """Rank articles with positive sales and assign ABC classes (80%, 15% and 5% of sales)."""
    article_sales = (
        star.totals("article_id")
        .select(
            "article_id",
            round_for_comparison(F.col("total_sales")).alias("total_sales"),
        )
        .where(F.col("total_sales") > 0)
    )
    # Scale to whole numbers so sums are exact and shares on a threshold are classified correctly.
    scaled_sales = F.rint(F.col("total_sales") * 10**COMPARISON_SCALE)
    ranked, totals = add_running_totals(
        article_sales,
        [F.desc("total_sales"), "article_id"],
        sales_rank=F.lit(1),
        so_far=scaled_sales,
    )
    preceding_share = F.try_divide(
        F.col("so_far") - scaled_sales, F.lit(totals["so_far"])
    )
    class_exprs = (
        F.when(preceding_share < threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "article_id",
        "sales_rank",
        "total_sales",
        F.try_divide("so_far", F.lit(totals["so_far"])).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def regular_prices(price_points: DataFrame, article_column: str) -> DataFrame:
    """Return each article's ``regular_price``: the ``price`` with the most ``units`` sold.

    Ties are broken by highest price.
    """
    return (
        price_points.groupBy(article_column, "price")
        .agg(*sum_columns("units"))
        .groupBy(article_column)
        .agg(F.max(F.struct("units", "price"))["price"].alias("regular_price"))
    )


def markdown_depth(star: Star, attribute: str = "garment_group_name") -> DataFrame:
    """Compute marked-down units and price realisation per month and attribute value.

    Price realisation is actual sales divided by sales at the regular price. Only positive prices
    are considered, including when determining the regular price.
    """
    price, units = F.col("price"), F.col("units")
    sales_by_price = star.totals(
        "article_key", "price", "month_start", attribute, where=_POSITIVE_PRICE_FILTER
    )
    price_points = materialize(sales_by_price.drop("total_sales"))
    return (
        lookup_join(
            price_points, regular_prices(price_points, "article_key"), "article_key"
        )
        .groupBy("month_start", attribute)
        .agg(
            *sum_columns("units"),
            F.sum(F.when(price < F.col("regular_price"), units).otherwise(0)).alias(
                "marked_down"
            ),
            (F.sum(price * units) / F.sum(F.col("regular_price") * units)).alias(
                "realised"
            ),
        )
        .select(
            month_key(F.col("month_start")).alias("month_key"),
            attribute,
            "units",
            F.col("marked_down").alias("marked_down_units"),
            F.col("realised").alias("price_realisation"),
        )
    )


def price_elasticity(star: Star, attribute: str = "product_group_name") -> DataFrame:
    """Estimate elasticity per attribute value by regressing log weekly units on log average price.

    Each article is centred on its own means (article fixed effects), so cheap, high-volume
    articles do not bias the slope. The slope is null where prices do not vary.
    """
    weekly_sales = star.totals(
        "article_key", "week_start", attribute, where=_POSITIVE_PRICE_FILTER
    )
    log_price = F.log(F.col("total_sales") / F.col("units"))
    log_units = F.log("units")
    article_stats = weekly_sales.groupBy("article_key", attribute).agg(
        F.count("*").alias("observations"),
        F.regr_sxy(log_units, log_price).alias("covariation"),
        F.regr_sxx(log_units, log_price).alias("variation"),
    )
    variation = F.sum("variation")
    return article_stats.groupBy(attribute).agg(
        F.count("*").alias("articles"),
        *sum_columns("observations"),
        F.when(variation >= 1e-9, F.round(F.sum("covariation") / variation, 6)).alias(
            "elasticity"
        ),
    )


def point_in_time_sales(
    star: Star, article_updates: DataFrame, attribute: str = "product_group_name"
) -> DataFrame:
    """Aggregate monthly sales by an article attribute's value as of each sale date.

    ``regrouped_units`` counts units whose as-of value differs from the value in the star. Sales
    and updates are each reduced to one row per article and day, then unioned into one timeline,
    which avoids the fan-out of joining a sale to multiple updates.
    """
    sales = star.totals("article_id", "full_date", attribute)
    dated_updates = article_updates.withColumn(
        "full_date", F.col("changed_at").cast("date")
    )
    # Wrap the value in a struct to distinguish an update to null from no update.
    daily_updates = get_latest_updates(dated_updates, ARTICLE, "full_date").select(
        "article_id", "full_date", F.struct(attribute).alias("update")
    )
    as_of_window = Window.partitionBy("article_id").orderBy(
        "full_date", F.col("update").isNull()
    )
    latest_update = F.last("update", ignorenulls=True).over(
        as_of_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = sales.unionByName(daily_updates, allowMissingColumns=True).withColumn(
        "then", F.coalesce(latest_update, F.struct(attribute))[attribute]
    )
    regrouped_units = F.when(F.col("then").eqNullSafe(F.col(attribute)), 0).otherwise(
        F.col("units")
    )
    return (
        timeline.where(F.col("update").isNull())
        .groupBy(month_start(F.col("full_date")).alias("month_key"), "then")
        .agg(
            *sum_columns("total_sales", "units"),
            F.sum(regrouped_units).alias("regrouped_units"),
        )
        .withColumn("month_key", month_key(F.col("month_key")))
        .withColumnRenamed("then", attribute)
    )
