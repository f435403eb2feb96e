"""Entry points that run each report against the input tables in a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import channels, customers, estimates, overview, products, returns
from tillstar.reports.dashboard import refresh_dashboard
from tillstar.reports.measures import BASE_MEASURES, MEASURES, evaluate_measures
from tillstar.sources.scratch import new_scratch_path, get_shared_folder
from tillstar.sources.tables import read_raw_tables, read_table, store
from tillstar.warehouse.dimensions import build_date_dimension
from tillstar.warehouse.filters import Between, Filters
from tillstar.warehouse.star import open_star

_YEAR_2020 = Between(date(2020, 1, 1), date(2020, 12, 31))
_YOUNG_ADULTS_2020 = {"full_date": _YEAR_2020, "age": Between(20, 39)}


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill through to the tops, legwear and knits that young adults bought online in 2020."""
    product_groups = ["Tops", "Legwear", "Knits"]
    return open_star(spark, data_dir).facts(
        *("full_date", "month_name", "week", "channel_name"),
        *("customer_id", "age", "postal_code"),
        *(
            "article_id",
            "product_group_name",
            "colour_group_name",
            "garment_group_name",
        ),
        *("price", "quantity"),
        where={
            **_YOUNG_ADULTS_2020,
            "channel_name": "Online",
            "product_group_name": product_groups,
        },
    )


def adhoc_measure_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("year", "month", "channel_name", "product_group_name"),
    where: Filters = _YOUNG_ADULTS_2020,
) -> DataFrame:
    """Compute measures for any grouping and filters (default: all eight, young adults in 2020)."""
    return evaluate_measures(open_star(spark, data_dir), measures, by, where)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales, units, average price, and counts of buyers and registered customers."""
    return overview.headline_figures(open_star(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, units, average price and distinct buyers."""
    return overview.monthly(open_star(spark, data_dir), [*BASE_MEASURES, "customers"])


def monthly_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, units and average price per channel."""
    return overview.monthly(
        open_star(spark, data_dir), BASE_MEASURES, ["channel_name"]
    ).drop("month_name")


def monthly_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales year over year, overall and per channel."""
    return overview.year_over_year(open_star(spark, data_dir))


def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly year-over-year sales changes into assortment, volume and price effects."""
    return overview.year_over_year_bridge(open_star(spark, data_dir))


def sales_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales per product group in 2020 with the prior year."""
    return evaluate_measures(
        open_star(spark, data_dir),
        ["total_sales", "sales_prior_year"],
        by=["full_date", "product_group_name"],
        where={"full_date": _YEAR_2020},
        calendar=build_date_dimension(spark, _YEAR_2020.low, _YEAR_2020.high),
    )


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures by year, channel and product group, with all subtotals."""
    return overview.build_cube(
        open_star(spark, data_dir), ["year", "channel_name", "product_group_name"]
    )


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the summary table used by all four dashboard pages."""
    target = f"{get_shared_folder(spark)}/tillstar-dashboard"
    return refresh_dashboard(open_star(spark, data_dir), target)


def top_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product groups by sales."""
    return products.top_sellers(open_star(spark, data_dir), "product_group_name")


def top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten colours by sales."""
    return products.top_sellers(open_star(spark, data_dir), "colour_group_name")


def top_garment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten garment groups by sales."""
    return products.top_sellers(open_star(spark, data_dir), "garment_group_name")


def season_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per product group, pivoted by season."""
    return products.season_matrix(open_star(spark, data_dir))


def top_articles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three articles by units per product group and month."""
    return products.monthly_bestsellers(open_star(spark, data_dir))


def article_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by sales and assign ABC classes (80%, 15% and 5% of sales)."""
    return products.abc_classes(open_star(spark, data_dir))


def markdown_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly marked-down units and price realisation per garment group."""
    return products.markdown_depth(open_star(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per product group from weekly article sales."""
    return products.price_elasticity(open_star(spark, data_dir))


def sales_by_historic_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by each article's product group as of the sale date."""
    updates = read_table(spark, data_dir, "article_updates")
    return products.point_in_time_sales(open_star(spark, data_dir), updates)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer counts, buyer shares and sales per ten-year age band."""
    return customers.age_distribution(open_star(spark, data_dir))


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of each customer's first purchase date and month."""
    first_purchases = customers.first_purchases(open_star(spark, data_dir))
    return store(first_purchases, new_scratch_path(spark, "first-purchase"))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly new and returning customer counts, with the retention rate."""
    return customers.new_and_returning(open_star(spark, data_dir))


def new_vs_returning_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly new and returning customers per channel, by first purchase in any channel."""
    return customers.new_and_returning(
        open_star(spark, data_dir), "year", ["channel_name"]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort."""
    return customers.cohort_retention(open_star(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative sales per acquired customer, by cohort and month."""
    return customers.cohort_lifetime_value(open_star(spark, data_dir))


def customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly changes in buyers into new, retained, reactivated and lapsed customers."""
    return customers.monthly_customer_flows(open_star(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers over trailing 1-, 7- and 28-day windows for each day."""
    return customers.rolling_buyers(open_star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(open_star(spark, data_dir))


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase dates, with days since the previous one and repeat units."""
    return customers.purchase_days(open_star(spark, data_dir))


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of sales and units, per year and overall."""
    return channels.channel_shares(open_star(spark, data_dir))


def seasonality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seasonal index for each calendar month from its average sales."""
    return channels.seasonality(open_star(spark, data_dir), "month")


def seasonality_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seasonal index for each ISO week from its average sales."""
    return channels.seasonality(open_star(spark, data_dir), "week")


def channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer transitions among Store, Online and both across successive active months."""
    return channels.channel_moves(open_star(spark, data_dir))


def approx_customers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write buyer sketches per month and channel, then roll them up to estimate distinct buyers."""
    sketches = estimates.buyer_sketches(open_star(spark, data_dir))
    return estimates.roll_up_sketches(
        store(sketches, new_scratch_path(spark, "buyer-sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of prices paid per product group and channel."""
    by = ["product_group_name", "channel_name"]
    return estimates.price_quantiles(open_star(spark, data_dir), by)


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's heavy-hitter articles, with approximate unit counts."""
    return estimates.approx_heavy_hitters(open_star(spark, data_dir))


def estimate_sales_from_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly sales and their standard error from a 10% sample."""
    return estimates.estimate_monthly_sales(open_star(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates and days to return for feed sales, per product group and channel."""
    feed = read_table(spark, data_dir, "transaction_feed")
    raw_tables = read_raw_tables(spark, data_dir)._replace(transactions=feed)
    return returns.return_rates(
        raw_tables, read_table(spark, data_dir, "purchase_corrections")
    )
