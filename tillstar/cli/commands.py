"""CLI command handlers. Each is a thin library wrapper that returns a DataFrame to display."""

from argparse import Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.definitions import named_queries
from tillstar.ingest.exports import DATASETS, ingest_exports
from tillstar.periods import HISTORY
from tillstar.plans import compaction, corrections, database_load, incremental
from tillstar.plans import load as full_load
from tillstar.plans.resume import load_missing_months
from tillstar.plans.subset import export_flat_sample, subset_files
from tillstar.plans.update import Delivery, apply_delivery, load_for_updates
from tillstar.quality import audits
from tillstar.quality.constraints import ConstraintError
from tillstar.reports import channels, customers, dashboard, overview, products
from tillstar.reports.measures import BASE_MEASURES, evaluate_measures
from tillstar.schemas import ARTICLE, CORRECTIONS, CUSTOMER, FACT_TABLE, FACTS, FEED
from tillstar.sources import files, sample_folder
from tillstar.sources.database import Database
from tillstar.sources.tables import read_table
from tillstar.streaming import purchases
from tillstar.streaming.runner import read_file_stream
from tillstar.warehouse import swap
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.dimensions import (
    build_calendar_for_transactions,
    build_date_dimension,
)
from tillstar.warehouse.filters import Between, Filters
from tillstar.warehouse.star import Star, open_star

UPDATED_DIMENSIONS = {"articles": ARTICLE, "customers": CUSTOMER}

# Reports for the four dashboard pages. Each takes a Star and returns a DataFrame.
REPORTS = {
    "headline": overview.headline_figures,
    "trend": partial(overview.monthly, measures=[*BASE_MEASURES, "customers"]),
    "year-over-year": overview.year_over_year,
    "top-groups": partial(products.top_sellers, attribute="product_group_name"),
    "top-colours": partial(products.top_sellers, attribute="colour_group_name"),
    "top-garments": partial(products.top_sellers, attribute="garment_group_name"),
    "seasons": products.season_matrix,
    "ages": customers.age_distribution,
    "new-and-returning": customers.new_and_returning,
    "cohorts": customers.cohort_retention,
    "channels": channels.channel_shares,
    "seasonality": channels.seasonality,
    "dashboard": dashboard.dashboard_summary,
}


def subset(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a subset of the raw CSV files to a sample directory."""
    return subset_files(
        spark,
        options.data_dir,
        options.out_dir,
        options.start,
        options.end,
        options.frac,
        options.seed,
        options.format,
        options.multiline_log,
    )


def export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export a sample as flat files with the names that non-Spark loaders expect."""
    if files.qualify_path(spark, options.sample_dir) == files.qualify_path(
        spark, options.out_dir
    ):
        raise ValueError("a sample cannot be exported onto itself")
    return export_flat_sample(
        sample_folder.read_sample(spark, options.sample_dir), options.out_dir
    )


def calendar(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the calendar file for a sample directory."""
    date_dim = build_date_dimension(
        spark, options.start or HISTORY.start, options.end or HISTORY.end
    )
    sample_folder.write_calendar(date_dim, options.sample_dir)
    return sample_folder.read_calendar(spark, options.sample_dir)


def ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse a table of CSV exports and count the quarantined records by reason."""
    exports = spark.read.parquet(options.exports)
    result = ingest_exports(exports, DATASETS[options.dataset], options.out_dir)
    return result.quarantined.groupBy("reason").count().orderBy("reason")


def load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a sample directory into the warehouse."""
    if bool(options.start) != bool(options.end) or (options.start and options.resume):
        raise ValueError(
            "a fixed calendar takes both --start and --end, and no --resume"
        )
    sample = sample_folder.read_sample(spark, options.sample_dir)
    warehouse = Warehouse(spark, options.warehouse, options.schema)
    if options.start:
        date_dim = build_date_dimension(spark, options.start, options.end)
    else:
        date_dim = build_calendar_for_transactions(sample.transactions)

    if options.resume:
        load_missing_months(sample, warehouse)
    elif options.strict:
        failed = (
            full_load.load_strict(sample, warehouse, date_dim)
            .where("NOT passed")
            .collect()
        )
        if failed:
            raise ConstraintError(
                ", ".join(f"{r.violations} break {r.rule_name}" for r in failed)
            )
    elif options.keep_waiting:
        load_for_updates(sample, warehouse, date_dim)
    else:
        full_load.load(sample, warehouse, date_dim)
    return warehouse.row_counts()


def load_database(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a sample directory and its calendar file into PostgreSQL."""
    database = Database.from_environment()
    sample = sample_folder.read_sample(spark, options.sample_dir)
    date_dim = sample_folder.read_calendar(spark, options.sample_dir)
    return database_load.load_database(sample, date_dim, database).table_counts


def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge a delivery of feed messages into the warehouse, skipping duplicates."""
    warehouse = _warehouse(spark, options, takes_feed=True)
    messages = spark.read.schema(FEED).parquet(options.messages)
    incremental.merge_delivery(warehouse, messages, delivery=options.messages)
    return warehouse.row_counts()


def upsert(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert articles or customers into the warehouse, preserving existing surrogate keys."""
    merged = incremental.upsert_dimension(
        _warehouse(spark, options),
        spark.read.parquet(options.updates),
        UPDATED_DIMENSIONS[options.dimension],
    )
    return merged.groupBy("outcome").count().orderBy("outcome")


def update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a delivery of purchases, article updates and customer updates in one step."""
    warehouse = _warehouse(spark, options, takes_feed=True)
    table_names = ("transaction_feed", "article_updates", "customer_updates")
    tables = (read_table(spark, options.delivery, name) for name in table_names)
    apply_delivery(warehouse, Delivery(options.delivery, *tables))
    return warehouse.row_counts()


def correct(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply returns and feed message corrections to the fact table."""
    warehouse = _warehouse(spark, options, takes_feed=True)
    changes = spark.read.schema(CORRECTIONS).parquet(options.corrections)
    feed = spark.read.schema(FEED).parquet(options.messages)
    corrections.apply_corrections(
        warehouse, changes, feed, delivery=options.corrections
    )
    return warehouse.row_counts()


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact small files in the fact table and report file counts by month."""
    warehouse = _warehouse(spark, options)
    small_bytes = options.small_mb * 2**20
    compaction.compact(warehouse, small_bytes, options.target_mb * 2**20)
    return compaction.count_files_by_month(warehouse, small_bytes).orderBy("month_key")


def recover(spark: SparkSession, options: Namespace) -> DataFrame:
    """Complete a load, correction or compaction that was interrupted while replacing facts."""
    warehouse = _warehouse(spark, options)
    swap.recover_swap(warehouse)
    return warehouse.row_counts()


def reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile the warehouse against a sample directory by month."""
    sample = sample_folder.read_sample(spark, options.sample_dir)
    return audits.reconcile(_warehouse(spark, options).star(), sample).orderBy(
        "month_key"
    )


def stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stream feed files into the warehouse, skipping duplicate messages. Resumes on restart."""
    feed = read_file_stream(spark, options.arrivals, FEED)
    warehouse = _warehouse(spark, options, takes_feed=True)
    purchases.start_fact_load(
        feed, warehouse, options.out_dir, options.every
    ).awaitTermination()
    return warehouse.row_counts()


def refresh_dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the output directory's "dashboard" table with the summary used by all pages."""
    return dashboard.refresh_dashboard(
        _load_star(spark, options), f"{options.out_dir}/dashboard"
    )


def measure(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate measures with optional grouping and filters."""
    result = evaluate_measures(
        _load_star(spark, options),
        options.measures,
        options.by,
        _parse_filters(options.where),
    )
    return result.orderBy(*options.by) if options.by else result


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compute the data for a dashboard chart."""
    result = REPORTS[options.name](_load_star(spark, options))
    return result.orderBy(result.columns)


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL against the five warehouse tables."""
    _warehouse(spark, options).register_views()
    return spark.sql(options.statement)


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a directory of input tables."""
    return named_queries()[options.name](spark, options.data_dir)


def _warehouse(
    spark: SparkSession, options: Namespace, takes_feed: bool = False
) -> Warehouse:
    """Open the warehouse, checking it exists so a typo cannot silently create an empty one."""
    if options.warehouse:
        exists = files.exists(spark, f"{options.warehouse}/{FACT_TABLE}")
    else:
        exists = spark.catalog.databaseExists(options.schema)
    if not exists:
        raise FileNotFoundError(
            f"no warehouse is loaded at {options.warehouse or options.schema}"
        )
    fact_schema = incremental.FEED_FACTS if takes_feed else FACTS
    return Warehouse(spark, options.warehouse, options.schema, fact_schema)


def _load_star(spark: SparkSession, options: Namespace) -> Star:
    if options.data_dir:
        return open_star(spark, options.data_dir)
    return _warehouse(spark, options).star()


def _parse_filters(conditions: Sequence[str]) -> Filters:
    """Parse ``name=value`` and ``name=low..high``. Repeat a name to match multiple values."""
    filters = {}
    for condition in conditions:
        name, equals, value = condition.partition("=")
        low, range_sep, high = value.partition("..")
        if (
            not equals
            or (range_sep and name in filters)
            or isinstance(filters.get(name), Between)
        ):
            raise ValueError(f"cannot filter by {condition!r}")
        if range_sep:
            filters[name] = Between(low or None, high or None)
        else:
            filters.setdefault(name, []).append(value)
    return filters
