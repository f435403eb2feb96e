"""Checks and audits of the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import union_all
from tillstar.quality import audits, monitors
from tillstar.quality.constraints import (
    find_attribute_conflicts,
    find_primary_key_violations,
    count_missing_values,
    add_table_name,
    find_orphan_keys,
)
from tillstar.schemas import ARTICLE, CUSTOMER, TRANSACTIONS
from tillstar.sources.tables import read_raw_tables, read_table
from tillstar.warehouse.dimensions import build_channel_dimension, build_date_dimension
from tillstar.warehouse.star import open_star

_CANDIDATE_KEYS = {
    "raw_articles": "article_id",
    "raw_customers": "customer_id",
    "transaction_feed": "message_id",
    "customer_updates": "update_id",
}
_REQUIRED_INPUTS = {
    "raw_transactions": TRANSACTIONS.names,
    "raw_articles": ["article_id"],
    "raw_customers": ["customer_id"],
}


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate values in each input table's candidate primary key."""
    return union_all(
        add_table_name(
            table, find_primary_key_violations(read_table(spark, data_dir, table), key)
        )
        for table, key in _CANDIDATE_KEYS.items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article and customer ids with conflicting rows, and the attributes that differ."""
    return union_all(
        add_table_name(
            table,
            find_attribute_conflicts(read_table(spark, data_dir, table), dimension),
        )
        for table, dimension in (("raw_articles", ARTICLE), ("raw_customers", CUSTOMER))
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each input column that the warehouse requires."""
    return union_all(
        add_table_name(
            table, count_missing_values(read_table(spark, data_dir, table), columns)
        )
        for table, columns in _REQUIRED_INPUTS.items()
    )


def load_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read, loaded and dropped, per month and in total."""
    return audits.count_load_rows(read_raw_tables(spark, data_dir))


def price_rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales from double prices with sales from prices rounded to cents."""
    return audits.compute_rounding_drift(open_star(spark, data_dir))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a channel's volume is zero or far from its baseline for that weekday."""
    return monitors.find_volume_anomalies(open_star(spark, data_dir))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded prices that look like placeholders or typos, with the article's regular price."""
    return monitors.find_price_outliers(open_star(spark, data_dir))


def repairable_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown customer ids in the log that match a registered id after normalization."""
    raw = read_raw_tables(spark, data_dir)
    return monitors.find_misspelled_ids(raw.transactions, raw.customers, "customer_id")


def article_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings of group and colour names that split report groups."""
    return monitors.find_spelling_variants(
        read_table(spark, data_dir, "raw_articles"), ARTICLE
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed messages and redeliveries by days between purchase and send date."""
    return monitors.compute_delivery_delays(
        read_table(spark, data_dir, "transaction_feed")
    )
