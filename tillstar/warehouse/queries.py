"""Build the star schema tables from the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import ARTICLE, CUSTOMER, FACTS
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import read_raw_tables, read_table, store
from tillstar.warehouse import dimensions, facts
from tillstar.warehouse.changes import build_scd2_history


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest date, latest date and row count of the raw transactions."""
    return dimensions.get_date_bounds(read_table(spark, data_dir, "raw_transactions"))


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free date dimension covering the full calendar years that the purchases span."""
    return dimensions.build_calendar_for_transactions(
        read_table(spark, data_dir, "raw_transactions")
    )


def build_article_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated article dimension with modelled columns and dense surrogate keys."""
    return dimensions.build_dimension(
        read_table(spark, data_dir, "raw_articles"), ARTICLE
    )


def build_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated customer dimension with modelled columns and dense surrogate keys."""
    return dimensions.build_dimension(
        read_table(spark, data_dir, "raw_customers"), CUSTOMER
    )


def lookup_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase with its surrogate keys, null where a lookup finds no match."""
    raw = read_raw_tables(spark, data_dir)
    key_maps = facts.build_key_maps(
        facts.build_lookup_dimensions(raw.articles, raw.customers)
    )
    return facts.resolve_keys(raw.transactions, key_maps)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full fact table, replacing ids with surrogate keys and dropping rejected rows."""
    raw = read_raw_tables(spark, data_dir)
    key_maps = facts.build_key_maps(
        facts.build_lookup_dimensions(raw.articles, raw.customers)
    )
    return facts.build_facts(raw.transactions, key_maps).select(FACTS.names)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected purchases and their rejection reasons to a quarantine table."""
    rejected_df = facts.get_rejected_purchases(read_raw_tables(spark, data_dir))
    return store(rejected_df, new_scratch_path(spark, "quarantine"))


def article_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 article dimension, with a validity period for each version."""
    articles = read_table(spark, data_dir, "raw_articles")
    updates = read_table(spark, data_dir, "article_updates")
    return store(
        build_scd2_history(articles, updates, ARTICLE),
        new_scratch_path(spark, "article-history"),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer dimension, with a validity period for each age and address."""
    customers = read_table(spark, data_dir, "raw_customers")
    history_df = build_scd2_history(
        customers, read_table(spark, data_dir, "customer_updates"), CUSTOMER
    )
    return store(history_df, new_scratch_path(spark, "customer-history"))
