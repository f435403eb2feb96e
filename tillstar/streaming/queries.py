"""Queries that run each streaming job to completion over a table in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import finite_sum
from tillstar.plans.incremental import FEED_FACTS
from tillstar.schemas import FACT_TABLE, FACTS
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import read_raw_tables, read_table
from tillstar.streaming import customers, purchases
from tillstar.streaming.runner import replay_as_stream
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.facts import build_lookup_dimensions


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, table), new_scratch_path(spark, "arrivals")
    )


def stream_monthly_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream transactions into month partitions and return summary statistics for each month."""
    output_dir = new_scratch_path(spark, "monthly-split")
    transactions = _replay_table(spark, data_dir, "raw_transactions")
    purchases.start_monthly_split(transactions, output_dir).awaitTermination()
    by_month = purchases.read_monthly_split(spark, output_dir).groupBy("month_key")
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("article_id").alias("articles"),
        F.count_distinct("customer_id").alias("customers"),
        finite_sum(F.col("price")).alias("price_total"),
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated feed messages into the fact table and return the stored facts."""
    output_dir = new_scratch_path(spark, "feed-facts")
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.in_shared_folder(spark, FEED_FACTS)
    warehouse.replace(build_lookup_dimensions(raw.articles, raw.customers))
    feed = _replay_table(spark, data_dir, "transaction_feed")
    purchases.start_fact_load(feed, warehouse, output_dir).awaitTermination()
    return warehouse.table(FACT_TABLE).select("message_id", *FACTS.names)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into daily sales per channel and return the stored summary."""
    output_dir = new_scratch_path(spark, "daily-sales")
    raw = read_raw_tables(spark, data_dir)
    feed = _replay_table(spark, data_dir, "transaction_feed")
    purchases.start_daily_sales(
        feed, raw.articles, raw.customers, output_dir
    ).awaitTermination()
    return purchases.read_daily_sales(spark, output_dir)


def stream_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed with purchase history and count new and returning customers per month."""
    output_dir = new_scratch_path(spark, "first-purchases")
    history = read_raw_tables(spark, data_dir)
    feed = _replay_table(spark, data_dir, "transaction_feed")
    customers.start_first_purchases(feed, history, output_dir).awaitTermination()
    return customers.read_new_and_returning(spark, output_dir)


def stream_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply updates, which may arrive out of order, and return each customer's current record."""
    output_dir = new_scratch_path(spark, "customer-records")
    raw_customers = read_table(spark, data_dir, "raw_customers")
    updates = _replay_table(spark, data_dir, "customer_updates")
    customers.start_customer_records(
        updates, raw_customers, output_dir
    ).awaitTermination()
    return customers.read_customer_records(spark, output_dir)
