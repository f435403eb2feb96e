"""Entry points that run each batch job end to end on the input tables in a data directory.

Each job writes to a new directory under ``spark.checkpoint.dir`` and reads its result back from
there.
"""

import os
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import run_concurrently
from tillstar.operators.joins import lookup_join
from tillstar.plans import compaction, incremental, update
from tillstar.plans.corrections import apply_corrections
from tillstar.plans.load import load, load_strict
from tillstar.plans.resume import LoadCheckpoint, load_missing_months
from tillstar.plans.sql_report import run_report_from_files
from tillstar.quality.audits import reconcile
from tillstar.reports.customers import age_band
from tillstar.reports.measures import aggregate_grouping_sets
from tillstar.schemas import (
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    FACTS,
    SCHEMA,
    TIMESTAMP,
    TRANSACTIONS,
)
from tillstar.sources.scratch import materialize, new_scratch_path
from tillstar.sources.tables import RawTables, read_raw_tables, read_table
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.dimensions import (
    assign_surrogate_keys,
    deduplicate_by_business_key,
    build_date_dimension,
)
from tillstar.warehouse.star import RawStar


def _read_log_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the transaction log and the deduplicated feed messages."""
    messages = materialize(read_table(spark, data_dir, "transaction_feed").distinct())
    transactions = read_table(spark, data_dir, "raw_transactions")
    return transactions.unionByName(messages, allowMissingColumns=True)


def _is_before(timestamp_col: str, cutoff: date) -> Column:
    return F.col(timestamp_col) < F.lit(cutoff).cast(TIMESTAMP)


def _split_overlapping_deliveries(df: DataFrame) -> dict[str, DataFrame]:
    """Split rows into two deliveries that both include the rows sent in November 2020."""
    return {
        "first": df.where(_is_before("sent_at", date(2020, 12, 1))),
        "second": df.where(~_is_before("sent_at", date(2020, 11, 1))),
    }


def resume_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the months, resume in a second run, and return each month's run and totals."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.in_shared_folder(spark)
    months = sorted(row.month_key for row in RawStar(raw).totals("month_key").collect())
    first_half = months[: len(months) // 2]
    # Stage one more month than is approved, so the first run leaves it uncommitted.
    months_per_job = len(first_half) + 1
    load_missing_months(
        raw, warehouse, lambda month: month in first_half, months_per_job
    )
    load_missing_months(raw, warehouse, months_per_job=months_per_job)
    return (
        LoadCheckpoint(warehouse)
        .read()
        .join(warehouse.star().totals("month_key"), "month_key")
    )


def upsert_customer_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated customers, upsert the updates, and return each row with its outcome."""
    warehouse = Warehouse.in_shared_folder(spark)
    customers = deduplicate_by_business_key(
        read_table(spark, data_dir, "raw_customers"), CUSTOMER
    )
    warehouse.replace({CUSTOMER.table: assign_surrogate_keys(customers, CUSTOMER)})
    updates = read_table(spark, data_dir, "customer_updates")
    return incremental.upsert_dimension(warehouse, updates, CUSTOMER)


def merge_feed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two feed deliveries that overlap in November 2020, and count the facts each added."""
    warehouse = Warehouse.in_shared_folder(spark, incremental.FEED_FACTS)
    load(read_raw_tables(spark, data_dir), warehouse)
    deliveries = _split_overlapping_deliveries(
        read_table(spark, data_dir, "transaction_feed")
    )
    for name, messages in deliveries.items():
        incremental.merge_delivery(warehouse, messages, name)
    facts_by_month = warehouse.table(FACT_TABLE).groupBy("month_key")
    return facts_by_month.agg(
        F.count_if(F.col("delivery").isNull()).alias("base_units"),
        *(
            F.count_if(F.col("delivery") == name).alias(f"{name}_added")
            for name in deliveries
        ),
        F.sum("price").alias("total_sales"),
    )


def reload_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload September 2020 from the log and the feed, and return totals by month and channel."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.in_shared_folder(spark, incremental.FEED_FACTS)
    load(raw, warehouse)
    incremental.reload_month(warehouse, "2020-09", _read_log_and_feed(spark, data_dir))
    return warehouse.star().totals("month_key", "channel_name")


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log, then reconcile against the combined log and feed to find stale months."""
    raw = read_raw_tables(spark, data_dir)
    warehouse = Warehouse.in_shared_folder(spark)
    load(raw, warehouse)
    return reconcile(
        warehouse.star(), raw._replace(transactions=_read_log_and_feed(spark, data_dir))
    )


def recover_rejected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases rejected for an unknown id that has since arrived in the dimension updates."""
    raw = read_raw_tables(spark, data_dir)

    def get_known_ids(source: DataFrame, updates_table: str, key: str) -> DataFrame:
        return source.select(key).union(
            read_table(spark, data_dir, updates_table).select(key)
        )

    return incremental.retry_pending_purchases(
        incremental.get_pending_purchases(raw),
        get_known_ids(raw.articles, "article_updates", "article_id"),
        get_known_ids(raw.customers, "customer_updates", "customer_id"),
        new_scratch_path(spark, "retry"),
    ).recovered


def update_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, apply two deliveries split at 1 December 2020, and aggregate sales."""
    warehouse = Warehouse.in_shared_folder(spark, incremental.FEED_FACTS)
    update.load_for_updates(read_raw_tables(spark, data_dir), warehouse)
    cutoff = date(2020, 12, 1)
    timestamp_cols = {
        "transaction_feed": "sent_at",
        "article_updates": "changed_at",
        "customer_updates": "changed_at",
    }
    for name, before_cutoff in (("first", True), ("second", False)):
        inputs = (
            read_table(spark, data_dir, table).where(
                _is_before(timestamp_col, cutoff) == before_cutoff
            )
            for table, timestamp_col in timestamp_cols.items()
        )
        update.apply_delivery(warehouse, update.Delivery(name, *inputs))
    group_cols = ["month_key", "product_group_name"]
    grouping_set = F.struct(
        *group_cols, age_band(F.col("age")).cast("int").alias("age_band")
    )
    return aggregate_grouping_sets(
        warehouse.star(), [*group_cols, "age"], [grouping_set]
    ).drop("avg_price")


def apply_purchase_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log and the feed, apply two deliveries of corrections, and return the stored facts."""
    warehouse = Warehouse.in_shared_folder(spark, incremental.FEED_FACTS)
    feed = read_table(spark, data_dir, "transaction_feed")
    load(read_raw_tables(spark, data_dir), warehouse)
    incremental.merge_delivery(warehouse, feed, "feed")
    for name, batch in _split_overlapping_deliveries(
        read_table(spark, data_dir, "purchase_corrections")
    ).items():
        apply_corrections(warehouse, batch, feed, name)
    purchases = facts = warehouse.table(FACT_TABLE)
    for dimension in DIMENSIONS:
        key_map = warehouse.table(dimension.table).select(
            dimension.key, dimension.business_key
        )
        purchases = lookup_join(purchases, key_map, dimension.key, probe=facts)
    transactions = purchases.withColumnRenamed("full_date", "t_dat")
    return transactions.select("message_id", *TRANSACTIONS.names, "month_key")


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily feed deliveries, compact the table, and count each month's facts and files."""
    warehouse = Warehouse.in_shared_folder(spark, incremental.FEED_FACTS)
    load(read_raw_tables(spark, data_dir), warehouse)
    incremental.merge_daily_deliveries(
        warehouse, read_table(spark, data_dir, "transaction_feed")
    )
    counts_before = materialize(compaction.count_files_by_month(warehouse))
    rewritten_months = compaction.compact(warehouse)
    counts_after = compaction.count_files_by_month(warehouse)
    monthly_stats = (
        warehouse.table(FACT_TABLE)
        .groupBy("month_key")
        .agg(
            F.count_distinct(F.coalesce("delivery", F.lit("log"))).alias("deliveries"),
            F.count("*").alias("units"),
            F.sum("price").alias("total_sales"),
            F.count_distinct("article_key").alias("articles"),
            F.count_distinct("customer_key").alias("customers"),
        )
    )
    return (
        monthly_stats.join(counts_before, "month_key")
        .join(counts_after, "month_key")
        .select(
            *monthly_stats.columns,
            *(
                counts[metric].alias(f"{metric}_{suffix}")
                for metric in ("files", "small")
                for suffix, counts in (
                    ("before", counts_before),
                    ("after", counts_after),
                )
            ),
            F.col("month_key").isin(rewritten_months).alias("rewritten"),
        )
    )
