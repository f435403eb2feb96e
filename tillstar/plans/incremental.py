"""Incremental updates that keep the warehouse current without a full reload."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_bounds
from tillstar.schemas import (
    BIGINT,
    CALENDAR,
    CORRECTIONS,
    FACT_TABLE,
    FACTS,
    STRING,
    Dimension,
    struct,
)
from tillstar.sources import files
from tillstar.sources.journal import Journal, prune_to_batch_range
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import RawTables, is_write_complete, store
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.changes import merge_updates
from tillstar.warehouse.dimensions import build_calendar_for_years
from tillstar.warehouse.facts import (
    build_facts,
    is_complete,
    build_key_maps,
    mark_listed,
    find_unmatched_purchases,
)
from tillstar.warehouse.swap import FactSwap, recover_swap

# Fact schema for feed ingestion. The three lineage columns are null for facts from the full load.
FEED_FACTS = struct(*FACTS, message_id=BIGINT, delivery=STRING, log_row=BIGINT)


def get_correction_journal(warehouse: Warehouse) -> Journal:
    """Return the journal of all accepted returns and corrections."""
    return warehouse.journal("corrections", CORRECTIONS)


def extend_calendar(warehouse: Warehouse, facts: DataFrame) -> None:
    """Append missing dates to the date dimension for every year that appears in ``facts``."""
    (years,) = facts.agg(F.collect_set(F.floor(F.col("date_key") / 10_000))).first()
    dates = build_calendar_for_years(warehouse.spark, years)
    missing_dates = dates.join(warehouse.table(CALENDAR.table), "date_key", "anti")
    if not missing_dates.isEmpty():
        warehouse.append(CALENDAR.table, missing_dates)


def append_new_facts(
    warehouse: Warehouse, facts: DataFrame, delivery: str, dedup_key: str = "message_id"
) -> None:
    """Append the facts that have not already been loaded, corrected or returned.

    The fact table must have the ``FEED_FACTS`` columns. Only the month partitions of the incoming
    facts are read, and no existing file is rewritten.
    """
    recover_swap(warehouse)
    with scratch_scope(warehouse.spark):
        new_facts = _prepare_new_facts(warehouse, facts, dedup_key)
        warehouse.append(FACT_TABLE, new_facts.withColumn("delivery", F.lit(delivery)))


def _prepare_new_facts(
    warehouse: Warehouse, facts: DataFrame, dedup_key: str
) -> DataFrame:
    """Extend the calendar to cover ``facts``, and return the distinct facts new to the warehouse."""
    facts = materialize(facts.distinct())
    extend_calendar(warehouse, facts)
    known_keys = prune_to_batch_range(
        warehouse.table(FACT_TABLE), facts, dedup_key
    ).select(dedup_key)
    if dedup_key in CORRECTIONS.names:
        corrections = prune_to_batch_range(
            get_correction_journal(warehouse).read(), facts, dedup_key
        )
        known_keys = known_keys.union(corrections.select(dedup_key).distinct())
    return facts.join(known_keys, dedup_key, "anti")


def merge_delivery(warehouse: Warehouse, messages: DataFrame, delivery: str) -> None:
    """Append a delivery's loadable messages using :func:`append_new_facts`.

    Idempotent: replaying a completed or failed delivery adds only the missing facts.
    """
    recover_swap(warehouse)
    facts = build_facts(
        messages, build_key_maps(warehouse.tables()), keep=["message_id"]
    )
    append_new_facts(warehouse, facts, delivery)


def merge_daily_deliveries(warehouse: Warehouse, messages: DataFrame) -> None:
    """Load a backlog in one job, treating each send date as a delivery with its own files."""
    swap = FactSwap(warehouse)
    sent_date = F.col("sent_at").cast("date").cast("string")
    with scratch_scope(warehouse.spark):
        tagged = messages.withColumn("delivery", sent_date)
        key_maps = build_key_maps(warehouse.tables())
        facts = build_facts(tagged, key_maps, keep=["message_id", "delivery"])
        facts = _prepare_new_facts(warehouse, facts, "message_id")
        facts = facts.to(warehouse.table(FACT_TABLE).schema).withColumn(
            "day", F.col("delivery")
        )
        store(
            facts.hint("rebalance", "day", "month_key"),
            swap.folder,
            ["day", "month_key"],
        )
    warehouse.add_files(
        *(folder.path for folder in files.list_entries(warehouse.spark, swap.folder))
    )


def reload_month(warehouse: Warehouse, month: str, purchases: DataFrame) -> None:
    """Overwrite one yyyy-MM partition with facts built from that month's purchases."""
    swap = FactSwap(warehouse)
    month_purchases = purchases.where(F.col("t_dat").between(*month_bounds(month)))
    lineage_cols = [
        name for name in ("message_id", "delivery") if name in purchases.columns
    ]
    staged = swap.stage(
        build_facts(
            month_purchases, build_key_maps(warehouse.tables()), keep=lineage_cols
        )
    )
    extend_calendar(warehouse, staged.rows)
    swap.publish_months([month])


def upsert_dimension(
    warehouse: Warehouse, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert updates into a dimension table, and return its rows with their ``outcome``.

    The merged table is fully written to staging before it replaces the existing one. If the
    replacement fails, the next upsert completes it first, so no key is ever lost.
    """
    recover_swap(warehouse)
    spark = warehouse.spark
    staging_dir = f"{warehouse.location}/merged/{dimension.table}"
    if is_write_complete(spark, staging_dir) and not is_write_complete(
        spark, warehouse.folder(dimension.table)
    ):
        warehouse.replace({dimension.table: spark.read.parquet(staging_dir)})
    merged = store(
        merge_updates(warehouse.table(dimension.table), updates, dimension), staging_dir
    )
    if not merged.where(F.col("outcome") != "unchanged").isEmpty():
        warehouse.replace({dimension.table: merged})
    return merged


class RetryResult(NamedTuple):
    recovered: DataFrame
    waiting: DataFrame


def get_pending_purchases(raw: RawTables) -> DataFrame:
    """Return purchases blocked only by an unknown article or customer; ``waited_for`` says which."""
    has_article = F.col("article_listed")
    has_customer = F.col("customer_listed")
    missing_dimension = (
        F.when(has_customer, "article").when(has_article, "customer").otherwise("both")
    )
    pending = find_unmatched_purchases(
        raw._replace(transactions=raw.transactions.where(is_complete()))
    )
    return pending.select(
        *raw.transactions.columns, missing_dimension.alias("waited_for")
    )


def retry_pending_purchases(
    pending: DataFrame, articles: DataFrame, customers: DataFrame, output_dir: str
) -> RetryResult:
    """Split pending purchases by whether both their article and customer ids now exist.

    One job overwrites both partitions under ``<output_dir>/retried``: ``outcome=recovered``, which
    is ready to load, and ``outcome=waiting``, which stays quarantined.
    """
    is_matched = F.col("article_listed") & F.col("customer_listed")
    classified = mark_listed(
        RawTables(materialize(pending), articles, customers)
    ).select(
        *pending.columns,
        F.when(is_matched, "recovered").otherwise("waiting").alias("outcome"),
    )
    stored = store(classified, f"{output_dir}/retried", partition_by="outcome")
    return RetryResult(
        *(
            stored.where(F.col("outcome") == o).drop("outcome")
            for o in RetryResult._fields
        )
    )
