"""Streaming jobs for purchases: monthly partitioning, fact loading and daily sales.

Messages are delivered at least once, out of order and arbitrarily late, so no job sets a watermark.
The jobs also avoid streaming state, which would grow without bound. Each batch is instead
deduplicated against only the range of stored ids that it overlaps.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.aggregates import sum_columns
from tillstar.functions.dates import month_key
from tillstar.operators.frames import run_concurrently
from tillstar.plans.compaction import compact
from tillstar.plans.incremental import append_new_facts
from tillstar.reports.measures import BASE_MEASURES, measure_columns
from tillstar.schemas import BIGINT, DATE, DOUBLE, FEED, STRING, TRANSACTIONS, struct
from tillstar.sources.journal import Journal
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import WRITE_BUCKETS_PER_MONTH, RawTables, read_by_month
from tillstar.streaming.runner import start, start_foreach_batch
from tillstar.streaming.seen_ids import SeenIds
from tillstar.streaming.upserts import UpsertTable
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.dimensions import channel_name
from tillstar.warehouse.facts import (
    fact_columns,
    build_key_maps,
    materialize_known_ids,
    filter_loadable_purchases,
    rejection_reason,
    resolve_keys,
)

_DAILY_SALES = struct(
    full_date=DATE,
    channel_name=STRING,
    total_sales=DOUBLE,
    units=BIGINT,
    late_units=BIGINT,
)


def start_monthly_split(
    log: DataFrame,
    output_dir: str,
    every: str | None = None,
    lanes: int = WRITE_BUCKETS_PER_MONTH,
) -> StreamingQuery:
    """Start appending purchases with a non-null date, unchanged, to their month partitions.

    Each batch writes at most ``lanes`` files per month. Spark's file sink uses a commit log,
    so readers never see partial or duplicate batches.
    """
    salted_df = log.where(F.col("t_dat").isNotNull()).withColumns(
        {
            "month_key": month_key(F.col("t_dat")),
            "_lane": F.spark_partition_id() % lanes,
        }
    )
    clustered_df = salted_df.repartition("month_key", "_lane").drop("_lane")
    writer = clustered_df.writeStream.format("parquet").partitionBy("month_key")
    return start(writer.option("path", f"{output_dir}/months"), output_dir, every)


def read_monthly_split(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_by_month(spark, f"{output_dir}/months", TRANSACTIONS)


def start_fact_load(
    feed: DataFrame,
    warehouse: Warehouse,
    output_dir: str,
    every: str | None = None,
    batches_per_compaction: int = 100,
) -> StreamingQuery:
    """Load each message exactly once, into the fact table or quarantine with a rejection reason.

    The warehouse must have the ``FEED_FACTS`` columns. Dimensions are fixed for the run, so key
    maps are computed once. Retries are idempotent: a replayed batch appends only missing rows.
    As the warehouse's only writer, the job also compacts the small files it produces.
    """
    spark = feed.sparkSession
    maps = build_key_maps(warehouse.tables())
    key_maps = dict(
        zip(
            maps,
            run_concurrently(
                spark, *(partial(materialize, df) for df in maps.values())
            ),
        )
    )
    reason = rejection_reason(
        F.col("article_key").isNotNull(), F.col("customer_key").isNotNull()
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        resolved_df = materialize(
            resolve_keys(batch_df, key_maps).withColumn("reason", reason)
        )
        facts_df = resolved_df.where(F.isnull("reason")).select(
            "message_id", *fact_columns()
        )
        run_concurrently(
            spark,
            lambda: append_new_facts(warehouse, facts_df, f"batch {batch_id}"),
            lambda: quarantine(spark, output_dir).add(
                resolved_df.where(F.isnotnull("reason"))
            ),
        )
        if (batch_id + 1) % batches_per_compaction == 0:
            compact(warehouse)

    return start_foreach_batch(feed, load_batch, output_dir, every)


def quarantine(spark: SparkSession, output_dir: str) -> Journal:
    return Journal(spark, f"{output_dir}/quarantine", struct(*FEED, reason=STRING))


def start_daily_sales(
    feed: DataFrame,
    articles: DataFrame,
    customers: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start aggregating sales by purchase date and channel. Late messages update past dates."""
    spark = feed.sparkSession
    summary = _get_daily_sales_table(spark, output_dir)
    known_ids = materialize_known_ids(articles, customers)
    seen_ids = SeenIds(spark, f"{output_dir}/seen", "message_id")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = materialize(seen_ids.unseen(batch_df, batch_id))
        sales_df = filter_loadable_purchases(RawTables(new_df, *known_ids)).select(
            F.col("t_dat").alias("full_date"),
            channel_name(F.col("sales_channel_id")).alias("channel_name"),
            F.col("price").alias("total_sales"),
            F.lit(1).alias("units"),
            (F.col("sent_at").cast("date") > F.col("t_dat"))
            .cast("int")
            .alias("late_units"),
        )
        writes = partial(seen_ids.add, new_df, batch_id), partial(
            summary.upsert, sales_df, batch_id
        )
        run_concurrently(spark, *writes)

    return start_foreach_batch(feed, upsert_batch, output_dir, every)


def read_daily_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    sales_df = _get_daily_sales_table(spark, output_dir).read()
    return sales_df.select(
        "full_date", "channel_name", *measure_columns(*BASE_MEASURES), "late_units"
    )


def _get_daily_sales_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy("full_date", "channel_name").agg(
            *sum_columns(*_DAILY_SALES.names[2:])
        )

    # With only two rows per day, the table is cheap to rewrite in full after every batch.
    return UpsertTable(
        spark, f"{output_dir}/daily_sales", _DAILY_SALES, sum_measures, max_changes=0
    )
