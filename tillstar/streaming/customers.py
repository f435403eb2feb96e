"""Streaming jobs that maintain customers' first purchases and current records.

Both merge batches using min, max, sum and set union, so results do not depend on arrival order
and the stored table is the only state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.aggregates import sum_columns
from tillstar.functions.dates import date_attributes, month_start
from tillstar.reports.customers import count_new_and_returning
from tillstar.schemas import BIGINT, CUSTOMER, CUSTOMER_UPDATES, DATE, STRING, struct
from tillstar.sources.tables import RawTables
from tillstar.streaming.runner import start_foreach_batch
from tillstar.streaming.upserts import UpsertTable
from tillstar.warehouse.dimensions import select_dimension_rows
from tillstar.warehouse.facts import materialize_known_ids
from tillstar.warehouse.star import RawStar

_FIRST_PURCHASES = struct(
    customer_id=STRING, first_date=DATE, active_months=ArrayType(DATE)
)
_CURRENT_RECORDS = struct(*CUSTOMER_UPDATES, updates_seen=BIGINT)


def get_first_purchase_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of each customer's first purchase date and months with purchases."""

    def merge(df: DataFrame) -> DataFrame:
        months = F.array_distinct(F.flatten(F.collect_list("active_months")))
        return df.groupBy("customer_id").agg(
            F.min("first_date").alias("first_date"), months.alias("active_months")
        )

    return UpsertTable(spark, f"{output_dir}/first_purchases", _FIRST_PURCHASES, merge)


def start_first_purchases(
    feed: DataFrame, history: RawTables, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start upserting first purchases, seeding the table with loadable purchases from ``history``.

    Late messages can move a first purchase date earlier. Duplicate messages have no effect.
    """
    known_ids = materialize_known_ids(history.articles, history.customers)

    def aggregate_by_customer(purchases: DataFrame) -> DataFrame:
        return RawStar(RawTables(purchases, *known_ids)).aggregate(
            ["customer_id"],
            first_date=(F.min, "full_date"),
            active_months=(F.collect_set, "month_start"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(aggregate_by_customer(batch_df), batch_id)

    table = get_first_purchase_table(feed.sparkSession, output_dir)
    table.initialize(lambda: aggregate_by_customer(history.transactions))
    return start_foreach_batch(feed, upsert_batch, output_dir, every)


def read_new_and_returning(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return monthly counts of new and returning customers as of the last completed batch."""
    activity_df = (
        get_first_purchase_table(spark, output_dir)
        .read()
        .select("first_date", F.explode("active_months").alias("active"))
        .withColumn("is_new", month_start(F.col("first_date")) == F.col("active"))
    )
    return count_new_and_returning(
        activity_df, date_attributes("active", "year", "month")
    )


def start_customer_records(
    updates: DataFrame, customers: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start upserting each customer's latest record, seeding the table from ``customers``."""
    table = _get_customer_record_table(updates.sparkSession, output_dir)
    initial_df = select_dimension_rows(customers, CUSTOMER).withColumn(
        "updates_seen", F.lit(0)
    )
    table.initialize(lambda: initial_df)
    counted_df = updates.withColumn("updates_seen", F.lit(1))
    return start_foreach_batch(counted_df, table.upsert, output_dir, every)


def read_customer_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return current customer records. ``changed_at`` is null if a record was never updated."""
    records_df = _get_customer_record_table(spark, output_dir).read()
    return records_df.select(*CUSTOMER.columns.names, "changed_at", "updates_seen")


def _get_customer_record_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    def merge(df: DataFrame) -> DataFrame:
        # Seed rows have no timestamp, so updates take precedence; ties use the greatest attributes.
        latest = F.max(F.struct("changed_at", "update_id", *CUSTOMER.attributes)).alias(
            "latest"
        )
        merged_df = df.groupBy("customer_id").agg(latest, *sum_columns("updates_seen"))
        return merged_df.select("customer_id", "latest.*", "updates_seen")

    return UpsertTable(spark, f"{output_dir}/customers", _CURRENT_RECORDS, merge)
