"""Return rates for purchases in the transaction feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.schemas import ARTICLE, TRANSACTIONS
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import RawTables
from tillstar.warehouse.changes import get_latest_corrections
from tillstar.warehouse.dimensions import channel_name, deduplicate_by_business_key
from tillstar.warehouse.facts import is_complete


def return_rates(
    raw_tables: RawTables, corrections: DataFrame, attribute: str = "product_group_name"
) -> DataFrame:
    """Compute units, returns, gross and net sales and days to return per attribute and channel.

    ``raw_tables.transactions`` must be the transaction feed. Messages are deduplicated by
    ``message_id`` and use their latest corrected record, if any. A purchase counts as returned
    only if its most recent action is a return.
    """
    record = F.struct(*TRANSACTIONS.names)
    corrected = get_latest_corrections(corrections.where(F.col("action") == "correct"))
    returned = get_latest_corrections(corrections).where(F.col("action") == "return")
    purchases = materialize(
        raw_tables.transactions.groupBy("message_id")
        .agg(F.first(record).alias("sent"))
        .join(
            corrected.select("message_id", record.alias("corrected")),
            "message_id",
            "left",
        )
        .join(returned.select("message_id", "changed_at"), "message_id", "left")
        .select(F.coalesce("corrected", "sent").alias("record"), "changed_at")
        .select("record.*", F.col("changed_at").cast("date").alias("returned_on"))
        .where(is_complete())
    )
    matched_purchases = lookup_join(
        purchases, raw_tables.customers.select("customer_id"), "customer_id", how="semi"
    )
    articles = deduplicate_by_business_key(raw_tables.articles, ARTICLE).select(
        "article_id", attribute
    )
    units = F.count("*")
    returned_units = F.count("returned_on")
    return (
        lookup_join(matched_purchases, articles, "article_id", probe=purchases)
        .groupBy(
            attribute, channel_name(F.col("sales_channel_id")).alias("channel_name")
        )
        .agg(
            units.alias("units"),
            returned_units.alias("returned_units"),
            (returned_units / units).alias("return_rate"),
            F.sum("price").alias("gross_sales"),
            F.sum(F.when(F.isnull("returned_on"), F.col("price")).otherwise(0)).alias(
                "net_sales"
            ),
            F.avg(F.datediff("returned_on", "t_dat")).alias("mean_days_to_return"),
        )
    )
