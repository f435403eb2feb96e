"""Build fact rows from purchases and assign rejection reasons to those that cannot be loaded.

Each purchase is one unit and has no id. Identical rows are separate units, never deduplicated.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import date_attributes
from tillstar.functions.money import is_finite
from tillstar.operators.frames import run_concurrently
from tillstar.operators.joins import fits_broadcast, lookup_join
from tillstar.operators.sieve import split_by_possible_match, flag_possible_matches
from tillstar.schemas import ARTICLE, CHANNEL, CHANNELS, CUSTOMER
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import RawTables
from tillstar.warehouse.dimensions import (
    build_dimension,
    build_channel_dimension,
    build_key_map,
)

# Star schema tables keyed by name, such as "d_article".
Tables = Mapping[str, DataFrame]

# Dimensions that need a surrogate key lookup. The date key is derived directly from the date.
LOOKUP_DIMENSIONS = (CHANNEL, CUSTOMER, ARTICLE)


def is_complete() -> Column:
    """Return a predicate for purchases with a date, a finite price and a known channel."""
    return (
        F.col("t_dat").isNotNull()
        & is_finite(F.col("price"))
        & F.col("sales_channel_id").isin(*CHANNELS)
    )


def build_lookup_dimensions(
    articles: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Build the channel, article and customer dimensions used for surrogate key lookups."""
    spark = articles.sparkSession
    d_article, d_customer = run_concurrently(
        spark,
        lambda: build_dimension(articles, ARTICLE),
        lambda: build_dimension(customers, CUSTOMER),
    )
    return {
        CHANNEL.table: build_channel_dimension(spark),
        ARTICLE.table: d_article,
        CUSTOMER.table: d_customer,
    }


def materialize_known_ids(articles: DataFrame, customers: DataFrame) -> list[DataFrame]:
    """Materialize the distinct article and customer ids for repeated lookups within a job."""
    id_dfs = articles.select(ARTICLE.business_key), customers.select(
        CUSTOMER.business_key
    )
    writes = (partial(materialize, id_df.dropna().distinct()) for id_df in id_dfs)
    return run_concurrently(articles.sparkSession, *writes)


def build_key_maps(dimensions: Tables) -> dict[str, DataFrame]:
    """Apply :func:`build_key_map` to each lookup dimension and return the maps by table name."""
    return {d.table: build_key_map(dimensions[d.table], d) for d in LOOKUP_DIMENSIONS}


def resolve_keys(
    purchases: DataFrame, key_maps: Tables, how: str = "left"
) -> DataFrame:
    """Add the three surrogate keys using the maps from :func:`build_key_maps`.

    An unmatched id gets a null key in a left join; an inner join drops its row.
    Customers are joined before articles so that the long customer id need not be shuffled twice.
    """
    df = purchases
    for dimension in LOOKUP_DIMENSIONS:
        df = lookup_join(
            df,
            key_maps[dimension.table],
            dimension.business_key,
            how=how,
            probe=purchases,
        )
    return df.select(*purchases.columns, ARTICLE.key, CUSTOMER.key, CHANNEL.key)


def fact_columns() -> list[Column]:
    """Return the six fact columns and ``month_key``, to select from purchases with resolved keys."""
    date_key, month_key = date_attributes("t_dat", "date_key", "month_key")
    passthrough_cols = map(F.col, (ARTICLE.key, CUSTOMER.key, CHANNEL.key, "price"))
    return [date_key, *passthrough_cols, F.lit(1).alias("quantity"), month_key]


def build_facts(
    purchases: DataFrame, key_maps: Tables, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one fact row per loadable purchase, appending the source columns listed in ``keep``."""
    resolved_df = resolve_keys(purchases.where(is_complete()), key_maps, "inner")
    return resolved_df.select(*fact_columns(), *keep)


def filter_loadable_purchases(raw: RawTables) -> DataFrame:
    """Return the purchases that can be loaded as facts, with their original columns."""
    df = raw.transactions.where(is_complete())
    for source_df, key in (
        (raw.customers, "customer_id"),
        (raw.articles, "article_id"),
    ):
        df = lookup_join(
            df, source_df.select(key), key, how="semi", probe=raw.transactions
        )
    return df.select(raw.transactions.columns)


def mark_listed(raw: RawTables) -> DataFrame:
    """Flag purchases with ``article_listed`` and ``customer_listed``, building no surrogate keys."""
    df = raw.transactions
    for source_df, key, flag_col in (
        (raw.customers, "customer_id", "customer_listed"),
        (raw.articles, "article_id", "article_listed"),
    ):
        known_ids = source_df.select(key).distinct().withColumn(flag_col, F.lit(True))
        df = lookup_join(df, known_ids, key, how="left", probe=raw.transactions)
        df = df.withColumn(flag_col, F.col(flag_col).isNotNull())
    return df


def find_unmatched_purchases(raw: RawTables) -> DataFrame:
    """Return the rows of :func:`mark_listed` that lack a matching article or customer.

    If either lookup is too large to broadcast, anti joins find the unmatched ids first, so that
    only the purchases that may reference one are shuffled.
    """
    df = raw.transactions
    lookups = {"article_id": raw.articles, "customer_id": raw.customers}
    if not all(fits_broadcast(table.select(key)) for key, table in lookups.items()):
        for key, table in lookups.items():
            referenced_ids = raw.transactions.select(key).distinct()
            unmatched_ids = materialize(
                lookup_join(
                    referenced_ids, table.select(key), key, how="anti", balanced=True
                )
            )
            df = flag_possible_matches(df, unmatched_ids, key).withColumnRenamed(
                "_suspect", f"_{key}"
            )
        candidates_df = df.where(F.col("_article_id") | F.col("_customer_id"))
        df = materialize(candidates_df.select(raw.transactions.columns))
        raw = RawTables(
            df,
            *(
                split_by_possible_match(table, df, key)[0]
                for key, table in lookups.items()
            ),
        )
    flagged_df = mark_listed(raw)
    return flagged_df.where(~(F.col("article_listed") & F.col("customer_listed")))


def rejection_reason(article_listed: Column, customer_listed: Column) -> Column:
    """Return the reason code of the first check that a purchase fails, or null if it is valid."""
    is_known_channel = F.col("sales_channel_id").isin(*CHANNELS)
    return (
        F.when(F.col("t_dat").isNull(), "missing_date")
        .when(~article_listed, "unknown_article")
        .when(~customer_listed, "unknown_customer")
        .when(~is_known_channel.eqNullSafe(True), "unknown_channel")
        .when(~is_finite(F.col("price")).eqNullSafe(True), "missing_price")
    )


def add_rejection_reason(raw: RawTables) -> DataFrame:
    """Return all purchases with their :func:`rejection_reason` in a ``reason`` column."""
    reason = rejection_reason(F.col("article_listed"), F.col("customer_listed"))
    return mark_listed(raw).select(*raw.transactions.columns, reason.alias("reason"))


def get_rejected_purchases(raw: RawTables) -> DataFrame:
    """Return the purchases that a load rejects, with their original columns and ``reason``."""
    return add_rejection_reason(raw).where(F.col("reason").isNotNull())
