"""Slowly changing dimensions (SCD): Type 1 overwrites and Type 2 history.

Each update is a full record with an ``update_id`` (arrival order) and a ``changed_at`` (effective
time). The latest update has the greatest ``changed_at``, with ties going to the greatest
``update_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import get_max_row_per_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import add_row_numbers
from tillstar.operators.sieve import sparse_left_join, split_by_possible_match
from tillstar.schemas import CORRECTION_ACTIONS, TIMESTAMP, TRANSACTIONS, Dimension
from tillstar.sources.scratch import materialize
from tillstar.warehouse.dimensions import (
    assign_surrogate_keys,
    deduplicate_by_business_key,
)


def get_latest_updates(
    updates: DataFrame, dimension: Dimension, *extra_keys: str
) -> DataFrame:
    """Return the latest update for each combination of business key and ``extra_keys``."""
    key_columns = [dimension.business_key, *extra_keys]
    order_columns = [
        name for name in ("changed_at", "update_id") if name not in extra_keys
    ]
    return get_max_row_per_key(
        updates.select(*key_columns, *order_columns, *dimension.attributes),
        *key_columns
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return each message's latest correction, by ``changed_at`` and then ``correction_id``.

    Corrections with an unrecognized action are ignored.
    """
    columns = [
        "message_id",
        "changed_at",
        "correction_id",
        "action",
        *TRANSACTIONS.names,
    ]
    valid_df = corrections.where(F.col("action").isin(*CORRECTION_ACTIONS))
    return get_max_row_per_key(valid_df.select(columns), "message_id")


def merge_updates(
    target: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert each id's latest update (SCD Type 1), overwriting attributes even with nulls.

    Existing rows keep their surrogate keys, so facts stay valid. New ids get the next keys in
    ascending order. ``outcome`` indicates whether a row was inserted, updated or unchanged.
    """
    business_key = dimension.business_key
    attributes = F.struct(*dimension.attributes)
    latest_df = materialize(
        get_latest_updates(updates, dimension).select(*dimension.columns.names)
    )

    # Only shuffle target rows that may have a matching update.
    before_df = target.select(dimension.key, business_key, attributes.alias("before"))
    joined_df = sparse_left_join(
        before_df,
        latest_df.select(business_key, attributes.alias("after")),
        business_key,
    )
    outcome = F.when(F.col("after") == F.col("before"), "unchanged").otherwise(
        "updated"
    )
    existing_df = joined_df.withColumn("after", F.coalesce("after", "before")).select(
        dimension.key, business_key, "after.*", outcome.alias("outcome")
    )
    max_key = target.agg(F.max(dimension.key)).first()[0] or 0
    candidates_df, _ = split_by_possible_match(target, latest_df, business_key)
    inserted_df = assign_surrogate_keys(
        latest_df.join(candidates_df, business_key, "anti"), dimension, after=max_key
    )
    return existing_df.unionByName(inserted_df.withColumn("outcome", F.lit("inserted")))


def build_scd2_history(
    source: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build SCD Type 2 history with an inclusive ``valid_from`` and an exclusive ``valid_to``.

    The source row is the first version and has a null ``valid_from``. No-op updates are dropped.
    Adjacent records are joined on global row numbers instead of using a window per business key,
    so a heavily skewed key is still distributed across many tasks.
    """
    business_key = dimension.business_key
    state = F.struct(*dimension.attributes).alias("state")
    initial_df = deduplicate_by_business_key(source, dimension).withColumn(
        "changed_at", F.lit(None).cast(TIMESTAMP)
    )
    deduped_updates_df = get_latest_updates(updates, dimension, "changed_at")
    columns = [business_key, F.col("changed_at").alias("valid_from"), state]
    order_columns = [business_key, "valid_from"]
    row_number = F.col("place")

    records_df = add_row_numbers(
        initial_df.select(*columns).union(deduped_updates_df.select(*columns)),
        order_columns,
        "place",
    )
    previous_df = records_df.select(
        (row_number + 1).alias("place"), business_key, "state"
    )
    changes_df = records_df.join(
        previous_df, ["place", business_key, "state"], "anti"
    ).drop("place")

    versions_df = add_row_numbers(changes_df, order_columns, "place")
    offsets_df = versions_df.groupBy(business_key).agg(
        F.min("place").alias("first_place")
    )
    valid_to_df = versions_df.select(row_number - 1, business_key, "valid_from").toDF(
        "place", business_key, "valid_to"
    )
    return (
        lookup_join(versions_df, offsets_df, business_key)
        .join(valid_to_df, ["place", business_key], "left")
        .select(
            business_key,
            (row_number - F.col("first_place") + 1).cast("int").alias("version_no"),
            "state.*",
            "valid_from",
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )
