"""Incremental update of a warehouse's dimensions, facts and pending purchases.

A purchase with an unknown article or customer is stored in a pending journal and retried when a
delivery updates one of its ids. Purchases from the transaction log have no unique id, so pending
ones get a generated id, which their facts carry as ``log_row``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import union_all
from tillstar.operators.joins import lookup_join
from tillstar.operators.sieve import split_by_possible_match
from tillstar.plans import incremental
from tillstar.plans.load import load
from tillstar.schemas import (
    ARTICLE,
    ARTICLE_UPDATES,
    BIGINT,
    CUSTOMER,
    CUSTOMER_UPDATES,
    TRANSACTIONS,
    struct,
)
from tillstar.sources.journal import Journal
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import RawTables
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.facts import build_facts, build_key_maps
from tillstar.warehouse.swap import recover_swap


class Delivery(NamedTuple):
    name: str
    messages: DataFrame
    article_updates: DataFrame
    customer_updates: DataFrame


def get_pending_journal(warehouse: Warehouse, id_column: str) -> Journal:
    """Return the journal of all purchases ever deferred, keyed by ``message_id`` or ``log_row``."""
    schema = struct(*struct(**{id_column: BIGINT}), *TRANSACTIONS)
    return warehouse.journal(f"waiting_by_{id_column}", schema)


def load_for_updates(
    raw: RawTables, warehouse: Warehouse, calendar: DataFrame | None = None
) -> None:
    """Run a full :func:`load`, deferring purchases with unknown ids instead of dropping them."""
    load(raw, warehouse, calendar)
    with scratch_scope(warehouse.spark):
        pending_df = incremental.get_pending_purchases(raw)
        numbered_df = materialize(
            pending_df.withColumn("log_row", F.monotonically_increasing_id())
        )
        get_pending_journal(warehouse, "log_row").add(numbered_df)


def apply_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    """Merge a delivery into a warehouse that has the columns of ``FEED_FACTS``.

    Existing surrogate keys and fact files are unchanged. Each id gets the latest update across all
    deliveries, so replaying any delivery is idempotent and only completes an interrupted run.
    """
    recover_swap(warehouse)
    dimension_updates = (
        (ARTICLE, delivery.article_updates, ARTICLE_UPDATES),
        (CUSTOMER, delivery.customer_updates, CUSTOMER_UPDATES),
    )
    with scratch_scope(warehouse.spark):
        for dimension, updates_df, schema in dimension_updates:
            journal = warehouse.journal(f"{dimension.table}_updates", schema)
            journal.add(updates_df)
            history_df = lookup_join(
                journal.read(), updates_df, dimension.business_key, how="semi"
            )
            incremental.upsert_dimension(warehouse, history_df, dimension)

        tables = warehouse.tables()
        pending_journals = {
            name: get_pending_journal(warehouse, name)
            for name in ("log_row", "message_id")
        }
        for dimension, _, _ in dimension_updates:
            # Key maps only need the dimension rows that new or pending purchases may reference.
            business_key = dimension.business_key
            purchase_dfs = [
                delivery.messages,
                *(pending.read() for pending in pending_journals.values()),
            ]
            referenced_df = union_all(
                df.to(struct(dimension.schema[business_key])) for df in purchase_dfs
            )
            tables[dimension.table], _ = split_by_possible_match(
                tables[dimension.table], referenced_df, business_key
            )
        key_maps = {
            name: materialize(df) for name, df in build_key_maps(tables).items()
        }
        incoming = RawTables(
            delivery.messages, key_maps[ARTICLE.table], key_maps[CUSTOMER.table]
        )
        pending_journals["message_id"].add(
            materialize(incremental.get_pending_purchases(incoming))
        )
        for id_column, new_dfs in (
            ("log_row", []),
            ("message_id", [delivery.messages]),
        ):
            pending_df = pending_journals[id_column].read()
            retry_dfs = [
                lookup_join(pending_df, df, d.business_key, how="semi")
                for d, df, _ in dimension_updates
            ]
            candidates_df = union_all(
                df.select(pending_df.columns) for df in retry_dfs + new_dfs
            )
            facts_df = build_facts(
                materialize(candidates_df), key_maps, keep=[id_column]
            )
            incremental.append_new_facts(warehouse, facts_df, delivery.name, id_column)
