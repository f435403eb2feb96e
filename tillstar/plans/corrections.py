"""Apply returns and corrections of feed messages to the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.plans.incremental import get_correction_journal, extend_calendar
from tillstar.schemas import CORRECTION_ACTIONS, CORRECTIONS, FACT_TABLE, STRING, struct
from tillstar.sources.journal import Journal, prune_to_batch_range
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.changes import get_latest_corrections
from tillstar.warehouse.facts import build_facts, build_key_maps
from tillstar.warehouse.swap import FactSwap


def refused_corrections(warehouse: Warehouse) -> Journal:
    """Return the journal of quarantined corrections. ``reason`` is an unknown action or message."""
    return warehouse.journal("refused_corrections", struct(*CORRECTIONS, reason=STRING))


def apply_corrections(
    warehouse: Warehouse, corrections: DataFrame, feed: DataFrame, delivery: str
) -> list[str]:
    """Apply corrections to the fact table and return the months that changed.

    Each message uses its latest correction across all deliveries: a return deletes the fact, and a
    corrected record yields a fact only if it is loadable. Delivery order therefore does not matter,
    and replaying a delivery only completes interrupted work. ``feed`` defines which messages exist,
    loadable or not.
    """
    swap = FactSwap(warehouse)
    with scratch_scope(warehouse.spark):
        latest = materialize(
            _record_and_get_latest_corrections(warehouse, corrections, feed)
        )
        updates = latest.where(F.col("action") == "correct")
        expected = materialize(
            build_facts(updates, build_key_maps(warehouse.tables()), ["message_id"])
        )
        facts = warehouse.table(FACT_TABLE)
        existing = prune_to_batch_range(facts, latest, "message_id").join(
            latest, "message_id", "semi"
        )
        existing = materialize(existing.select(expected.columns))
        diff = existing.exceptAll(expected).union(expected.exceptAll(existing))
        months = sorted(
            month for (month,) in diff.select("month_key").distinct().collect()
        )
        if months:
            month_facts = facts.where(F.col("month_key").isin(months))
            unchanged = lookup_join(
                month_facts, latest.select("message_id"), "message_id", how="anti"
            )
            corrected = expected.where(F.col("month_key").isin(months))
            extend_calendar(warehouse, corrected)
            corrected = corrected.withColumn("delivery", F.lit(delivery))
            swap.stage(unchanged.unionByName(corrected, allowMissingColumns=True))
            swap.publish_months(months)
    return months


def _record_and_get_latest_corrections(
    warehouse: Warehouse, corrections: DataFrame, feed: DataFrame
) -> DataFrame:
    """Validate and journal a delivery, and return the latest known correction per accepted message."""
    sent_ids = (
        prune_to_batch_range(feed, corrections, "message_id")
        .select("message_id")
        .distinct()
    )
    joined = lookup_join(
        corrections,
        sent_ids.withColumn("is_sent", F.lit(True)),
        "message_id",
        how="left",
    )
    is_valid_action = F.col("action").isin(*CORRECTION_ACTIONS).eqNullSafe(True)
    reason = F.when(~is_valid_action, "unknown_action").when(
        F.isnull("is_sent"), "unknown_message"
    )
    validated = materialize(joined.withColumn("reason", reason))
    accepted = validated.where(F.isnull("reason"))
    journal = get_correction_journal(warehouse)
    refused_corrections(warehouse).add(validated.where(F.isnotnull("reason")))
    journal.add(accepted)
    latest = get_latest_corrections(
        prune_to_batch_range(journal.read(), accepted, "message_id")
    )
    return latest.join(accepted.select("message_id").distinct(), "message_id", "semi")
