"""Full warehouse loads: build and validate all five tables before publishing them."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.frames import run_concurrently, union_all
from tillstar.operators.joins import broadcast_if_small
from tillstar.quality.constraints import (
    ConstraintError,
    find_attribute_conflicts,
    add_table_name,
    validate_constraints,
)
from tillstar.schemas import ARTICLE, CALENDAR, CHANNELS, CUSTOMER, FACT_TABLE
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import RawTables, store
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.dimensions import build_calendar_for_transactions
from tillstar.warehouse.facts import (
    Tables,
    build_facts,
    build_key_maps,
    build_lookup_dimensions,
    mark_listed,
)
from tillstar.warehouse.swap import FactSwap

log = logging.getLogger(__name__)


def build_dimensions(
    raw: RawTables, calendar: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Materialize the four dimensions so that validation and the write see the same data.

    Without a ``calendar``, the date dimension covers the full calendar years of the purchases.
    """
    if calendar is None:
        calendar = build_calendar_for_transactions(raw.transactions)
    dimensions, date_dim = run_concurrently(
        raw.transactions.sparkSession,
        lambda: build_lookup_dimensions(raw.articles, raw.customers),
        lambda: materialize(calendar),
    )
    return {**dimensions, CALENDAR.table: date_dim}


def conflicting_ids(raw: RawTables) -> DataFrame:
    """Return the article and customer ids whose source rows have conflicting attributes."""
    return add_table_name(
        ARTICLE.table, find_attribute_conflicts(raw.articles, ARTICLE)
    ).unionByName(
        add_table_name(
            CUSTOMER.table, find_attribute_conflicts(raw.customers, CUSTOMER)
        )
    )


def load(
    raw: RawTables, warehouse: Warehouse, calendar: DataFrame | None = None
) -> DataFrame:
    """Replace all warehouse tables with a star schema built from ``raw``.

    Unloadable purchases are dropped. A fact outside the calendar raises ``ConstraintError`` before
    any table changes, and the old tables remain until the new ones are complete; see
    :class:`FactSwap`. An id with conflicting rows keeps them all, and its facts reference the
    greatest row. A report of these ids is written alongside the tables and returned.
    """
    spark, swap = warehouse.spark, FactSwap(warehouse)

    def build_and_validate() -> Tables:
        dimensions = build_dimensions(raw, calendar)
        staged = swap.stage(build_facts(raw.transactions, build_key_maps(dimensions)))
        try:
            validate_constraints({**dimensions, FACT_TABLE: staged.rows})
        except ConstraintError:
            swap.discard()
            raise
        return dimensions

    def find_conflicts() -> DataFrame:
        conflicts = materialize(conflicting_ids(raw))
        if count := conflicts.count():
            log.warning("%s: %d ids have conflicting rows", warehouse.schema, count)
        return conflicts

    dimensions, conflicts = run_concurrently(spark, build_and_validate, find_conflicts)
    report, _ = run_concurrently(
        spark,
        lambda: store(conflicts, f"{warehouse.location}/conflicting_ids"),
        lambda: swap.publish_all(dimensions),
    )
    return report


def check_strict_rules(raw: RawTables, calendar: DataFrame) -> DataFrame:
    """Count violations of the four rules that a lenient load works around, one row per rule.

    Only purchases with a known article, customer and channel are validated; the others are
    dropped by every load.
    """
    dates = calendar.select(F.col("full_date").alias("t_dat"), "date_key")
    candidates = (
        mark_listed(raw)
        .where(F.col("article_listed") & F.col("customer_listed"))
        .where(F.col("sales_channel_id").isin(*CHANNELS))
        .join(broadcast_if_small(dates), "t_dat", "left")
    )
    purchase_checks = candidates.agg(
        F.count_if(F.col("date_key").isNull()).alias("date_in_calendar"),
        F.count_if(F.col("price").isNull() | F.isnan("price")).alias("price_not_null"),
    ).unpivot([], None, "rule_name", "violations")
    uniqueness_checks = (
        find_attribute_conflicts(source, dimension).agg(
            F.lit(f"{dimension.business_key}_unique").alias("rule_name"),
            F.count("*").alias("violations"),
        )
        for source, dimension in ((raw.articles, ARTICLE), (raw.customers, CUSTOMER))
    )
    return union_all([*uniqueness_checks, purchase_checks]).withColumn(
        "passed", F.col("violations") == 0
    )


def load_strict(raw: RawTables, warehouse: Warehouse, calendar: DataFrame) -> DataFrame:
    """Load only if :func:`check_strict_rules` passes. Return its results with a ``published`` flag."""
    all_passed = F.bool_and("passed").over(Window.partitionBy())
    results = materialize(
        check_strict_rules(raw, calendar).withColumn("published", all_passed)
    )
    failed_rules = [rule.rule_name for rule in results.collect() if not rule.passed]
    if failed_rules:
        log.warning(
            "%s is unchanged: the load breaks %s",
            warehouse.schema,
            ", ".join(failed_rules),
        )
    else:
        load(raw, warehouse, calendar)
    return results
