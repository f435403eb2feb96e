"""Crash-safe replacement of stored facts, without lost or duplicated rows.

New data is first staged inside the warehouse. A failure during staging leaves the existing tables
unchanged. Then a swap plan is recorded, the old data is cleared, and the staged data is moved in.
Each of those steps is idempotent, so :func:`recover_swap` can complete an interrupted swap.
"""

import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillstar.operators.frames import create_empty_df, run_concurrently
from tillstar.schemas import FACT_TABLE, FACTS
from tillstar.sources import files
from tillstar.sources.tables import store
from tillstar.warehouse.catalog import StagedFacts, Warehouse
from tillstar.warehouse.facts import Tables


class FactSwap:
    """A staged replacement of facts. Creating one first completes any interrupted swap."""

    def __init__(self, warehouse: Warehouse):
        recover_swap(warehouse)
        self._warehouse = warehouse
        self.folder = _get_staging_path(warehouse, FACT_TABLE)

    def stage(self, facts: DataFrame) -> StagedFacts:
        """Write the new facts to :attr:`folder`, overwriting any previously staged data."""
        return self._warehouse.stage(facts, self.folder)

    def discard(self) -> None:
        self.stage(create_empty_df(self._warehouse.spark, FACTS))

    def publish_all(self, dimensions: Tables) -> None:
        """Replace the entire star schema with the staged facts and the given dimensions."""
        warehouse = self._warehouse
        writes = (
            partial(store, df, _get_staging_path(warehouse, name))
            for name, df in dimensions.items()
        )
        run_concurrently(warehouse.spark, *writes)
        self._publish({"dimensions": list(dimensions), "months": None, "kept": []})

    def publish_months(
        self, months: Sequence[str], kept_files: Sequence[str] = ()
    ) -> None:
        """Overwrite the given month partitions with the staged facts, preserving ``kept_files``."""
        relative_paths = ["/".join(path.split("/")[-2:]) for path in kept_files]
        self._publish(
            {"dimensions": [], "months": list(months), "kept": relative_paths}
        )

    def _publish(self, plan: dict) -> None:
        files.write_record(
            self._warehouse.spark, f"{self._warehouse.swap_folder}/clearing", plan
        )
        recover_swap(self._warehouse)


def recover_swap(warehouse: Warehouse) -> None:
    """Complete a published but unfinished swap. The plan's name records the current phase."""
    spark = warehouse.spark
    # A completed plan is moved to the hidden temporary path, where the next plan overwrites it.
    clearing_path, moving_path, done_path = (
        f"{warehouse.swap_folder}/{phase}"
        for phase in ("clearing", "moving", "_clearing")
    )
    if files.exists(spark, clearing_path):
        _clear_swap_targets(warehouse, **files.read_json_record(spark, clearing_path))
        files.move(spark, clearing_path, moving_path)
    if files.exists(spark, moving_path):
        warehouse.add_files(_get_staging_path(warehouse, FACT_TABLE))
        files.move(spark, moving_path, done_path)


def _get_staging_path(warehouse: Warehouse, table_name: str) -> str:
    return f"{warehouse.location}/staged/{table_name}"


def _read_staged(warehouse: Warehouse, table_name: str) -> DataFrame:
    reader = warehouse.spark.read.schema(warehouse.table(table_name).schema)
    return reader.parquet(_get_staging_path(warehouse, table_name))


def _clear_swap_targets(
    warehouse: Warehouse,
    dimensions: list[str],
    months: list[str] | None,
    kept: list[str],
) -> None:
    spark = warehouse.spark
    for relative_path in kept:
        staged_path = f"{_get_staging_path(warehouse, FACT_TABLE)}/{relative_path}"
        if not files.exists(spark, staged_path):
            files.make_folder(spark, posixpath.dirname(staged_path))
            files.move(
                spark, f"{warehouse.folder(FACT_TABLE)}/{relative_path}", staged_path
            )
    if months is None:
        warehouse.start_over(
            {name: _read_staged(warehouse, name) for name in dimensions}
        )
    for month in months or ():
        warehouse.replace_month(month, create_empty_df(spark, FACTS))
