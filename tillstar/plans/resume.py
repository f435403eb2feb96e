"""A resumable full load that commits one month at a time.

Months are written to a staging directory, a few per Spark job, and then moved into the fact table
one at a time, earliest first. A checkpoint inside the fact table's directory records each run and
each completed month, so a full refresh of the table also clears the checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_bounds, month_key, month_start
from tillstar.operators.frames import create_empty_df
from tillstar.plans.load import build_dimensions
from tillstar.schemas import FACT_TABLE, FACTS, INT, STRING, struct
from tillstar.sources import files
from tillstar.sources.tables import RawTables
from tillstar.warehouse.catalog import Warehouse
from tillstar.warehouse.facts import build_facts, build_key_maps
from tillstar.warehouse.swap import recover_swap

MONTHS_PER_JOB = 12


class LoadCheckpoint:
    """Durable load progress, stored as one small file per run and per completed month."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.folder(FACT_TABLE)}/_ledger"

    def runs(self) -> int:
        return len(files.list_entries(self._spark, f"{self._folder}/runs"))

    def completed_months(self) -> set[str]:
        entries = files.list_entries(self._spark, f"{self._folder}/months")
        return {entry.name.removesuffix(".json") for entry in entries}

    def begin_run(self) -> int:
        run_no = self.runs() + 1
        files.write_record(
            self._spark, f"{self._folder}/runs/{run_no}.json", {"run_no": run_no}
        )
        return run_no

    def complete(self, month: str, run_no: int) -> None:
        record = {"month_key": month, "run_no": run_no}
        files.write_record(self._spark, f"{self._folder}/months/{month}.json", record)

    def read(self) -> DataFrame:
        """Return each completed ``month_key`` with the ``run_no`` that completed it."""
        entries = files.list_entries(self._spark, f"{self._folder}/months")
        reader = self._spark.read.schema(struct(month_key=STRING, run_no=INT))
        return reader.json([entry.path for entry in entries])


def load_missing_months(
    raw: RawTables,
    warehouse: Warehouse,
    should_commit: Callable[[str], bool] | None = None,
    months_per_job: int = MONTHS_PER_JOB,
) -> list[str]:
    """Append the months missing from the checkpoint, and return those that received facts.

    The first run clears the warehouse and writes the dimensions, which later runs reuse.
    ``should_commit`` is called for each staged month; returning false stops the run at that month.
    Partial output from an interrupted run is overwritten by the next. A month with no loadable
    purchases is still marked complete, so later runs skip it.
    """
    recover_swap(warehouse)
    checkpoint = LoadCheckpoint(warehouse)
    staging_dir = f"{warehouse.location}/staged_months"
    run_no = None
    if not checkpoint.runs():
        warehouse.start_over(build_dimensions(raw))
        run_no = checkpoint.begin_run()

    missing_months = sorted(
        _get_distinct_months(raw.transactions) - checkpoint.completed_months()
    )
    loaded_months = []
    for offset in range(0, len(missing_months), months_per_job):
        months = missing_months[offset : offset + months_per_job]
        facts = build_facts(
            _filter_by_months(raw.transactions, months),
            build_key_maps(warehouse.tables()),
        )
        staged = warehouse.stage(facts, staging_dir).months
        for month in months:
            if month in staged and should_commit and not should_commit(month):
                return loaded_months
            run_no = run_no or checkpoint.begin_run()
            if month in staged:
                warehouse.adopt({month: staged[month]})
                loaded_months.append(month)
            checkpoint.complete(month, run_no)
    if files.list_entries(warehouse.spark, staging_dir):
        warehouse.stage(create_empty_df(warehouse.spark, FACTS), staging_dir)
    return loaded_months


def _get_distinct_months(transactions: DataFrame) -> set[str]:
    month_starts = (
        transactions.select(month_start(F.col("t_dat")).alias("start"))
        .dropna()
        .distinct()
    )
    return {
        month for (month,) in month_starts.select(month_key(F.col("start"))).collect()
    }


def _filter_by_months(transactions: DataFrame, months: list[str]) -> DataFrame:
    """Filter purchases to ``months`` (sorted ascending). The range predicate enables file skipping."""
    day, (start, _), (_, end) = (
        F.col("t_dat"),
        month_bounds(months[0]),
        month_bounds(months[-1]),
    )
    # Pass dates as strings because PySpark cannot convert placeholder dates before the year 1000.
    month_starts = [F.lit(f"{month}-01").cast("date") for month in months]
    return transactions.where(
        day.between(str(start), str(end)) & month_start(day).isin(month_starts)
    )
