"""Idempotent ingestion for at-least-once delivery, using the stored rows as the only state."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import read_if_present


def prune_to_batch_range(
    existing: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter existing rows to the batch's min/max range of ``column``.

    If both DataFrames have a ``month_key`` column, also filter to the batch's months. Both
    predicates are pushed down to the scan, so cost scales with the batch rather than the table.
    """
    has_month_key = all("month_key" in df.columns for df in (existing, batch))
    months_expr = F.collect_set("month_key") if has_month_key else F.lit(None)
    min_value, max_value, months = batch.agg(
        F.min(column), F.max(column), months_expr
    ).first()
    pruned = existing.where(F.col(column).between(min_value, max_value))
    return pruned.where(F.col("month_key").isin(months)) if has_month_key else pruned


@dataclass(frozen=True)
class Journal:
    """An append-only Parquet table whose first column is a unique ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return read_if_present(self.spark, self.path, self.schema)

    def add(self, batch: DataFrame) -> None:
        """Deduplicate the batch and append rows with new IDs. Write no files if there are none."""
        batch = batch.to(self.schema)
        id_column = self.schema.names[0]
        existing = prune_to_batch_range(self.read(), batch, id_column)
        with scratch_scope(self.spark):
            new_rows = materialize(batch.distinct().join(existing, id_column, "anti"))
            if not new_rows.isEmpty():
                new_rows.hint("rebalance").write.parquet(self.path, mode="append")
