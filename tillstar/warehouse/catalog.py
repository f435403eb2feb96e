"""Warehouse storage: five Parquet tables in a Spark catalog schema."""

import re
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.frames import create_empty_df, run_concurrently, union_all
from tillstar.schemas import DIMENSIONS, FACT_TABLE, FACTS, SCHEMA, STRING, struct
from tillstar.sources import files
from tillstar.sources.journal import Journal
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.tables import WRITE_OPTIONS, cluster_by_month, store_by_month
from tillstar.warehouse.facts import Tables
from tillstar.warehouse.star import LoadedStar


class StagedFacts(NamedTuple):
    """Facts staged but not yet committed to the fact table, with each month's partition path."""

    rows: DataFrame
    months: dict[str, str]


class Warehouse:
    """Opens a schema, creating it under ``location`` with its five typed tables if absent.

    The fact table is partitioned by ``month_key``, and any missing ``fact_columns`` are added to
    it. The tables are external, so a session with a fresh catalog can recover previously loaded
    data by opening the same location. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        schema: str = SCHEMA,
        fact_columns: StructType = FACTS,
    ):
        if not re.fullmatch(r"\w+", schema, re.ASCII):
            raise ValueError(f"not a schema name: {schema!r}")
        self.spark = spark
        self.schema = schema
        location_clause = (
            f"LOCATION {_quote_sql_string(files.qualify_path(spark, location))}"
            if location
            else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}")
        schema_info = spark.sql(f"DESCRIBE SCHEMA {schema}").collect()
        self.location = unquote(dict(schema_info)["Location"])
        if location and files.qualify_path(spark, location) != self.location:
            raise ValueError(
                f"the schema {schema} is already stored in {self.location}"
            )
        for dimension in DIMENSIONS:
            self._create(dimension.table, dimension.schema)
        self._open_facts(fact_columns)

    @classmethod
    def in_shared_folder(cls, spark: SparkSession, fact_columns: StructType = FACTS):
        """Create an empty warehouse with a unique schema name and location."""
        location = new_scratch_path(spark, "warehouse")
        return cls(spark, location, f"ml_{location.rpartition('-')[2]}", fact_columns)

    def _open_facts(self, columns: StructType) -> None:
        name = self.name(FACT_TABLE)
        partition_clause = "PARTITIONED BY (month_key)"
        if self.spark.catalog.tableExists(name):
            existing_columns = self.table(FACT_TABLE).columns
            if new_columns := [
                column for column in columns if column.name not in existing_columns
            ]:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({struct(*new_columns).toDDL()})"
                )
        else:
            self._create(
                FACT_TABLE, struct(*columns, month_key=STRING), partition_clause
            )
            if files.list_entries(self.spark, self.folder(FACT_TABLE)):
                self.spark.catalog.recoverPartitions(name)

    def _create(
        self, table: str, columns: StructType, partition_clause: str = ""
    ) -> None:
        options = ", ".join(
            f"'{name}' '{value}'" for name, value in WRITE_OPTIONS.items()
        )
        files.make_folder(self.spark, self.folder(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns.toDDL()}) USING parquet "
            f"OPTIONS ({options}) {partition_clause} LOCATION {_quote_sql_string(self.folder(table))}"
        )

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def folder(self, table: str) -> str:
        return f"{self.location}/{table}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def tables(self) -> dict[str, DataFrame]:
        names = [*(dimension.table for dimension in DIMENSIONS), FACT_TABLE]
        return {name: self.table(name) for name in names}

    def journal(self, name: str, schema: StructType) -> Journal:
        """Return an ingestion journal, stored under the fact table so a full load clears it."""
        return Journal(
            self.spark, f"{self.folder(FACT_TABLE)}/_journals/{name}", schema
        )

    @property
    def swap_folder(self) -> str:
        """The folder that contains a non-hidden file while facts are being replaced."""
        return f"{self.location}/swap"

    def _require_whole(self) -> None:
        if files.list_entries(self.spark, self.swap_folder):
            raise ValueError(
                f"{self.schema} is being rewritten; if that has stopped, recover it"
            )

    def star(self) -> LoadedStar:
        self._require_whole()
        return LoadedStar(self.tables())

    def register_views(self) -> None:
        """Register the five tables as temporary views so SQL can use unqualified names."""
        self._require_whole()
        for table in self.tables():
            self.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {table} AS TABLE {self.name(table)}"
            )

    def row_counts(self) -> DataFrame:
        """Return the row count of each table."""
        return union_all(
            df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
            for name, df in self.tables().items()
        )

    def replace(self, tables: Tables) -> None:
        """Overwrite the given tables in full. Rerun to recover from a failure."""
        writes = (
            partial(self._insert, *table, overwrite=True) for table in tables.items()
        )
        run_concurrently(self.spark, *writes)

    def start_over(self, dimensions: Tables) -> None:
        """Overwrite the dimensions and truncate the facts, whose foreign keys would be stale."""
        self.replace({**dimensions, FACT_TABLE: create_empty_df(self.spark, FACTS)})

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table. Files that are already stored stay as they are."""
        self._insert(table, df, overwrite=False)

    def replace_month(self, month: str, facts: DataFrame) -> None:
        """Overwrite one yyyy-MM partition with ``facts``, even if ``facts`` is empty."""
        self.spark.sql(
            f"INSERT OVERWRITE {self.name(FACT_TABLE)} PARTITION (month_key = {_quote_sql_string(month)}) "
            "SELECT /*+ REBALANCE */ * EXCEPT (month_key) FROM {facts}",
            facts=self._aligned(FACT_TABLE, facts),
        )

    def stage(self, facts: DataFrame, folder: str) -> StagedFacts:
        """Write facts to a staging folder with the fact table's schema and partitioning."""
        staged_df = store_by_month(self._aligned(FACT_TABLE, facts), folder)
        return StagedFacts(staged_df, list_month_partitions(self.spark, folder))

    def adopt(self, staged_partitions: Mapping[str, str]) -> None:
        """Replace month partitions with staged folders. New partitions appear atomically.

        Folders are moved where possible to avoid writing the data twice.
        """
        moved_months = []
        for month, folder in staged_partitions.items():
            target = f"{self.folder(FACT_TABLE)}/month_key={month}"
            if files.can_move(self.spark, folder, target):
                files.move(self.spark, folder, target)
                moved_months.append(month)
            else:
                self.replace_month(month, self.spark.read.parquet(folder))
        self._register(moved_months)

    def add_files(self, *staging_folders: str) -> None:
        """Move files from each staging folder into the matching fact table partitions."""
        table_path = self.folder(FACT_TABLE)
        for partition in (
            entry
            for folder in staging_folders
            for entry in files.list_entries(self.spark, folder)
        ):
            target = f"{table_path}/{partition.name}"
            if not files.exists(self.spark, target):
                files.move(self.spark, partition.path, target)
            for part_file in files.list_entries(self.spark, partition.path):
                # A write job reuses file names across partitions, so names can collide.
                target_exists = files.exists(self.spark, f"{target}/{part_file.name}")
                name = (
                    f"part-{uuid.uuid4()}.parquet" if target_exists else part_file.name
                )
                files.move(self.spark, part_file.path, f"{target}/{name}")
        self._register(list_month_partitions(self.spark, table_path))

    def _register(self, months: Iterable[str]) -> None:
        """Register partitions modified outside the catalog and refresh the table."""
        table = self.name(FACT_TABLE)
        if partition_specs := " ".join(
            f"PARTITION (month_key = {_quote_sql_string(month)})" for month in months
        ):
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
            self.spark.catalog.refreshTable(table)

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table's column order and types, filling missing columns with null."""
        return df.to(self.table(table).schema)

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        df = self._aligned(table, df)
        if table == FACT_TABLE:
            df = cluster_by_month(df)
        df.write.insertInto(self.name(table), overwrite)
        if df.sparkSession is not self.spark:
            # Streaming micro-batches run in a separate session with its own file listing cache.
            self.spark.catalog.refreshTable(self.name(table))


def list_month_partitions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each month to its partition path in a table partitioned by ``month_key``."""
    return {
        entry.name.removeprefix("month_key="): entry.path
        for entry in files.list_entries(spark, folder)
    }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
