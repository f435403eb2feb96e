"""Compaction of the small files that frequent deliveries create in the fact table."""

from itertools import accumulate, chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schemas import FACT_TABLE, STRING, struct
from tillstar.sources import files
from tillstar.sources.tables import store
from tillstar.warehouse.catalog import Warehouse, list_month_partitions
from tillstar.warehouse.swap import FactSwap

SMALL_FILE_BYTES = 32 * 2**20
TARGET_FILE_BYTES = 256 * 2**20

# Month -> data file path -> size in bytes.
FileLayout = dict[str, dict[str, int]]


def count_files_by_month(
    warehouse: Warehouse, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Count the data ``files`` and ``small`` files in each month without opening them."""
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    data_files = reader.load(warehouse.folder(FACT_TABLE))
    month = F.regexp_extract("path", "month_key=([^/]*)/[^/]*$", 1).alias("month_key")
    small_count = F.count_if(F.col("length") < small_bytes).alias("small")
    return data_files.groupBy(month).agg(F.count("*").alias("files"), small_count)


def compact(
    warehouse: Warehouse,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact each month partition to at most one small file, and return the rewritten months.

    Only small files are read. They are rewritten with their merged schema into files of about
    ``target_bytes``. Rerun to resume an interrupted compaction.
    """
    if target_bytes < 2 * small_bytes:
        raise ValueError("the target size must be at least twice the small size")
    spark = warehouse.spark
    swap = FactSwap(warehouse)
    table_path = warehouse.folder(FACT_TABLE)
    layout = _get_file_layout(spark, table_path)
    candidates = _find_compaction_candidates(layout, small_bytes)
    if not candidates:
        return []
    paths = [path for sizes in candidates.values() for path in sizes]
    schema = struct(
        *spark.read.parquet(*paths, mergeSchema=True).schema, month_key=STRING
    )
    facts = spark.read.schema(schema).option("basePath", table_path).parquet(*paths)

    # Merged rows compress better. If the output files are still small, re-estimate from their sizes.
    file_counts, pending = {}, candidates
    while pending:
        file_counts |= {
            m: max(sum(sizes.values()) // target_bytes, 1)
            for m, sizes in pending.items()
        }
        store(
            _repartition_by_file_counts(facts, file_counts),
            swap.folder,
            partition_by="month_key",
        )
        pending = _find_compaction_candidates(
            _get_file_layout(spark, swap.folder), small_bytes
        )
        pending = {
            month: sizes for month, sizes in pending.items() if file_counts[month] > 1
        }
    large_files = [
        path
        for month in candidates
        for path in layout[month]
        if path not in candidates[month]
    ]
    swap.publish_months(list(candidates), kept_files=large_files)
    return list(candidates)


def _get_file_layout(spark: SparkSession, folder: str) -> FileLayout:
    partitions = list_month_partitions(spark, folder)
    return {
        month: dict(files.list_entries(spark, path))
        for month, path in partitions.items()
    }


def _find_compaction_candidates(layout: FileLayout, small_bytes: int) -> FileLayout:
    """Return the small files of each month that has more than one."""
    small_files = {
        month: {path: size for path, size in sizes.items() if size < small_bytes}
        for month, sizes in layout.items()
    }
    return {month: sizes for month, sizes in small_files.items() if len(sizes) > 1}


def _repartition_by_file_counts(
    facts: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    """Spread each month evenly over one partition per output file. Deterministic on task retry."""
    id_ranges = zip(
        file_counts,
        map(
            list, zip(accumulate(file_counts.values(), initial=0), file_counts.values())
        ),
    )
    id_range = F.create_map(*map(F.lit, chain.from_iterable(id_ranges)))[
        F.col("month_key")
    ]
    partition_id = id_range[0] + F.pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"), id_range[1]
    )
    repartitioned = facts.withColumn("_task", partition_id).repartitionById(
        sum(file_counts.values()), F.col("_task")
    )
    return repartitioned.drop("_task")
