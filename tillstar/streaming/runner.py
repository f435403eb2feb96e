"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstar.sources.scratch import scratch_scope


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and new Parquet files in a folder and its subfolders as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(df: DataFrame, folder: str, batches: int = 3) -> DataFrame:
    """Write ``df`` to a new folder and replay it in micro-batches to backfill a job."""
    spark = df.sparkSession
    batched_df = df.withColumn("delivery", F.monotonically_increasing_id() % batches)
    batched_df.write.parquet(folder, partitionBy="delivery")
    file_count = spark.read.format("binaryFile").load(folder).count()
    return read_file_stream(spark, folder, df.schema, ceil(file_count / batches))


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``output_dir`` and resumes from there.

    ``every`` is the trigger interval, such as "1 minute". Without it, the query processes all
    available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{output_dir}/progress")
        .start()
    )


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query via :func:`start`, freeing scratch storage after each batch."""

    def handle_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(handle_in_scope)
    return start(writer, output_dir, every)
