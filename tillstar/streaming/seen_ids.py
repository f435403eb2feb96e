"""Track all IDs ingested by a stream, with no expiry, as ranges that merge as gaps fill."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.schemas import BIGINT, struct
from tillstar.sources.journal import prune_to_batch_range
from tillstar.streaming.upserts import UpsertTable

# Each range stays within a block of 2**BLOCK_BITS IDs, which bounds the sort per window partition.
BLOCK_BITS = 16

_ID_RANGES_SCHEMA = struct(_block=BIGINT, _first=BIGINT, _last=BIGINT)


class SeenIds:
    """Deduplication state stored as ID ranges, so sequential IDs need very little storage."""

    def __init__(self, spark: SparkSession, path: str, id_column: str):
        self._runs = UpsertTable(spark, path, _ID_RANGES_SCHEMA, _merge_adjacent_ranges)
        self._identity = id_column

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return deduplicated rows whose IDs were not recorded by an earlier batch.

        Rows that share an ID must be identical.
        """
        bucketed_df = self._placed(df)
        ranges_df = prune_to_batch_range(
            self._runs.read(before_batch=batch_id), bucketed_df, "_block"
        )
        max_range_end = F.max("_last").over(
            Window.partitionBy("_block").orderBy("_first")
        )
        combined_df = bucketed_df.distinct().unionByName(
            ranges_df, allowMissingColumns=True
        )
        flagged_df = combined_df.withColumn(
            "_is_covered", (max_range_end >= F.col("_first")).eqNullSafe(True)
        )
        return flagged_df.where(~F.col("_is_covered")).select(df.columns)

    def add(self, unseen_df: DataFrame, batch_id: int) -> None:
        """Record the IDs of a batch's :meth:`unseen` rows. A rerun replaces that batch's write."""
        self._runs.upsert(
            self._placed(unseen_df).withColumn("_last", F.col("_first")), batch_id
        )

    def runs(self) -> DataFrame:
        return self._runs.read().select("_first", "_last").toDF("first", "last")

    def _placed(self, df: DataFrame) -> DataFrame:
        record_id = F.col(self._identity)
        return df.withColumns(
            {"_block": F.shiftright(record_id, BLOCK_BITS), "_first": record_id}
        )


def _merge_adjacent_ranges(runs: DataFrame) -> DataFrame:
    """Merge adjacent ID ranges within each block using gaps-and-islands grouping.

    Adjacent ranges have the same number of missing IDs before them.
    """
    id_count = F.sum(F.col("_last") - F.col("_first") + 1)
    end_offset = F.col("_last").bitwiseAND(2**BLOCK_BITS - 1)
    island_key = end_offset - id_count.over(
        Window.partitionBy("_block").orderBy("_first")
    )
    islands = runs.withColumn("_missing", island_key).groupBy("_block", "_missing")
    merged_df = islands.agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    return merged_df.drop("_missing")
