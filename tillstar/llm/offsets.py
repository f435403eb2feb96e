"""Running totals within groups that are too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.frames import shuffle_partitions


def with_offsets(
    df: DataFrame,
    group_col: str,
    order_cols: list[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each non-null ``group_col`` group.

    The first of ``order_cols`` must be distributed over all 64 bits, like a hash. Its leading bits
    split each group into more buckets than there are tasks. Each bucket is summed independently and
    offset by the total of the preceding buckets, so the result is independent of the bucket count.
    """
    bucket_bits = shuffle_partitions(df.sparkSession).bit_length() + 1
    bucketed = df.withColumns(
        {"_lane": F.shiftright(order_cols[0], 64 - bucket_bits), "_amount": amount}
    )

    def sum_preceding(window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_amount").over(frame) - F.col("_amount")

    bucket_totals = bucketed.groupBy(group_col, "_lane").agg(
        F.sum("_amount").alias("_amount")
    )
    bucket_offset = sum_preceding(Window.partitionBy(group_col).orderBy("_lane")).alias(
        "_shift"
    )
    local_sums = bucketed.withColumn(
        output_col,
        sum_preceding(Window.partitionBy(group_col, "_lane").orderBy(*order_cols)),
    )
    joined = local_sums.join(
        bucket_totals.select(group_col, "_lane", bucket_offset), [group_col, "_lane"]
    )
    return joined.select(
        *df.columns, (F.col(output_col) + F.col("_shift")).alias(output_col)
    )
