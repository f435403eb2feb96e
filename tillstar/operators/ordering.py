"""Global row numbers, running totals and order statistics without a single-partition window.

The rows are range-partitioned and sorted once. Each partition is then processed independently
and offset by the total of the preceding partitions, which takes one summary row per partition.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_MAX_ROWS_PER_PARTITION = 2**33


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort the rows and add their partition id (``_range``) and index within it (``_place``).

    The result is materialized because range bounds are sampled and may change on recomputation.
    """
    return materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION,
            }
        )
    )


def _compute_partition_offsets(sorted_df: DataFrame, *measures: Column) -> list[list]:
    """Return, for each measure, its starting offset per partition followed by its grand total."""
    partition_sums = sorted_df.groupBy("_range").agg(*map(F.sum, measures))
    totals = {partition_id: sums for partition_id, *sums in partition_sums.collect()}
    partition_ids = range(max(totals, default=-1) + 1)
    return [
        list(
            accumulate(
                (totals[pid][index] if pid in totals else 0 for pid in partition_ids),
                initial=0,
            )
        )
        for index in range(len(measures))
    ]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Prepend a column of consecutive row numbers, 1 to N, in the given order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    (offsets,) = _compute_partition_offsets(sorted_df, F.lit(1))
    row_number = F.get(F.lit(offsets), "_range") + F.col("_place") + 1
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def add_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], **measures: Column
) -> tuple[DataFrame, dict[str, int | float]]:
    """Add an inclusive running total for each named measure, which must be non-null.

    Also returns the grand totals, which are computed along with the partition offsets.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    offsets = dict(
        zip(measures, _compute_partition_offsets(sorted_df, *measures.values()))
    )
    running_window = Window.partitionBy("_range").orderBy("_place")
    running_totals = (
        (
            F.get(F.lit(offsets[name]), "_range") + F.sum(measure).over(running_window)
        ).alias(name)
        for name, measure in measures.items()
    )
    return sorted_df.select(*df.columns, *running_totals), {
        name: offsets[name][-1] for name in measures
    }


def get_values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Compute exact order statistics for a bounded number of groups of any size.

    ``ranks_fn`` maps a group's row count to the target ranks, 1-based in ascending order.
    The result has one row per group, with the values at those ranks in ``values``.
    """
    frequencies = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_rows"))
    sorted_df = _range_partition_and_sort(frequencies, [*group_cols, value_col])

    # A slice is the part of a group within one partition. Only slices that contain a target rank
    # are searched, so the broadcast has at most one row per group and rank.
    group_window = Window.partitionBy(*group_cols)
    slices = sorted_df.groupBy(*group_cols, "_range").agg(
        F.sum("_rows").alias("_size"),
        F.min("_place").alias("_from"),
        F.max("_place").alias("_to"),
    )
    slices = slices.withColumns(
        {
            "_total": F.sum("_size").over(group_window),
            "_before": F.sum("_size").over(group_window.orderBy("_range"))
            - F.col("_size"),
        }
    )
    targets = slices.select(
        "*", F.posexplode(F.array(*ranks_fn(F.col("_total")))).alias("_index", "_rank")
    ).withColumn("_rank", F.col("_rank") - F.col("_before"))
    targets = targets.where(F.col("_rank").between(1, F.col("_size")))

    candidates = sorted_df.join(
        F.broadcast(targets.select("_range", "_from", "_to", "_index", "_rank")),
        "_range",
    ).where(F.col("_place").between(F.col("_from"), F.col("_to")))
    slice_window = Window.partitionBy("_range", "_from", "_index").orderBy("_place")
    cumulative = candidates.withColumn("_reached", F.sum("_rows").over(slice_window))
    matches = cumulative.where(
        F.col("_rank").between(
            F.col("_reached") - F.col("_rows") + 1, F.col("_reached")
        )
    )
    ordered_matches = F.sort_array(F.collect_list(F.struct("_index", value_col)))
    return matches.groupBy(*group_cols).agg(ordered_matches[value_col].alias("values"))
