"""Gap filling for time series that are already aggregated to one row per period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import months_apart

# Maps each time unit to its (date difference, date addition) functions.
_UNITS = {
    "day": (lambda start, end: F.datediff(end, start), F.date_add),
    "week": (
        lambda start, end: (F.datediff(end, start) / 7).cast("int"),
        lambda day, weeks: F.date_add(day, weeks * 7),
    ),
    "month": (months_apart, F.add_months),
}


def fill_gaps(
    series: DataFrame,
    period_col: str,
    unit: str,
    group_cols: Sequence[str] = (),
    until: Column | None = None,
) -> DataFrame:
    """Add a row of zeros for each missing ``"day"``, ``"week"`` or ``"month"`` of each series.

    A series runs from its first period to ``until``, which defaults to its last period.
    """
    periods_between, add_periods = _UNITS[unit]
    current = F.col(period_col)
    next_period = F.lead(period_col).over(
        Window.partitionBy(*group_cols).orderBy(period_col)
    )
    gap_size = F.coalesce(
        periods_between(current, next_period) - 1,
        periods_between(current, current if until is None else until),
    )
    exploded = series.withColumn("_missing", gap_size).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_missing")))
    )
    measures = [
        F.when(F.col("_step") == 0, F.col(name)).otherwise(0).alias(name)
        for name in series.columns
        if name not in (period_col, *group_cols)
    ]
    return exploded.select(
        *group_cols, add_periods(current, F.col("_step")).alias(period_col), *measures
    )
