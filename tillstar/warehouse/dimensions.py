"""Builders for the channel, date, article and customer dimensions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import date_attributes
from tillstar.operators.frames import get_max_row_per_key
from tillstar.operators.ordering import add_row_numbers
from tillstar.schemas import CALENDAR, CHANNELS, Dimension

# Split the calendar across tasks, since a placeholder date can make it span thousands of years.
_YEARS_PER_TASK = 100


def channel_name(code: Column) -> Column:
    """Map a sales channel code to its name, or null if the code is unknown."""
    return F.create_map(
        *(F.lit(item) for channel in CHANNELS.items() for item in channel)
    )[code]


def build_channel_dimension(spark: SparkSession) -> DataFrame:
    code = F.col("sales_channel_id")
    codes_df = spark.range(1, numPartitions=1).select(F.explode(F.lit(list(CHANNELS))))
    return codes_df.toDF("sales_channel_id").select(
        code.alias("channel_key"), code, channel_name(code).alias("channel_name")
    )


def build_date_dimension(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive, or no rows if ``start > end``."""
    num_partitions = abs(end.year - start.year) // _YEARS_PER_TASK + 1
    offsets_df = spark.range((end - start).days + 1, numPartitions=num_partitions)
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return offsets_df.select(*date_attributes(day, *CALENDAR.schema.names))


def get_date_bounds(transactions: DataFrame) -> DataFrame:
    """Return one row with the min and max purchase dates and the row count, including null dates."""
    return transactions.agg(
        F.min("t_dat").alias("first_date"),
        F.max("t_dat").alias("last_date"),
        F.count("*").alias("rows_read"),
    )


def build_calendar_for_years(spark: SparkSession, years: Collection[int]) -> DataFrame:
    """Build a date dimension covering every day of the given years."""
    indices_df = spark.range(
        len(years), numPartitions=len(years) // _YEARS_PER_TASK + 1
    )
    year_array = F.split(F.lit(",".join(map(str, years))), ",")
    year = year_array[F.col("id").cast("int")].cast("int")
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    year_dates = F.sequence(year_start, F.last_day(F.add_months(year_start, 11)))
    days_df = indices_df.select(F.explode(year_dates).alias("_day"))
    return days_df.select(*date_attributes("_day", *CALENDAR.schema.names))


def build_calendar_for_transactions(transactions: DataFrame) -> DataFrame:
    """Build a date dimension of full calendar years spanning the first and last purchases."""
    bounds_df = get_date_bounds(transactions)
    first_year, last_year = bounds_df.select(
        F.year("first_date"), F.year("last_date")
    ).first()
    years = [] if first_year is None else range(first_year, last_year + 1)
    return build_calendar_for_years(transactions.sparkSession, years)


def select_dimension_rows(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Select the dimension's columns and drop rows with a null business key."""
    return source.select(*dimension.columns.names).where(
        F.col(dimension.business_key).isNotNull()
    )


def deduplicate_by_business_key(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the row that sorts last per business key, which gets its highest surrogate key."""
    return get_max_row_per_key(
        select_dimension_rows(source, dimension), dimension.business_key
    )


def assign_surrogate_keys(
    df: DataFrame, dimension: Dimension, after: int = 0
) -> DataFrame:
    """Assign sequential keys from ``after + 1`` to distinct rows, sorted by dimension columns."""
    numbered_df = add_row_numbers(df, dimension.columns.names, dimension.key)
    key_type = dimension.schema[dimension.key].dataType
    return numbered_df.withColumn(
        dimension.key, (F.col(dimension.key) + after).cast(key_type)
    )


def build_dimension(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the article or customer dimension from distinct rows, with surrogate keys 1 to N.

    Conflicting rows for the same business key are all kept. Surrogate keys do not depend on the
    source's partitioning or row order.
    """
    return assign_surrogate_keys(
        select_dimension_rows(source, dimension).distinct(), dimension
    )


def build_key_map(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each business key to its highest surrogate key, so lookup joins never fan out."""
    return df.groupBy(dimension.business_key).agg(
        F.max(dimension.key).alias(dimension.key)
    )
