"""Checks that report primary key, uniqueness, foreign key and not-null violations.

Every check pre-aggregates values before a shuffle or join, so a hot key costs one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillstar.functions.aggregates import sum_columns
from tillstar.operators.frames import union_all
from tillstar.operators.joins import fits_broadcast, lookup_join
from tillstar.operators.sieve import split_by_possible_match
from tillstar.schemas import DIMENSIONS, FACT_TABLE, REQUIRED_COLUMNS, Dimension
from tillstar.warehouse.dimensions import select_dimension_rows
from tillstar.warehouse.facts import Tables


class ConstraintError(ValueError):
    """Raised when tables about to be written violate the star schema's constraints."""


def _value_counts(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def find_primary_key_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the null and duplicate values of a candidate primary key column."""
    value = F.col(column)
    return (
        _value_counts(df, column)
        .where(value.isNull() | (F.col("row_count") > 1))
        .select(
            value.cast("string").alias("key_value"),
            F.when(value.isNull(), "null").otherwise("repeated").alias("violation"),
            "row_count",
        )
    )


def find_attribute_conflicts(source_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return business keys with multiple distinct rows, and the attributes that differ."""

    def name_if_differing(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return F.when((F.min(name) != F.max(name)) | is_partly_null, name)

    differing_columns = F.concat_ws(",", *map(name_if_differing, dimension.attributes))
    dimension_df = select_dimension_rows(source_df, dimension)
    if not fits_broadcast(dimension_df):
        # Duplicate keys are rare, so prefilter on hash counts to keep other rows out of both shuffles.
        hashed_df = dimension_df.withColumn("_hash", F.xxhash64(dimension.business_key))
        duplicate_hashes_df = _value_counts(hashed_df, "_hash").where(
            F.col("row_count") > 1
        )
        dimension_df, _ = split_by_possible_match(
            hashed_df, duplicate_hashes_df, "_hash"
        )
    return (
        _value_counts(dimension_df, *dimension.columns.names)
        .groupBy(F.col(dimension.business_key).alias("business_key"))
        .agg(
            F.count("*").alias("versions"),
            *sum_columns("row_count"),
            differing_columns.alias("differing_columns"),
        )
        .where(F.col("versions") > 1)
        .withColumn("business_key", F.col("business_key").cast("string"))
    )


def find_orphan_keys(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return non-null foreign key values missing from the parent's column of the same name."""
    key_counts_df = _value_counts(df.where(F.col(column).isNotNull()), column)
    orphans_df = lookup_join(
        key_counts_df, parent_df.select(column), column, how="anti", balanced=True
    )
    return orphans_df.select(
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("orphan_value"),
        "row_count",
    )


def _is_missing(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, (FloatType, DoubleType)):
        return F.isnull(column) | F.isnan(column)
    return F.isnull(column)


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null or NaN values in each of the given columns."""
    counts_df = df.agg(
        F.count("*").alias("row_count"),
        *(F.count_if(_is_missing(df, name)).alias(name) for name in columns),
    )
    return counts_df.unpivot(
        "row_count", list(columns), "column_name", "missing"
    ).select(
        "column_name", "row_count", "missing", (F.col("missing") == 0).alias("passed")
    )


def add_table_name(table_name: str, findings_df: DataFrame) -> DataFrame:
    """Prepend a ``table_name`` column to the findings."""
    return findings_df.select(F.lit(table_name).alias("table_name"), "*")


def find_constraint_violations(tables: Tables) -> DataFrame:
    """Count the rows violating each primary key, foreign key and not-null constraint.

    Returns one row per violated constraint, so the result is empty for a valid star schema.
    """
    null_violation_dfs = (
        _find_null_violations(name, tables[name]) for name in REQUIRED_COLUMNS
    )
    violations_df = union_all([_find_key_violations(tables), *null_violation_dfs])
    return violations_df.groupBy("table_name", "column_name", "rule").agg(
        *sum_columns("violations")
    )


def _unpivot_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.unpivot([], list(keys), "column_name", "value")


def _get_orphan_candidates(
    facts_df: DataFrame, primary_keys_df: DataFrame
) -> DataFrame:
    """Return the foreign keys, excluding those in the range of a dimension with contiguous keys.

    The filter is pushed down to the scan, so valid files are skipped using Parquet statistics.
    """
    min_key = F.min("value").cast("long")
    max_key = F.max("value").cast("long")
    contiguous_range = F.when(
        F.count_distinct("value") == max_key - min_key + 1, F.array(min_key, max_key)
    )
    key_ranges = dict(
        primary_keys_df.groupBy("column_name").agg(contiguous_range).collect()
    )
    return union_all(
        _unpivot_keys(
            (
                facts_df.where(~F.col(key).between(*key_ranges[key]))
                if key_ranges.get(key)
                else facts_df
            ),
            key,
        )
        for key in (dimension.key for dimension in DIMENSIONS)
    )


def _find_key_violations(tables: Tables) -> DataFrame:
    """Check all eight keys in one shuffle by counting each value in the dimensions and the facts."""
    primary_keys_df = union_all(
        _unpivot_keys(tables[d.table], d.key) for d in DIMENSIONS
    )
    foreign_keys_df = _get_orphan_candidates(tables[FACT_TABLE], primary_keys_df)
    key_counts_df = (
        primary_keys_df.withColumn("is_held", F.lit(True))
        .union(foreign_keys_df.withColumn("is_held", F.lit(False)))
        .groupBy("column_name", "value")
        .agg(
            F.count_if("is_held").alias("held"),
            F.count_if(~F.col("is_held")).alias("used"),
        )
    )
    is_orphan = (F.col("held") == 0) & F.isnotnull("value")
    max_occurrences = F.isnotnull("value").cast("int")
    table_by_key = F.create_map(
        *(F.lit(name) for d in DIMENSIONS for name in (d.key, d.table))
    )
    return key_counts_df.where(is_orphan | (F.col("held") > max_occurrences)).select(
        F.when(is_orphan, FACT_TABLE)
        .otherwise(table_by_key[F.col("column_name")])
        .alias("table_name"),
        "column_name",
        F.when(is_orphan, "foreign_key").otherwise("primary_key").alias("rule"),
        F.when(is_orphan, F.col("used")).otherwise(F.col("held")).alias("violations"),
    )


def _find_null_violations(table_name: str, df: DataFrame) -> DataFrame:
    null_columns = [
        F.when(_is_missing(df, column), column)
        for column in REQUIRED_COLUMNS[table_name]
    ]
    return df.where(F.coalesce(*null_columns).isNotNull()).select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.array_compact(F.array(*null_columns))).alias("column_name"),
        F.lit("not_null").alias("rule"),
        F.lit(1).alias("violations"),
    )


def validate_constraints(tables: Tables) -> None:
    """Raise :class:`ConstraintError` if any star schema constraint is violated."""
    errors = [
        f"{table}.{column}: {row_count} rows break {rule}"
        for table, column, rule, row_count in sorted(
            find_constraint_violations(tables).collect()
        )
    ]
    if errors:
        raise ConstraintError("; ".join(errors))
