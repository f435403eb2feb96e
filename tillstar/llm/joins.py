"""Lookup joins for texts, payloads and other values whose size cannot be estimated from file size."""

from pyspark.sql import DataFrame

from tillstar.operators.joins import hot_keys, salted_join


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, as Spark underestimates tables of highly compressed duplicate text."""
    return df.hint("merge")


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, probe: DataFrame
) -> DataFrame:
    """Left join a lookup table with one row per key, salting the hot keys found in ``probe``."""
    return salted_join(
        df, disable_broadcast(lookup_df), [key], "left", hot_keys(probe, [key])
    )
