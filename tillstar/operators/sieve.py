"""Bitmap pre-filtering to join a lookup table to wide rows while shuffling only possible matches.

The lookup keys are hashed into a fixed-size bitmap (a Bloom filter with one hash function). A row
that misses the bitmap cannot match and is not shuffled; only the others go through the exact join.
A saturated bitmap passes every row, which costs one shuffle but does not affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the broadcast at this many rows of two longs, regardless of the input size.
BITMAP_WORDS = 2**21


def flag_possible_matches(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Add a ``_suspect`` flag that is false only for rows whose key is not in ``lookup``."""
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(_bit(key_hash)).alias("_bits")
    )
    probed = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_hit = F.coalesce(F.col("_bits").bitwiseAND(_bit(key_hash)), F.lit(0)) != 0
    return probed.withColumn("_suspect", is_hit).drop("_word", "_bits")


def split_by_possible_match(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``lookup`` and those whose key definitely is not."""
    flagged = flag_possible_matches(df, lookup, key)
    is_candidate = F.col("_suspect")
    return flagged.where(is_candidate).drop("_suspect"), flagged.where(
        ~is_candidate
    ).drop("_suspect")


def sparse_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join wide rows to a materialized lookup whose unique keys match a minority of them."""
    candidates, unmatched = split_by_possible_match(df, lookup, key)
    return candidates.join(lookup, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _bit(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
