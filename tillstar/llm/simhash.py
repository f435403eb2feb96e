"""Near-duplicate detection and removal using SimHash fingerprints (Charikar, 2002)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.columns import (
    document_key,
    index_range,
    let,
    lower_ascii,
    text_or_empty,
    with_positional_names,
    words,
)
from tillstar.llm.pivot_search import find_spanning_edges
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.sieve import split_by_possible_match
from tillstar.sources.scratch import materialize

# Pack two 32-bit counters into a long, so each sum counts two hash bit positions.
_LANE_BITS = 32
_LANE_MASK = 1 << _LANE_BITS | 1


def compute_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the 64-bit ``fingerprint`` and row count (``rows``) for each document ``key``.

    Text is ASCII-lowercased and shingled. A bit is set if it is set in more than half of the XXH64
    shingle hashes, duplicates included. Text with fewer than ``shingle_words`` words forms a single
    shingle, and text with no words has fingerprint zero.
    """

    def hash_shingles(tokens: Column) -> Column:
        num_shingles = F.greatest(
            F.size(tokens) - shingle_words + 1, F.least(F.size(tokens), F.lit(1))
        )

        def build_shingle(start: Column) -> Column:
            return F.concat_ws(
                " ", *(F.get(tokens, start + offset) for offset in range(shingle_words))
            )

        return F.transform(
            index_range(num_shingles), lambda i: F.xxhash64(build_shingle(i))
        )

    keyed_df = docs_df.select(document_key(), "text")
    exploded_hashes = F.posexplode_outer(
        let(words(lower_ascii(text_or_empty())), hash_shingles)
    )
    votes_df = (
        keyed_df.select("key", exploded_hashes.alias("at", "hash"))
        .groupBy("key")
        .agg(
            F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("rows"),
            F.count("hash").alias("shingles"),
            *(
                F.sum(F.shiftright("hash", bit).bitwiseAND(_LANE_MASK)).alias(
                    f"votes_{bit}"
                )
                for bit in range(_LANE_BITS)
            ),
        )
    )

    def get_majority_bit(bit: int) -> Column:
        lane, sum_index = divmod(bit, _LANE_BITS)
        set_count = F.shiftright(f"votes_{sum_index}", lane * _LANE_BITS).bitwiseAND(
            2**_LANE_BITS - 1
        )
        return F.shiftleft((2 * set_count > F.col("shingles")).cast("long"), bit)

    fingerprint = F.coalesce(
        reduce(Column.bitwiseOR, map(get_majority_bit, range(64))), F.lit(0)
    )
    return votes_df.select("key", "rows", fingerprint.alias("fingerprint"))


def group_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group ``component_id``.

    Groups are connected components, with edges between fingerprints at most ``max_distance`` bits
    apart. ``component_id`` is the group's smallest ID, and is null only if all its IDs are null.
    Texts with no words share fingerprint zero. Duplicate input rows are preserved.
    """
    grouped_df = _with_canonical_keys(docs_df, shingle_words, max_distance)
    exploded_df = grouped_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest ID, per group from :func:`group_near_duplicates`."""
    is_canonical = F.col("key") == F.col("leader")
    grouped_df = _with_canonical_keys(docs_df, shingle_words, max_distance)
    duplicate_keys_df = materialize(
        grouped_df.where(~is_canonical | (F.col("rows") > 1)).select("key", "leader")
    )
    renamed_df = with_positional_names(docs_df, "doc_id", "text")
    candidates_df, unmatched_df = split_by_possible_match(
        renamed_df.select("*", document_key()), duplicate_keys_df, "key"
    )
    deduped_df = candidates_df.join(
        duplicate_keys_df.where(~is_canonical), "key", "anti"
    ).dropDuplicates(["key"])
    return (
        unmatched_df.unionByName(deduped_df)
        .select(*renamed_df.columns)
        .toDF(*docs_df.columns)
    )


def _with_canonical_keys(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return :func:`compute_fingerprints` output with each group's smallest key as ``leader``.

    Fingerprints are deduplicated first, so exact duplicates add no cost to the similarity search.
    """
    fingerprints_df = materialize(compute_fingerprints(docs_df, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components_df = connected_components(
        materialize(find_spanning_edges(distinct_df, max_distance))
    )
    members_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys_df = members_df.groupBy("component").agg(F.min("key").alias("leader"))
    member_keys_df = lookup_join(members_df, min_keys_df, "component").select(
        "fingerprint", "leader"
    )
    canonical_keys_df = distinct_df.join(member_keys_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "key").alias("leader")
    )
    return lookup_join(fingerprints_df, canonical_keys_df, "fingerprint")
