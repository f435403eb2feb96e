"""Exact set similarity join for items that must share a minimum number of groups.

Most items that co-occur in a group have little other overlap, so such pairs are pruned in the task
that generates them and are never shuffled. Neither filter produces false negatives:

* Prefix filter: each item's groups are sorted by ascending size. If two items overlap enough, their
  first few common groups fall in the prefix of both lists, so the suffixes, which hold the large
  groups, need not be joined (Xiao, Wang, Lin and Yu, 2008; Wang, Li and Feng, 2012).
* Bitmap filter: each item's groups are hashed into a short signature. Every bit set in only one of
  two signatures implies a group that the items do not share (Sandes, Teodoro and Melo, 2020).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.frames import shuffle_partitions
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize

# A pair needs one prefix match per this many required shared groups.
SHARED_GROUPS_PER_PREFIX_MATCH = 4
# Groups with more prefix members are split into blocks, and block pairs are spread across tasks.
MEMBERS_PER_BLOCK = 2048

_SIGNATURE_COLUMNS = [f"word_{number}" for number in range(4)]

PairThreshold = Callable[[Column, Column], Column]


def find_similar_pairs(
    members: DataFrame, items: DataFrame, jointly: PairThreshold
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` whose ``shared`` group count meets all overlap thresholds.

    ``members`` has one row per ``item`` and ``group``, with the group's ``size``. ``items`` lists
    the items to compare, with their number of ``groups`` and their minimum overlap, ``needed``.
    ``jointly`` computes an additional threshold for the pair from the two group counts.
    """
    index = materialize(_build_inverted_index(members, items))
    candidates = materialize(candidate_pairs(index, jointly))
    expanded = candidates.join(index.select(F.col("item").alias("a"), "group"), "a")
    common_groups = expanded.join(
        index.select(F.col("item").alias("b"), "group"), ["b", "group"]
    )
    overlap_counts = common_groups.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared")
    )
    return overlap_counts.where(F.col("shared") >= F.col("needed")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared"
    )


def candidate_pairs(index: DataFrame, jointly: PairThreshold) -> DataFrame:
    """Return pairs that pass both filters, with their ``needed`` overlap. ``a`` is the smaller set."""
    remaining = F.col("remaining")
    prefixes = index.where(_is_in_prefix(remaining, F.col("needed")))
    num_blocks = F.ceil(F.count("*") / MEMBERS_PER_BLOCK).alias("blocks")
    large_groups = (
        prefixes.where(F.col("size") > MEMBERS_PER_BLOCK)
        .groupBy("group")
        .agg(num_blocks)
    )
    prefixes = lookup_join(
        prefixes, materialize(large_groups), "group", how="left"
    ).fillna(1, ["blocks"])
    tile_keys = ["group", "row", "column"]

    def partition_by_tile(members: DataFrame, axis: str, other_axis: str) -> DataFrame:
        bucketed = members.withColumn(axis, F.pmod(F.xxhash64("item"), "blocks"))
        replicated = bucketed.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        # Set the partition count explicitly: AQE sizes by bytes and underestimates the work per row.
        return replicated.repartition(
            shuffle_partitions(index.sparkSession), *tile_keys
        )

    # The right item has at least as many groups as the left, which tightens the left prefix.
    left_prefixes = prefixes.where(
        _is_in_prefix(remaining, jointly(F.col("groups"), F.col("groups")))
    )
    left = partition_by_tile(left_prefixes, "row", "column")
    right = partition_by_tile(prefixes, "column", "row")
    min_overlap = F.greatest(
        "a.needed", "b.needed", jointly(F.col("a.groups"), F.col("b.groups"))
    )
    size_diff = F.col("b.groups") - F.col("a.groups")
    prefix_matches = (
        left.alias("a")
        .join(right.alias("b").hint("merge"), tile_keys)
        .where(
            ((size_diff > 0) | ((size_diff == 0) & (F.col("a.item") < F.col("b.item"))))
            & _is_in_prefix(F.least("a.remaining", "b.remaining"), min_overlap)
            & (_overlap_upper_bound("a", "b") >= min_overlap)
            & (_overlap_upper_bound("b", "a") >= min_overlap)
        )
    )
    pairs = prefix_matches.select("a.item", "b.item", min_overlap).toDF(
        "a", "b", "needed"
    )
    match_counts = pairs.groupBy(*pairs.columns).count()
    return match_counts.where(
        F.col("count") >= _required_prefix_matches(F.col("needed"))
    ).drop("count")


def _build_inverted_index(members: DataFrame, items: DataFrame) -> DataFrame:
    """Add each item's signature and its count of ``remaining`` groups, including the current one."""
    item_window = Window.partitionBy("item")
    group_hash = F.xxhash64("group")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), group_hash.bitwiseAND(63).cast("int")
    )
    word_index = F.pmod(F.shiftright(group_hash, 6), len(_SIGNATURE_COLUMNS))
    signature = (
        F.bit_or(F.when(word_index == i, bit_mask).otherwise(0))
        .over(item_window)
        .alias(name)
        for i, name in enumerate(_SIGNATURE_COLUMNS)
    )
    remaining = (
        F.row_number()
        .over(item_window.orderBy(F.desc("size"), "group"))
        .alias("remaining")
    )
    by_item = members.repartition(shuffle_partitions(members.sparkSession), "item")
    return by_item.join(items, "item").select("*", remaining).select("*", *signature)


def _required_prefix_matches(min_overlap: Column) -> Column:
    return F.ceil(min_overlap / SHARED_GROUPS_PER_PREFIX_MATCH)


def _is_in_prefix(remaining: Column, min_overlap: Column) -> Column:
    """Check if a group can be among the first :func:`_required_prefix_matches` common groups."""
    return remaining > min_overlap - _required_prefix_matches(min_overlap)


def _overlap_upper_bound(alias: str, other_alias: str) -> Column:
    """Return an upper bound on the groups shared by two aliased items, based on their signatures."""
    missing_bits = (
        F.expr(f"bit_count({alias}.{word} & ~{other_alias}.{word})")
        for word in _SIGNATURE_COLUMNS
    )
    return F.col(f"{alias}.groups") - sum(missing_bits)
