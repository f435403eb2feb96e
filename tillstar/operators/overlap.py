"""Exact item co-occurrence counts for heavily skewed group sizes.

The input has a row per ``group`` and ``item``, such as an order and an article id. Enumerating a
group's pairs is quadratic in its size, so the strategy depends on the size:

* Small groups are expanded into pairs, which Spark counts. The large groups that these pairs
  share are counted with bitmaps, so the pairs never leave the JVM.
* For large groups, the item-by-item matrix is partitioned into tiles. Each group is split into
  slices, one per block of items, and a tile receives a *patch* (a pair of slices) from each group
  that overlaps it. Pairs are generated and aggregated within the tile, which emits only results.
* The largest groups (*giant* groups) are each encoded as one bit in a per-item bitmask. An item
  that cannot reach its threshold on giant groups alone is excluded from their slices, and its
  bitmask is compared only with those of items it co-occurs with in other groups. This is prefix
  filtering (Chaudhuri, Ganti and Kaushik, 2006).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators import tile_counts
from tillstar.operators.frames import (
    symmetrize_edges,
    get_max_row_per_key,
    run_concurrently,
    shuffle_partitions,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.ordering import add_row_numbers
from tillstar.operators.prefix_join import PairThreshold, find_similar_pairs
from tillstar.sources.scratch import materialize

# A group with more items than this is large.
SMALL_GROUP = 64
# Groups with more items than this are giant, up to the number that fit in a long bitmask.
GIANT_GROUP = 4096
MAX_GIANTS = 63
# Target number of large-group membership rows along each side of a tile.
ROWS_PER_BLOCK = 500_000


@dataclass(frozen=True)
class Groups:
    """Item sets, split into small and large groups.

    ``small`` has a row per small group, with its sorted ``items``. ``large`` has a row per large
    ``group`` and ``item``, with the group's ``size`` and its ``bit``, which is 0 for non-giant
    groups. ``large`` is None if there are no large groups.
    """

    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame) -> "Groups":
        """Deduplicate (``group``, ``item``) rows and split them into small and large groups."""
        # Counting rows by hash needs only a small shuffle and gives an upper bound on group size.
        df = materialize(df.select("group", "item", F.xxhash64("group").alias("hash")))
        candidate_hashes = materialize(
            df.groupBy("hash").count().where(F.col("count") > SMALL_GROUP)
        )
        if candidate_hashes.isEmpty():
            return cls(_collect_item_sets(df), None)

        members = materialize(
            lookup_join(df, candidate_hashes, "hash", how="semi")
            .drop("hash")
            .distinct()
        )
        sizes = materialize(members.groupBy("group").agg(F.count("*").alias("size")))
        is_large = F.col("size") > SMALL_GROUP
        small_members = lookup_join(df, candidate_hashes, "hash", how="anti").drop(
            "hash"
        )
        false_positives = lookup_join(
            members, sizes.where(~is_large), "group", how="semi"
        )
        small, large = run_concurrently(
            df.sparkSession,
            lambda: _collect_item_sets(small_members.unionByName(false_positives)),
            lambda: materialize(
                lookup_join(
                    members, _assign_giant_group_bits(sizes.where(is_large)), "group"
                )
            ),
        )
        return cls(small, None if large.isEmpty() else large)

    def memberships(self) -> DataFrame:
        """Return a row per ``item`` and group, with the group's ``bit`` (null for small groups)."""
        null_bit = F.lit(None).cast("long").alias("bit")
        small_members = self.small.select(F.explode("items").alias("item"), null_bit)
        return (
            small_members
            if self.large is None
            else small_members.union(self.large.select("item", "bit"))
        )

    def numbered(self) -> DataFrame:
        """Return a row per ``item`` and group, with a numeric ``group`` id and its ``size``."""
        item_sets = self.small.select(
            "items", F.monotonically_increasing_id().alias("group")
        )
        with_sizes = item_sets.withColumn("size", F.size("items"))
        small_members = with_sizes.select(
            F.explode("items").alias("item"), "group", "size"
        )
        if self.large is None:
            return small_members
        group_ids = add_row_numbers(
            self.large.select("group").distinct(), ["group"], "number"
        )
        large_members = lookup_join(self.large, group_ids, "group").select(
            "item", -F.col("number"), "size"
        )
        return small_members.union(large_members)

    def count(self) -> int:
        """Return the number of groups."""
        large_count = (
            0 if self.large is None else self.large.select("group").distinct().count()
        )
        return self.small.count() + large_count

    def small_pairs(self) -> DataFrame:
        """Return item pairs ``a`` < ``b`` with their number of ``shared`` small groups."""
        exploded = self.small.select(
            "items", F.posexplode("items").alias("position", "a")
        )
        later_items = F.slice("items", F.col("position") + 2, F.size("items"))
        pairs = exploded.select("a", F.explode(later_items).alias("b"))
        return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def find_overlapping_pairs(
    groups: Groups,
    min_overlap_fn: Callable[[Column], Column],
    min_groups: int = 1,
    jointly: PairThreshold | None = None,
) -> DataFrame:
    """Return all item pairs that meet the overlap thresholds, with exact counts.

    ``min_overlap_fn`` maps an item's group count to the number of groups it must share, and a pair
    must meet both items' thresholds. Items in fewer than ``min_groups`` groups are excluded. The
    result has items ``a`` < ``b`` and the counts ``groups_a``, ``groups_b`` and ``shared``.

    For similarity measures, ``jointly`` adds a pairwise threshold, which must be non-decreasing in
    both items' group counts. This allows most pairs to be pruned before they are counted.
    """
    items = materialize(
        groups.memberships()
        .groupBy("item")
        .agg(
            F.count("*").alias("groups"),
            F.count("bit").alias("large"),
            _giant_group_bitmask(),
        )
        .withColumn("needed", min_overlap_fn(F.col("groups")))
        .where(F.col("groups") >= F.greatest("needed", F.lit(min_groups)))
    )
    if jointly is None:
        pairs = _count_shared_groups(groups, items)
    else:
        similar_pairs = materialize(
            find_similar_pairs(groups.numbered(), items, jointly)
        )
        pairs = _join_member_structs(similar_pairs, items, groups)
    return pairs.select("a.item", "b.item", "a.groups", "b.groups", "shared").toDF(
        "a", "b", "groups_a", "groups_b", "shared"
    )


def _count_shared_groups(groups: Groups, items: DataFrame) -> DataFrame:
    """Return member pairs (``a``, ``b``) whose ``shared`` count meets both items' thresholds."""
    # Most pairs co-occur only once and are pruned here, before the item lookup.
    min_small_overlap = items.agg(F.min(F.col("needed") - F.col("large"))).scalar()
    pairs = groups.small_pairs().where(F.col("shared") >= min_small_overlap)
    pairs = _join_member_structs(pairs, items, groups).where(
        F.col("shared") + F.least("a.large", "b.large")
        >= F.greatest("a.needed", "b.needed")
    )
    if groups.large is not None:
        pair_counts = _add_large_group_counts(pairs, groups).withColumn(
            "shared", F.col("shared") + F.col("shared_large")
        )
        qualifying_pairs = pair_counts.where(
            F.col("shared") >= F.greatest("a.needed", "b.needed")
        )
        # Tiles count only large groups, so keep the maximum (full) count for pairs found twice.
        combined = _count_in_tiles(groups, items).union(
            qualifying_pairs.select("a.item", "b.item", "shared")
        )
        pairs = _join_member_structs(
            get_max_row_per_key(combined, "a", "b"), items, groups
        )
    return pairs


def _add_large_group_counts(pairs: DataFrame, groups: Groups) -> DataFrame:
    """Add the number of large groups that the members ``a`` and ``b`` share, as ``shared_large``.

    Each item has a sparse bitmap of its large groups. For each pair, the bitmap words of the item
    in fewer large groups are intersected with the matching words of the other item.
    """
    group_ids = add_row_numbers(
        groups.large.select("group").distinct(), ["group"], "number"
    )
    by_word = lookup_join(groups.large, group_ids, "group").groupBy(
        "item", F.shiftright("number", 6).alias("word")
    )
    bitmaps = materialize(
        by_word.agg(F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
    )

    pairs = materialize(pairs)
    may_overlap = F.least("a.large", "b.large") > 0
    ordered_items = F.sort_array(
        F.array(*(F.struct(f"{side}.large", f"{side}.item") for side in "ab"))
    ).item
    pair_words = (
        pairs.where(may_overlap)
        .withColumn("item", ordered_items[0])
        .join(bitmaps, "item")
    )
    probe_words = pair_words.withColumn("item", ordered_items[1]).withColumnRenamed(
        "bits", "own"
    )
    joined = lookup_join(probe_words, bitmaps, "item", "word", how="left")
    overlap = F.zeroifnull(F.sum(F.bit_count(F.col("own").bitwiseAND(F.col("bits")))))
    pair_counts = joined.groupBy(*pairs.columns).agg(overlap.alias("shared_large"))
    return pair_counts.union(
        pairs.where(~may_overlap).withColumn("shared_large", F.lit(0))
    )


def _count_in_tiles(groups: Groups, items: DataFrame) -> DataFrame:
    """Return the pairs that qualify on large groups alone, with their shared large-group count."""
    tiling = Tiling(groups.large, ["item", "needed", "giants"])
    prefix_filter = (F.col("bit") == 0) | (
        F.bit_count("member.giants") >= F.col("member.needed")
    )
    candidates = items.where(F.col("large") >= F.col("needed"))
    members = lookup_join(groups.large, _to_member_structs(candidates), "item").where(
        prefix_filter
    )
    # The matrix is symmetric, so the tiles on and above its diagonal cover every pair.
    patches = tiling.patches(members, members).where(F.col("row") <= F.col("column"))
    pairs = tiling.apply(
        patches, tile_counts.strong_pairs, "a long, b long, shared long"
    )
    unique_pairs = pairs.where(
        (F.col("a") < F.col("b")) | (tiling.block("a") != tiling.block("b"))
    )
    return unique_pairs.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})


def count_neighbours(groups: Groups, small_pairs: DataFrame) -> DataFrame:
    """Return the exact number of ``neighbours`` of each ``item`` that co-occurs with another.

    ``small_pairs`` is ``groups.small_pairs()``, passed in so callers can reuse a materialized copy.
    """
    if groups.large is None:
        neighbours = symmetrize_edges(small_pairs).groupBy(F.col("a").alias("item"))
        return neighbours.agg(F.count("*").alias("neighbours"))

    # An item's largest giant group (``home``) is counted by its size rather than enumerated.
    largest_giant_bit = F.coalesce(F.min(F.nullif("bit", F.lit(0))), F.lit(0)).alias(
        "home"
    )
    by_item = groups.memberships().groupBy("item")
    items = materialize(
        by_item.agg(
            F.count("bit").alias("large"), _giant_group_bitmask(), largest_giant_bit
        )
    )
    members = lookup_join(groups.large, _to_member_structs(items), "item")
    is_largest_giant = F.col("bit").bitwiseAND(F.col("member.home")) != 0
    tiling = Tiling(groups.large, ["item", "home", "giants"])
    patches = tiling.patches(members.where(~is_largest_giant), members)
    other_large_counts = tiling.apply(
        patches, tile_counts.partner_counts, "item long, partners long"
    )
    # Subtract 1 because the large-group counts include the item itself.
    largest_giant_counts = members.groupBy("item").agg(
        F.max(F.when(is_largest_giant, F.col("size")).otherwise(0)) - 1
    )
    pair_counts = _add_large_group_counts(
        _join_member_structs(small_pairs, items, groups), groups
    )
    small_only_edges = symmetrize_edges(pair_counts.where(F.col("shared_large") == 0))
    neighbours = other_large_counts.union(largest_giant_counts).union(
        small_only_edges.select("a.item", F.lit(1))
    )
    return neighbours.groupBy("item").agg(F.sum("partners").alias("neighbours"))


class Tiling:
    """Hash-partitions large-group items into blocks. A tile is a (``row``, ``column``) block pair."""

    def __init__(self, large_members: DataFrame, member_fields: list[str]):
        self._fields = member_fields
        self._tasks = shuffle_partitions(large_members.sparkSession)
        self._blocks = ceil(
            max(large_members.count() / ROWS_PER_BLOCK, sqrt(4 * self._tasks))
        )

    def block(self, item: str) -> Column:
        return F.pmod(F.xxhash64(item), self._blocks)

    def patches(self, lefts: DataFrame, rights: DataFrame) -> DataFrame:
        """Return each tile's pairs of ``member`` slices, with their co-occurrence ``weight``."""

        def replicate_slices(
            members: DataFrame, output_col: str, axis: str, other_side: DataFrame
        ) -> DataFrame:
            """Replicate each slice to every block where its group has members in ``other_side``."""
            partitioned = self._spread(
                members.withColumn(axis, self.block("item")), "group", axis
            )
            sorted_members = F.sort_array(F.collect_list("member"))
            # A struct of primitive arrays is half the size of an array of structs.
            field_arrays = F.struct(
                *(sorted_members[field].alias(field) for field in self._fields)
            )
            slices = partitioned.groupBy("group", "bit", axis).agg(
                field_arrays.alias(output_col)
            )
            target_blocks = other_side.groupBy("group").agg(
                F.collect_set(self.block("item")).alias("reach")
            )
            with_targets = self._spread(
                slices.join(target_blocks, "group"), "group", axis
            )
            other_axis = "column" if axis == "row" else "row"
            replicated = with_targets.withColumn(other_axis, F.explode("reach")).drop(
                "reach"
            )
            return self._spread(replicated, *join_keys)

        join_keys = ["group", "bit", "row", "column"]
        # Merge identical patches so that items present in every group cannot skew their tile.
        # Giant groups only generate candidate pairs; their counts come from the bitmasks.
        return (
            replicate_slices(lefts, "lefts", "row", rights)
            .join(
                replicate_slices(rights, "rights", "column", lefts).hint("merge"),
                join_keys,
            )
            .groupBy("row", "column", "lefts", "rights")
            .agg(F.count_if(F.col("bit") == 0).alias("weight"))
        )

    def apply(
        self, patches: DataFrame, process_tile: tile_counts.TileProcessor, schema: str
    ) -> DataFrame:
        """Apply ``process_tile`` to every tile, with one Python call per partition."""
        sorted_patches = self._spread(patches, "row", "column").sortWithinPartitions(
            "row", "column"
        )
        return sorted_patches.mapInArrow(
            partial(tile_counts.tile_by_tile, process_tile), schema
        )

    def _spread(self, df: DataFrame, *key: str) -> DataFrame:
        # Pin the partition count: AQE sizes by bytes and would underestimate the work per row.
        return df.repartition(self._tasks, *key)


def _collect_item_sets(df: DataFrame) -> DataFrame:
    items = F.sort_array(F.collect_set("item")).alias("items")
    return materialize(
        df.repartition("group").groupBy("group").agg(items).drop("group")
    )


def _assign_giant_group_bits(sizes: DataFrame) -> DataFrame:
    """Assign each giant group a ``bit``, the lowest to the largest group. Other groups get 0."""
    order_by = [F.desc("size"), "group"]
    giant_groups = (
        sizes.where(F.col("size") > GIANT_GROUP).orderBy(*order_by).limit(MAX_GIANTS)
    )
    bit_index = F.row_number().over(Window.orderBy(*order_by)) - 1
    bits = giant_groups.select("group", F.pow(2, bit_index).cast("long").alias("bit"))
    return sizes.join(F.broadcast(bits), "group", "left").fillna(0, ["bit"])


def _giant_group_bitmask() -> Column:
    return F.coalesce(F.bit_or("bit"), F.lit(0)).alias("giants")


def _to_member_structs(items: DataFrame) -> DataFrame:
    return items.select("item", F.struct("*").alias("member"))


def _join_member_structs(
    pairs: DataFrame, items: DataFrame, groups: Groups
) -> DataFrame:
    """Replace the ids ``a`` and ``b`` with structs of their matching rows in ``items``."""
    for side in "ab":
        pairs = pairs.withColumnRenamed(side, "item")
        pairs = lookup_join(
            pairs, _to_member_structs(items), "item", probe=groups.memberships()
        )
        pairs = pairs.drop("item").withColumnRenamed("member", side)
    return pairs
