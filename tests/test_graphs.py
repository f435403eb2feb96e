"""Test pair counts, connected components and PageRank against brute force across group sizes."""

import random
import re
from collections import Counter
from itertools import combinations, permutations, product
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows, executed_plan
from tests.shop import create_df
from tillstar.operators import graph, overlap, prefix_join, tile_counts
from tillstar.operators.graph import CooccurrenceGraph, connected_components
from tillstar.operators.overlap import Groups, find_overlapping_pairs


def random_sets(*sizes: int) -> list[list[int]]:
    rng = random.Random(3)
    return [sorted(rng.sample(range(-5, 35), size)) for size in sizes]


ITEM_LISTS = st.lists(st.integers(-3, 8), min_size=1, unique=True)
SMALL_SETS = random_sets(*[1, 2, 2, 3, 4] * 12)
MIXED_SETS = (
    SMALL_SETS
    + random_sets(5, 9, 9, 14, 20, 20, 40)
    + [[100], [101, 102, 103, 104, 105]]
)


@pytest.fixture
def groups_of(spark, monkeypatch):
    """Return a Groups factory, with size thresholds lowered so that small inputs reach them all."""
    monkeypatch.setattr(overlap, "SMALL_GROUP", 4)
    monkeypatch.setattr(overlap, "GIANT_GROUP", 8)
    monkeypatch.setattr(overlap, "MAX_GIANTS", 3)
    monkeypatch.setattr(tile_counts, "CELLS_PER_STEP", 20)

    def build_groups(sets: list[list[int]]) -> Groups:
        rows = [(group, item) for group, items in enumerate(sets) for item in items]
        return Groups.of(create_df(spark, rows + rows[:3] * 5, "group long, item long"))

    return build_groups


def test_pair_counts_are_exact_with_bitmasks_and_tiling(groups_of):
    groups = groups_of(MIXED_SETS)
    item_counts = Counter(item for items in MIXED_SETS for item in items)
    pair_counts = Counter(
        pair for items in MIXED_SETS for pair in combinations(items, 2)
    )
    pairs = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
    ]
    assert groups.count() == len(MIXED_SETS)

    assert_rows(find_overlapping_pairs(groups, lambda _: F.lit(1)), pairs)
    assert_rows(
        find_overlapping_pairs(groups, lambda _: F.lit(3)),
        [pair for pair in pairs if pair[4] >= 3],
    )
    similar = [
        pair for pair in pairs if min(pair[2:4]) >= 5 and 2 * pair[4] >= max(pair[2:4])
    ]
    assert similar
    assert_rows(
        find_overlapping_pairs(
            groups, lambda num_groups: F.ceil(num_groups / 2), min_groups=5
        ),
        similar,
    )


@pytest.mark.parametrize("parts", [3, 5, 9])
def test_joint_overlap_threshold_finds_all_pairs_across_item_frequencies(
    groups_of, monkeypatch, parts
):
    monkeypatch.setattr(prefix_join, "MEMBERS_PER_BLOCK", 5)
    rng = random.Random(4)
    sizes = [1, 2, 3, 5, 6, 8, 13, 30, 70, 300] * 8
    item_groups = [
        set(rng.sample(range(size * rng.randint(1, 4)), size)) for size in sizes
    ]
    sets = [
        [item for item in range(len(item_groups)) if group in item_groups[item]]
        for group in range(1200)
    ]
    pairs = [
        (a, b, sizes[a], sizes[b], len(item_groups[a] & item_groups[b]))
        for a, b in combinations(range(80), 2)
    ]
    similar = [pair for pair in pairs if parts * pair[4] >= pair[2] + pair[3]]
    assert 0 < len(similar) < len(pairs)
    actual = find_overlapping_pairs(
        groups_of(sets),
        lambda num_groups: F.ceil(num_groups / (parts - 1)),
        jointly=lambda size_a, size_b: F.ceil((size_a + size_b) / parts),
    )
    assert_rows(actual, similar)


def test_low_overlap_pairs_are_pruned_before_counting(spark, monkeypatch):
    original_candidate_pairs = prefix_join.candidate_pairs
    candidate_counts = []

    def spy_candidate_pairs(*args):
        candidates = original_candidate_pairs(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(prefix_join, "candidate_pairs", spy_candidate_pairs)
    # Items 2n and 2n + 1 share all their groups, and one group contains all 4,000 items.
    memberships = spark.range(40_000).selectExpr(
        "if(id % 10 = 0, -1, pmod(xxhash64(id div 20, id % 10), 800)) AS `group`",
        "id div 10 AS item",
    )
    actual = find_overlapping_pairs(
        Groups.of(memberships),
        lambda num_groups: F.ceil(num_groups / 2),
        jointly=lambda a, b: F.ceil((a + b) / 3),
    )
    assert_rows(
        actual.select("a", "b"), [(item, item + 1) for item in range(0, 4000, 2)]
    )
    assert candidate_counts[0] < 2100


@given(st.lists(st.tuples(ITEM_LISTS, ITEM_LISTS, st.integers(0, 2**40)), min_size=1))
@settings(deadline=None, derandomize=True, database=None)
def test_tile_sums_patch_weights_and_emits_each_cell_once(patches):
    expected = Counter()
    for left_items, right_items, weight in patches:
        expected.update(dict.fromkeys(product(left_items, right_items), weight))
    rows = [
        {"lefts": {"item": a}, "rights": {"item": b}, "weight": n}
        for a, b, n in patches
    ]
    tile = tile_counts.Tile([pa.RecordBatch.from_pylist([row]) for row in rows])
    with mock.patch.object(tile_counts, "CELLS_PER_STEP", 7):
        cells = [cell for batch in tile.cells() for cell in zip(*batch)]
    actual = [((tile.left["item"][a], tile.right["item"][b]), n) for a, b, n in cells]
    assert sorted(actual) == sorted(expected.items())


def test_small_groups_do_not_affect_large_group_tiling(spark, monkeypatch):
    monkeypatch.setattr(overlap, "ROWS_PER_BLOCK", 100)
    original_apply = overlap.Tiling.apply
    tiling_stats = []

    def spy_apply(tiling, patches, *args):
        assert re.search(
            r"SortMergeJoin \[group#\w+, bit#\w+, row#", executed_plan(patches)
        )
        result = original_apply(tiling, patches, *args)
        tiling_stats.append(
            (patches.count(), result.select(F.spark_partition_id()).distinct().count())
        )
        return result

    monkeypatch.setattr(overlap.Tiling, "apply", spy_apply)
    for num_small_groups in (0, 20_000):
        large_group = spark.range(1000).selectExpr("-1L AS `group`", "id AS item")
        small_groups = spark.range(2 * num_small_groups).selectExpr(
            "id div 2 AS `group`", "id AS item"
        )
        degrees = CooccurrenceGraph(
            Groups.of(large_group.union(small_groups))
        ).degrees()
        assert degrees.where("neighbours = 999").count() == 1000
    assert tiling_stats == [(100, 8), (100, 8)]


def test_multiword_bitmaps_count_shared_large_groups(groups_of, at_scale):
    sets = random_sets(*[5, 2] * 150)
    pair_counts = Counter(pair for items in sets for pair in combinations(items, 2))
    actual = find_overlapping_pairs(groups_of(sets), lambda _: F.lit(4)).select(
        "a", "b", "shared"
    )
    assert_rows(
        actual, [(*pair, count) for pair, count in pair_counts.items() if count >= 4]
    )


def test_giant_group_is_not_expanded_into_pairs(spark):
    giant_group = spark.range(100_000).select(
        F.lit(-1).alias("group"), F.col("id").alias("item")
    )
    small_group_rows = [(1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (3, -1)]
    groups = Groups.of(
        giant_group.union(create_df(spark, small_group_rows, "group int, item long"))
    )
    assert_rows(find_overlapping_pairs(groups, lambda _: F.lit(3)), [(7, 8, 4, 3, 3)])
    degrees = CooccurrenceGraph(groups).degrees().groupBy("neighbours").count()
    assert_rows(degrees, [(99_999, 99_999), (100_000, 1), (1, 1)])


@pytest.mark.parametrize(
    "sets", [SMALL_SETS, MIXED_SETS], ids=["edges", "edges and pools"]
)
def test_degrees_and_pagerank(groups_of, at_scale, sets):
    weights = Counter(pair for items in sets for pair in permutations(items, 2))
    weighted_degrees = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(weighted_degrees, 1 / len(weighted_degrees))
    for _ in range(3):
        contributions = Counter()
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / weighted_degrees[source]
        scores = {
            item: 0.15 / len(scores) + 0.85 * contributions[item] for item in scores
        }

    item_graph = CooccurrenceGraph(groups_of(sets))
    assert_rows(item_graph.degrees(), Counter(source for source, _ in weights).items())
    assert_rows(item_graph.pagerank(iterations=3), scores.items())


def test_pagerank_does_not_broadcast_scores_or_reshuffle_edges(
    spark, configure, monkeypatch
):
    ring = spark.range(10_000).selectExpr(
        "id div 2 AS `group`", "(id + 1) div 2 % 5000 AS item"
    )
    item_graph = CooccurrenceGraph(Groups.of(ring))
    original_materialize = graph.materialize
    plans = []

    def spy_materialize(df):
        plans.append(executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(graph, "materialize", spy_materialize)
    # The broadcast threshold fits the scores of one iteration, but not those of six.
    configure("spark.sql.autoBroadcastJoinThreshold", "60000")
    assert_rows(
        item_graph.pagerank(iterations=6), [(item, 1 / 5000) for item in range(5000)]
    )
    assert "Broadcast" not in plans[-1] and "InMemoryTableScan" in plans[-1]
    assert not re.search(r"_salt#\d+, \d+\), ENSURE_REQUIREMENTS", plans[-1])


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges = create_df(spark, [*chain, *star, (-2, -1), (-1, -2)], "a long, b long")
    labels = connected_components(edges)
    component_stats = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_rows(
        component_stats.drop("component"),
        [(0, 300, 301), (1000, 1199, 200), (-2, -1, 2)],
    )
