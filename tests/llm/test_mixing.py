"""Tests that source mixing meets its targets, both overall and throughout the schedule."""

import re
from collections import Counter
from itertools import cycle, groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.llm.corpus import generate_text, read_rows
from tests.shop import create_df
from tillstar.llm import mixing, queries
from tillstar.llm.offsets import with_offsets
from tillstar.llm.tables import SCHEMAS


def count_words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped_targets.values())
        words_per_weight = remaining_budget / (sum(weights.values()) or 1)
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2.0 * sizes[source]
            del weights[source]


def test_each_source_meets_target_word_count(spark, data_dir):
    docs = [
        (doc_id, count_words(text), source)
        for doc_id, text, _, source, _ in read_rows(data_dir)
    ]
    sizes, sampled_words = Counter(), Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = expected_targets(sizes)
    rows = queries.source_mix(spark, data_dir).collect()
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    assert_rows([row[:4] for row in rows], expected)
    for row in rows:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def three_sources(spark):
    rows = [(n, generate_text(n, 5 + n % 90), None, "abc"[n % 3]) for n in range(600)]
    return create_df(spark, rows, SCHEMAS["documents"])


def test_blocks_are_fixed_size_and_every_prefix_matches_weights(spark, three_sources):
    weights = create_df(
        spark, [("a", 6), ("b", 3), ("c", 1)], "source string, weight int"
    )
    mix = mixing.plan_mix(three_sources, weights, budget=1.0, block_words=32)
    block_counts = Counter()
    partial_block_counts = Counter()
    for _, pieces in groupby(
        mix.pieces.orderBy("slot", "offset").collect(), lambda p: p.slot
    ):
        block_size = 0
        for piece in pieces:
            assert (piece.offset, piece.block) == (
                block_size,
                block_counts[piece.source],
            )
            block_size += piece.length
        assert block_size <= 32 and not partial_block_counts[piece.source]
        partial_block_counts[piece.source] += block_size < 32
        block_counts[piece.source] += 1
        for source, share in (("a", 0.6), ("b", 0.3), ("c", 0.1)):
            assert abs(block_counts[source] - share * block_counts.total()) < 4
    assert block_counts.total() > 800


def test_mix_plan_depends_on_seed_but_not_partitioning(
    three_sources, configure, at_scale
):
    def collect_pieces(docs, seed=0):
        mix = mixing.plan_mix(
            docs, mixing.assign_round_robin_weights(docs, (5, 2, 1)), seed=seed
        )
        return sorted(mix.pieces.drop("serial").collect())

    baseline = collect_pieces(three_sources)
    configure("spark.sql.shuffle.partitions", "3")
    assert (
        collect_pieces(three_sources.repartition(5))
        == baseline
        != collect_pieces(three_sources, seed=1)
    )


def test_excludes_sources_without_positive_weight(spark, three_sources):
    weight_rows = [("a", 0.5), ("b", -1.0), ("absent", 9.0)]
    weights = create_df(spark, weight_rows, "source string, weight double")
    allocation_df = mixing.plan_mix(three_sources, weights).taken()
    epochs = allocation_df.select("source", F.col("taken") / F.col("size")).distinct()
    assert_rows(epochs, [("a", 2.0), ("b", 0.0), ("c", 0.0)])


def test_apply_mix_repeats_whole_rows_as_planned(clashing):
    mix = mixing.plan_mix(
        clashing, mixing.assign_round_robin_weights(clashing, (5, 2, 1))
    )
    mixed_df = mixing.apply_mix(clashing, mix)
    assert mixed_df.dtypes == clashing.dtypes and mixed_df.subtract(clashing).isEmpty()
    allocations = [row for row in mix.taken().collect() if row.size]
    expected = [
        (row.doc_id,)
        for row in allocations
        for _ in range(int(row.taken / row.size + 0.5))
    ]
    assert_rows(mixed_df.select("doc_id"), expected)


def test_offsets_are_contiguous_across_partitions_of_skewed_group(spark, at_scale):
    df = spark.range(3000).selectExpr(
        "id", "least(id, 2) AS kind", "xxhash64(id) AS draw"
    )
    offsets_df = with_offsets(df, "kind", ["draw"], F.col("id"), "before")
    running_totals, partition_ids = Counter(), set()
    for row in (
        offsets_df.withColumn("task", F.spark_partition_id()).orderBy("draw").collect()
    ):
        assert row.before == running_totals[row.kind]
        running_totals[row.kind] += row.id
        partition_ids.add(row.task)
    assert len(partition_ids) > 4
