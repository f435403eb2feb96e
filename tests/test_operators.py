"""Tests for joins, ordering, sampling and gap filling: large-scale plans versus plain Python."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, executed_plan
from tests.shop import day, create_df
from tillstar.operators import joins, sieve
from tillstar.operators.joins import hot_keys, filter_matching_keys, lookup_join
from tillstar.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    get_values_at_ranks,
)
from tillstar.operators.series import fill_gaps
from tillstar.warehouse.star import RawStar


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third 0, one third null and otherwise uniform."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 1000)
    return spark.range(60_000, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, at_scale, how):
    lookup_df = spark.range(0, 1000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined_df = lookup_join(skewed, lookup_df, "key", how=how)
    expected_df = skewed.join(lookup_df, "key", how)
    assert_rows(
        joined_df.groupBy(joined_df.columns).count(),
        expected_df.groupBy(joined_df.columns).count(),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(spark, skewed, at_scale):
    joined_df = lookup_join(skewed, spark.range(1000).toDF("key"), "key", how="left")
    partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
    partition_sizes = dict(partition_ids_df.groupBy("task").count().collect())
    assert max(partition_sizes.values()) < 0.25 * 60_000
    assert len(hot_keys(skewed, ["key"])) == 2
    assert not hot_keys(spark.range(60_000), ["id"])


def test_small_batch_prefilters_large_lookup_table_with_semi_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    lookup_df = spark.range(100_000).withColumn("value", -F.col("id"))
    joined_df = lookup_join(spark.range(99_999, 100_001), lookup_df, "id", how="left")
    assert_rows(joined_df, [(99_999, -99_999), (100_000, None)])
    assert "LeftSemi, BuildRight" in executed_plan(joined_df)


@pytest.mark.parametrize(("step", "stays_in_place"), [(1, True), (2, False)])
def test_key_filter_uses_broadcast_anti_join_when_few_keys_are_unmatched(
    spark, configure, step, stays_in_place
):
    configure("spark.sql.autoBroadcastJoinThreshold", "20000")
    df = spark.range(100_000).select(F.nullif("id", F.lit(20)).alias("id"))
    count_df = (
        filter_matching_keys(df, spark.range(10, 100_000, step), "id", df)
        .groupBy()
        .count()
    )
    assert_rows(count_df, [(99_990 // step - 1,)])
    assert ("LeftAnti, BuildRight" in executed_plan(count_df)) == stays_in_place


def test_row_numbers_and_running_totals_continue_across_range_partitions(
    spark, at_scale
):
    values = random.Random(1).sample(range(-500, 500), 400)
    df = create_df(spark, [(value,) for value in values], "value long")
    sorted_values = sorted(values, reverse=True)
    assert_rows(
        add_row_numbers(df, [F.desc("value")], "n"), enumerate(sorted_values, 1)
    )
    cumulative_df, totals = add_running_totals(
        df, [F.desc("value")], so_far=F.col("value")
    )
    assert_rows(cumulative_df, zip(sorted_values, accumulate(sorted_values)))
    assert totals == {"so_far": sum(values)}


def test_order_statistics_are_exact_with_heavy_ties(spark, at_scale):
    rng = random.Random(2)
    groups = {
        "tied": [5] * 300 + [rng.randrange(10) for _ in range(200)],
        "spread": [rng.randrange(10**6) for _ in range(701)],
        None: [3],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    result_df = get_values_at_ranks(
        create_df(spark, rows, "name string, value long"),
        ["name"],
        "value",
        lambda n: [n, F.lit(1), *(F.ceil(n * k / 7) for k in range(1, 7))],
    )
    for name, values in result_df.collect():
        sorted_values, n = sorted(groups[name]), len(groups.pop(name))
        ranks = [n, 1, *(-(-n * k // 7) for k in range(1, 7))]
        assert values == [sorted_values[rank - 1] for rank in ranks]
    assert not groups


@pytest.mark.parametrize(
    ("words", "most_suspects"), [(sieve.BITMAP_WORDS, 1010), (1, 10_000)]
)
def test_bitmap_filter_preserves_results_even_if_saturated(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    df = spark.range(10_000)
    lookup_df = spark.range(0, 10_000, 10).withColumn("value", -F.col("id"))
    assert_rows(
        sieve.sparse_left_join(df, lookup_df, "id"), df.join(lookup_df, "id", "left")
    )
    assert (
        1000
        <= sieve.split_by_possible_match(df, lookup_df, "id")[0].count()
        <= most_suspects
    )


def test_star_detects_hot_keys_once_per_join_key(small, at_scale, monkeypatch):
    checked_keys = []
    monkeypatch.setattr(
        joins, "hot_keys", lambda _, keys: checked_keys.extend(keys) or {}
    )
    star = RawStar(small)
    for attribute in ("age", "colour_group_name", "postal_code"):
        star.totals(attribute)
    assert sorted(checked_keys) == ["article_key", "customer_key"]


def test_gaps_are_filled_with_zeros(spark):
    rows = [
        ("a", day("2019-11-01"), 1),
        ("a", day("2020-02-01"), 2),
        (None, day("2020-03-01"), 3),
    ]
    series_df = create_df(spark, rows, "name string, month date, units long")
    filled_df = fill_gaps(
        series_df, "month", "month", ["name"], until=F.lit(day("2020-03-01"))
    )
    zero_rows = [
        ("a", day(f"{month}-01"), 0) for month in ("2019-12", "2020-01", "2020-03")
    ]
    assert_rows(filled_df, rows + zero_rows)
