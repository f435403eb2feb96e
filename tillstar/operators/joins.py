"""Many-to-one joins that handle key skew on the large side.

A walk-in account or a staple article can make up a third of all purchases. This is harmless
while the lookup table is under Spark's broadcast threshold, because nothing is shuffled. Above
it, each hot key is salted in proportion to its share of the rows, and its matching lookup row is
replicated to every salt bucket.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil, log2

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import shuffle_partitions, get_task_count
from tillstar.sources.scratch import materialize

# Hot keys are detected from a sample. This affects only partitioning, never the join result.
SKEW_SAMPLE_FRACTION = 0.01
# Salt buckets are sized so that this many make up an average task.
SALT_BUCKETS_PER_TASK = 4
# Expected ratio of a log's unmatched ids to the ids in the lookup table.
EXPECTED_UNMATCHED_FRACTION = 0.02
# Rows per task in iterative joins. Larger tasks allow more partial aggregation before a shuffle.
NESTED_LOOP_ROWS_PER_TASK = 20_000_000

HotKeyFinder = Callable[[DataFrame, Sequence[str]], dict[int, int]]


def fits_broadcast(df: DataFrame, size_factor: float = 1.0) -> bool:
    """Return whether ``df``, scaled by ``size_factor``, is within Spark's broadcast threshold.

    Uses the same size estimate as Spark's join selection, derived from the input files.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= threshold / size_factor


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` :func:`fits_broadcast`; otherwise let Spark plan the join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def hot_keys(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its salt bucket count, which is a power of two."""
    total_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)
    sample = (
        rows.select(*key)
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*key).alias("hash"))
    )
    # The rollup's grand total (the sample size) has a null hash and sorts first.
    frequencies = sample.rollup("hash").count().orderBy(F.desc("count"), "hash")
    counts = dict(frequencies.take(total_buckets + 1))
    bucket_size = counts.pop(None, 0) / total_buckets
    return {
        key_hash: 2 ** ceil(log2(count / bucket_size))
        for key_hash, count in counts.items()
        if count > bucket_size
    }


def make_cached_hot_key_finder() -> HotKeyFinder:
    """Return a :func:`hot_keys` wrapper that caches results by logical plan."""
    cache = {}

    def find_hot_keys(keys_df: DataFrame, key: Sequence[str]) -> dict[int, int]:
        plan_hash = keys_df.semanticHash()
        if plan_hash not in cache:
            cache[plan_hash] = hot_keys(keys_df, key)
        return cache[plan_hash]

    return find_hot_keys


def salt_bucket_count(key: Sequence[str], hot_key_buckets: Mapping[int, int]) -> Column:
    """Return the number of salt buckets for a row's key: 1 unless the key is hot."""
    num_buckets = F.lit(1)
    for count in sorted(set(hot_key_buckets.values())):
        hashes = [
            key_hash
            for key_hash in hot_key_buckets
            if hot_key_buckets[key_hash] == count
        ]
        num_buckets = F.when(F.xxhash64(*key).isin(hashes), count).otherwise(
            num_buckets
        )
    return num_buckets


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    hot_key_buckets: Mapping[int, int],
) -> DataFrame:
    """Join on ``key``, salting the :func:`hot_keys` of ``rows`` to spread them across tasks.

    The salt comes from the input partition id. Unlike a random number it is stable across task
    retries, and unlike a row hash it also separates duplicate rows.
    """
    if not hot_key_buckets:
        return rows.join(lookup_df, list(key), how)
    num_buckets = salt_bucket_count(key, hot_key_buckets)
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_buckets)
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    *key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
    balanced: bool = False,
    find_hot: HotKeyFinder = hot_keys,
) -> DataFrame:
    """Inner, left, semi or anti join ``rows`` to a ``lookup_df`` that has one row per key.

    Semi and anti joins allow duplicate lookup keys. ``probe`` is a cheaper DataFrame to scan that
    contains every key of ``rows`` with a similar distribution. Set ``balanced`` to skip hot key
    detection when the rows are known not to be skewed.
    """
    if fits_broadcast(lookup_df):
        # Without the hint, adaptive query execution may fall back to an unsalted shuffle join.
        return rows.join(F.broadcast(lookup_df), list(key), how)
    if how in ("semi", "anti"):
        lookup_df = lookup_df.select(*key).distinct()
    keys_df = (rows if probe is None else probe).select(*key)
    if fits_broadcast(keys_df):
        # Small batch, large dimension: filter the dimension instead of shuffling it.
        # The filtered dimension has at most one row per batch row.
        matched = lookup_df.join(F.broadcast(keys_df.distinct()), list(key), "semi")
        return rows.join(F.broadcast(matched), list(key), how)
    return salted_join(
        rows, lookup_df, key, how, {} if balanced else find_hot(keys_df, key)
    )


def filter_matching_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    probe: DataFrame,
    find_hot: HotKeyFinder = hot_keys,
) -> DataFrame:
    """Run a semi :func:`lookup_join`, optimised for when nearly all keys of ``rows`` match.

    When the lookup table is too large to broadcast, the unmatched keys often still fit. Finding
    them shuffles only each task's distinct keys, so the rows themselves need no shuffle.
    """
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, "semi")
    if fits_broadcast(lookup_df, EXPECTED_UNMATCHED_FRACTION) and not fits_broadcast(
        probe.select(key)
    ):
        probe_keys, lookup_keys = (
            df.select(key).distinct() for df in (probe, lookup_df)
        )
        unmatched_keys = materialize(probe_keys.join(lookup_keys, key, "anti"))
        if fits_broadcast(unmatched_keys):
            return rows.dropna(subset=key).join(
                F.broadcast(unmatched_keys), key, "anti"
            )
    return lookup_join(rows, lookup_df, key, how="semi", probe=probe, find_hot=find_hot)


@contextmanager
def repeated_lookup(
    rows: DataFrame, lookup_df: DataFrame, *key: str, times: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner :func:`lookup_join` of ``rows`` to tables with ``lookup_df``'s keys.

    The tables are broadcast only if ``times`` of them fit the threshold together. Otherwise the
    rows are repartitioned once and persisted until the context exits, and each table is
    co-partitioned with them.
    """
    if fits_broadcast(lookup_df, max(times, 1)):
        yield lambda current_lookup: rows.join(F.broadcast(current_lookup), list(key))
        return
    num_buckets = salt_bucket_count(key, hot_keys(rows, key))
    salted_key = [*key, "_salt"]
    num_partitions = get_task_count(rows, NESTED_LOOP_ROWS_PER_TASK)
    # Spark reuses a cached plan only if it is deterministic, so derive the salt from a hash.
    salt = F.pmod(F.xxhash64(*rows.columns), num_buckets).cast("int")
    salted = rows.withColumn("_salt", salt).repartition(num_partitions, *salted_key)

    def join(current_lookup: DataFrame) -> DataFrame:
        replicated = current_lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        copartitioned = replicated.repartition(num_partitions, *salted_key).hint(
            "shuffle_hash"
        )
        return salted.join(copartitioned, salted_key).drop("_salt")

    try:
        # Populate the cache eagerly: Spark knows its partitioning only once it has been computed.
        salted.persist(StorageLevel.DISK_ONLY).count()
        yield join
    finally:
        salted.unpersist()
