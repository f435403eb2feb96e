"""Connected components, degrees and PageRank, implemented with joins and aggregations."""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.aggregates import sum_columns
from tillstar.operators.frames import symmetrize_edges
from tillstar.operators.joins import lookup_join, repeated_lookup
from tillstar.operators.overlap import Groups, count_neighbours
from tillstar.sources.scratch import materialize

# PageRank checkpoints its scores at this interval to limit recomputation after a failure.
ITERATIONS_PER_JOB = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours, until no edges remain. Each iteration
    removes a constant fraction of the nodes, so even a long chain takes O(log n) iterations.
    """
    edges = edges.select("a", "b")
    mappings = []
    for seed in count():
        representative = F.min(
            F.least(_random_sort_key("a", seed), _random_sort_key("b", seed))
        )["id"]
        by_node = symmetrize_edges(edges).groupBy(F.col("a").alias("node"))
        mappings.append(materialize(by_node.agg(representative.alias("component"))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, labels.toDF("component", "final"), "component", how="left"
        )
        final_label = F.coalesce("final", "component").alias("component")
        labels = materialize(joined.select("node", final_label))
    return labels


def _random_sort_key(node_col: str, seed: int) -> Column:
    """Wrap a node's ``id`` in a struct that sorts in a pseudo-random order set by the seed."""
    return F.struct(
        F.xxhash64(node_col, F.lit(seed)).alias("hash"), F.col(node_col).alias("id")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    mapped = edges
    for endpoint in "ab":
        mapped = lookup_join(
            mapped, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint, probe=edges
        )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return mapped.where(F.col("new_a") != F.col("new_b")).select(*endpoints).distinct()


class CooccurrenceGraph:
    """A graph of items whose edges are weighted by the number of shared groups.

    Only small groups are expanded into edges. For a large group, contributions are summed per
    group and joined back to its items, which takes one row per item rather than per pair.
    """

    def __init__(self, groups: Groups):
        self._groups = groups
        self._pairs = materialize(groups.small_pairs())

    def degrees(self) -> DataFrame:
        """Return the exact number of ``neighbours`` of each non-isolated ``item``."""
        return count_neighbours(self._groups, self._pairs)

    def pagerank(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Return the weighted PageRank ``score`` per non-isolated ``item``, initialised uniformly."""
        edges = symmetrize_edges(self._pairs).toDF("item", "partner", "weight")
        large_members = self._groups.large
        weight = F.col("weight")
        rate = F.col("rate")
        weights = edges.select("item", weight)
        if large_members is not None:
            large_members = large_members.select(
                "item", (F.col("size") - 1).alias("weight"), "group"
            )
            weights = weights.union(large_members.drop("group"))
        weighted_degrees = materialize(
            weights.groupBy("item").agg(*sum_columns("weight"))
        )
        uniform_score = 1 / max(weighted_degrees.count(), 1)

        with ExitStack() as stack:

            def prepare_join(df: DataFrame, lookup_df: DataFrame, key: str):
                return stack.enter_context(
                    repeated_lookup(df, lookup_df, key, times=iterations)
                )

            join_edges = prepare_join(edges, weighted_degrees, "item")
            if large_members is not None:
                join_members_by_item = prepare_join(
                    large_members, weighted_degrees, "item"
                )
                join_members_by_group = prepare_join(
                    large_members,
                    materialize(large_members[["group"]].distinct()),
                    "group",
                )

            scores = weighted_degrees.withColumn("score", F.lit(uniform_score))
            for iteration in range(1, iterations + 1):
                rates = scores.select("item", (F.col("score") / weight).alias("rate"))
                contributions = join_edges(rates).select(
                    "partner", weight, weight * rate
                )
                if large_members is not None:
                    member_rates = join_members_by_item(rates)
                    group_totals = join_members_by_group(
                        member_rates.groupBy("group").agg(F.sum(rate).alias("pool"))
                    )
                    # Each item receives the group total minus its own contribution.
                    contributions = contributions.union(
                        group_totals.select("item", weight, "pool")
                    )
                    contributions = contributions.union(
                        member_rates.select("item", F.lit(0), -rate)
                    )
                # Weights are symmetric, so incoming weights also sum to the weighted degree.
                score = (
                    (1 - damping) * uniform_score + damping * F.sum("amount")
                ).alias("score")
                by_item = contributions.toDF("item", "weight", "amount").groupBy("item")
                scores = by_item.agg(*sum_columns("weight"), score)
                # Large groups read the scores more than once, so the plan would grow exponentially.
                if (
                    large_members is not None
                    or iteration % ITERATIONS_PER_JOB == 0
                    or iteration == iterations
                ):
                    scores = materialize(scores)
        return scores.select("item", "score")
