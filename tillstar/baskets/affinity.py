"""Article affinity analysis based on online orders.

An order is the set of articles that one customer buys online on one day. Store sales are
excluded because the shared walk-in account combines the baskets of unrelated customers.
"""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import symmetrize_edges
from tillstar.operators.graph import CooccurrenceGraph, connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.overlap import Groups, find_overlapping_pairs
from tillstar.sources.scratch import materialize
from tillstar.warehouse.star import Star

_ONLINE_FILTER = {"channel_name": "Online"}
_ORDER_KEY = ("customer_key", "full_date")


def _group_online_articles(star: Star, *group_cols: str) -> Groups:
    facts = star.facts(*group_cols, "article_id", where=_ONLINE_FILTER)
    return Groups.of(
        facts.select(F.struct(*group_cols), "article_id").toDF("group", "item")
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)``. A float multiplier could round up one too high."""
    return F.ceil(count * fraction.numerator / fraction.denominator)


def ordered_together(star: Star, min_orders: int = 3) -> DataFrame:
    """Return article pairs sharing at least ``min_orders`` orders, with confidence and lift."""
    orders = _group_online_articles(star, *_ORDER_KEY)
    shared = F.col("shared")
    orders_a = F.col("groups_a")
    orders_b = F.col("groups_b")
    return find_overlapping_pairs(orders, lambda _: F.lit(min_orders)).select(
        F.col("a").alias("article_a"),
        F.col("b").alias("article_b"),
        shared.alias("shared_orders"),
        orders_a.alias("orders_a"),
        orders_b.alias("orders_b"),
        (shared / orders_a).alias("confidence_ab"),
        (shared / orders_b).alias("confidence_ba"),
        (shared / orders_a * orders.count() / orders_b).alias("lift"),
    )


def find_similar_articles(
    star: Star, min_similarity: float = 0.25, min_buyers: int = 5
) -> DataFrame:
    """Find all article pairs whose online buyers have Jaccard similarity >= ``min_similarity``."""
    threshold = Fraction(str(min_similarity))
    shared = F.col("shared")
    buyers_a = F.col("groups_a")
    buyers_b = F.col("groups_b")
    union_size = buyers_a + buyers_b - shared
    # The union is at least as large as either buyer set, so each set gives a minimum overlap.
    articles_by_customer = _group_online_articles(star, "customer_key")
    candidates = find_overlapping_pairs(
        articles_by_customer,
        lambda buyer_count: _ceil_fraction(buyer_count, threshold),
        min_buyers,
        jointly=lambda size_a, size_b: _ceil_fraction(
            size_a + size_b, threshold / (1 + threshold)
        ),
    )
    return candidates.where(shared >= _ceil_fraction(union_size, threshold)).select(
        F.col("a").alias("article_a"),
        F.col("b").alias("article_b"),
        buyers_a.alias("buyers_a"),
        buyers_b.alias("buyers_b"),
        shared.alias("shared_buyers"),
        (shared / union_size).alias("similarity"),
    )


def cluster_articles(
    star: Star, min_orders: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Assign every ordered article to a cluster using connected components.

    Two articles have an edge if they share at least ``min_orders`` orders and at least
    ``min_share`` of each article's orders. The cluster ID is the cluster's smallest article ID.
    """
    threshold = Fraction(str(min_share))

    def min_overlap(order_count: Column) -> Column:
        return F.greatest(F.lit(min_orders), _ceil_fraction(order_count, threshold))

    orders = _group_online_articles(star, *_ORDER_KEY)
    edges = materialize(find_overlapping_pairs(orders, min_overlap).select("a", "b"))
    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    degrees = symmetrize_edges(edges).groupBy(F.col("a").alias("node")).count()
    return (
        orders.memberships()
        .select(F.col("item").alias("node"))
        .distinct()
        .join(lookup_join(components, clusters, "component"), "node", "left")
        .join(degrees, "node", "left")
        .select(
            F.col("node").alias("article_id"),
            F.coalesce("cluster_id", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
            F.coalesce("count", F.lit(0)).alias("links"),
        )
    )


def compute_article_pagerank(
    star: Star, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each article's ``neighbours`` and PageRank ``score`` in the co-purchase graph."""
    graph = CooccurrenceGraph(_group_online_articles(star, *_ORDER_KEY))
    scores = graph.degrees().join(graph.pagerank(iterations, damping), "item")
    return scores.withColumnRenamed("item", "article_id")


def mine_frequent_type_sets(
    star: Star, min_orders: int = 5, min_support: float = 0.002
) -> DataFrame:
    """Mine frequent product type itemsets of any size with FP-growth."""
    orders = materialize(
        star.aggregate(
            _ORDER_KEY, _ONLINE_FILTER, items=(F.collect_set, "product_type_no")
        ).select("items")
    )
    total_orders = max(orders.count(), 1)
    min_count = max(min_orders, ceil(total_orders * Fraction(str(min_support))))
    # Subtract 0.5 so that FPGrowth rounds its threshold up to exactly min_count.
    itemsets = (
        FPGrowth(minSupport=min((min_count - 0.5) / total_orders, 1.0))
        .fit(orders)
        .freqItemsets
    )
    return itemsets.where(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "type_set"
        ),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / total_orders).alias("support"),
    )
