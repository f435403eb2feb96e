"""Market basket queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.baskets import affinity
from tillstar.baskets.summary import describe_baskets
from tillstar.warehouse.star import open_star


def basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize basket count, size and value by month and channel."""
    return describe_baskets(open_star(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article pairs that share at least three online orders, with confidence and lift."""
    return affinity.ordered_together(open_star(spark, data_dir))


def similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar article pairs by the Jaccard similarity of their online buyers."""
    return affinity.find_similar_articles(open_star(spark, data_dir))


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles that are repeatedly ordered together online."""
    return affinity.cluster_articles(open_star(spark, data_dir))


def article_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's PageRank centrality in the online co-purchase graph."""
    return affinity.compute_article_pagerank(open_star(spark, data_dir))


def frequent_type_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent product type itemsets of any size from online orders."""
    return affinity.mine_frequent_type_sets(open_star(spark, data_dir))
