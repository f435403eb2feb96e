"""Customer segmentation by product mix."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.models.features import build_buyer_profiles
from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import materialize
from tillstar.warehouse.star import Star


def segment_customers(
    star: Star,
    num_segments: int = 6,
    attribute: str = "product_group_name",
    seed: int = 42,
) -> DataFrame:
    """Cluster buyers with k-means on their profile: their share of units per attribute value.

    ``distance`` is the squared Euclidean distance from a profile to its segment's centroid.
    """
    profiles = build_buyer_profiles(star, attribute)
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=1e-3, predictionCol="segment"
        )
        assignments = materialize(
            kmeans.fit(profiles).transform(profiles).drop("features")
        )
    shares = F.explode("shares").alias("token", "share")
    return _with_distances(
        assignments.select("customer_id", "units", "segment", shares)
    )


def _with_distances(shares: DataFrame) -> DataFrame:
    """Compute squared centroid distances from non-zero shares only, as |p|^2 - 2 p.m + |m|^2."""
    share, mean = F.col("share"), F.col("mean")
    segment_window = Window.partitionBy("segment")
    # Every profile sums to 1, so a segment's shares sum to its customer count.
    centroids = materialize(
        shares.groupBy("segment", "token")
        .agg(F.sum(share).alias("mean"))
        .withColumn("mean", mean / F.sum(mean).over(segment_window))
        .withColumn("norm", F.sum(mean * mean).over(segment_window))
    )
    distance = F.greatest(F.sum(share * (share - 2 * mean)) + F.max("norm"), F.lit(0.0))
    return (
        lookup_join(shares, centroids, "segment", "token")
        .groupBy("customer_id", "units", "segment")
        .agg(distance.alias("distance"))
    )
