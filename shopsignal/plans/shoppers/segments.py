"""Shopper segmentation by view, cart, favorite and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count_if,
    isnotnull,
    log1p,
)

from shopsignal.operators.learning import Features, feature_vector
from shopsignal.plans.items.views import BUY, CART, FAVORITE, VIEW, has_behavior
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.workspace import materialized

NUM_SEGMENTS = 5
FEATURE_BEHAVIORS = {"views": VIEW, "carts": CART, "favs": FAVORITE, "buys": BUY}
# K-means converges to a local optimum, so try several seeds and keep the lowest-cost model.
KMEANS_RUNS = 3
MAX_ITERATIONS = 100


def segment_shoppers(events: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Count each user's events per behavior and assign a `segment` by k-means on the log counts.

    Segments are numbered from the least to the most active.
    """
    user_counts = materialized(
        events.filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            *[
                count_if(has_behavior(behavior)).alias(name)
                for name, behavior in FEATURE_BEHAVIORS.items()
            ]
        )
    )
    features = {name: log1p(name) for name in FEATURE_BEHAVIORS}
    # Most feature vectors are duplicates, so fit on distinct vectors weighted by frequency.
    profiles = user_counts.groupBy(*FEATURE_BEHAVIORS).count()
    centers = _fit_cluster_centers(
        materialized(profiles.select(feature_vector(features), "count")), num_segments
    )
    return user_counts.withColumn(
        "segment", _nearest_center_index(sorted(centers, key=sum), features)
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every shopper in the archive to one of five segments."""
    return segment_shoppers(BEHAVIOR_EVENTS.load(spark, data_dir))


def _fit_cluster_centers(points: DataFrame, num_clusters: int) -> list[list[float]]:
    first_points = points.take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        return [list(point.features) for point in first_points]
    models = [
        KMeans(
            k=num_clusters, weightCol="count", maxIter=MAX_ITERATIONS, seed=seed
        ).fit(points)
        for seed in range(KMEANS_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best_model.clusterCenters()]


def _nearest_center_index(centers: list[list[float]], features: Features) -> Column:
    squared_distances = array(
        *[
            sum(
                (feature - float(coord)) ** 2
                for feature, coord in zip(features.values(), center)
            )
            for center in centers
        ]
    ).cast("array<double>")
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )
