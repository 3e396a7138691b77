"""Personalized item recommendations for each shopper.

Uses a mixture model: a shopper's next item comes either from a previously viewed category,
weighted by their history in it, or from the global catalog. Within each component, items are
weighted by viewer count. The highest-scoring unseen items always rank near the top of one of
these components, so no shopper needs to be scored against the whole catalog.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from shopsignal.functions.times import EVENT_TIME
from shopsignal.operators.ranking import top_n
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.timeline import Timeline
from shopsignal.plans.items.views import TRAINING_CUTOFF, VIEW
from shopsignal.plans.shoppers.activity import load_shopper_events
from shopsignal.session import get_parallelism
from shopsignal.workspace import broadcast_if_small, materialized

NUM_RECOMMENDATIONS = 10
# The global component's weight is this pseudo-count plus a fraction of the shopper's viewed items.
GLOBAL_PRIOR_ITEMS = 2.0
GLOBAL_WEIGHT = 0.3

# Sentinel `shelf` (category ID) for the global category of all items. No real ID is this low.
GLOBAL_CATEGORY_ID = -(2**40)
# Category rankings are joined in buckets of this many ranks. Nearly all shoppers need only the
# first bucket; those who viewed much of the catalog are spread across tasks to avoid skew.
RANK_BUCKET_SIZE = 1024


def recommend_items(views: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each user's `top_k` highest-scoring items among those only others have viewed."""
    user_items = materialized(
        views.groupBy("user_id", "item_id").agg(
            F.min("category_id").alias("category_id")
        )
    )
    items = broadcast_if_small(
        user_items.groupBy("item_id", "category_id")
        .count()
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("viewers"),
            max_by("category_id", struct("count", "category_id")).alias("category"),
        )
    )
    candidates = _generate_candidates(
        _compute_category_affinities(user_items.join(items, "item_id")),
        _rank_category_items(items),
        top_k,
    )
    score = col("affinity") * col("viewers")
    scored_items = (
        candidates.select("user_id", "item_id", score.alias("score"))
        .unionByName(user_items.select("user_id", "item_id"), allowMissingColumns=True)
        .groupBy("user_id", "item_id")
        .agg(
            F.max("score").alias("score"), bool_and(isnotnull("score")).alias("unseen")
        )
    )
    return top_n(
        scored_items.filter("unseen").drop("unseen"),
        "item_id",
        top_k,
        "score",
        ["user_id"],
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per shopper, based on views before the training cutoff."""
    views = load_shopper_events(spark, data_dir, VIEW)
    return recommend_items(views.filter(col(EVENT_TIME) < TRAINING_CUTOFF))


def _explode_categories(items: DataFrame) -> DataFrame:
    category_ids = array(lit(GLOBAL_CATEGORY_ID), "category")
    return items.withColumn("shelf", explode(category_ids)).filter(isnotnull("shelf"))


def _rank_category_items(items: DataFrame) -> DataFrame:
    """Rank each category's items by descending viewer count; `place` is the zero-based rank."""
    category_items = _explode_categories(items).withColumn("rarity", -col("viewers"))
    popularity_scan = OrderedScan.fit(
        category_items, Timeline(["shelf"], time="rarity", seq="item_id")
    )
    ranked_items = popularity_scan.before(category_items, totals={"place": lit(1)})
    return materialized(ranked_items.select("shelf", "place", "item_id", "viewers"))


def _generate_candidates(
    affinities: DataFrame, ranked_items: DataFrame, top_k: int
) -> DataFrame:
    """Select the top `seen + top_k` items per user and category, to allow for viewed items."""
    max_rank = col("seen") + (top_k - 1)
    bucket_start = col("start")
    bucket_starts = explode(sequence(lit(0), max_rank, lit(RANK_BUCKET_SIZE)))
    rank_buckets = materialized(
        affinities.withColumn("start", bucket_starts).repartition(
            get_parallelism(affinities.sparkSession), "user_id", "start"
        )
    )
    ranks = rank_buckets.withColumn(
        "place",
        explode(
            sequence(
                bucket_start, least(bucket_start + (RANK_BUCKET_SIZE - 1), max_rank)
            )
        ),
    )
    top_items = broadcast_if_small(ranked_items.filter(col("place") < RANK_BUCKET_SIZE))
    top_candidates = ranks.filter(bucket_start == 0).join(top_items, ["shelf", "place"])
    return top_candidates.unionByName(
        ranks.filter(bucket_start > 0).join(ranked_items, ["shelf", "place"])
    )


def _compute_category_affinities(user_items: DataFrame) -> DataFrame:
    """Compute the viewed item count (`seen`) and `affinity` for each shopper and category.

    An item's score is the affinity times its viewer count. Each category's affinity includes the
    global affinity, because its items also belong to the global category.
    """
    user_category_counts = materialized(
        _explode_categories(user_items)
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("seen"))
    )
    category_totals = user_category_counts.groupBy("shelf").agg(
        F.sum("seen").alias("audience")
    )
    is_global = col("shelf") == GLOBAL_CATEGORY_ID
    global_affinity = (GLOBAL_PRIOR_ITEMS + GLOBAL_WEIGHT * col("seen")) / col(
        "audience"
    )
    category_affinity = when(is_global, 0).otherwise(col("seen") / col("audience"))
    user_global_affinity = F.max(when(is_global, global_affinity)).over(
        Window.partitionBy("user_id")
    )
    return user_category_counts.join(
        broadcast_if_small(category_totals), "shelf"
    ).select(
        "user_id",
        "shelf",
        "seen",
        (category_affinity + user_global_affinity).alias("affinity"),
    )
