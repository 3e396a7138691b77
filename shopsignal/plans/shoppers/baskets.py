"""Market basket analysis: items that are frequently bought together."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, size, sort_array

from shopsignal.functions.times import EVENT_TIME, to_utc_date
from shopsignal.plans.items.views import BUY
from shopsignal.plans.shoppers.activity import load_shopper_events
from shopsignal.session import get_parallelism
from shopsignal.workspace import broadcast_if_small, materialized

# Minimum support: an itemset must appear in at least this many baskets and in 0.1% of all baskets.
MIN_BASKETS = 3
BASKETS_PER_OCCURRENCE = 1000

BASKET_KEY_COLUMNS = ("user_id", "day")
ITEMSETS_SCHEMA = "item_ids string, set_size int, baskets bigint"


def bought_together_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more items bought by the same shopper on the same day.

    Baskets are built from frequent items only. The number of frequent items is at most 1,000
    times the mean basket size, which bounds the basket even if a shopper buys the whole catalog.
    """
    purchases = load_shopper_events(spark, data_dir, BUY)
    basket_items = materialized(
        purchases.select(
            "user_id", to_utc_date(EVENT_TIME).alias("day"), "item_id"
        ).distinct()
    )
    total_basket_count = basket_items.select(*BASKET_KEY_COLUMNS).distinct().count()
    min_support_count = max(
        MIN_BASKETS, -(-total_basket_count // BASKETS_PER_OCCURRENCE)
    )
    frequent_items = (
        basket_items.groupBy("item_id")
        .count()
        .filter(col("count") >= min_support_count)
    )
    baskets = materialized(
        basket_items.join(broadcast_if_small(frequent_items), "item_id", "left_semi")
        .groupBy(*BASKET_KEY_COLUMNS)
        .agg(collect_list("item_id").alias("items"))
        .filter(size("items") >= 2)
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count < min_support_count:
        return spark.createDataFrame([], ITEMSETS_SCHEMA)

    # FPGrowth uses ceil(minSupport * count); subtract 0.5 to avoid a floating-point off-by-one.
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / basket_count,
        numPartitions=get_parallelism(spark),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(size("items") >= 2)
    return itemsets.select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("item_ids"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
    )
