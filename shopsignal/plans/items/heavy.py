"""Approximate daily heavy hitters, computed without exact per-item counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from shopsignal.functions.sketches import approx_top_k
from shopsignal.functions.times import EVENT_TIME, to_utc_date
from shopsignal.plans.items.views import VIEW, load_item_events

# This capacity bounds the error at 0.1% of daily views, so a 0.8% reporting threshold includes
# every item with at least 1% of views and none with less than 0.7%.
ITEM_SKETCH_CAPACITY = 3000
MIN_REPORTED_SHARE = 0.008
MAX_REPORTED_ITEMS = 150


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with roughly 1% or more of daily views, using one sketch per day."""
    daily_top_k = (
        load_item_events(spark, data_dir, VIEW)
        .groupBy(to_utc_date(EVENT_TIME).alias("event_date"))
        .agg(
            approx_top_k("item_id", MAX_REPORTED_ITEMS, ITEM_SKETCH_CAPACITY).alias(
                "frequent"
            ),
            count("*").alias("day_views"),
        )
    )
    estimates = inline("frequent").alias("item_id", "est_views")
    items = daily_top_k.select("event_date", estimates, "day_views")
    return items.filter(col("est_views") >= col("day_views") * MIN_REPORTED_SHARE)
