"""Constants and helpers shared by all item rankings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsignal.functions.times import EVENT_TIME, HOUR, MINUTE, utc_midnight_epoch
from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.ranking import sliding_top_n
from shopsignal.operators.timeline import all_not_null
from shopsignal.sources.feeds import BEHAVIOR_EVENTS

VIEW = "pv"
CART = "cart"
FAVORITE = "fav"
BUY = "buy"

ITEM_WINDOW = SlidingWindow(size=HOUR, slide=5 * MINUTE)
TOP_ITEMS = 3

# Models are trained on events before this epoch second and evaluated on events at or after it.
TRAINING_CUTOFF = utc_midnight_epoch(date(2025, 2, 28))

ITEM_RANKING_SCHEMA = "window_end timestamp, rank int, item_id bigint, cnt bigint"


def has_behavior(*behaviors: str) -> Column:
    """True for events whose behavior exactly matches one of `behaviors`."""
    return col("behavior").isin(*behaviors)


def load_item_events(spark: SparkSession, data_dir: str, *behaviors: str) -> DataFrame:
    """Load archived events with the given behaviors and a non-null item ID and event time."""
    events = BEHAVIOR_EVENTS.load(spark, data_dir)
    return events.filter(has_behavior(*behaviors) & all_not_null("item_id", EVENT_TIME))


def rank_hot_items(
    events: DataFrame, window: SlidingWindow = ITEM_WINDOW, top: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items per window from a DataFrame of behavior events."""
    return sliding_top_n(events.filter(has_behavior(VIEW)), window, "item_id", top)
