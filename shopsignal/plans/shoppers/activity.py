"""Shared definitions for the shopper jobs."""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.functions.times import HOUR, MINUTE
from shopsignal.operators.timeline import Timeline
from shopsignal.plans.items.views import load_item_events

BY_SHOPPER = Timeline(["user_id"])
BY_SHOPPER_AND_ITEM = Timeline(["user_id", "item_id"], payload=())

# A cart event converts if the purchase follows in less than this many seconds.
CART_DEADLINE = HOUR
# Inactivity longer than this ends a shopper's session.
SESSION_GAP = 30 * MINUTE


def load_shopper_events(
    spark: SparkSession, data_dir: str, *behaviors: str
) -> DataFrame:
    """Load archived events of the given behaviors with a non-null user, item and event time."""
    return load_item_events(spark, data_dir, *behaviors).filter(BY_SHOPPER.placed())
