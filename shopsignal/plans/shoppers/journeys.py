"""Shopper journeys: conversion funnels, purchase attribution and item-to-item transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnotnull, lit, when

from shopsignal.functions.times import DAY, EVENT_TIME, HOUR
from shopsignal.operators.ranking import top_n
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.sequences import find_transitions
from shopsignal.plans.items.views import BUY, CART, VIEW, has_behavior
from shopsignal.plans.shoppers.activity import (
    BY_SHOPPER,
    BY_SHOPPER_AND_ITEM,
    SESSION_GAP,
    load_shopper_events,
)

FUNNEL_CONVERSION_PERIOD = HOUR
ATTRIBUTION_PERIOD = DAY
TOP_NEXT_ITEMS = 3


def view_cart_buy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users per item who reach each funnel stage (view, cart, buy) within an hour.

    The latest view before the latest cart event gives the shortest time to conversion, so it is
    the only funnel entry point that needs to be checked.
    """
    events = load_shopper_events(spark, data_dir, VIEW, CART, BUY)
    event_time = col(EVENT_TIME)
    scan = OrderedScan.fit(events, BY_SHOPPER_AND_ITEM)
    with_last_view = scan.before(
        events, latest={"viewed": when(has_behavior(VIEW), event_time)}
    )
    is_repeat_view = has_behavior(VIEW) & isnotnull("viewed")
    funnel_events = scan.before(
        with_last_view.filter(~is_repeat_view),
        latest={"viewed_then_carted": when(has_behavior(CART), col("viewed"))},
    )
    stage_conditions = {
        "viewers": has_behavior(VIEW),
        "carters": has_behavior(CART)
        & (event_time - col("viewed") < FUNNEL_CONVERSION_PERIOD),
        "buyers": has_behavior(BUY)
        & (event_time - col("viewed_then_carted") < FUNNEL_CONVERSION_PERIOD),
    }
    return (
        funnel_events.groupBy("user_id", "item_id")
        .agg(
            *[
                F.max(condition).alias(name)
                for name, condition in stage_conditions.items()
            ]
        )
        .groupBy("item_id")
        .agg(*[count_if(name).alias(name) for name in stage_conditions])
        .filter(col("viewers") > 0)
    )


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last view of the item in the preceding 24 hours.

    Views in that window are counted as the difference between the running count at the purchase
    and at the window start.
    """
    events = load_shopper_events(spark, data_dir, VIEW, BUY)
    event_time, seq = col(EVENT_TIME), col("seq")
    with_buy_seq = events.withColumn("buy_seq", when(has_behavior(BUY), seq))
    window_starts = with_buy_seq.filter(has_behavior(BUY)).withColumns(
        {EVENT_TIME: event_time - (ATTRIBUTION_PERIOD - 1), "seq": lit(None)}
    )
    with_view_history = OrderedScan.fit(events, BY_SHOPPER_AND_ITEM).before(
        with_buy_seq.unionByName(window_starts),
        latest={
            "view_seq": when(has_behavior(VIEW), seq),
            "view_time": when(has_behavior(VIEW), event_time),
        },
        totals={"views": has_behavior(VIEW).cast("int")},
    )
    seconds_since_view = event_time - col("view_time")
    is_attributed = seq.isNotNull() & (seconds_since_view < ATTRIBUTION_PERIOD)
    return (
        with_view_history.filter(has_behavior(BUY))
        .groupBy("buy_seq", "user_id", "item_id")
        .agg(
            (F.max("views") - F.min("views")).alias("views"),
            F.max(when(is_attributed, col("view_seq"))).alias("view_seq"),
            F.max(when(is_attributed, seconds_since_view)).alias("seconds_since_view"),
        )
    )


def next_viewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items viewed directly after each item, ranked by distinct shoppers."""
    transition_counts = (
        find_transitions(
            load_shopper_events(spark, data_dir, VIEW),
            BY_SHOPPER,
            "item_id",
            SESSION_GAP,
        )
        .groupBy(col("source").alias("item_id"), col("target").alias("next_item_id"))
        .agg(count_distinct("user_id").alias("users"))
    )
    return top_n(
        transition_counts, "next_item_id", TOP_NEXT_ITEMS, "users", per=["item_id"]
    )
