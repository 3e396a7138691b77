"""Predict at add-to-cart time whether an item will be purchased before the deadline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from shopsignal.functions.times import EVENT_TIME
from shopsignal.operators.learning import fit_logistic
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.timeline import Timeline
from shopsignal.plans.items.views import BUY, CART, TRAINING_CUTOFF, has_behavior
from shopsignal.plans.shoppers.activity import (
    BY_SHOPPER_AND_ITEM,
    CART_DEADLINE,
    load_shopper_events,
)
from shopsignal.workspace import materialized

# Smoothing strength per level, ordered from coarsest to finest: the number of carts at which
# a level's own history has the same weight as the prior from the coarser levels.
PRIOR_CARTS = {"category_id": 10, "item_id": 30, "user_id": 5}
PRIOR_BUYS_PER_CART = 0.5
UNKNOWN_CATEGORY = -1
REG_PARAM = 0.01


def predict_cart_conversion(
    events: DataFrame, cutoff: int, deadline: int = CART_DEADLINE
) -> DataFrame:
    """Return the `bought` label and predicted `probability` for each cart at or after `cutoff`.

    Features are running totals over earlier events, which prevents target leakage. The model is
    trained on carts whose deadline had passed by the cutoff.
    """
    events = events.filter(has_behavior(CART, BUY) & BY_SHOPPER_AND_ITEM.placed())
    event_time = col(EVENT_TIME)
    scan = OrderedScan.fit(events, BY_SHOPPER_AND_ITEM)
    paired_events = scan.after(
        events, {"next_buy": when(has_behavior(BUY), event_time)}
    )
    paired_events = scan.previous(
        paired_events, when(has_behavior(CART), event_time), ["carted"]
    )
    labeled_events = paired_events.select(
        "seq",
        EVENT_TIME,
        "user_id",
        "item_id",
        coalesce("category_id", lit(UNKNOWN_CATEGORY)).alias("category_id"),
        has_behavior(CART).alias("is_cart"),
        when(col("next_buy") - event_time < deadline, 1).otherwise(0).alias("bought"),
        lit(PRIOR_BUYS_PER_CART).alias("expected"),
    ).filter(col("is_cart") | (event_time - col("carted") < deadline))
    for level, prior_carts in PRIOR_CARTS.items():
        labeled_events = _with_conversion_residual(
            materialized(labeled_events), level, prior_carts
        )

    carts = materialized(labeled_events.filter("is_cart"))
    features = {level: col(f"{level}_surplus") for level in PRIOR_CARTS}
    model = fit_logistic(
        carts.filter(event_time + deadline <= cutoff), features, "bought", REG_PARAM
    )
    return carts.filter(event_time >= cutoff).select(
        col("seq").alias("cart_seq"),
        "bought",
        model.probability(features).alias("probability"),
    )


def cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the one-hour conversion probability of each cart from the training cutoff onward."""
    return predict_cart_conversion(
        load_shopper_events(spark, data_dir, CART, BUY), TRAINING_CUTOFF
    )


def _with_conversion_residual(
    events: DataFrame, level: str, prior_carts: int
) -> DataFrame:
    """Add the smoothed mean conversion residual of earlier carts with the same `level` value.

    `events` holds cart events and the purchases that converted a cart. The residual is measured
    against `expected` and then added to it.
    """
    is_cart = col("is_cart")
    totals = {
        "carts": is_cart.cast("int"),
        "excess": when(is_cart, -col("expected")).otherwise(1.0),
    }
    with_totals = OrderedScan.fit(events, Timeline([level])).before(
        events, totals=totals
    )
    residual = col("excess") / (col("carts") + prior_carts)
    updated_columns = {
        f"{level}_surplus": residual,
        "expected": col("expected") + residual,
    }
    return with_totals.withColumns(updated_columns).drop(*totals)
