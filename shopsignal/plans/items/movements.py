"""Hot items over time: view growth, rank changes, streaks and conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    unix_seconds,
    when,
)

from shopsignal.functions.times import EVENT_TIME, add_seconds
from shopsignal.functions.windows import WINDOW_END
from shopsignal.operators.contenders import BLOCK, FLOOR, RankingSpec
from shopsignal.operators.ranking import RANK, top_n
from shopsignal.operators.windows import window_totals
from shopsignal.plans.items.views import (
    BUY,
    CART,
    ITEM_WINDOW,
    TOP_ITEMS,
    VIEW,
    has_behavior,
    rank_hot_items,
    load_item_events,
)
from shopsignal.workspace import (
    broadcast_if_small,
    broadcast_if_fits,
    materialized,
    measured,
)

# The growth of this many most viewed items sets the lower bound for pruning trending candidates.
PRUNING_TOP_ITEMS = 50


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per sliding hour by view growth over the previous hour.

    An item's growth cannot exceed its view count, so the growth of a few popular items gives a
    lower bound that prunes most others. The remaining candidates are then counted exactly.
    """
    views = load_item_events(spark, data_dir, VIEW).select("item_id", EVENT_TIME)
    spec = RankingSpec(ITEM_WINDOW, "item_id")

    item_counts = views.groupBy("item_id").count().orderBy(desc("count"), "item_id")
    seed_items = broadcast(item_counts.limit(PRUNING_TOP_ITEMS))
    seed_ranking = _rank_by_growth(
        _compute_growth(views.join(seed_items, "item_id", "left_semi"))
    )
    windows_per_block = spec.block_length // ITEM_WINDOW.slide
    lower_bounds = (
        seed_ranking.filter(col(RANK) == TOP_ITEMS)
        .groupBy(spec.core(WINDOW_END).alias(BLOCK))
        .agg(
            when(count("*") == windows_per_block, F.min("growth"))
            .otherwise(0)
            .alias(FLOOR)
        )
    )

    candidates, metrics = measured(
        spec.contenders(spec.scores(views, count("*")), lower_bounds)
    )
    growth = _compute_growth(
        spec.events_of(views, candidates, lookback=ITEM_WINDOW.size)
    )
    exact_growth = growth.withColumn(BLOCK, spec.core(WINDOW_END)).join(
        broadcast_if_fits(candidates, metrics["bytes"]), [BLOCK, "item_id"], "left_semi"
    )
    return _rank_by_growth(exact_growth.drop(BLOCK))


def hot_item_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of items that entered, moved in or left the ranking at each slide."""
    ranking = rank_hot_items(load_item_events(spark, data_dir, VIEW))
    is_previous = col("steps_back") == 1
    ranks = (
        ranking.withColumn("steps_back", explode(lit([0, 1])))
        .withColumn(
            WINDOW_END, add_seconds(WINDOW_END, col("steps_back") * ITEM_WINDOW.slide)
        )
        .groupBy(WINDOW_END, "item_id")
        .agg(
            F.max(when(is_previous, col(RANK))).alias("previous_rank"),
            F.max(when(~is_previous, col(RANK))).alias(RANK),
        )
    )
    movement = (
        when(isnull("previous_rank"), "entered")
        .when(isnull(RANK), "left")
        .otherwise("moved")
    )
    rank_changed = ~col(RANK).eqNullSafe(col("previous_rank"))
    return ranks.filter(rank_changed).withColumn("movement", movement)


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive ranked windows, with best rank and peak views.

    The ranking has at most one row per item and window, regardless of the item's view count.
    """
    ranking = rank_hot_items(load_item_events(spark, data_dir, VIEW))
    row_number = F.row_number().over(Window.partitionBy("item_id").orderBy(WINDOW_END))
    streak_id = unix_seconds(WINDOW_END) - row_number.cast("bigint") * ITEM_WINDOW.slide
    return (
        ranking.withColumn("streak", streak_id)
        .groupBy("item_id", "streak")
        .agg(
            F.min(WINDOW_END).alias("first_window_end"),
            F.max(WINDOW_END).alias("last_window_end"),
            count("*").alias("window_count"),
            F.min(RANK).alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hot item's cart adds and purchases in its window, and next-hour purchases."""
    ranking = materialized(rank_hot_items(load_item_events(spark, data_dir, VIEW)))
    hot_item_ids = broadcast_if_small(ranking.select("item_id").distinct())
    conversion_events = load_item_events(spark, data_dir, CART, BUY).join(
        hot_item_ids, "item_id", "left_semi"
    )
    is_shifted = col("moved")
    measures = {
        "carts": count_if(has_behavior(CART) & ~is_shifted),
        "buys": count_if(has_behavior(BUY) & ~is_shifted),
        "next_hour_buys": count_if(has_behavior(BUY) & is_shifted),
    }
    with_shifted = _with_shifted_copy(conversion_events, -ITEM_WINDOW.size)
    sales = window_totals(with_shifted, ITEM_WINDOW, ["item_id"], measures)
    return (
        ranking.join(sales, [WINDOW_END, "item_id"], "left")
        .fillna(0, list(measures))
        .select(WINDOW_END, RANK, "item_id", col("cnt").alias("views"), *measures)
        .withColumn("buy_rate", col("buys") / col("views"))
    )


def _with_shifted_copy(events: DataFrame, seconds: int) -> DataFrame:
    """Add time-shifted copies, flagged `moved`, so one pass also aggregates an adjacent window."""
    copies = events.withColumn("moved", explode(lit([False, True])))
    shift = when(col("moved"), seconds).otherwise(0)
    return copies.withColumn(EVENT_TIME, col(EVENT_TIME) + shift)


def _compute_growth(views: DataFrame) -> DataFrame:
    measures = {"cnt": count_if(~col("moved")), "previous_cnt": count_if("moved")}
    with_shifted = _with_shifted_copy(views, ITEM_WINDOW.size)
    counts = window_totals(with_shifted, ITEM_WINDOW, ["item_id"], measures)
    return counts.withColumn("growth", col("cnt") - col("previous_cnt"))


def _rank_by_growth(growth: DataFrame) -> DataFrame:
    return top_n(growth.filter(col("growth") > 0), "item_id", TOP_ITEMS, "growth")
