"""Alternative item rankings: by day, distinct viewers, category or sales, and without reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
)

from shopsignal.functions.times import (
    DAY,
    EVENT_TIME,
    MINUTE,
    to_local_time,
    to_utc_date,
)
from shopsignal.functions.windows import WINDOW_END, SlidingWindow
from shopsignal.operators.contenders import RankingSpec
from shopsignal.operators.ranking import sliding_top_n, top_n
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.timeline import Timeline
from shopsignal.operators.windows import pane_totals, window_distinct, window_totals
from shopsignal.plans.items.views import (
    BUY,
    ITEM_WINDOW,
    TOP_ITEMS,
    VIEW,
    load_item_events,
)
from shopsignal.workspace import materialized

SHOP_TIMEZONE = "+08:00"
DAILY_TOP_ITEMS = 10
ROLLING_DAY_WINDOW = SlidingWindow(size=DAY, slide=5 * MINUTE)
RELOAD_MAX_GAP = 2


def hot_items_per_local_day(
    spark: SparkSession, data_dir: str, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return the ten most viewed items per calendar day in `zone`, with their share of views."""
    local_date = to_utc_date(to_local_time(EVENT_TIME, zone)).alias("local_date")
    views = load_item_events(spark, data_dir, VIEW).select(local_date, "item_id")
    counts = views.groupBy("local_date", "item_id").agg(count("*").alias("cnt"))
    daily_totals = counts.groupBy("local_date").agg(F.sum("cnt").alias("day_views"))
    return (
        top_n(counts, "item_id", DAILY_TOP_ITEMS, per=["local_date"])
        .join(daily_totals, "local_date")
        .withColumn("share", col("cnt") / col("day_views"))
        .drop("day_views")
    )


def hot_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items per sliding hour by distinct viewers, so no single user can inflate a rank."""
    views = load_item_events(spark, data_dir, VIEW).filter(isnotnull("user_id"))
    spec = RankingSpec(ITEM_WINDOW, "item_id")
    candidate_views = spec.shortlist(views, count_distinct("user_id"), TOP_ITEMS)
    counts = window_distinct(
        candidate_views, ITEM_WINDOW, ["item_id"], "user_id", "viewers"
    )
    return top_n(counts, "item_id", TOP_ITEMS, "viewers").withColumnRenamed(
        "cnt", "views"
    )


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and sliding hour, with category totals."""
    views = load_item_events(spark, data_dir, VIEW).filter(isnotnull("category_id"))
    ranking = sliding_top_n(
        views, ITEM_WINDOW, "item_id", TOP_ITEMS, groups=["category_id"]
    )
    totals = window_totals(
        views, ITEM_WINDOW, ["category_id"], {"category_views": count("*")}
    )
    return ranking.join(totals, [WINDOW_END, "category_id"])


def best_sellers_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most purchased items per 24-hour window, sliding every five minutes."""
    return sliding_top_n(
        load_item_events(spark, data_dir, BUY),
        ROLLING_DAY_WINDOW,
        "item_id",
        DAILY_TOP_ITEMS,
    )


def hot_items_without_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items, excluding views under two seconds after the user's previous view of the item."""
    views = load_item_events(spark, data_dir, VIEW).select(
        "seq", "user_id", "item_id", EVENT_TIME
    )
    identified = views.filter(isnotnull("user_id"))
    anonymous = views.filter(isnull("user_id"))
    scan = OrderedScan.fit(identified, Timeline(["user_id", "item_id"]))
    with_previous = scan.previous(identified, col(EVENT_TIME), ["viewed_before"])
    reload_count = count_if(col(EVENT_TIME) - col("viewed_before") < RELOAD_MAX_GAP)
    panes = pane_totals(
        with_previous.unionByName(anonymous, allowMissingColumns=True),
        ITEM_WINDOW,
        ["item_id"],
        {"cnt": count("*") - reload_count, "reloads": reload_count},
    )
    measures = {"cnt": F.sum("cnt"), "reloads": F.sum("reloads")}
    return sliding_top_n(
        materialized(panes), ITEM_WINDOW, "item_id", TOP_ITEMS, measures
    )
