"""Traffic and unique-user metrics for the shop and its categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    map_from_arrays,
    substring_index,
    when,
    zeroifnull,
)

from shopsignal.functions.sketches import hll_sketch
from shopsignal.functions.times import (
    DAY,
    EVENT_TIME,
    HOUR,
    floor_to_interval,
    format_time,
    to_utc_date,
)
from shopsignal.operators.timeline import all_not_null
from shopsignal.plans.items.views import BUY, VIEW, has_behavior
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.sources.tables import (
    read_table,
    overwrite_partitions,
    read_matching_partitions,
)
from shopsignal.workspace import cached, new_scratch_path

REACH_DAYS = 7
AUDIENCE_SKETCH_SCHEMA = "category_id int, audience binary, event_date date"


def shop_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, purchases, and distinct viewers and buyers per hour, per day and overall.

    Events are pre-aggregated to one row per user and hour before the rollup, so distinct user
    counts reduce to row counts.
    """
    hourly_user_counts = (
        BEHAVIOR_EVENTS.load(spark, data_dir)
        .filter(has_behavior(VIEW, BUY) & all_not_null(EVENT_TIME))
        .groupBy("user_id", floor_to_interval(EVENT_TIME, HOUR).alias("hour"))
        .agg(
            count_if(has_behavior(VIEW)).alias("views"),
            count_if(has_behavior(BUY)).alias("buys"),
        )
    )
    start_by_grain = {
        "hour": col("hour"),
        "day": floor_to_interval("hour", DAY),
        "all": lit(0),
    }
    periods = map_from_arrays(
        lit(list(start_by_grain)), array(*start_by_grain.values())
    )
    period_user_counts = (
        hourly_user_counts.select("*", explode(periods).alias("grain", "start"))
        .unionByName(_build_grand_total_placeholder(spark), allowMissingColumns=True)
        .groupBy("grain", "start", "user_id")
        .agg(F.sum("views").alias("views"), F.sum("buys").alias("buys"))
    )
    has_user_id = isnotnull("user_id")
    totals = period_user_counts.groupBy("grain", "start").agg(
        zeroifnull(F.sum("views")).alias("views"),
        count_if(has_user_id & (col("views") > 0)).alias("viewers"),
        zeroifnull(F.sum("buys")).alias("buys"),
        count_if(has_user_id & (col("buys") > 0)).alias("buyers"),
    )
    formatted_start = format_time("start")
    grain = col("grain")
    period = (
        when(grain == "hour", substring_index(formatted_start, ":", 1))
        .when(grain == "day", substring_index(formatted_start, " ", 1))
        .otherwise(grain)
    )
    return totals.select(
        grain, period.alias("period"), "views", "viewers", "buys", "buyers"
    )


def summarize_audiences(spark: SparkSession, source: str, table: str) -> None:
    """Merge viewers from a behavior table into one stored HLL sketch per category and day.

    Sketch unions are idempotent, so it is safe to add late events or reprocess any input.
    """
    views = BEHAVIOR_EVENTS.read(spark, source).filter(
        has_behavior(VIEW) & all_not_null("user_id", "category_id", EVENT_TIME)
    )
    sketches = views.groupBy(
        "category_id", to_utc_date(EVENT_TIME).alias("event_date")
    ).agg(hll_sketch("user_id").alias("audience"))
    with cached(sketches):
        merged = (
            sketches.unionByName(
                read_matching_partitions(sketches, table, "event_date")
            )
            .groupBy("category_id", "event_date")
            .agg(hll_union_agg("audience").alias("audience"))
        )
        overwrite_partitions(merged, table, "event_date")


def estimate_category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct viewers per category from HLL sketches."""
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(REACH_DAYS)))))
        .groupBy(
            "category_id", date_add("event_date", "days_later").alias("event_date")
        )
        .agg(
            F.max(when(is_same_day, hll_sketch_estimate("audience"))).alias(
                "day_viewers"
            ),
            hll_sketch_estimate(hll_union_agg("audience")).alias("week_viewers"),
        )
        .filter(isnotnull("day_viewers"))
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate each category's daily and seven-day reach."""
    table = new_scratch_path(spark, "audiences")
    summarize_audiences(spark, BEHAVIOR_EVENTS.path(data_dir), table)
    return estimate_category_reach(read_table(spark, table, AUDIENCE_SKETCH_SCHEMA))


def _build_grand_total_placeholder(spark: SparkSession) -> DataFrame:
    """Return a placeholder row so the grand total is reported even for empty input."""
    return spark.range(1).select(lit("all").alias("grain"), lit(0).alias("start"))
