"""One-hour-ahead view forecasts for the most viewed items.

An item's baseline is its mean hourly views times the shop's hour-of-day seasonal factor.
Promotions lift views above the baseline for hours, so the forecast is a learned blend of the
baseline and the baseline scaled by recent observed-to-expected ratios for the item and the shop.

Training uses the full history. Days are weighted by traffic, so outlier timestamps from a reset
clock neither dilute the means nor extend the series across the empty years in between.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from shopsignal.functions.times import DAY, EVENT_TIME, HOUR, MINUTE, floor_to_interval
from shopsignal.operators.learning import fit_blend
from shopsignal.plans.items.views import TRAINING_CUTOFF, VIEW, load_item_events
from shopsignal.workspace import materialized, measured

FORECAST_ITEMS = 100
FORECAST_HOURS = 72
# The last minutes of the previous hour are the earliest signal that a promotion started or ended.
CLOSING_MINUTES = 15
# Number of standard errors by which views must exceed the baseline to count as a lift.
LIFT_SIGNIFICANCE = 3


def forecast_views(
    views: DataFrame,
    cutoff: int,
    num_items: int = FORECAST_ITEMS,
    hours: int = FORECAST_HOURS,
) -> DataFrame:
    """Return one-hour-ahead forecasts and actual `views` for each hour starting at `cutoff`.

    Item selection and training use views before the cutoff. Each forecast uses only views before
    the hour it predicts.
    """
    series = materialized(
        _with_estimates(_build_hourly_series(views, cutoff, num_items, hours), cutoff)
    )
    estimates = {
        name: col("estimates")[name] for name in series.select("estimates.*").columns
    }
    is_training = col("hour") < cutoff
    weight = col("weight") / (col("usual") + 1)
    model = fit_blend(series.filter(is_training), estimates, "views", weight)
    return series.filter(~is_training).select(
        "item_id",
        timestamp_seconds("hour").alias("hour_start"),
        "views",
        greatest(model.predict(estimates), lit(0.0)).alias("forecast"),
    )


def hot_item_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly views of the top 100 items for the three days after the cutoff."""
    return forecast_views(load_item_events(spark, data_dir, VIEW), TRAINING_CUTOFF)


def _build_hourly_series(
    views: DataFrame, cutoff: int, num_items: int, hours: int
) -> DataFrame:
    """Build one row per top item and hour, for training days with views and the forecast period.

    A training hour's `weight` is its day's view count divided by that of the busiest day.
    """
    event_time = col(EVENT_TIME)
    hour = col("hour")
    forecast_end = cutoff + hours * HOUR
    totals = views.filter(event_time < cutoff).groupBy("item_id").count()
    top_item_ids = [
        row.item_id for row in totals.orderBy(desc("count"), "item_id").take(num_items)
    ]
    in_closing_minutes = pmod(event_time, lit(HOUR)) >= HOUR - CLOSING_MINUTES * MINUTE
    counts = materialized(
        views.filter((event_time < forecast_end) & col("item_id").isin(top_item_ids))
        .groupBy("item_id", floor_to_interval(event_time, HOUR).alias("hour"))
        .agg(
            F.count("*").alias("views"),
            count_if(in_closing_minutes).alias("closing_views"),
        )
    )
    by_day = counts.filter(hour < cutoff).groupBy(
        floor_to_interval(hour, DAY).alias("day")
    )
    daily_views, metrics = measured(
        by_day.agg(F.sum("views").alias("views")), busiest=F.max("views")
    )

    def explode_hours(start: Column, count: int) -> Column:
        return explode(sequence(start, start + (count - 1) * HOUR, lit(HOUR))).alias(
            "hour"
        )

    weight = (col("views") / (metrics["busiest"] or 1)).alias("weight")
    training_hours = daily_views.select(
        explode_hours(col("day"), DAY // HOUR), weight
    ).filter(hour < cutoff)
    forecast_hours = views.sparkSession.range(1).select(
        explode_hours(lit(cutoff).cast("bigint"), hours)
    )
    grid = training_hours.unionByName(
        forecast_hours, allowMissingColumns=True
    ).withColumn("item_id", explode(lit(top_item_ids).cast("array<bigint>")))
    return grid.join(counts, ["item_id", "hour"], "left").fillna(0)


def _with_estimates(series: DataFrame, cutoff: int) -> DataFrame:
    """Add the baseline (`usual`) and a struct of `estimates` of each hour's views."""
    by_item = Window.partitionBy("item_id")
    by_hour = Window.partitionBy("hour")

    def weighted_mean(column: str, window_spec: WindowSpec) -> Column:
        weighted_sum = F.sum(col(column) * col("weight")).over(window_spec)
        return try_divide(weighted_sum, F.sum("weight").over(window_spec))

    with_profile = series.withColumn(
        "profile", weighted_mean("views", Window.partitionBy(col("hour") % DAY))
    )
    seasonal_factor = coalesce(
        try_divide("profile", weighted_mean("profile", by_item)), lit(1.0)
    )
    baseline = weighted_mean("views", by_item) * seasonal_factor
    with_baseline = with_profile.withColumn("usual", baseline).withColumns(
        {
            "shop_views": F.sum("views").over(by_hour),
            "shop_usual": F.sum("usual").over(by_hour),
        }
    )

    def trailing_sum(column: str, hours: int) -> Column:
        trailing_window = by_item.orderBy("hour").rangeBetween(-hours * HOUR, -HOUR)
        return zeroifnull(F.sum(column).over(trailing_window))

    def scale_baseline(observed: Column, expected: Column) -> Column:
        return col("usual") * (observed + 1) / (expected + 1)

    def scale_if_significant(observed: Column, expected: Column) -> Column:
        has_lift = observed > expected + LIFT_SIGNIFICANCE * sqrt(expected + 1)
        return when(has_lift, scale_baseline(observed, expected)).otherwise(
            col("usual")
        )

    last_hour = trailing_sum("views", 1), trailing_sum("usual", 1)
    closing_fraction = CLOSING_MINUTES * MINUTE / HOUR
    closing_rate_ratio = (trailing_sum("closing_views", 1) + 1) / (
        last_hour[0] * closing_fraction + 1
    )
    estimates = struct(
        "usual",
        scale_baseline(*last_hour).alias("last_hour"),
        scale_if_significant(*last_hour).alias("lift"),
        (scale_if_significant(*last_hour) * closing_rate_ratio).alias("closing_pace"),
        scale_baseline(trailing_sum("views", 4), trailing_sum("usual", 4)).alias(
            "last_hours"
        ),
        scale_baseline(
            trailing_sum("shop_views", 24), trailing_sum("shop_usual", 24)
        ).alias("shop_last_day"),
    )
    with_estimates = with_baseline.withColumn("estimates", estimates)
    return with_estimates.select(
        "item_id", "hour", "views", "weight", "usual", "estimates"
    )
