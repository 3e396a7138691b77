"""Daily cohort retention, with shoppers grouped by their first active date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, datediff, explode

from shopsignal.functions.times import EVENT_TIME, to_utc_date
from shopsignal.plans.shoppers.activity import BY_SHOPPER
from shopsignal.sources.feeds import BEHAVIOR_EVENTS


def compute_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute active users and retention rate by cohort and days since the cohort date.

    Any event makes a shopper active on its UTC date. Map-side aggregation reduces each shopper
    to a set of dates, so even the most active shoppers add little shuffle data.
    """
    active_dates = collect_set(to_utc_date(EVENT_TIME)).alias("dates")
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        events.filter(BY_SHOPPER.placed())
        .groupBy("user_id")
        .agg(active_dates)
        .select(array_min("dates").alias("cohort_date"), explode("dates").alias("date"))
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("days_since"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_date",
            "days_since",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def shopper_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily retention of every cohort in the behavior archive."""
    return compute_retention_cohorts(BEHAVIOR_EVENTS.load(spark, data_dir))
