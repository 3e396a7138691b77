"""Detect attacks that span multiple accounts by correlating source IP addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    timestamp_seconds,
    when,
    zeroifnull,
)

from shopsignal.functions.times import DAY, EVENT_TIME, MINUTE, floor_to_interval
from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.graphs import SOURCE, TARGET, connected_components
from shopsignal.operators.windows import window_distinct
from shopsignal.plans.logins.alerts import (
    is_failure,
    detect_failure_pairs,
    has_ip,
    load_logins,
)
from shopsignal.plans.traffic.log import load_requests
from shopsignal.workspace import broadcast_if_small, materialized

SPRAY_WINDOW = SlidingWindow(size=10 * MINUTE, slide=MINUTE)
SPRAY_MIN_USERS = 5
POST_ALERT_PERIOD = DAY


def password_spray_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with failures on five or more accounts in ten minutes, which per-user rules miss."""
    failures = load_logins(spark, data_dir).filter(is_failure() & has_ip())
    counts = window_distinct(failures, SPRAY_WINDOW, ["ip"], "user_id", "users")
    return counts.filter(col("users") >= SPRAY_MIN_USERS).withColumnRenamed(
        "cnt", "failures"
    )


def requests_from_alerted_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each IP's requests in the 24 hours after it triggered a pair alert.

    A request matches if it is at or after that day's first alert, or within 24 hours of the
    previous day's last alert. Alerts can therefore be pre-aggregated to one row per IP and day.
    """
    alerts = detect_failure_pairs(load_logins(spark, data_dir)).select(
        "first.ip", "next.event_time"
    )
    event_time = col(EVENT_TIME)
    period = floor_to_interval(EVENT_TIME, POST_ALERT_PERIOD)
    alert_bounds = (
        alerts.filter(has_ip())
        .withColumn("shift", explode(lit([0, POST_ALERT_PERIOD])))
        .groupBy("ip", (period + col("shift")).alias("period"))
        .agg(
            F.min(when(col("shift") == 0, event_time)).alias("watched_from"),
            F.max(when(col("shift") > 0, event_time + POST_ALERT_PERIOD)).alias(
                "watched_until"
            ),
        )
    )
    return (
        load_requests(spark, data_dir)
        .withColumn("period", period)
        .join(broadcast_if_small(alert_bounds), ["ip", "period"])
        .filter(
            (event_time >= col("watched_from")) | (event_time < col("watched_until"))
        )
        .groupBy("ip")
        .agg(
            count("*").alias("requests"),
            count_distinct("url").alias("urls"),
            timestamp_seconds(F.min(event_time)).alias("first_ts"),
            timestamp_seconds(F.max(event_time)).alias("last_ts"),
        )
    )


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerted accounts into rings: connected components linked by shared IPs.

    Each IP is represented by its minimum user ID, so a widely shared IP adds one edge per user
    rather than one per pair of users.
    """
    user_ips = materialized(
        detect_failure_pairs(load_logins(spark, data_dir))
        .select("user_id", explode(array("first.ip", "next.ip")).alias("ip"))
        .distinct()
    )
    valid_user_ips = user_ips.filter(has_ip())
    min_user_per_ip = valid_user_ips.groupBy("ip").agg(F.min("user_id").alias(TARGET))
    shared_ip_edges = valid_user_ips.join(
        broadcast_if_small(min_user_per_ip), "ip"
    ).select("user_id", TARGET)
    edges = shared_ip_edges.union(user_ips.select("user_id", "user_id")).toDF(
        SOURCE, TARGET
    )
    members = materialized(connected_components(edges).toDF("user_id", "ring_id"))

    ip_counts = min_user_per_ip.groupBy(col(TARGET).alias("user_id")).count()
    rings = (
        members.join(ip_counts, "user_id", "left")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_users"), zeroifnull(F.sum("count")).alias("ring_ips")
        )
    )
    return members.join(broadcast_if_small(rings), "ring_id").select(
        "user_id", "ring_id", "ring_users", "ring_ips"
    )
