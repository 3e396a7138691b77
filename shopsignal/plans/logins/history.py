"""Batch queries for alerts and incidents in the stored login history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from shopsignal.functions.times import EVENT_TIME, HOUR
from shopsignal.operators.bursts import ANCHOR_TIME, get_burst_events
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.timeline import Timeline
from shopsignal.plans.logins.alerts import (
    BURST_GAP,
    BURST_MIN_FAILURES,
    BY_USER,
    PAIR_MAX_GAP,
    is_failure,
    detect_failure_bursts,
    detect_failure_pairs,
    has_ip,
    load_logins,
    is_success,
)

COMPARISON_GAPS = (1, 2, 5, 10, 60)
RECENT_PERIOD = HOUR


def login_fail_bursts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed login in a burst alert, as evidence for an investigation."""
    failures = load_logins(spark, data_dir).filter(is_failure())
    return get_burst_events(failures, BY_USER, BURST_GAP, BURST_MIN_FAILURES).select(
        "seq",
        "user_id",
        "ip",
        EVENT_TIME,
        ANCHOR_TIME,
        col("size").alias("failures"),
        col("first_seq").alias("alert_seq"),
    )


def login_fail_pairs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both events of each pair of rapid consecutive login failures by the same user."""
    event_cols = [
        col(stage)[field].alias(f"{stage}_{suffix}")
        for stage in ("first", "next")
        for field, suffix in (("seq", "seq"), ("ip", "ip"), (EVENT_TIME, "time"))
    ]
    return detect_failure_pairs(load_logins(spark, data_dir)).select(
        "user_id", *event_cols
    )


def login_fail_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one incident per run of rapid consecutive failures, instead of overlapping pairs."""
    logins = load_logins(spark, data_dir)
    scan = OrderedScan.fit(logins, BY_USER)
    lagged_logins = scan.previous(
        logins, when(is_failure(), col(EVENT_TIME)), ["failed_before"]
    )
    continues_run = coalesce(
        col(EVENT_TIME) - col("failed_before") < PAIR_MAX_GAP, lit(False)
    )
    run_start_seq = when(~continues_run, col("seq"))
    failures = scan.before(
        lagged_logins.filter(is_failure()), latest={"earlier_start": run_start_seq}
    )
    return (
        failures.groupBy(
            "user_id", coalesce(run_start_seq, "earlier_start").alias("first_seq")
        )
        .agg(
            F.min(EVENT_TIME).alias("start_time"),
            F.max(EVENT_TIME).alias("end_time"),
            count("*").alias("failures"),
            count_distinct("ip").alias("ips"),
        )
        .filter(col("failures") >= 2)
    )


def login_detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert and user counts of the pair and burst rules across several time bounds."""
    logins = load_logins(spark, data_dir).drop("ip")
    bounds = explode(lit(list(COMPARISON_GAPS))).alias("bound_seconds")
    pair_alerts = (
        detect_failure_pairs(logins, max(COMPARISON_GAPS))
        .select("*", bounds)
        .filter(col("next.event_time") - col("first.event_time") < col("bound_seconds"))
        .select("bound_seconds", "user_id", lit("pair").alias("rule"))
    )
    burst_alerts = [
        detect_failure_bursts(logins, bound).select(lit(bound), "user_id", lit("burst"))
        for bound in COMPARISON_GAPS
    ]
    placeholder_rows = spark.range(1).select(bounds, lit(None), lit(None))
    user_alert_counts = (
        reduce(DataFrame.union, [pair_alerts, *burst_alerts, placeholder_rows])
        .groupBy("bound_seconds", "user_id")
        .agg(*[count_if(col("rule") == rule).alias(rule) for rule in ("pair", "burst")])
    )
    has_pair_alert = col("pair") > 0
    has_burst_alert = col("burst") > 0
    return user_alert_counts.groupBy("bound_seconds").agg(
        F.sum("pair").alias("pair_alerts"),
        F.sum("burst").alias("burst_alerts"),
        count_if(has_pair_alert).alias("pair_users"),
        count_if(has_burst_alert).alias("burst_users"),
        count_if(has_pair_alert & has_burst_alert).alias("both_users"),
    )


def login_recent_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login attempt with trailing one-hour failure counts for its account and IP.

    Intended for risk rules. Also includes the time since the account's last successful login.
    Events in the same second as the attempt are excluded.
    """
    logins = load_logins(spark, data_dir)
    user_features = _with_recent_history(logins, "user_id").select(
        "seq",
        "user_id",
        col("recent_failures").alias("user_failures"),
        (col(EVENT_TIME) - col("last_success")).alias("seconds_since_success"),
    )
    ip_features = _with_recent_history(logins.filter(has_ip()), "ip").select(
        "seq", col("recent_failures").alias("ip_failures")
    )
    return user_features.join(ip_features, "seq", "left").select(
        "seq", "user_id", "user_failures", "ip_failures", "seconds_since_success"
    )


def _with_recent_history(logins: DataFrame, key: str) -> DataFrame:
    """Add each key's `recent_failures` count and `last_success` time, from earlier seconds only.

    A sliding window frame would be re-aggregated for every row. Instead, each second's failures
    are added to a running total on entering the lookback window and subtracted on leaving it.
    """
    event_time = col(EVENT_TIME)
    per_second_stats = logins.groupBy(key, EVENT_TIME).agg(
        count_if(is_failure()).alias("failures"),
        F.max(when(is_success(), event_time)).alias("success"),
    )
    enters_window = col("sign") == 1
    deltas = (
        per_second_stats.withColumn("sign", explode(lit([1, -1])))
        .filter(enters_window | (col("failures") > 0))
        .select(
            key,
            (event_time + when(enters_window, 1).otherwise(RECENT_PERIOD + 1)).alias(
                EVENT_TIME
            ),
            (col("failures") * col("sign")).alias("failures"),
            when(enters_window, col("success")).alias("success"),
        )
    )
    scanned = OrderedScan.fit(logins, Timeline([key])).before(
        logins.unionByName(deltas, allowMissingColumns=True),
        latest={"last_success": col("success")},
        totals={"recent_failures": col("failures")},
    )
    return scanned.filter(isnotnull("seq"))
