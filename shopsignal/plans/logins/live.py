"""Streaming alert jobs on login events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.times import MINUTE
from shopsignal.plans.logins.alerts import (
    BURST_GAP,
    BURST_MIN_FAILURES,
    BY_USER,
    FAIL,
    PAIR_MAX_GAP,
    is_failure,
    has_ip,
    build_pair_stages,
    is_success,
)
from shopsignal.sources.feeds import LOGIN_EVENTS
from shopsignal.streaming import patterns
from shopsignal.streaming.novelty import start_first_seen_query
from shopsignal.streaming.ordering import start_ordered_query
from shopsignal.streaming.replay import replay_job
from shopsignal.streaming.runs import StreamRun
from shopsignal.streaming.sinks import open_sink
from shopsignal.streaming.steps import MicroBatch

BRUTE_FORCE_MIN_FAILURES = 3
BRUTE_FORCE_PERIOD = MINUTE

BURST_ALERT_SCHEMA = "user_id bigint, ip string, event_type string, event_time bigint"
PAIR_ALERT_SCHEMA = "user_id bigint, first_ip string, event_type string"
BRUTE_FORCE_ALERT_SCHEMA = (
    "seq bigint, user_id bigint, ip string, event_time bigint, first_fail_time bigint"
)
NEW_IP_ALERT_SCHEMA = (
    "seq bigint, user_id bigint, ip string, event_time bigint, known_ips bigint"
)


def run_login_bursts(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    gap: int = BURST_GAP,
    threshold: int = BURST_MIN_FAILURES,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Emit an alert with the first failure in each burst of a user's failed logins.

    The alert is emitted once the gap has elapsed, even if the user has no further events.
    """

    def detect_alerts(failures: DataFrame, batch: MicroBatch) -> DataFrame:
        bursts = patterns.bursts(
            failures, BY_USER.carrying("ip"), gap, threshold, batch
        )
        event_type = lit(FAIL).alias("event_type")
        return bursts.select("user_id", "first.ip", event_type, "first.event_time")

    run.keep_fixed(spark, rule={"gap": gap})
    login_stream = LOGIN_EVENTS.stream(spark, source, run.batch_limit)
    failure_stream = run.watermarked(
        login_stream, max_disorder, keep=is_failure()
    ).drop("event_type")
    return start_ordered_query(
        run, failure_stream, BY_USER, detect_alerts, open_sink(sink)
    )


def run_login_pairs(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    within: int = PAIR_MAX_GAP,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Alert when a user has two consecutive failed logins less than `within` seconds apart."""

    def detect_alerts(logins: DataFrame, batch: MicroBatch) -> DataFrame:
        pairs = patterns.consecutive(
            logins, BY_USER.carrying("ip"), build_pair_stages(), within, batch
        )
        event_type = lit(FAIL).alias("event_type")
        return pairs.select("user_id", col("first.ip").alias("first_ip"), event_type)

    run.keep_fixed(spark, rule={"within": within})
    login_stream = run.watermarked(
        LOGIN_EVENTS.stream(spark, source, run.batch_limit), max_disorder
    )
    return start_ordered_query(
        run, login_stream, BY_USER, detect_alerts, open_sink(sink)
    )


def run_guessed_passwords(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    threshold: int = BRUTE_FORCE_MIN_FAILURES,
    within: int = BRUTE_FORCE_PERIOD,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Alert on `threshold` consecutive failures and then a success, in under `within` seconds."""
    stages = {f"fail{index}": is_failure() for index in range(threshold)} | {
        "success": is_success()
    }

    def detect_alerts(logins: DataFrame, batch: MicroBatch) -> DataFrame:
        return patterns.consecutive(
            logins, BY_USER.carrying("ip"), stages, within, batch
        ).select(
            "success.seq",
            "user_id",
            "success.ip",
            "success.event_time",
            col("fail0.event_time").alias("first_fail_time"),
        )

    run.keep_fixed(spark, rule={"within": within})
    login_stream = run.watermarked(
        LOGIN_EVENTS.stream(spark, source, run.batch_limit), max_disorder
    )
    return start_ordered_query(
        run, login_stream, BY_USER, detect_alerts, open_sink(sink)
    )


def run_new_addresses(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Alert on a successful login from an IP address that is new to the account.

    This detects stolen credentials, which cause no failed logins. Only a successful login marks
    an IP as known, and known IPs never expire. An account's first IP raises no alert. A
    late-arriving login is checked against all IPs known at its arrival time.
    """

    def write_alerts(first_seen_logins: DataFrame, batch_id: str) -> None:
        open_sink(sink)(first_seen_logins.filter(col("known_ips") > 0), batch_id)

    login_stream = LOGIN_EVENTS.stream(spark, source, run.batch_limit)
    success_stream = run.watermarked(
        login_stream, max_disorder, keep=is_success() & has_ip()
    )
    return start_first_seen_query(
        run, success_stream, BY_USER, "ip", "known_ips", write_alerts
    )


def login_fail_burst_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full login history and return the burst alerts."""
    return replay_job(
        spark, run_login_bursts, LOGIN_EVENTS.path(data_dir), BURST_ALERT_SCHEMA
    )


def login_fail_pair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full login history and return the pair alerts."""
    return replay_job(
        spark, run_login_pairs, LOGIN_EVENTS.path(data_dir), PAIR_ALERT_SCHEMA
    )


def success_after_failures_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full login history and return the suspected brute-force logins."""
    return replay_job(
        spark,
        run_guessed_passwords,
        LOGIN_EVENTS.path(data_dir),
        BRUTE_FORCE_ALERT_SCHEMA,
    )


def new_address_sign_ins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full login history and return the successful logins from new IP addresses."""
    return replay_job(
        spark, run_new_addresses, LOGIN_EVENTS.path(data_dir), NEW_IP_ALERT_SCHEMA
    )
