"""Streaming jobs that process pair alerts in the same micro-batch that detects them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from shopsignal.functions.times import DAY, EVENT_TIME, HOUR, MINUTE
from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.ranking import top_n
from shopsignal.operators.scans import OrderedScan
from shopsignal.plans.items.views import BUY, has_behavior
from shopsignal.plans.logins.alerts import BY_USER, PAIR_MAX_GAP, build_pair_stages
from shopsignal.sources.feeds import BEHAVIOR_EVENTS, LOGIN_EVENTS
from shopsignal.streaming import patterns
from shopsignal.streaming.ordering import start_ordered_query
from shopsignal.streaming.replay import Replay, replay_job
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, StreamRun
from shopsignal.streaming.sinks import open_sink
from shopsignal.streaming.steps import MicroBatch
from shopsignal.streaming.windows import compute_closed_window_counts

NOTIFICATION_COOLDOWN = 15 * MINUTE
ALERT_WINDOW = SlidingWindow(size=HOUR, slide=5 * MINUTE)
TOP_ACCOUNTS = 3
SUSPECT_PERIOD = DAY

NOTIFICATION_SCHEMA = (
    "user_id bigint, alert_seq bigint, alert_time bigint, suppressed bigint"
)
ACCOUNT_RANKING_SCHEMA = "window_end timestamp, rank int, user_id bigint, cnt bigint"
SUSPECT_PURCHASE_SCHEMA = (
    "seq bigint, user_id bigint, item_id bigint, event_time bigint, alert_time bigint"
)


def run_login_notifications(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    cooldown: int = NOTIFICATION_COOLDOWN,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Write at most one notification per user per cooldown, with its suppressed alert count.

    A row is emitted when its cooldown ends, because the count is not final until then.
    """

    def build_notifications(logins: DataFrame, batch: MicroBatch) -> DataFrame:
        return patterns.cooldowns(
            _detect_pair_alerts(logins, batch), BY_USER, cooldown, batch
        ).select(
            "user_id",
            col("seq").alias("alert_seq"),
            col(EVENT_TIME).alias("alert_time"),
            (col("size") - 1).alias("suppressed"),
        )

    run.keep_fixed(spark, rule={"cooldown": cooldown})
    login_stream = _read_login_stream(spark, source, run, max_disorder)
    return start_ordered_query(
        run, login_stream, BY_USER, build_notifications, open_sink(sink)
    )


def run_most_alerted_users(
    spark: SparkSession,
    source: str,
    sink: str,
    run: StreamRun,
    *,
    window: SlidingWindow = ALERT_WINDOW,
    top: int = TOP_ACCOUNTS,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Emit the top accounts by alert count once per window, when the window closes."""

    def rank_users(logins: DataFrame, batch: MicroBatch) -> DataFrame:
        return top_n(
            compute_closed_window_counts(
                _detect_pair_alerts(logins, batch), window, "user_id", batch
            ),
            "user_id",
            top,
        )

    run.keep_fixed(spark, window=window)
    login_stream = _read_login_stream(spark, source, run, max_disorder)
    return start_ordered_query(run, login_stream, BY_USER, rank_users, open_sink(sink))


def run_suspect_purchases(
    spark: SparkSession,
    logins: str,
    behavior: str,
    sink: str,
    run: StreamRun,
    *,
    within: int = SUSPECT_PERIOD,
    max_disorder: int = 0,
) -> StreamingQuery:
    """Flag purchases made soon after an alert on the buyer's account, with the latest alert time.

    The watermark follows the slower stream, so a purchase is buffered while matching alerts may
    still arrive. After a restart, the watermark advances only once both streams have produced
    data. An alert is evicted from state once no purchase can match it.
    """

    def flag_purchases(events: DataFrame, batch: MicroBatch) -> DataFrame:
        is_login = isnull("behavior")
        login_scan, purchase_scan = patterns.build_ordered_scans(
            events, BY_USER, [is_login, has_behavior(BUY)], batch
        )
        alerts = _detect_pair_alerts(events.filter(is_login), batch, login_scan)
        purchases = events.filter(has_behavior(BUY)).select(
            "seq", "user_id", "item_id", EVENT_TIME
        )
        suspect_purchases = patterns.preceded_by(
            purchases, alerts, BY_USER, within, batch, purchase_scan
        )
        return suspect_purchases.withColumnRenamed("cause_time", "alert_time")

    run.keep_fixed(spark, rule={"within": within})
    behavior_stream = BEHAVIOR_EVENTS.stream(spark, behavior, run.batch_limit).drop(
        "category_id"
    )
    combined_stream = run.watermarked(
        behavior_stream, max_disorder, keep=has_behavior(BUY)
    ).unionByName(
        _read_login_stream(spark, logins, run, max_disorder), allowMissingColumns=True
    )
    return start_ordered_query(
        run, combined_stream, BY_USER, flag_purchases, open_sink(sink)
    )


def login_alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login history and return notifications, at most one per user per 15 minutes."""
    source = LOGIN_EVENTS.path(data_dir)
    return replay_job(spark, run_login_notifications, source, NOTIFICATION_SCHEMA)


def top_alerted_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the login history and return the top three accounts by alerts per sliding hour."""
    source = LOGIN_EVENTS.path(data_dir)
    return replay_job(spark, run_most_alerted_users, source, ACCOUNT_RANKING_SCHEMA)


def purchases_after_login_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all login and behavior events and return purchases within a day after an alert."""
    sources = LOGIN_EVENTS.path(data_dir), BEHAVIOR_EVENTS.path(data_dir)
    replay = Replay.of(spark, *sources)
    run_suspect_purchases(
        spark,
        *sources,
        replay.output,
        replay.run,
        max_disorder=UNBOUNDED_WATERMARK_DELAY,
    )
    return replay.result(SUSPECT_PURCHASE_SCHEMA)


def _read_login_stream(
    spark: SparkSession, source: str, run: StreamRun, max_disorder: int
) -> DataFrame:
    login_stream = LOGIN_EVENTS.stream(spark, source, run.batch_limit)
    return run.watermarked(login_stream.drop("ip"), max_disorder)


def _detect_pair_alerts(
    logins: DataFrame, batch: MicroBatch, scan: OrderedScan | None = None
) -> DataFrame:
    """Return the `user_id`, `seq` and `event_time` of the second failure in each pair."""
    pairs = patterns.consecutive(
        logins, BY_USER.carrying(), build_pair_stages(), PAIR_MAX_GAP, batch, scan
    )
    return pairs.select("user_id", "next.*")
