"""Verify exactly-once output for every streaming job across micro-batches, a restart and a crash.

Each feed arrives in two batches. Events are out of order but within the jobs' watermark delay,
so windows are finalized and state is evicted during the run.
"""

import random
from dataclasses import dataclass, replace
from functools import reduce

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shopsignal.plans.ingest import lateness, repeats, topic
from shopsignal.plans.ingest import sql as ingest_sql
from shopsignal.plans.items import live as items
from shopsignal.plans.items import sql as items_sql
from shopsignal.plans.logins import follow_ups
from shopsignal.plans.logins import live as logins
from shopsignal.plans.logins import sql as logins_sql
from shopsignal.plans.orders import live as orders
from shopsignal.plans.orders import sql as orders_sql
from shopsignal.plans.shoppers import live as shoppers
from shopsignal.plans.shoppers import sql as shoppers_sql
from shopsignal.plans.traffic import live as traffic
from shopsignal.plans.traffic import sql as traffic_sql
from shopsignal.sources.topics import open_topic
from shopsignal.streaming.runs import StreamRun, Until
from shopsignal.workspace import cached
from tests.support.compare import assert_matches_sql, run_sql
from tests.support.tables import (
    FEEDS,
    make_access_line,
    append_feed_file,
    add_sequence_numbers,
    write_tables,
)

START_TIME = 1_740_700_800 - 5000
TIME_SPAN_SECONDS = 10_000
MAX_OUT_OF_ORDER_SECONDS = 20

TOPIC, LOG = ["behavior_topic"], ["access_lines"]
BEHAVIOR = ["behavior_events"]
LOGINS = ["login_events"]
ORDERS = ["order_events"]
ONE = ["out"]
BOTH = ["out", "out_too"]
WITH_QUARANTINE = ["out", "quarantine"]

# Each entry is (job, input feeds, output tables, reference SQL for the union of its `out` tables).
JOBS = [
    (items.run_hot_items, TOPIC, ONE, items_sql.HOT_ITEM_REPORTS_OF_TOPIC),
    (topic.run_topic_landing, TOPIC, WITH_QUARANTINE, ingest_sql.LANDED_RECORDS),
    (lateness.run_late_report, TOPIC, ONE, ingest_sql.LATE_DELIVERIES),
    (repeats.run_behavior_dedupe, BEHAVIOR, ONE, ingest_sql.DISTINCT_BEHAVIOR_EVENTS),
    (traffic.run_hot_urls, LOG, ONE, traffic_sql.HOT_URL_REPORTS),
    (traffic.run_url_counts, LOG, ONE, traffic_sql.URL_WINDOW_COUNTS),
    (traffic.run_hourly_urls, LOG, ONE, traffic_sql.HOURLY_URL_COUNTS),
    (logins.run_login_bursts, LOGINS, ONE, logins_sql.BURST_ALERTS),
    (logins.run_login_pairs, LOGINS, ONE, logins_sql.PAIR_ALERTS),
    (logins.run_guessed_passwords, LOGINS, ONE, logins_sql.GUESSED_PASSWORDS),
    (logins.run_new_addresses, LOGINS, ONE, logins_sql.NEW_ADDRESS_SIGN_INS),
    (follow_ups.run_login_notifications, LOGINS, ONE, logins_sql.NOTIFICATIONS),
    (follow_ups.run_most_alerted_users, LOGINS, ONE, logins_sql.MOST_ALERTED_USERS),
    (
        follow_ups.run_suspect_purchases,
        LOGINS + BEHAVIOR,
        ONE,
        logins_sql.SUSPECT_PURCHASES,
    ),
    (orders.run_order_timeouts, ORDERS, BOTH, orders_sql.OUTCOME_LABELS),
    (orders.run_order_status, ORDERS, ONE, orders_sql.ORDER_STATUS),
    (shoppers.run_cart_outcomes, BEHAVIOR, BOTH, shoppers_sql.CART_OUTCOMES),
    (shoppers.run_shopper_visits, BEHAVIOR, ONE, shoppers_sql.VISITS),
    (shoppers.run_audience, BEHAVIOR, ONE, shoppers_sql.WINDOW_VIEWERS),
]
JOBS_WITHOUT_LATE_DROPS = (
    topic.run_topic_landing,
    lateness.run_late_report,
    orders.run_order_status,
)
# Custom readers for output tables that are updated rather than append-only.
READERS = {
    lateness.run_late_report: lateness.late_report,
    traffic.run_url_counts: lambda spark, path: traffic.open_url_counts_table(
        path
    ).read(spark),
    orders.run_order_status: orders.order_status,
}


@dataclass(frozen=True)
class CrashBeforeCommitRun(StreamRun):
    """Fails after the sink writes a non-empty micro-batch but before Spark commits it."""

    def start(self, df, sink, mode="append"):
        def write_then_crash(batch_df: DataFrame, batch_id: str) -> None:
            with cached(batch_df):
                row_count = batch_df.count()
                sink(batch_df, batch_id)
            if row_count:
                raise RuntimeError("simulated crash")

        return super().start(df, write_then_crash, mode)


@dataclass(frozen=True)
class CrashAfterPublishRun(StreamRun):
    """Fails after publishing but before the step is marked as complete."""

    def once(self, spark, name, step):
        if name == "published":
            step()
            raise RuntimeError("simulated stop")
        return super().once(spark, name, step)


@pytest.fixture(scope="module")
def feeds() -> dict[str, list[tuple]]:
    """Generate synthetic events in arrival order, half of them clustered at the batch boundary."""
    rng = random.Random(5)
    choice = rng.choice

    def make_event_times() -> list[int]:
        burst_times = [
            START_TIME + offset
            for offset in (0, 890, 2700, 7300, 9110, TIME_SPAN_SECONDS)
        ]
        base_times = (burst_times + [START_TIME + TIME_SPAN_SECONDS // 2] * 6) * 30
        event_times = [base_time + rng.randint(-15, 15) for base_time in base_times]
        return sorted(
            event_times,
            key=lambda time: time + rng.randint(0, MAX_OUT_OF_ORDER_SECONDS),
        )

    def make_behavior_event(time: int) -> tuple:
        return (
            choice([1, 2, 3]),
            choice([7, 8, 9, 10, 11]),
            1,
            choice(["pv", "pv", "cart", "buy"]),
            time,
        )

    lines = [
        choice([",".join(map(str, make_behavior_event(time)))] * 9 + ["broken"])
        for time in make_event_times()
    ]
    records = [
        (offset, 0, offset * 10**8, None, line) for offset, line in enumerate(lines)
    ]
    redelivered = records[175:180]
    return {
        "behavior_topic": records[:190] + redelivered + records[190:],
        "behavior_events": add_sequence_numbers(
            map(make_behavior_event, make_event_times())
        ),
        "access_lines": add_sequence_numbers(
            make_access_line(time, f"/{choice('aaabbcd')}")
            for time in make_event_times()
        ),
        "login_events": add_sequence_numbers(
            (
                choice([1, 1, 2]),
                f"192.0.2.{time % 23}",
                choice(["fail"] * 3 + ["success"]),
                time,
            )
            for time in make_event_times()
        ),
        "order_events": add_sequence_numbers(
            (rng.randint(1, 40), choice(["create", "pay", None]), time)
            for time in make_event_times()
        ),
    }


@pytest.mark.parametrize(
    "job, inputs, tables, sql", JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_output_is_exactly_once_after_restart_and_crash(
    spark, tmp_path, feeds, job, inputs, tables, sql
):
    data_dir = write_tables(tmp_path / "data")
    paths = [FEEDS[name].path(data_dir) for name in inputs]
    sources = [open_topic(paths[0])] if inputs == TOPIC else paths
    job_args = [spark, *sources, *[str(tmp_path / table) for table in tables]]
    options = (
        {}
        if job in JOBS_WITHOUT_LATE_DROPS
        else {"max_disorder": MAX_OUT_OF_ORDER_SECONDS}
    )
    run = StreamRun(str(tmp_path / "checkpoint"), Until.CAUGHT_UP, groups_per_split=3)

    def append_input_batch(row_slice: slice) -> None:
        for name, path in zip(inputs, paths):
            append_feed_file(path, FEEDS[name], feeds[name][row_slice])

    append_input_batch(slice(180))
    job(*job_args, run, **options)
    append_input_batch(slice(180, None))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        job(*job_args, CrashBeforeCommitRun(run.checkpoint, run.until), **options)
    job(
        *job_args, replace(run, until=Until.END_OF_INPUT, groups_per_split=5), **options
    )

    read_output = READERS.get(job, lambda spark, path: spark.read.parquet(path))
    output_dfs = [read_output(spark, str(path)) for path in tmp_path.glob("out*")]
    result_df = reduce(DataFrame.unionByName, output_dfs).select(
        run_sql(data_dir, sql).column_names
    )
    assert assert_matches_sql(result_df, data_dir, sql) > 0


def test_publish_and_rank_does_not_republish_after_restart(spark, tmp_path, feeds):
    lines = add_sequence_numbers(record[-1] for record in feeds["behavior_topic"])
    data_dir = write_tables(tmp_path, behavior_lines=lines)
    sink = str(tmp_path / "out")
    job_args = (
        spark,
        FEEDS["behavior_lines"].path(data_dir),
        open_topic(str(tmp_path)),
        sink,
    )
    run = StreamRun(str(tmp_path / "checkpoint"), Until.END_OF_INPUT)
    with pytest.raises(RuntimeError, match="simulated stop"):
        items.run_publish_and_rank(
            *job_args, CrashAfterPublishRun(run.checkpoint, run.until)
        )
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        items.run_publish_and_rank(
            *job_args, CrashBeforeCommitRun(run.checkpoint, run.until)
        )
    items.run_publish_and_rank(*job_args, run)
    ranking_df = spark.read.parquet(sink).drop("batch")
    assert assert_matches_sql(ranking_df, data_dir, items_sql.HOT_ITEMS_OF_LINES) > 0
