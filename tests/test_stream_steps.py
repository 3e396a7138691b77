"""Tests for streaming patterns with uneven watermark advances and with a single hot key.

All events are synthetic. Each of the many keys has its own random event sequence.
"""

import random
from contextlib import ExitStack
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.timeline import Timeline
from shopsignal.plans.logins import live as logins
from shopsignal.plans.logins.sql import PAIR_ALERTS
from shopsignal.plans.orders.live import run_order_timeouts
from shopsignal.plans.orders.sql import OUTCOME_LABELS
from shopsignal.session import default_settings
from shopsignal.sources.feeds import LOGIN_EVENTS, ORDER_EVENTS
from shopsignal.streaming import patterns
from shopsignal.streaming.runs import END_OF_STREAM_TIME, StreamRun, Until
from shopsignal.streaming.steps import MicroBatch
from shopsignal.streaming.windows import compute_closed_window_counts
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.tables import append_feed_file, add_sequence_numbers, write_tables

BY_KEY = Timeline(["key"])
A, B = "kind = 'a'", "kind = 'b'"
WATERMARKS = (0, 7, 8, 10, 19, END_OF_STREAM_TIME)

_rng = random.Random(3)
EVENTS = add_sequence_numbers(
    (_rng.randrange(120), _rng.choice("aab"), _rng.randrange(25)) for _ in range(1500)
)


@pytest.fixture
def stepped(spark, tmp_path):
    """Return a function that runs a rule on each watermark interval and collects all results."""
    columns = dict(zip(["seq", "key", "kind", "event_time"], zip(*EVENTS)))
    events_df = spark.createDataFrame(pa.table(columns)).coalesce(2)

    def run_micro_batches(rule) -> list[tuple]:
        rows, state_tables = [], {}
        for start, end in zip(WATERMARKS, WATERMARKS[1:]):
            with ExitStack() as cleanup:
                batch = MicroBatch(
                    start, end, f"batch-{start}", str(tmp_path), state_tables, cleanup
                )
                rows += collect_sorted_rows(
                    rule(events_df.filter(batch.passes(col("event_time"))), batch)
                )
        return sorted(rows)

    return run_micro_batches


@pytest.mark.parametrize("kinds, within", [("aa", 1), ("aba", 5)])
def test_consecutive_matches_brute_force(stepped, kinds, within):
    stages = {name: col("kind") == kind for name, kind in zip("xyz", kinds)}

    def rule(events_df, batch):
        matches_df = patterns.consecutive(events_df, BY_KEY, stages, within, batch)
        return matches_df.select([col(name)["seq"].alias(name) for name in stages])

    assert stepped(rule) == brute_force.find_consecutive_matches(EVENTS, kinds, within)


@pytest.mark.parametrize("gap, min_events", [(0, 2), (3, 1)])
def test_bursts_match_brute_force(stepped, gap, min_events):
    def rule(events_df, batch):
        bursts_df = patterns.bursts(events_df, BY_KEY, gap, min_events, batch)
        return bursts_df.select("first.seq", "anchor_time", "size")

    assert stepped(rule) == brute_force.find_bursts(EVENTS, gap, min_events)


def test_followed_by_matches_brute_force(stepped):
    def rule(events_df, batch):
        matches_df = patterns.followed_by(events_df, BY_KEY, expr(A), expr(B), 4, batch)
        return matches_df.select("opening.seq", col("closing.seq").alias("closed_by"))

    assert stepped(rule) == brute_force.match_next_within(EVENTS, 4)


def test_preceded_by_matches_brute_force(stepped):
    def rule(events_df, batch):
        matches_df = patterns.preceded_by(
            events_df.filter(B), events_df.filter(A), BY_KEY, 4, batch
        )
        return matches_df.select("seq", "cause_time")

    assert stepped(rule) == brute_force.match_previous_within(EVENTS, 4)


def test_cooldowns_match_brute_force_across_arrow_batches(spark, stepped):
    def rule(events_df, batch):
        return patterns.cooldowns(events_df, BY_KEY, 4, batch).select("seq", "size")

    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert stepped(rule) == brute_force.find_cooldown_periods(EVENTS, 4)


def test_closed_window_counts_match_brute_force(stepped):
    counts = stepped(
        lambda df, batch: compute_closed_window_counts(
            df, SlidingWindow(6, 4), "key", batch
        )
    )
    expected = brute_force.window_counts(EVENTS, 6, 4)
    assert counts == sorted((*window, count) for window, count in expected.items())


@pytest.mark.parametrize(
    "job, feed, kinds, outputs, sql",
    [
        (
            run_order_timeouts,
            ORDER_EVENTS,
            ["create"] * 99 + ["pay"],
            2,
            OUTCOME_LABELS,
        ),
        (
            logins.run_login_pairs,
            LOGIN_EVENTS,
            ["fail", "fail", "success"],
            1,
            PAIR_ALERTS,
        ),
    ],
    ids=["orders", "logins"],
)
def test_state_stays_balanced_with_hot_key_in_one_second(
    spark, tmp_path, as_if_huge, job, feed, kinds, outputs, sql
):
    rng = random.Random(1)
    ip_field = ["192.0.2.1"] * (feed is LOGIN_EVENTS)
    key_times = [
        (0, 50) if i % 3 == 0 else (1 + i % 700, rng.randrange(100))
        for i in range(9000)
    ]
    rows = add_sequence_numbers(
        (key, *ip_field, rng.choice(kinds), time) for key, time in key_times
    )
    data_dir = write_tables(tmp_path / "data")
    for offset in range(0, len(rows), 3000):
        sparse_seq_rows = [
            (seq * 10**7, *event) for seq, *event in rows[offset : offset + 3000]
        ]
        append_feed_file(feed.path(data_dir), feed, sparse_seq_rows)
    sinks = [str(tmp_path / f"out{i}") for i in range(outputs)]
    run = StreamRun(str(tmp_path / "checkpoint"), Until.CAUGHT_UP, groups_per_split=6)

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        job(spark, feed.path(data_dir), *sinks, run, max_disorder=1000)
    state_df = spark.read.format("statestore").load(f"{run.checkpoint}/query")
    state_groups = state_df.select("value.groupState.events").collect()
    group_sizes = [
        len(pa.ipc.open_stream(buffer).read_all()) for (buffer,) in state_groups
    ]
    assert group_sizes == pytest.approx([500] * 18, rel=0.2)

    last_run = replace(run, until=Until.END_OF_INPUT)
    job(spark, feed.path(data_dir), *sinks, last_run, max_disorder=1000)
    result_df = spark.read.parquet(*sinks, recursiveFileLookup=True)
    assert assert_matches_sql(result_df, data_dir, sql) > 1000
