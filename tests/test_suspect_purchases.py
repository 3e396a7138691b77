"""Tests for purchases after login alerts: nulls, duplicates, hot keys and avoiding recomputation.

All logins and purchases are synthetic.
"""

from contextlib import ExitStack
from unittest.mock import patch

import pytest
from pyspark.sql.functions import isnull, udf

from shopsignal.operators import pieces
from shopsignal.operators.scans import OrderedScan
from shopsignal.plans.logins.alerts import (
    BY_USER,
    is_failure,
    build_pair_stages,
    is_success,
)
from shopsignal.plans.logins.follow_ups import purchases_after_login_alert_stream
from shopsignal.session import default_settings
from shopsignal.sources.feeds import LOGIN_EVENTS
from shopsignal.streaming import patterns
from shopsignal.streaming.runs import END_OF_STREAM_TIME
from shopsignal.streaming.steps import MicroBatch
from tests.support.compare import collect_sorted_rows
from tests.support.settings import LARGE_DATA_CONF
from tests.support.tables import add_sequence_numbers, write_tables


def make_login_events(attempts) -> list[tuple]:
    return add_sequence_numbers(
        (user, "192.0.2.1", event_type, time) for user, event_type, time in attempts
    )


def create_login_events_df(spark, data_dir, attempts):
    return LOGIN_EVENTS.load(
        spark, write_tables(data_dir, login_events=make_login_events(attempts))
    )


@pytest.mark.parametrize(
    "settings, busy_feeds", [({}, 0), (LARGE_DATA_CONF, 2)], ids=["whole", "cut"]
)
def test_estimates_both_feed_sizes_in_one_pass(spark, tmp_path, settings, busy_feeds):
    logins = make_login_events(
        [(2, "fail", 10), (None, "fail", 10), (None, "fail", 10), (3, "fail", None)]
        + [(3, event_type, 10) for event_type in ("fail", None, "fail")]
        + [(1, "fail", time) for time in (10, 11, 20, 30, 30)]
    )
    purchases = [
        (2, 10),
        (None, 10),
        (3, 10),
        (1, None),
        (1, 10),
        (1, 11),
        (1, 86429),
        (1, 86430),
    ]
    behavior = add_sequence_numbers(
        (user, None, 1, "buy", time) for user, time in purchases
    )
    data_dir = write_tables(
        tmp_path,
        login_events=logins + logins[:1],
        behavior_events=behavior + behavior[:1],
    )
    sample_patch = patch.object(pieces, "size_sample", wraps=pieces.size_sample)
    with default_settings(spark, settings), sample_patch as sample_spy:
        flagged = collect_sorted_rows(
            purchases_after_login_alert_stream(spark, data_dir)
        )
    assert flagged == 2 * [(0, 2, None, 10, 10)] + [
        (5, 1, None, 11, 11),
        (6, 1, None, 86429, 30),
    ]
    assert sample_spy.call_count == 1 + busy_feeds


def test_alerts_are_computed_once_for_hot_key(spark, tmp_path, as_if_huge):
    call_count = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_calls(_seq):
        call_count.add(1)
        return True

    events_df = create_login_events_df(
        spark, tmp_path, [(1, "success" if i % 4 else "fail", i) for i in range(40)]
    )
    alerts_df = events_df.filter(is_failure()).filter(count_calls("seq"))
    with ExitStack() as cleanup:
        batch = MicroBatch(
            0, END_OF_STREAM_TIME, "last", str(tmp_path / "carried"), {}, cleanup
        )
        flagged = collect_sorted_rows(
            patterns.preceded_by(
                events_df.filter(is_success()), alerts_df, BY_USER, 2, batch
            )
        )
    assert len(flagged) == call_count.value == 10


def test_detects_hot_keys_per_event_type_including_carried_state(
    spark, tmp_path, as_if_huge
):
    events_df = create_login_events_df(
        spark, tmp_path, [(1, "fail", 9)] * 60 + [(2, "success", 9)] * 5
    )
    predicates = [is_failure(), is_success(), isnull("event_type")]
    state_tables = {}
    expected = [
        OrderedScan.fit(events_df.filter(predicate), BY_USER)
        for predicate in predicates
    ]
    assert [len(scan.busy_hashes) for scan in expected] == [1, 1, 0]
    with ExitStack() as cleanup:
        first_batch = MicroBatch(
            0, 10, "first", str(tmp_path / "carried"), state_tables, cleanup
        )
        second_batch = MicroBatch(
            10, 20, "second", first_batch.folder, state_tables, cleanup
        )
        assert (
            patterns.build_ordered_scans(events_df, BY_USER, predicates, first_batch)
            == expected
        )
        patterns.consecutive(events_df, BY_USER, build_pair_stages(), 2, first_batch)
        assert (
            patterns.build_ordered_scans(
                events_df.limit(0), BY_USER, predicates, second_batch
            )
            == expected
        )
