"""Compare batch operators with brute-force references, using parameters the jobs do not use."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, when

from shopsignal.functions.windows import SlidingWindow
from shopsignal.operators.arrival import with_time_seen
from shopsignal.operators.bursts import detect_bursts
from shopsignal.operators.contenders import RankingSpec
from shopsignal.operators.ranking import sliding_top_n
from shopsignal.operators.scans import OrderedScan
from shopsignal.operators.sequences import match_consecutive, followed_by
from shopsignal.operators.timeline import Timeline
from shopsignal.operators.windows import (
    window_aggregates,
    window_distinct,
    window_totals,
)
from shopsignal.session import SHUFFLE_PARTITIONS_KEY
from tests.support import brute_force
from tests.support.compare import collect_sorted_rows

TIMELINE = Timeline(["key"])
WINDOWS = [(60, 5), (10, 10), (7, 3), (1500, 1)]


@pytest.fixture(scope="module")
def rows():
    """Generate skewed events around an hour boundary: hot key 1 and a long tail of rare keys."""
    rng = random.Random(3)
    return [
        (seq, int(rng.paretovariate(0.7)), rng.choice("aab"), rng.randint(3500, 3700))
        for seq in rng.sample(range(10**6), 700)
    ]


@pytest.fixture
def events(spark, rows):
    return spark.createDataFrame(
        rows, "seq bigint, key bigint, kind string, event_time bigint"
    )


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("as_if_huge")


@pytest.mark.parametrize("size, slide", WINDOWS)
def test_window_totals(events, rows, size, slide):
    totals = collect_sorted_rows(
        window_totals(events, SlidingWindow(size, slide), ["key"])
    )
    expected = brute_force.window_counts(rows, size, slide)
    assert totals == sorted((*group, count) for group, count in expected.items())


def test_window_aggregates_supports_custom_aggregations(events, rows):
    max_seqs = defaultdict(int)
    for seq, key, _, time in rows:
        for end in brute_force.window_ends(time, 7, 3):
            max_seqs[end, key] = max(max_seqs[end, key], seq)
    timestamp = timestamp_seconds("event_time")
    result_df = window_aggregates(
        events, SlidingWindow(7, 3), ["key"], {"m": F.max("seq")}, timestamp
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*group, seq) for group, seq in max_seqs.items()
    )


@pytest.mark.parametrize("size, slide", WINDOWS[:3])
def test_window_distinct(events, rows, size, slide):
    keys_by_group = defaultdict(list)
    for _, key, kind, time in rows:
        for end in brute_force.window_ends(time, size, slide):
            keys_by_group[end, kind].append(key)
    result_df = window_distinct(
        events, SlidingWindow(size, slide), ["kind"], "key", "keys"
    )
    expected = [
        (*group, len(set(keys)), len(keys)) for group, keys in keys_by_group.items()
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("n", [1, 4])
@pytest.mark.parametrize("size, slide", WINDOWS[:3])
def test_sliding_top_n(events, rows, size, slide, n):
    ranking_df = sliding_top_n(events, SlidingWindow(size, slide), "key", n)
    assert collect_sorted_rows(ranking_df) == brute_force.top_n(
        brute_force.window_counts(rows, size, slide), n
    )


def test_pruning_keeps_top_window_key_that_never_ranks_first_in_a_block(spark):
    steady_rows = [(0, 99, "a", time) for time in (29, 45, 60)] * 4
    spike_rows = [(0, time, "a", time) for time in (-20, 20, 40, 70, 100)] * 10
    long_tail_rows = [(0, 1000 + time, "a", time) for time in range(30, 60)]
    rows = steady_rows + spike_rows + long_tail_rows
    events_df = spark.createDataFrame(
        rows, "seq int, key int, kind string, event_time bigint"
    )
    window = SlidingWindow(60, 5)
    ranking = collect_sorted_rows(sliding_top_n(events_df, window, "key", 1))
    assert (65, 1, 99, 12) in ranking
    assert ranking == brute_force.top_n(brute_force.window_counts(rows, 60, 5), 1)
    assert (
        RankingSpec(window, "key")
        .shortlist(events_df, F.count("*"), 1)
        .filter("key > 999")
        .isEmpty()
    )


@pytest.mark.parametrize("kinds, within", [("aa", 1), ("abab", 3)])
def test_match_consecutive(either_way, events, rows, kinds, within):
    stages = {f"stage{i}": col("kind") == kind for i, kind in enumerate(kinds)}
    matches_df = match_consecutive(events, TIMELINE, stages, within)
    expected = brute_force.find_consecutive_matches(rows, kinds, within)
    assert (
        expected
        and collect_sorted_rows(matches_df.select([f"{stage}.seq" for stage in stages]))
        == expected
    )


def test_followed_by(either_way, events, rows):
    pairs_df = followed_by(events, TIMELINE, col("kind") == "a", col("kind") == "b", 4)
    in_time_df = pairs_df.select(
        "opening.seq", when(col("in_time"), col("closing.seq"))
    )
    assert collect_sorted_rows(in_time_df) == brute_force.match_next_within(rows, 4)
    assert collect_sorted_rows(
        pairs_df.select("opening.seq", "closing.seq")
    ) == brute_force.match_next_within(rows, 10**6)


@pytest.mark.parametrize("gap, min_events", [(0, 2), (2, 2), (9, 3)])
def test_detect_bursts(events, rows, gap, min_events):
    bursts_df = detect_bursts(events, TIMELINE, gap, min_events).select(
        "first.seq", "anchor_time", "size"
    )
    assert collect_sorted_rows(bursts_df) == brute_force.find_bursts(
        rows, gap, min_events
    )


def test_detect_bursts_does_not_coalesce_small_shuffle_partitions(spark, events, rows):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 12)
    bursts_df = detect_bursts(
        session.createDataFrame(rows, events.schema), TIMELINE, 2, 2
    )
    bursts_df = bursts_df.select("first.seq", "anchor_time", "size")
    assert bursts_df.rdd.getNumPartitions() == 12
    assert collect_sorted_rows(bursts_df) == brute_force.find_bursts(rows, 2, 2)


def test_running_aggregates_propagate_across_splits(either_way, events, rows):
    sparse_value = when(col("seq") % 50 == 0, col("seq"))
    scanned_df = OrderedScan.fit(events, TIMELINE).before(
        events, {"last": sparse_value}, {"total": sparse_value}
    )
    expected = []
    for key_events in brute_force.group_events_by_key(rows):
        for index, event in enumerate(key_events):
            prior_values = [
                other[0] for other in key_events[:index] if other[0] % 50 == 0
            ]
            expected.append(
                (
                    event[0],
                    prior_values[-1] if prior_values else None,
                    sum(prior_values),
                )
            )
    assert collect_sorted_rows(scanned_df.select("seq", "last", "total")) == sorted(
        expected
    )


def test_only_skewed_keys_are_split(as_if_huge, events, rows):
    key_counts = Counter(key for _, key, _, _ in rows)
    scan = OrderedScan.fit(events, TIMELINE)
    assert (
        len(scan.busy_hashes)
        == sum(count * 4 >= len(rows) for count in key_counts.values())
        == 1
    )


def test_events_with_identical_key_and_timestamp_are_split(spark, as_if_huge):
    duplicates_df = spark.range(1000).selectExpr(
        "id AS seq", "1 AS key", "2000000000 AS event_time"
    )
    assert len(OrderedScan.fit(duplicates_df, TIMELINE).cuts) >= 10


def test_with_time_seen(either_way, events, rows):
    expected = [
        (
            seq,
            max(
                (time for other_seq, _, _, time in rows if other_seq < seq),
                default=None,
            ),
        )
        for seq, *_ in sorted(rows)
    ]
    assert (
        collect_sorted_rows(with_time_seen(events).select("seq", "time_seen"))
        == expected
    )
