"""Tests for streaming output timing, late data handling and state eviction.

All events are synthetic.
"""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from shopsignal.functions.windows import SlidingWindow
from shopsignal.plans.ingest.repeats import CLEAN_SCHEMA, run_behavior_dedupe
from shopsignal.plans.ingest.topic import LANDED_SCHEMA, run_topic_landing
from shopsignal.plans.items.live import run_hot_items
from shopsignal.plans.items.views import ITEM_RANKING_SCHEMA
from shopsignal.plans.logins import follow_ups
from shopsignal.plans.logins import live as logins
from shopsignal.plans.orders.live import OUTCOME_SCHEMA, run_order_timeouts
from shopsignal.plans.traffic.live import run_hot_urls
from shopsignal.plans.traffic.log import URL_RANKING_SCHEMA
from shopsignal.sources.changes import ChangeTable
from shopsignal.sources.feeds import (
    BEHAVIOR_EVENTS,
    BEHAVIOR_LINES,
    BEHAVIOR_TOPIC,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)
from shopsignal.sources.tables import read_table
from shopsignal.sources.topics import open_topic
from shopsignal.streaming.runs import UNBOUNDED_WATERMARK_DELAY, StreamRun, Until
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    make_access_line,
    append_feed_file,
    add_sequence_numbers,
)

TEN_SECONDS = SlidingWindow(10, 10)


class StreamHarness:
    """Manage a streaming job's source, sink and checkpoint. `run` stops once caught up."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.seq = 0
        self.source = str(base_dir / "in")
        self.sink = str(base_dir / "out")
        self.run = StreamRun(str(base_dir / "checkpoint"), Until.CAUGHT_UP)
        self.last_run = replace(self.run, until=Until.END_OF_INPUT)
        self.live_run = replace(self.run, until=Until.STOPPED)
        self.topic = open_topic(self.source)

    def arrive(self, feed, *rows, into="in"):
        append_feed_file(self.folder / into, feed, add_sequence_numbers(rows, self.seq))
        self.seq += len(rows)

    def log(self, *lines):
        self.seq += 1
        (self.folder / "in").mkdir(exist_ok=True)
        (self.folder / "in" / f"{self.seq}.log").write_text("\n".join(lines))

    def publish(self, *lines):
        self.topic.publish(BEHAVIOR_LINES.from_rows(self.spark, zip(lines)))

    def output(self, schema, table="out"):
        return collect_sorted_rows(
            read_table(self.spark, str(self.folder / table), schema)
        )

    def carried(self, name, schema):
        state_table = ChangeTable(f"{self.run.checkpoint}/carried/{name}", schema)
        return collect_sorted_rows(state_table.read(self.spark))

    def state_rows(self):
        return (
            self.spark.read.format("statestore")
            .load(f"{self.run.checkpoint}/query")
            .count()
        )


@pytest.fixture
def scene(spark, tmp_path):
    yield StreamHarness(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()


def test_purchase_event_closes_view_window_and_evicts_state(spark, scene):
    def run_and_collect_rankings():
        run_hot_items(
            spark, scene.topic, scene.sink, scene.run, window=TEN_SECONDS, as_rows=True
        )
        return scene.output(ITEM_RANKING_SCHEMA)

    scene.publish("1,7,1,pv,0", "1,7,1,pv,9")
    assert (run_and_collect_rankings(), scene.state_rows()) == ([], 1)
    scene.publish("1,7,1,pv,9", "1,8,1,buy,10")
    assert (run_and_collect_rankings(), scene.state_rows()) == ([(10, 1, 7, 3)], 0)


def test_starting_from_latest_offsets_skips_only_existing_records(spark, scene):
    options = {"window": TEN_SECONDS, "as_rows": True, "latest": True}
    scene.publish("1,7,1,pv,0")
    run_hot_items(spark, scene.topic, scene.sink, scene.run, **options)
    scene.publish("1,8,1,pv,1")
    run_hot_items(spark, scene.topic, scene.sink, scene.last_run, **options)
    assert scene.output(ITEM_RANKING_SCHEMA) == [(10, 1, 8, 1)]


def test_quarantines_malformed_record_once_with_partition_and_offset(spark, scene):
    records = [(5, 1, 0, None, None), (6, 1, 0, None, "1,2,3,,4")]
    for _ in range(2):
        append_feed_file(scene.topic.path, BEHAVIOR_TOPIC, records)
        run_topic_landing(
            spark, scene.topic, scene.sink, f"{scene.sink}-bad", scene.run
        )
    assert scene.output(LANDED_SCHEMA) == [(1, 6, 1, 2, 3, "", 4)]
    rejects = scene.output(
        "msg_partition int, msg_offset bigint, reason string", "out-bad"
    )
    assert rejects == [(1, 5, "too_few_fields")]


def test_late_request_counts_only_in_open_windows(spark, scene, caplog):
    options = {"window": SlidingWindow(20, 10), "as_rows": True}
    scene.log(make_access_line(120, "/", method="POST"))
    run_hot_urls(spark, scene.source, scene.sink, scene.run, **options)
    scene.log(
        make_access_line(110, "/on-time"),
        make_access_line(109, "/late"),
        make_access_line(99, "/lost"),
    )
    run_hot_urls(spark, scene.source, scene.sink, scene.last_run, **options)
    assert scene.output(URL_RANKING_SCHEMA) == [
        (120, 1, "/late", 1),
        (120, 2, "/on-time", 1),
        (130, 1, "/on-time", 1),
    ]
    assert "2 of 3 events came late" in caplog.text


def test_state_has_at_most_one_row_per_key_and_pane(spark, scene):
    panes = [(time, f"/{page}") for time in range(1000, 1060, 5) for page in range(10)]
    scene.log(*[make_access_line(*pane) for pane in panes])
    run_hot_urls(spark, scene.source, scene.sink, scene.run)
    assert 0 < scene.state_rows() <= len(panes)


def test_key_can_reenter_top_n_in_later_batch(spark, scene):
    for run, urls in [(scene.run, "aab"), (scene.run, "bb"), (scene.last_run, "aa")]:
        scene.log(*[make_access_line(5, url) for url in urls])
        run_hot_urls(
            spark,
            scene.source,
            scene.sink,
            run,
            window=TEN_SECONDS,
            top=1,
            as_rows=True,
        )
    assert scene.output(URL_RANKING_SCHEMA) == [(10, 1, "a", 4)]


def test_end_of_input_drains_rate_limited_batches_and_finalizes_checkpoint(
    spark, scene
):
    for _ in range(3):
        scene.log(make_access_line(5, "/"))
    limited_run = replace(scene.last_run, batch_limit=1)
    run_hot_urls(
        spark, scene.source, scene.sink, limited_run, window=TEN_SECONDS, as_rows=True
    )
    assert scene.output(URL_RANKING_SCHEMA) == [(10, 1, "/", 3)]
    scene.log(make_access_line(50, "/new"))
    for run in (scene.run, scene.last_run):
        with pytest.raises(ValueError, match="end of its input"):
            run_hot_urls(spark, scene.source, scene.sink, run, window=TEN_SECONDS)


def test_live_run_rejects_unbounded_watermark_delay(spark, scene):
    scene.log(make_access_line(5, "/"))
    with pytest.raises(ValueError, match="unlimited disorder"):
        run_hot_urls(
            spark,
            scene.source,
            scene.sink,
            scene.live_run,
            max_disorder=UNBOUNDED_WATERMARK_DELAY,
        )


def test_restart_from_checkpoint_rejects_changed_settings(spark, scene):
    scene.arrive(LOGIN_EVENTS)
    logins.run_login_bursts(spark, scene.source, scene.sink, scene.run)
    with pytest.raises(ValueError, match="was started with the rule"):
        logins.run_login_bursts(spark, scene.source, scene.sink, scene.run, gap=5)


def test_strict_mode_fails_query_on_malformed_line(spark, scene):
    scene.log(make_access_line(5, "/"), "# log reopened")
    with pytest.raises(StreamingQueryException, match="malformed line"):
        run_hot_urls(spark, scene.source, scene.sink, scene.run, strict=True)


def test_emits_burst_alert_without_further_events_from_same_user(spark, scene):
    def run_and_collect_alerts():
        logins.run_login_bursts(spark, scene.source, scene.sink, scene.run)
        return scene.output(logins.BURST_ALERT_SCHEMA)

    scene.arrive(LOGIN_EVENTS, (1, "a", "fail", 100), (1, "b", "fail", 102))
    assert run_and_collect_alerts() == []
    scene.arrive(LOGIN_EVENTS, (2, "c", "success", 103))
    assert run_and_collect_alerts() == [(1, "a", "fail", 100)]
    scene.arrive(LOGIN_EVENTS, (2, "c", "success", 107))
    assert (len(run_and_collect_alerts()), scene.state_rows()) == (1, 0)


def test_event_is_late_only_if_older_than_max_event_time(spark, scene, caplog):
    scene.arrive(LOGIN_EVENTS, (2, "b", "fail", 99), (1, "a", "fail", 100))
    logins.run_login_pairs(spark, scene.source, scene.sink, scene.run)
    scene.arrive(LOGIN_EVENTS, (2, "b", "fail", 99), (1, "a", "fail", 100))
    logins.run_login_pairs(spark, scene.source, scene.sink, scene.last_run)
    assert scene.output(logins.PAIR_ALERT_SCHEMA) == [(1, "a", "fail")]
    assert "1 of 2 events came late" in caplog.text


def test_emits_order_outcomes_as_soon_as_final(spark, scene):
    def run_and_collect_outcomes():
        run_order_timeouts(
            spark, scene.source, scene.sink, f"{scene.sink}-late", scene.run
        )
        return scene.output(OUTCOME_SCHEMA), scene.output(OUTCOME_SCHEMA, "out-late")

    scene.arrive(
        ORDER_EVENTS, (1, "create", 0), (2, "create", 1), (2, "pay", 2), (3, None, 899)
    )
    assert run_and_collect_outcomes() == ([(2, "success")], [])
    assert scene.carried("open", "order_id bigint") == [(1,)]
    scene.arrive(ORDER_EVENTS, (1, "pay", 5), (3, "modify", 900))
    assert run_and_collect_outcomes() == ([(2, "success")], [(1, "timeout")])
    assert (scene.state_rows(), scene.carried("open", "order_id bigint")) == (0, [])


def test_dedupe_evicts_state_older_than_watermark(spark, scene):
    scene.arrive(
        BEHAVIOR_EVENTS, *[(1, 2, None, "pv", time) for time in (0, 0, 95, 100, 100)]
    )
    run_behavior_dedupe(spark, scene.source, scene.sink, scene.run, max_disorder=5)
    assert [row[-1] for row in scene.output(CLEAN_SCHEMA)] == [0, 95, 100]
    assert scene.state_rows() == 2


def test_alert_ranking_window_closes_without_new_alerts(spark, scene):
    scene.arrive(
        LOGIN_EVENTS, (1, "a", "fail", 0), (1, "a", "fail", 1), (2, "b", "success", 10)
    )
    job = follow_ups.run_most_alerted_users
    job(
        spark, scene.source, scene.sink, scene.live_run, window=TEN_SECONDS
    ).processAllAvailable()
    assert scene.output(follow_ups.ACCOUNT_RANKING_SCHEMA) == [(10, 1, 1, 1)]


def test_buffers_purchase_until_lagging_login_feed_catches_up(spark, scene):
    scene.arrive(
        BEHAVIOR_EVENTS,
        (1, None, 1, "buy", 50),
        (2, 3, 1, "pv", 10**6),
        into="behavior",
    )
    scene.arrive(LOGIN_EVENTS, (1, "a", "fail", 40))
    sources = scene.source, str(scene.folder / "behavior")
    query = follow_ups.run_suspect_purchases(
        spark, *sources, scene.sink, scene.live_run
    )

    def process_and_collect():
        query.processAllAvailable()
        return scene.output(follow_ups.SUSPECT_PURCHASE_SCHEMA)

    assert process_and_collect() == []
    scene.arrive(LOGIN_EVENTS, (1, "a", "fail", 41), (2, "b", "success", 51))
    assert process_and_collect() == [(0, 1, None, 50, 41)]
    assert scene.carried("causes", "user_id bigint") == [(1,)]
    scene.arrive(LOGIN_EVENTS, (2, "b", "success", 41 + 86400))
    assert (len(process_and_collect()), scene.carried("causes", "user_id bigint")) == (
        1,
        [],
    )
