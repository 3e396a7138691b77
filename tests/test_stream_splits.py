"""Tests for input split sizing in streaming file sources."""

from functools import partial

import pytest

from shopsignal import session as sessions
from shopsignal.plans.shoppers.live import run_shopper_visits
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.streaming.runs import StreamRun, Until
from tests.support.compare import collect_sorted_rows
from tests.support.tables import append_feed_file

NUM_FILES = 12


@pytest.fixture
def session(spark):
    """Return a session that fully packs splits, as on large input (4 MB open cost per file)."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


@pytest.fixture
def source(tmp_path) -> str:
    """Write one synthetic visit, one file per page view, and return the input path."""
    for seq in range(NUM_FILES):
        append_feed_file(
            tmp_path / "in", BEHAVIOR_EVENTS, [(seq, 1, 7, 1, "pv", 5000 + 1800 * seq)]
        )
    return str(tmp_path / "in")


def get_max_stage_tasks(spark, query) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("split, tasks", [("1GB", NUM_FILES // 2), ("1m", NUM_FILES)])
def test_merges_visit_across_small_splits(session, source, tmp_path, split, tasks):
    session.conf.set("spark.sql.files.maxPartitionBytes", split)
    run = StreamRun(str(tmp_path / "checkpoint"), Until.END_OF_INPUT)
    sink = str(tmp_path / "out")
    query = run_shopper_visits(session, source, sink, run)
    assert get_max_stage_tasks(session, query) >= tasks
    assert collect_sorted_rows(session.read.parquet(sink).drop("batch")) == [
        (1, 5000, 24800, NUM_FILES, NUM_FILES, 0)
    ]
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == split


def test_read_with_split_limit_returns_stream_in_caller_session(session, source):
    events_df = sessions.read_with_split_limit(
        session, partial(BEHAVIOR_EVENTS.stream, path=source), 1024
    )
    assert events_df.isStreaming and events_df.sparkSession is session
    assert session.catalog.listTables("global_temp") == []
