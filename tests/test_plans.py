"""Tests for physical plan properties that matter at scale and for intermediate data locations."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, repeat

from shopsignal.plans.catalog import QUERIES
from shopsignal.plans.items.views import rank_hot_items
from shopsignal.plans.traffic.log import is_get, load_requests
from shopsignal.session import default_settings
from shopsignal.sources.feeds import BEHAVIOR_EVENTS
from shopsignal.workspace import (
    MAX_BROADCAST_BYTES_KEY,
    broadcast_if_small,
    new_scratch_path,
    get_shared_dir,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "item_window_counts",
        "hot_items_by_viewers",
        "late_access_requests",
        "login_fail_bursts_backfill",
        "login_fail_pairs_backfill",
        "login_recent_failure_counts",
        "order_timeout_rate",
        "purchase_last_view",
    ],
)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, sample_dir, as_if_huge, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    for forbidden in ("Python", "Cartesian", "Broadcast", "SinglePartition"):
        assert forbidden not in plan


def test_item_ranking_prunes_scan_and_limits_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(rank_hot_items(BEHAVIOR_EVENTS.load(spark, sample_dir)))
    assert "EqualTo(behavior,pv)" in plan
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,event_time:bigint>" in plan
    )
    assert "row_number(), 3, Partial" in plan


def test_filters_do_not_duplicate_log_parsing(spark, sample_dir, plan_of):
    plan = plan_of(
        load_requests(spark, sample_dir).filter(is_get() & (col("event_time") > 0))
    )
    assert (plan.count("split("), plan.count("RLIKE(")) == (1, 1)


@pytest.mark.parametrize("text_length, broadcast", [(1, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, plan_of, text_length, broadcast
):
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), text_length))
    broadcast_conf = {
        MAX_BROADCAST_BYTES_KEY: 10_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with default_settings(spark, broadcast_conf):
        joined_df = spark.range(1000).join(broadcast_if_small(lookup_df), "id")
        assert ("Broadcast" in plan_of(joined_df)) == broadcast


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "run").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
