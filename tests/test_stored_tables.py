"""Tests for reruns and incremental loads in batch jobs that write tables, using synthetic data."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from shopsignal.functions.times import DAY
from shopsignal.functions.windows import SlidingWindow
from shopsignal.plans.ingest.deliveries import (
    QUARANTINE_SCHEMA,
    load_access_log,
    load_behavior_file,
)
from shopsignal.plans.items.history import (
    HotItemStore,
    backfill_hot_items,
    merge_behavior_file,
)
from shopsignal.plans.items.views import ITEM_RANKING_SCHEMA
from shopsignal.plans.orders.settlement import OrderLedger, backfill_order_outcomes
from shopsignal.plans.shoppers.audience import (
    AUDIENCE_SKETCH_SCHEMA,
    estimate_category_reach,
    summarize_audiences,
)
from shopsignal.sources.feeds import BEHAVIOR_EVENTS, ORDER_EVENTS
from shopsignal.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.tables import (
    make_access_line,
    append_feed_file,
    add_sequence_numbers,
)

FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = FIRST_DAY + timedelta(days=1)


def make_view_events(*item_times, user=1):
    return [(user, item, 1, "pv", time) for item, time in item_times]


def test_loads_into_same_date_partition_are_additive_and_idempotent(spark, tmp_path):
    table = str(tmp_path / "events")
    quarantine = str(tmp_path / "quarantine")
    for subdir, text in (
        ("a", "1,1,1,pv,5\nbroken\n"),
        ("b", f"2,1,1,pv,6\n3,1,1,pv,{DAY}\n"),
    ):
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "behavior.csv").write_text(text)
    for subdir in "aba":
        load_behavior_file(
            spark, str(tmp_path / subdir / "behavior.csv"), table, quarantine
        )
    stored_df = read_table(spark, table, "user_id bigint, event_date date")
    assert collect_sorted_rows(stored_df) == [
        (1, FIRST_DAY),
        (2, FIRST_DAY),
        (3, SECOND_DAY),
    ]
    quarantined_rows = collect_sorted_rows(
        read_table(spark, quarantine, QUARANTINE_SCHEMA)
    )
    assert quarantined_rows == [("behavior_lines", 1, "broken", "too_few_fields")]


def test_new_files_in_previously_loaded_path_or_directory_are_appended(spark, tmp_path):
    table = str(tmp_path / "events")
    quarantine = str(tmp_path / "bad")
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for name, text in [
        ("a", "1,1,1,pv,5\n2,1,1,pv,6"),
        ("a", "3,1,1,pv,7"),
        ("b", "4,1,1,pv,8"),
    ]:
        (input_dir / name).write_text(text)
        load_behavior_file(spark, str(input_dir), table, quarantine)
    assert collect_sorted_rows(read_table(spark, table, "user_id bigint")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_rerun_with_different_time_zone_moves_rows_to_new_partition(spark, tmp_path):
    source = tmp_path / "access.log"
    table = str(tmp_path / "requests")
    source.write_text(make_access_line(DAY + 60, "/"))
    for zone in ("UTC", "Asia/Tokyo"):
        load_access_log(spark, str(source), table, str(tmp_path / "bad"), zone=zone)
    assert collect_sorted_rows(
        read_table(spark, table, "seq bigint, event_date date")
    ) == [(0, FIRST_DAY)]


def test_corrected_file_replaces_previous_load_and_quarantined_rows(spark, tmp_path):
    table = str(tmp_path / "events")
    quarantine = str(tmp_path / "bad")
    source = tmp_path / "in.csv"
    for text in ("1,1,1,pv,5", "2,1,1,pv,6\n3;1;1;pv;7"):
        source.write_text(text)
        load_behavior_file(spark, str(source), table, quarantine)
    source.write_text(f"2,1,1,pv,{DAY}\n3,1,1,pv,{DAY}")
    for _ in range(2):
        load_behavior_file(spark, str(source), table, quarantine, replace=True)
    stored_df = read_table(spark, table, "user_id bigint, event_date date")
    assert collect_sorted_rows(stored_df) == [
        (1, FIRST_DAY),
        (2, SECOND_DAY),
        (3, SECOND_DAY),
    ]
    assert read_table(spark, quarantine, QUARANTINE_SCHEMA).isEmpty()


def test_merge_ingests_new_files_once_and_replaces_corrected_files(spark, tmp_path):
    store = HotItemStore(str(tmp_path / "store"))
    input_dir = tmp_path / "in"
    input_dir.mkdir()

    def write_and_merge(name: str, text: str, **options) -> set[tuple]:
        (input_dir / name).write_text(text)
        merge_behavior_file(spark, str(input_dir), store.folder, **options)
        return {row[1:4] for row in collect_sorted_rows(store.rankings(spark))}

    assert write_and_merge("a", "1,7,1,pv,5") == {(1, 7, 1)}
    assert write_and_merge("a", "2,7,1,pv,15") == {(1, 7, 2)}
    assert write_and_merge("b", "1,8,1,pv,6\n" * 3 + f"1,9,1,pv,{DAY}") == {
        (1, 8, 3),
        (2, 7, 2),
        (1, 9, 1),
    }
    assert write_and_merge("b", "1,8,1,pv,6", replace=True) == {(1, 7, 2), (2, 8, 1)}


def test_failed_strict_load_writes_no_rows(spark, tmp_path):
    source = tmp_path / "access.log"
    table = str(tmp_path / "requests")
    source.write_text(f"{make_access_line(5, '/')}\nbroken\n")
    with pytest.raises(PySparkException, match="malformed line"):
        load_access_log(
            spark, str(source), table, str(tmp_path / "quarantine"), strict=True
        )
    assert read_table(spark, table, "seq bigint").isEmpty()


def test_backfill_overwrites_only_covered_windows(spark, tmp_path):
    table = str(tmp_path / "ranking")
    for name, rows in (
        ("all", make_view_events((7, 1), (7, 11), (8, 12))),
        ("part", make_view_events((9, 15))),
    ):
        source = append_feed_file(
            tmp_path / name, BEHAVIOR_EVENTS, add_sequence_numbers(rows)
        )
        backfill_hot_items(spark, source, table, window=SlidingWindow(10, 10))
    assert collect_sorted_rows(read_table(spark, table, ITEM_RANKING_SCHEMA)) == [
        (10, 1, 7, 1),
        (20, 1, 9, 1),
    ]


def test_merge_is_idempotent_and_updates_only_affected_windows(spark, tmp_path):
    store = HotItemStore(str(tmp_path), SlidingWindow(20, 10), top=1)
    old_df = BEHAVIOR_EVENTS.from_rows(
        spark, make_view_events((7, DAY - 1), (7, DAY - 2), (8, DAY - 3))
    )
    new_df = BEHAVIOR_EVENTS.from_rows(spark, make_view_events((8, DAY), (8, DAY + 1)))
    for delivery_id, events_df in [("old", old_df), ("new", new_df)] * 2:
        store.merge(events_df, delivery_id)
    assert collect_sorted_rows(store.rankings(spark)) == [
        (DAY, 1, 7, 2, 2),
        (DAY + 10, 1, 8, 3, 2),
        (DAY + 20, 1, 8, 2, 2),
    ]


def test_order_backfill_rerun_overwrites_both_outputs(spark, tmp_path):
    tables = str(tmp_path / "paid"), str(tmp_path / "timed-out")
    for seq, event in enumerate([(1, "create", 0), (1, "pay", 5)]):
        source = append_feed_file(tmp_path / "orders", ORDER_EVENTS, [(seq, *event)])
        backfill_order_outcomes(spark, source, *tables)
    outcomes = [
        collect_sorted_rows(read_table(spark, table, "outcome string"))
        for table in tables
    ]
    assert outcomes == [[("success",)], []]


def test_daily_runs_carry_over_open_orders_and_reruns_overwrite_the_date(
    spark, tmp_path
):
    ledger = OrderLedger(str(tmp_path))
    create_events = [(1, "create", DAY - 10), (2, "create", DAY - 10)]
    ledger.settle(ORDER_EVENTS.from_rows(spark, create_events), FIRST_DAY, FIRST_DAY)
    assert collect_sorted_rows(ledger.balance(spark)) == [(FIRST_DAY, 0, 2, 0, 0, 2)]

    ledger.settle(
        ORDER_EVENTS.from_rows(spark, [(1, "pay", DAY)]), SECOND_DAY, SECOND_DAY
    )
    assert collect_sorted_rows(ledger.balance(spark))[1:] == [
        (SECOND_DAY, 2, 0, 1, 1, 0)
    ]

    corrected_df = ORDER_EVENTS.from_rows(
        spark, [*create_events, (1, "pay", DAY - 1), (2, "pay", DAY - 1)]
    )
    for day in (FIRST_DAY, SECOND_DAY):
        ledger.settle(corrected_df, day, day)
    assert collect_sorted_rows(ledger.balance(spark)) == [(FIRST_DAY, 0, 2, 2, 0, 0)]


def test_audience_sketches_handle_late_and_repeated_events(spark, tmp_path):
    table = str(tmp_path / "summaries")
    batches = make_view_events((7, 0), (7, DAY)), make_view_events(
        (7, 1)
    ) + make_view_events((7, 2), user=2)
    for index, rows in enumerate(batches):
        source = append_feed_file(
            tmp_path / str(index), BEHAVIOR_EVENTS, add_sequence_numbers(rows)
        )
        summarize_audiences(spark, source, table)
    reach_df = estimate_category_reach(read_table(spark, table, AUDIENCE_SKETCH_SCHEMA))
    assert collect_sorted_rows(reach_df) == [
        (1, FIRST_DAY, 2, 2),
        (1, SECOND_DAY, 1, 2),
    ]
