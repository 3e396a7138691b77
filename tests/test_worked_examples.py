"""Tests for the five core rules on small examples with hand-computed results.

The login and order sequences are the rules' standard samples; all other rows are synthetic.
"""

from collections import Counter

from shopsignal.functions.lines import access_events, behavior_events
from shopsignal.functions.reports import ITEM_LABELS, URL_LABELS
from shopsignal.operators.ranking import format_ranking_reports
from shopsignal.plans.items.views import rank_hot_items
from shopsignal.plans.logins.alerts import detect_failure_bursts, detect_failure_pairs
from shopsignal.plans.logins.live import login_fail_burst_job, login_fail_pair_job
from shopsignal.plans.orders.deadline import compute_order_outcomes
from shopsignal.plans.orders.live import order_timeout_job
from shopsignal.plans.traffic.log import rank_hot_urls
from shopsignal.sources.feeds import (
    ACCESS_LINES,
    BEHAVIOR_LINES,
    LOGIN_EVENTS,
    ORDER_EVENTS,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import add_sequence_numbers, write_tables

BEHAVIOR_LOG = """\
1,10,100,pv,1511658000
1,10,100,pv,1511658010
2,20,100,pv,1511658020
2,30,200,buy,1511658030
3,30,200,pv,1511658040
3,40,200,pv,1511658050
4,40,200,pv,1511658299
4,20,100,pv,1511658300
5,20,100,pv,1511658301"""

FIRST_ITEM_REPORT = """\
====================================
时间: 2017-11-26 01:05:00.0
No1:  商品 ID=10  浏览量=2
No2:  商品 ID=40  浏览量=2
No3:  商品 ID=20  浏览量=1
====================================

"""

ACCESS_LOG = """\
10.0.0.1 - - 17/05/2015:10:05:03 +0000 GET /a
10.0.0.2 - - 17/05/2015:10:05:12 +0000 GET /b
10.0.0.1 - - 17/05/2015:10:05:04 +0000 GET /a
10.0.0.3 - - 17/05/2015:10:05:13 +0000 POST /b
10.0.0.3 - - 17/05/2015:10:05:14 +0000 GET /c"""

# One user's events in arrival order -> expected (burst alert count, pair alert count).
LOGIN_CASES = {
    "fail 0, fail 2": (1, 0),
    "fail 0, fail 3": (0, 0),
    "fail 0, success 0, fail 1": (1, 0),
    "fail 0, success 1, fail 1": (1, 0),
    "fail 0, fail 1, success 1": (1, 1),
    "fail 0, fail 0": (1, 1),
    "fail 0, fail 1, fail 2": (1, 2),
    "fail 0, fail 1, fail 3, fail 4": (1, 2),
    ", ".join(f"fail {second}" for second in range(10)): (1, 9),
}

# One order's events in arrival order -> expected outcomes.
ORDER_CASES = {
    "create 0, pay 899": ["success"],
    "create 0, pay 900": ["timeout"],
    "create 0, pay 6000": ["timeout"],
    "create 0": ["timeout"],
    "pay 0": [],
    "create 0, create 10, pay 20": ["success", "success"],
    "create 0, pay 1, pay 2": ["success"],
    "create 0, cancel 1, pay 2": ["success"],
    "create 0, pay 0": ["success"],
    "pay 0, create 0": ["timeout"],
    "pay 1, create 0": ["success"],
}


def events_of(cases):
    """Yield (key, event type, time) for each event, using the case's index as the key."""
    for key, case in enumerate(cases):
        for event in case.split(", "):
            event_type, time = event.split()
            yield key, event_type, int(time)


def rankings(first_end, slide, *window_runs):
    """Expand run-length encoded (window count, entries) pairs into ranking rows."""
    windows = [entries for count, entries in window_runs for _ in range(count)]
    return [
        (first_end + window_index * slide, rank, *entry)
        for window_index, entries in enumerate(windows)
        for rank, entry in enumerate(entries, 1)
    ]


def test_hot_items(spark):
    lines_df = BEHAVIOR_LINES.from_rows(spark, zip(BEHAVIOR_LOG.splitlines()))
    ranking_df = rank_hot_items(behavior_events(lines_df))
    assert collect_sorted_rows(ranking_df) == rankings(
        1511658300,
        300,
        (1, [(10, 2), (40, 2), (20, 1)]),
        (11, [(20, 3), (10, 2), (40, 2)]),
        (1, [(20, 2)]),
    )
    assert (
        collect_sorted_rows(format_ranking_reports(ranking_df, "item_id", ITEM_LABELS))[
            0
        ][1]
        == FIRST_ITEM_REPORT
    )


def test_hot_urls(spark):
    ranking_df = rank_hot_urls(
        access_events(ACCESS_LINES.from_rows(spark, zip(ACCESS_LOG.splitlines())))
    )
    assert collect_sorted_rows(ranking_df) == rankings(
        1431857105,
        5,
        (2, [("/a", 2)]),
        (10, [("/a", 2), ("/b", 1), ("/c", 1)]),
        (2, [("/b", 1), ("/c", 1)]),
    )
    report = collect_sorted_rows(
        format_ranking_reports(ranking_df, "url", URL_LABELS, "Asia/Shanghai")
    )[0][1]
    assert report.splitlines()[1:3] == [
        "时间: 2015-05-17 18:05:05.0",
        "No1:  URL=/a  流量=2",
    ]


def test_login_rule_boundary_cases(spark):
    logins_df = LOGIN_EVENTS.from_rows(
        spark,
        [
            (user, None, event_type, time)
            for user, event_type, time in events_of(LOGIN_CASES)
        ],
    )
    burst_counts = Counter(
        row.user_id for row in detect_failure_bursts(logins_df).collect()
    )
    pair_counts = Counter(
        row.user_id for row in detect_failure_pairs(logins_df).collect()
    )
    alert_counts = {
        case: (burst_counts[user], pair_counts[user])
        for user, case in enumerate(LOGIN_CASES)
    }
    assert alert_counts == LOGIN_CASES


def test_three_rapid_failures_produce_one_burst_alert(spark, tmp_path):
    logins = [
        (1, "192.168.0.1", "fail", 1558430842),
        (1, "192.168.0.2", "fail", 1558430843),
        (1, "192.168.0.3", "fail", 1558430844),
        (2, "192.168.10.10", "success", 1558430845),
    ]
    alerts_df = login_fail_burst_job(
        spark, write_tables(tmp_path, login_events=add_sequence_numbers(logins))
    )
    assert collect_sorted_rows(alerts_df) == [logins[0]]


def test_failure_pairs_overlap_and_same_second_success_breaks_pair(spark, tmp_path):
    logins = [
        (4, "192.168.0.4", "fail", 1558430820),
        (4, "192.168.0.5", "success", 1558430821),
        (4, "192.168.0.6", "fail", 1558430821),
        (1, "192.168.0.2", "fail", 1558430843),
        (1, "192.168.0.3", "fail", 1558430844),
        (1, "192.168.10.3", "fail", 1558430845),
        (2, "192.168.10.10", "success", 1558430845),
    ]
    alerts_df = login_fail_pair_job(
        spark, write_tables(tmp_path, login_events=add_sequence_numbers(logins))
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, "192.168.0.2", "fail"),
        (1, "192.168.0.3", "fail"),
    ]


def test_payment_timeout_uses_event_time_not_arrival_order(spark, tmp_path):
    events = [
        (1, "create", 1558430842),
        (2, "create", 1558430843),
        (1, "pay", 1558436842),
        (2, "pay", 1558430844),
    ]
    outcomes_df = order_timeout_job(
        spark, write_tables(tmp_path, order_events=add_sequence_numbers(events))
    )
    assert collect_sorted_rows(outcomes_df) == [(1, "timeout"), (2, "success")]


def test_payment_deadline_boundary_cases(spark):
    outcomes = compute_order_outcomes(
        ORDER_EVENTS.from_rows(spark, events_of(ORDER_CASES))
    ).collect()
    assert ORDER_CASES == {
        case: [row.outcome for row in outcomes if row.order_id == order_id]
        for order_id, case in enumerate(ORDER_CASES)
    }
