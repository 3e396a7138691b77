"""Tests for new-IP alert timing and known-IP counts, using synthetic login events."""

from itertools import count

import pytest

from shopsignal.plans.logins.live import NEW_IP_ALERT_SCHEMA, run_new_addresses
from shopsignal.sources.feeds import LOGIN_EVENTS
from shopsignal.sources.tables import read_table
from shopsignal.streaming.runs import StreamRun, Until
from tests.support.tables import append_feed_file

START_TIME = 1_740_700_800
MAX_OUT_OF_ORDER_SECONDS = 10


@pytest.fixture
def alerts_after(spark, tmp_path):
    """Append logins, restart the job, and return all alerts as (IP, time offset, known-IP count)."""
    run = StreamRun(str(tmp_path / "checkpoint"), Until.CAUGHT_UP)
    sink = str(tmp_path / "out")
    seq_counter = count()

    def append_and_resume(*logins: tuple) -> list[tuple]:
        rows = [
            (next(seq_counter), user, ip, "success", START_TIME + offset)
            for user, ip, offset in logins
        ]
        source = append_feed_file(tmp_path / "logins", LOGIN_EVENTS, rows)
        run_new_addresses(
            spark, source, sink, run, max_disorder=MAX_OUT_OF_ORDER_SECONDS
        )
        alerts = (
            read_table(spark, sink, NEW_IP_ALERT_SCHEMA).orderBy("known_ips").collect()
        )
        return [
            (alert.ip, alert.event_time - START_TIME, alert.known_ips)
            for alert in alerts
        ]

    return append_and_resume


def test_alerts_are_emitted_in_event_time_order_as_global_watermark_advances(
    alerts_after,
):
    assert alerts_after((1, "cafe", 5), (1, "work", 8)) == []
    assert alerts_after((1, "home", 1), (1, "work", 3), (2, "home", 14)) == [
        ("work", 3, 1)
    ]
    finalized_alerts = [("work", 3, 1), ("cafe", 5, 2)]
    assert alerts_after((2, "home", 10**6)) == finalized_alerts
    late_logins = (1, "hotel", 9), (1, "cafe", 2)
    assert alerts_after(*late_logins, (1, "home", 10**7)) == [
        *finalized_alerts,
        ("hotel", 9, 3),
    ]


def test_known_ip_counts_are_consecutive_for_high_volume_account(
    alerts_after, as_if_huge
):
    logins = [(1, f"address {i % 500}", 0) for i in range(3000)]
    expected = [(f"address {i}", 0, i) for i in range(1, 500)]
    assert alerts_after(*logins, (2, "home", 60)) == expected
