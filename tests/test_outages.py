"""Check payment outages against hand-computed results on synthetic feeds (one order per 10s)."""

import pytest

from shopsignal.functions.times import HOUR
from shopsignal.plans.orders.monitoring import payment_outages
from tests.support.compare import collect_sorted_rows
from tests.support.tables import add_sequence_numbers, write_tables


def collect_outages(
    spark, data_dir, duration: int, unpaid: range = range(0)
) -> list[tuple]:
    create_events = [(time, "create", time) for time in range(0, duration, 10)]
    pay_events = [
        (order, "pay", order + 120)
        for order, _, _ in create_events
        if order not in unpaid
    ]
    events = add_sequence_numbers(
        event for event in create_events + pay_events if event[2] < duration
    )
    return collect_sorted_rows(
        payment_outages(spark, write_tables(data_dir, order_events=events))
    )


def test_no_outage_when_healthy_feed_ends_in_partial_window(spark, tmp_path):
    assert collect_outages(spark, tmp_path, 10 * HOUR + 120) == []


@pytest.mark.parametrize("hours", [1, 6, 8])
def test_detects_short_and_long_outages(spark, tmp_path, hours):
    start = HOUR
    end = (1 + hours) * HOUR
    order_count = 360 * hours
    outages = collect_outages(spark, tmp_path, 10 * HOUR, unpaid=range(start, end))
    assert outages == [
        (start, end, order_count, order_count, pytest.approx(order_count, rel=0.01))
    ]
