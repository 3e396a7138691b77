"""Test approximate queries against exact results, on enough synthetic data to fill the sketches."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import concat, lit, xxhash64

from shopsignal.functions.times import DAY, HOUR
from shopsignal.plans.items.heavy import approx_heavy_items
from shopsignal.plans.items.sql import DAILY_ITEM_VIEWS
from shopsignal.plans.orders.monitoring import approx_pay_delay_quantiles
from shopsignal.plans.orders.sql import DAILY_PAY_DELAYS
from shopsignal.plans.shoppers.audience import approx_category_reach
from shopsignal.plans.shoppers.live import approx_window_viewers_stream
from shopsignal.plans.shoppers.sql import CATEGORY_REACH, WINDOW_VIEWERS
from shopsignal.plans.traffic.live import NUM_URL_SKETCHES, approx_hot_urls_stream
from shopsignal.plans.traffic.sql import HOURLY_URL_COUNTS
from tests.support.compare import collect_sorted_rows, run_sql
from tests.support.tables import make_access_line, add_sequence_numbers, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(11)

    def random_skewed_id() -> int:
        return (
            int(rng.paretovariate(0.8)) if rng.random() < 0.4 else rng.getrandbits(40)
        )

    def make_view_event() -> tuple:
        event_time = rng.choice([0, 1, 7]) * DAY + rng.randrange(2 * HOUR)
        return (
            rng.randrange(50_000),
            random_skewed_id(),
            rng.randrange(2),
            "pv",
            event_time,
        )

    skewed_lines = [
        make_access_line(5, f"/{random_skewed_id()}") for _ in range(100_000)
    ]
    uniform_lines = [make_access_line(HOUR, f"/once/{i}") for i in range(60_000)]
    create_events = [(order_id, "create", 0) for order_id in range(30_000)]
    pay_events = [
        (order_id, "pay", int(rng.expovariate(1 / 5000))) for order_id in range(30_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        behavior_events=add_sequence_numbers(make_view_event() for _ in range(90_000)),
        access_lines=add_sequence_numbers(skewed_lines + uniform_lines),
        order_events=add_sequence_numbers(create_events + pay_events),
    )


@pytest.fixture(params=["crowded_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_window_viewers_within_tolerance(spark, data_dir):
    exact_rows = collect_sorted_rows(run_sql(data_dir, WINDOW_VIEWERS))
    expected = [
        (end, views, approx_estimate(viewers)) for end, views, viewers in exact_rows
    ]
    assert (
        collect_sorted_rows(approx_window_viewers_stream(spark, data_dir)) == expected
    )


def test_category_reach_within_tolerance(spark, data_dir):
    exact_rows = collect_sorted_rows(run_sql(data_dir, CATEGORY_REACH))
    expected = [
        (*keys, approx_estimate(daily), approx_estimate(weekly))
        for *keys, daily, weekly in exact_rows
    ]
    assert collect_sorted_rows(approx_category_reach(spark, data_dir)) == expected


def test_heavy_items_within_tolerance(spark, data_dir):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_heavy_items(spark, data_dir))
    }
    for day, item_id, views, total_views in collect_sorted_rows(
        run_sql(data_dir, DAILY_ITEM_VIEWS)
    ):
        if (day, item_id) in heavy_hitters:
            assert views >= 0.005 * total_views
            expected_views = pytest.approx(views, abs=0.002 * total_views)
            assert heavy_hitters.pop((day, item_id)) == (expected_views, total_views)
        else:
            assert views < 0.01 * total_views
    assert not heavy_hitters


def test_hourly_top_urls_within_tolerance(spark, data_dir):
    exact_by_window = defaultdict(dict)
    approx_by_window = defaultdict(list)
    for end, _, url, count, _ in collect_sorted_rows(
        run_sql(data_dir, HOURLY_URL_COUNTS)
    ):
        exact_by_window[end][url] = count
    for end, *entry in collect_sorted_rows(approx_hot_urls_stream(spark, data_dir)):
        approx_by_window[end].append(entry)
    assert approx_by_window.keys() == exact_by_window.keys()

    for end, counts in exact_by_window.items():
        total = sum(counts.values())
        ranks, urls, estimates, totals = zip(*approx_by_window[end])
        assert ranks == tuple(range(1, min(10, len(counts)) + 1)) and set(totals) == {
            total
        }
        assert list(estimates) == sorted(estimates, reverse=True) and len(
            set(urls)
        ) == len(urls)
        exact_counts = [counts.pop(url) for url in urls]
        assert estimates == pytest.approx(exact_counts, abs=0.002 * total)
        assert max(counts.values(), default=0) <= min(exact_counts) + 0.004 * total


def test_returns_top_ten_when_uniform_urls_hash_to_one_sketch(spark, tmp_path):
    urls_df = spark.range(160_000).select(concat(lit("/"), "id").alias("url"))
    urls = {
        row.url
        for row in urls_df.filter(xxhash64("url") % NUM_URL_SKETCHES == 0).collect()
    }
    data_dir = write_tables(
        tmp_path,
        access_lines=add_sequence_numbers(make_access_line(5, url) for url in urls),
    )
    _, ranks, top_urls, estimates, _ = zip(
        *collect_sorted_rows(approx_hot_urls_stream(spark, data_dir))
    )
    assert ranks == tuple(range(1, 11)) and len(urls.intersection(top_urls)) == 10
    assert max(estimates) <= 1 + 0.002 * len(urls)


def test_pay_delay_quantiles_within_tolerance(spark, data_dir):
    delays_by_day = dict(collect_sorted_rows(run_sql(data_dir, DAILY_PAY_DELAYS)))
    for day, num_paid, *estimates in collect_sorted_rows(
        approx_pay_delay_quantiles(spark, data_dir)
    ):
        delays = delays_by_day.pop(day)
        assert num_paid == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * num_paid)
            max_rank = math.ceil((quantile + 0.005) * num_paid)
            assert estimate in delays[max(min_rank - 1, 0) : max_rank]
    assert not delays_by_day
