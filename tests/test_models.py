"""Tests for ML models: holdout accuracy, data leakage, and valid output on edge-case data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, nvl, when

from shopsignal.functions.times import DAY, HOUR
from shopsignal.operators.learning import fit_blend
from shopsignal.plans.items.forecast import forecast_views, hot_item_view_forecast
from shopsignal.plans.items.views import TRAINING_CUTOFF, VIEW, load_item_events
from shopsignal.plans.logins.takeover import account_takeover_model, score_accounts
from shopsignal.plans.shoppers.cart_model import (
    cart_conversion_model,
    predict_cart_conversion,
)
from shopsignal.plans.shoppers.recommendations import (
    item_recommendations,
    recommend_items,
)
from shopsignal.plans.shoppers.segments import segment_shoppers, shopper_segments
from shopsignal.plans.shoppers.sql import CART_OUTCOMES
from shopsignal.plans.traffic.crawlers import (
    crawler_detection,
    hot_urls_without_crawlers,
)
from shopsignal.plans.traffic.sql import HOT_URLS
from shopsignal.sources.feeds import ACCOUNT_REVIEWS, BEHAVIOR_EVENTS, LOGIN_EVENTS
from tests.support.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.support.tables import make_access_line, add_sequence_numbers, write_tables

AFTER_CUTOFF = TRAINING_CUTOFF + DAY


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def collect_view_events(spark, data_dir) -> list[tuple]:
    return collect_sorted_rows(
        load_item_events(spark, data_dir, VIEW).select(
            "user_id", "item_id", "event_time"
        )
    )


def test_cart_conversion_labels_auc_and_calibration(spark, data_dir, sample_dir):
    seqs, labels, probabilities = zip(
        *collect_sorted_rows(cart_conversion_model(spark, data_dir))
    )
    carts = collect_sorted_rows(run_sql(data_dir, CART_OUTCOMES))
    expected = [
        (cart[0], cart[4] == "bought") for cart in carts if cart[3] >= TRAINING_CUTOFF
    ]
    assert list(zip(seqs, labels)) == expected
    assert all(0 <= probability <= 1 for probability in probabilities)
    if data_dir == sample_dir:
        assert area_under_curve(labels, probabilities) > 0.65
        assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.05)


def test_cart_predictions_do_not_leak_future_events(spark, sample_dir):
    events_df = BEHAVIOR_EVENTS.load(spark, sample_dir)
    full, truncated = (
        dict(
            collect_sorted_rows(
                predict_cart_conversion(df, TRAINING_CUTOFF).drop("bought")
            )
        )
        for df in (events_df, events_df.where(col("event_time") < AFTER_CUTOFF))
    )
    assert truncated and truncated == pytest.approx(
        {seq: full[seq] for seq in truncated}
    )


def test_forecasts_outperform_previous_hour_and_day_baselines(
    spark, data_dir, sample_dir
):
    views = collect_view_events(spark, data_dir)
    train_counts = Counter(item for _, item, time in views if time < TRAINING_CUTOFF)
    top_items = sorted(train_counts, key=lambda item: (-train_counts[item], item))[:100]
    hourly_counts = Counter((item, time - time % HOUR) for _, item, time in views)
    hours = range(TRAINING_CUTOFF, TRAINING_CUTOFF + 3 * DAY, HOUR)

    rows = collect_sorted_rows(hot_item_view_forecast(spark, data_dir))
    expected = [
        (item, hour, hourly_counts[item, hour])
        for item in sorted(top_items)
        for hour in hours
    ]
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] < np.inf for row in rows)
    if data_dir == sample_dir:
        squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
        for lag in (HOUR, DAY):
            assert squared_error < sum(
                (n - hourly_counts[item, hour - lag]) ** 2 for item, hour, n in expected
            )


def test_forecasts_do_not_leak_target_hour(spark, sample_dir):
    views_df = load_item_events(spark, sample_dir, VIEW)
    full, truncated = (
        [
            row[3]
            for row in collect_sorted_rows(forecast_views(df, TRAINING_CUTOFF))
            if row[1] <= AFTER_CUTOFF
        ]
        for df in (views_df, views_df.where(col("event_time") < AFTER_CUTOFF))
    )
    assert truncated == pytest.approx(full)


def test_forecast_uses_old_views_and_is_robust_to_outlier_timestamp(spark):
    def get_forecast(*older_times: int) -> float:
        # Synthetic data: one item viewed every ten minutes for three days.
        times = [*range(TRAINING_CUTOFF - 3 * DAY, TRAINING_CUTOFF, 600), *older_times]
        views_df = BEHAVIOR_EVENTS.from_rows(
            spark, [(1, 7, 1, VIEW, time) for time in times]
        )
        return forecast_views(views_df, TRAINING_CUTOFF, hours=1).first().forecast

    baseline = get_forecast()
    assert baseline == pytest.approx(6, rel=0.02)
    assert get_forecast(*[TRAINING_CUTOFF - 60 * DAY] * 300) > 1.5 * baseline
    assert get_forecast(TRAINING_CUTOFF - 24 * 365 * DAY) == pytest.approx(
        baseline, rel=0.01
    )


@pytest.mark.parametrize("rows, first_weight", [(0, 0.5), (10, 0.75), (9990, 0.9995)])
def test_blend_weights_shift_from_uniform_prior_with_sample_size(
    spark, rows, first_weight
):
    train_df = spark.range(rows).withColumn("seen", lit(1))
    blend = fit_blend(
        train_df, {"good": lit(1.0), "silent": lit(0.0)}, "seen", lit(1.0)
    )
    assert blend.weights == pytest.approx({"good": first_weight, "silent": 0.5})


def test_recommendations_use_all_viewed_categories(spark):
    # Synthetic data: items 40 and 50 are equally popular, but shopper 1 only viewed 40's category.
    interactions = [(1, item) for item in (11, 12, 21, 22, 31, 32, 41)] + [
        (2, 40),
        (2, 50),
        (3, 51),
    ]
    views = [(user, item, item // 10, VIEW, 0) for user, item in interactions]
    recommendations_df = recommend_items(BEHAVIOR_EVENTS.from_rows(spark, views)).where(
        "user_id = 1"
    )
    scores = dict(recommendations_df.select("item_id", "score").collect())
    assert scores[40] > scores[50]


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for user, item, time in collect_view_events(spark, data_dir):
        if user is not None:
            (train_items if time < TRAINING_CUTOFF else holdout_items)[user].add(item)
    viewer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    recommendations_by_user = defaultdict(list)
    for user, *entry in collect_sorted_rows(item_recommendations(spark, data_dir)):
        recommendations_by_user[user].append(entry)

    hits = baseline_hits = 0
    for user, items in train_items.items():
        candidates = [item for item in popular_items if item not in items]
        ranks, recommended_items, scores = zip(*recommendations_by_user.pop(user))
        assert ranks == tuple(range(1, len(candidates[:10]) + 1))
        assert len(set(recommended_items) & set(candidates)) == len(recommended_items)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(holdout_items[user] & set(recommended_items))
        baseline_hits += len(holdout_items[user] & set(candidates[:10]))
    assert not recommendations_by_user
    if data_dir == sample_dir:
        assert hits > 1.5 * baseline_hits


def test_takeover_model_scores_all_accounts_with_high_holdout_auc(
    spark, data_dir, sample_dir
):
    rows = collect_sorted_rows(account_takeover_model(spark, data_dir))
    users = collect_sorted_rows(
        LOGIN_EVENTS.load(spark, data_dir).select("user_id").dropna().distinct()
    )
    labels_by_user = defaultdict(list)
    for _, user, review_label in collect_sorted_rows(
        ACCOUNT_REVIEWS.load(spark, data_dir).dropna()
    ):
        labels_by_user[user].append(review_label)
    expected = [
        (user, max(labels_by_user[user], default=None), user % 3 == 0)
        for (user,) in users
    ]
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] <= 1 for row in rows)
    if data_dir == sample_dir:
        labeled_scores = [
            (label, risk)
            for _, label, is_holdout, risk in rows
            if is_holdout and label is not None
        ]
        assert area_under_curve(*zip(*labeled_scores)) > 0.85


def test_holdout_labels_do_not_affect_risk_scores(spark, sample_dir):
    logins_df = LOGIN_EVENTS.load(spark, sample_dir)
    reviews_df = ACCOUNT_REVIEWS.load(spark, sample_dir)
    flipped_label = when(col("user_id") % 3 == 0, 1 - col("compromised"))
    original_scores, flipped_scores = (
        dict(
            collect_sorted_rows(score_accounts(logins_df, df).select("user_id", "risk"))
        )
        for df in (
            reviews_df,
            reviews_df.withColumn("compromised", nvl(flipped_label, "compromised")),
        )
    )
    assert original_scores == flipped_scores


def test_shopper_clustering_converges(spark, data_dir):
    shoppers_pdf = pd.DataFrame(
        collect_sorted_rows(shopper_segments(spark, data_dir))
    ).set_index(0)
    events_df = BEHAVIOR_EVENTS.load(spark, data_dir).dropna(subset="user_id")
    counts_df = (
        events_df.groupBy("user_id")
        .pivot("behavior", ["pv", "cart", "fav", "buy"])
        .count()
    )
    assert list(shoppers_pdf.loc[:, :4].itertuples(name=None)) == collect_sorted_rows(
        counts_df.fillna(0)
    )

    points = np.log1p(shoppers_pdf.loc[:, :4].to_numpy())
    segments = shoppers_pdf[5].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert distances.min(axis=1).sum() <= 0.4 * points.var(axis=0).sum() * len(points)


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    events_df = BEHAVIOR_EVENTS.from_rows(
        spark, [(user, 1, 1, "pv", 0) for user in (1, 2, 3, 3)]
    )
    segments_df = segment_shoppers(events_df).select("user_id", "segment")
    assert collect_sorted_rows(segments_df) == [(1, 0), (2, 0), (3, 1)]


def test_crawler_detection_flags_bots_but_not_humans_or_shared_gateway(spark, tmp_path):
    # Synthetic log: human visitors, a catalog crawler and a brute-force login script.
    rng = random.Random(4)
    human_lines = []
    for visitor in range(400):
        ip = f"10.0.0.{visitor}" if visitor % 3 else "gateway"
        time = rng.randrange(4 * HOUR)
        for _ in range(rng.randint(1, 9)):
            time += rng.randint(3, 90)
            human_lines.append(
                make_access_line(time, f"/p/{int(rng.paretovariate(0.7))}", ip)
            )
            human_lines += [make_access_line(time, "/static/shop.css", ip)] * (
                rng.random() < 0.3
            )
    crawler_lines = [
        make_access_line(n // 10 * 300 + n % 10, f"/p/{1000 + n}", "crawler")
        for n in range(400)
    ]
    script_lines = [
        make_access_line(500 + second, "/login", "script", "POST")
        for second in range(30)
    ]
    all_traffic_dir = write_tables(
        tmp_path / "all",
        access_lines=add_sequence_numbers(human_lines + crawler_lines + script_lines),
    )
    human_traffic_dir = write_tables(
        tmp_path / "people", access_lines=add_sequence_numbers(human_lines)
    )

    bots_df = crawler_detection(spark, all_traffic_dir).where("automated")
    assert collect_sorted_rows(bots_df.select("ip", "requests")) == [
        ("crawler", 400),
        ("script", 30),
    ]
    assert_matches_sql(
        hot_urls_without_crawlers(spark, all_traffic_dir), human_traffic_dir, HOT_URLS
    )


def test_crawler_detection_classifies_all_edge_case_clients(spark, awkward_dir):
    clients = collect_sorted_rows(crawler_detection(spark, awkward_dir))
    assert len(clients) == 4 and not any(None in client for client in clients)
