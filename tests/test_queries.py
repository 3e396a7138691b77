"""Compare each exact query with its DuckDB SQL. Edge-case tables use the large-data code paths."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopsignal.plans.catalog import QUERIES
from shopsignal.plans.ingest import sql as ingest
from shopsignal.plans.items import sql as items
from shopsignal.plans.logins import sql as logins
from shopsignal.plans.orders import sql as orders
from shopsignal.plans.shoppers import sql as shoppers
from shopsignal.plans.traffic import sql as traffic
from shopsignal.session import default_settings
from tests.support.compare import assert_matches_sql
from tests.support.settings import LARGE_DATA_CONF

REFERENCE_SQL = {
    "publish_behavior_lines": ingest.PUBLISHED_RECORDS,
    "ingest_behavior_lines": ingest.TYPED_BEHAVIOR_LINES,
    "ingest_access_lines": ingest.TYPED_ACCESS_LINES,
    "ingest_behavior_topic": ingest.LANDED_RECORDS,
    "malformed_line_quarantine": ingest.MALFORMED_LINES,
    "topic_delivery_audit": ingest.DELIVERY_AUDIT,
    "late_drop_report_stream": ingest.LATE_DELIVERIES,
    "event_feed_quality": ingest.FEED_QUALITY,
    "dedupe_behavior_stream": ingest.DISTINCT_BEHAVIOR_EVENTS,
    "feed_disorder_profile": ingest.OUT_OF_ORDER_PROFILE,
    "hot_items_job": items.HOT_ITEM_REPORTS_OF_TOPIC,
    "publish_and_rank_hot_items": items.HOT_ITEMS_OF_LINES,
    "hot_items_merge_new_lines": items.MERGED_HOT_ITEMS,
    "hot_items_backfill": items.HOT_ITEMS,
    "item_window_counts": items.ITEM_WINDOW_COUNTS,
    "hot_items_per_local_day": items.HOT_ITEMS_PER_LOCAL_DAY,
    "hot_items_by_viewers": items.HOT_ITEMS_BY_VIEWERS,
    "hot_items_per_category": items.HOT_ITEMS_PER_CATEGORY,
    "best_sellers_rolling_day": items.BEST_SELLERS,
    "hot_items_without_reloads": items.HOT_ITEMS_WITHOUT_RELOADS,
    "trending_items": items.TRENDING_ITEMS,
    "hot_item_rank_changes": items.RANK_CHANGES,
    "hot_item_streaks": items.STREAKS,
    "hot_item_conversion": items.HOT_ITEM_CONVERSION,
    "hot_urls_job": traffic.HOT_URL_REPORTS,
    "hot_urls_backfill": traffic.HOT_URLS,
    "url_window_counts_stream": traffic.URL_WINDOW_COUNTS,
    "late_access_requests": traffic.LATE_REQUESTS,
    "hot_urls_in_arrival_order": traffic.HOT_URLS_IN_ARRIVAL_ORDER,
    "top_client_ips": traffic.TOP_CLIENTS,
    "url_traffic_spikes": traffic.URL_SPIKES,
    "request_bursts_by_ip": traffic.REQUEST_BURSTS,
    "page_transitions": traffic.PAGE_TRANSITIONS,
    "page_click_depth": traffic.CLICK_DEPTHS,
    "login_fail_burst_job": logins.BURST_ALERTS,
    "login_fail_pair_job": logins.PAIR_ALERTS,
    "login_fail_bursts_backfill": logins.BURST_MEMBERS,
    "login_fail_pairs_backfill": logins.FAILURE_PAIRS,
    "login_fail_runs": logins.FAILURE_RUNS,
    "success_after_failures_stream": logins.GUESSED_PASSWORDS,
    "new_address_sign_ins_stream": logins.NEW_ADDRESS_SIGN_INS,
    "password_spray_ips": logins.SPRAYING_ADDRESSES,
    "login_detector_comparison": logins.DETECTOR_COMPARISON,
    "login_alert_cooldown_stream": logins.NOTIFICATIONS,
    "top_alerted_users_stream": logins.MOST_ALERTED_USERS,
    "purchases_after_login_alert_stream": logins.SUSPECT_PURCHASES,
    "requests_from_alerted_ips": logins.REQUESTS_AFTER_ALERTS,
    "login_recent_failure_counts": logins.RECENT_FAILURE_COUNTS,
    "login_attack_rings": logins.ATTACK_RINGS,
    "order_timeout_job": orders.OUTCOME_LABELS,
    "order_status_upsert": orders.ORDER_STATUS,
    "order_outcomes_daily_carryover": orders.DAILY_BALANCE,
    "order_outcomes_backfill": orders.ORDER_OUTCOMES,
    "order_outcomes_in_arrival_order": orders.OUTCOMES_IN_ARRIVAL_ORDER,
    "unmatched_payments": orders.UNMATCHED_PAYMENTS,
    "order_timeout_rate": orders.TIMEOUT_RATE,
    "payment_outages": orders.PAYMENT_OUTAGES,
    "open_order_backlog": orders.BACKLOG,
    "cart_abandonment_stream": shoppers.CART_OUTCOMES,
    "view_cart_buy_funnel": shoppers.FUNNEL,
    "purchase_last_view": shoppers.PURCHASE_ATTRIBUTION,
    "shopper_sessions_stream": shoppers.VISITS,
    "next_viewed_items": shoppers.NEXT_VIEWED_ITEMS,
    "shop_traffic_rollup": shoppers.TRAFFIC_ROLLUP,
    "shopper_retention_cohorts": shoppers.RETENTION_COHORTS,
    "bought_together_sets": shoppers.FREQUENT_SETS,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since planning dominates on small tables."""

    def run_query(name: str, data_dir: str, settings: dict):
        session = spark.newSession()
        with default_settings(session, settings):
            return QUERIES[name](session, data_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        test.callspec.params for test in selected_tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(case["tables"]),
            LARGE_DATA_CONF if case["tables"] == "awkward_dir" else {},
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, tables, name):
    data_dir = request.getfixturevalue(tables)
    row_count = assert_matches_sql(
        results[name, tables].result(), data_dir, REFERENCE_SQL[name]
    )
    assert row_count > 0 or tables == "empty_dir"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_approximate_queries_and_models_return_no_rows_for_empty_input(
    results, tables, name
):
    assert results[name, tables].result().num_rows == 0
