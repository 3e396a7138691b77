"""Registry of the traffic queries."""

from shopsignal.plans.traffic import clients, crawlers, lateness, live, navigation, urls

QUERIES = (
    live.hot_urls_job,
    live.url_window_counts_stream,
    live.approx_hot_urls_stream,
    urls.hot_urls_backfill,
    urls.url_traffic_spikes,
    lateness.late_access_requests,
    lateness.hot_urls_in_arrival_order,
    clients.top_client_ips,
    clients.request_bursts_by_ip,
    navigation.page_transitions,
    navigation.page_importance,
    navigation.page_click_depth,
    crawlers.crawler_detection,
    crawlers.hot_urls_without_crawlers,
)
