"""Registry of shopper queries."""

from shopsignal.plans.shoppers import (
    audience,
    baskets,
    cart_model,
    journeys,
    live,
    recommendations,
    retention,
    segments,
)

QUERIES = (
    live.cart_abandonment_stream,
    live.shopper_sessions_stream,
    live.approx_window_viewers_stream,
    journeys.view_cart_buy_funnel,
    journeys.purchase_last_view,
    journeys.next_viewed_items,
    audience.shop_traffic_rollup,
    audience.approx_category_reach,
    retention.shopper_retention_cohorts,
    baskets.bought_together_sets,
    recommendations.item_recommendations,
    cart_model.cart_conversion_model,
    segments.shopper_segments,
)
