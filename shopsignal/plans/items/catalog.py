"""Registry of the item queries."""

from shopsignal.plans.items import forecast, heavy, history, live, movements, rankings

QUERIES = (
    live.hot_items_job,
    live.publish_and_rank_hot_items,
    history.hot_items_merge_new_lines,
    history.hot_items_backfill,
    history.item_window_counts,
    rankings.hot_items_per_local_day,
    rankings.hot_items_by_viewers,
    rankings.hot_items_per_category,
    rankings.best_sellers_rolling_day,
    rankings.hot_items_without_reloads,
    movements.trending_items,
    movements.hot_item_rank_changes,
    movements.hot_item_streaks,
    movements.hot_item_conversion,
    heavy.approx_heavy_items,
    forecast.hot_item_view_forecast,
)
