"""DuckDB SQL equivalents of the item ranking queries."""

from shopsignal.plans.ingest.sql import LINE_EVENTS, TOPIC_EVENTS
from shopsignal.plans.sql import (
    sliding_windows_sql,
    ranking_reports_sql,
    top_per_window_sql,
)

ITEM_EVENTS = (
    "SELECT * FROM behavior_events WHERE item_id IS NOT NULL AND event_time IS NOT NULL"
)
VIEWS = f"{ITEM_EVENTS} AND behavior = 'pv'"
LINE_VIEWS = f"{LINE_EVENTS} AND behavior = 'pv'"
HOURLY_VIEWS = sliding_windows_sql(VIEWS, 3600, 300)

HOT_ITEMS = top_per_window_sql(HOURLY_VIEWS, "item_id")

HOT_ITEMS_OF_LINES = top_per_window_sql(
    sliding_windows_sql(LINE_VIEWS, 3600, 300), "item_id"
)

HOT_ITEM_REPORTS_OF_TOPIC = ranking_reports_sql(
    top_per_window_sql(
        sliding_windows_sql(f"{TOPIC_EVENTS} AND behavior = 'pv'", 3600, 300), "item_id"
    ),
    "item_id",
    "商品 ID",
    "浏览量",
)

ITEM_WINDOW_COUNTS = f"""
SELECT window_end, item_id, count(*) AS cnt FROM ({HOURLY_VIEWS}) GROUP BY ALL"""

OLD_AND_NEW_VIEWS = f"""
SELECT item_id, event_time, false AS is_new FROM ({VIEWS})
UNION ALL SELECT item_id, event_time, true FROM ({LINE_VIEWS})"""

MERGED_HOT_ITEMS = f"""
SELECT window_end,
  row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::INTEGER AS rank,
  item_id, cnt, added
FROM (
  SELECT window_end, item_id, count(*) AS cnt, count(*) FILTER (WHERE is_new) AS added
  FROM ({sliding_windows_sql(OLD_AND_NEW_VIEWS, 3600, 300)}) GROUP BY ALL
)
QUALIFY rank <= 3 AND max(added) OVER (PARTITION BY window_end) > 0"""

HOT_ITEMS_PER_LOCAL_DAY = f"""
SELECT local_date,
  row_number() OVER (PARTITION BY local_date ORDER BY cnt DESC, item_id)::INTEGER AS rank,
  item_id, cnt, cnt / sum(cnt) OVER (PARTITION BY local_date) AS share
FROM (
  SELECT make_timestamp((event_time + 8 * 3600) * 1000000)::DATE AS local_date, item_id,
    count(*) AS cnt
  FROM ({VIEWS}) GROUP BY ALL
)
QUALIFY rank <= 10"""

DAILY_ITEM_VIEWS = f"""
SELECT *, (sum(views) OVER (PARTITION BY event_date))::BIGINT AS day_views
FROM (
  SELECT make_timestamp(event_time * 1000000)::DATE AS event_date, item_id, count(*) AS views
  FROM ({VIEWS}) GROUP BY ALL
)"""

HOT_ITEMS_BY_VIEWERS = f"""
SELECT window_end,
  row_number() OVER (PARTITION BY window_end ORDER BY viewers DESC, item_id)::INTEGER AS rank,
  item_id, viewers, views
FROM (
  SELECT window_end, item_id, count(DISTINCT user_id) AS viewers, count(*) AS views
  FROM ({HOURLY_VIEWS}) WHERE user_id IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 3"""

HOT_ITEMS_PER_CATEGORY = f"""
SELECT window_end, category_id,
  row_number() OVER (category ORDER BY cnt DESC, item_id)::INTEGER AS rank,
  item_id, cnt, (sum(cnt) OVER category)::BIGINT AS category_views
FROM (
  SELECT window_end, category_id, item_id, count(*) AS cnt
  FROM ({HOURLY_VIEWS}) WHERE category_id IS NOT NULL GROUP BY ALL
)
WINDOW category AS (PARTITION BY window_end, category_id)
QUALIFY rank <= 3"""

BEST_SELLERS = top_per_window_sql(
    sliding_windows_sql(f"{ITEM_EVENTS} AND behavior = 'buy'", 86400, 300),
    "item_id",
    top=10,
)

VIEWS_WITH_RELOADS = f"""
SELECT item_id, event_time, user_id IS NOT NULL AND coalesce(
    event_time - lag(event_time) OVER (PARTITION BY user_id, item_id ORDER BY event_time, seq) < 2,
    false
  ) AS is_reload
FROM ({VIEWS})"""

HOT_ITEMS_WITHOUT_RELOADS = f"""
SELECT window_end,
  row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::INTEGER AS rank,
  item_id, cnt, reloads
FROM (
  SELECT window_end, item_id, count(*) FILTER (WHERE NOT is_reload) AS cnt,
    count(*) FILTER (WHERE is_reload) AS reloads
  FROM ({sliding_windows_sql(VIEWS_WITH_RELOADS, 3600, 300)}) GROUP BY ALL
)
WHERE cnt > 0
QUALIFY rank <= 3"""

TRENDING_ITEMS = f"""
WITH counts AS ({ITEM_WINDOW_COUNTS}), compared AS (
  SELECT c.window_end, c.item_id, c.cnt, coalesce(p.cnt, 0) AS previous_cnt,
    c.cnt - coalesce(p.cnt, 0) AS growth
  FROM counts c
  LEFT JOIN counts p ON p.item_id = c.item_id AND p.window_end = c.window_end - INTERVAL 1 HOUR
)
SELECT window_end,
  row_number() OVER (PARTITION BY window_end ORDER BY growth DESC, item_id)::INTEGER AS rank,
  item_id, cnt, previous_cnt, growth
FROM compared WHERE growth > 0
QUALIFY rank <= 3"""

RANK_CHANGES = f"""
WITH ranking AS ({HOT_ITEMS}), earlier AS (
  SELECT window_end + INTERVAL 5 MINUTE AS window_end, item_id, rank AS previous_rank FROM ranking
)
SELECT window_end, item_id, previous_rank, rank,
  CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left' ELSE 'moved' END
    AS movement
FROM ranking FULL JOIN earlier USING (window_end, item_id)
WHERE rank IS DISTINCT FROM previous_rank"""

STREAKS = f"""
WITH marked AS (
  SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
    IS DISTINCT FROM window_end - INTERVAL 5 MINUTE AS starts
  FROM ({HOT_ITEMS})
), numbered AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
  FROM marked
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
  count(*) AS window_count, min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM numbered GROUP BY item_id, streak"""

HOT_ITEM_CONVERSION = f"""
WITH sales AS (
  SELECT window_end, item_id, count(*) FILTER (WHERE behavior = 'cart') AS carts,
    count(*) FILTER (WHERE behavior = 'buy') AS buys
  FROM ({sliding_windows_sql(ITEM_EVENTS, 3600, 300)}) GROUP BY ALL
)
SELECT h.window_end, h.rank, h.item_id, h.cnt AS views, s.carts, s.buys,
  coalesce(n.buys, 0) AS next_hour_buys, s.buys / h.cnt AS buy_rate
FROM ({HOT_ITEMS}) h
JOIN sales s ON s.item_id = h.item_id AND s.window_end = h.window_end
LEFT JOIN sales n ON n.item_id = h.item_id AND n.window_end = h.window_end + INTERVAL 1 HOUR"""
