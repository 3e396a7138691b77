"""DuckDB SQL equivalents of the shopper queries."""

from shopsignal.plans.sql import sliding_windows_sql

TIMED_EVENTS = "SELECT * FROM behavior_events WHERE event_time IS NOT NULL"
SHOPPER_EVENTS = f"{TIMED_EVENTS} AND user_id IS NOT NULL AND item_id IS NOT NULL"

BEHAVIOR_CTES = f"""
WITH views AS ({SHOPPER_EVENTS} AND behavior = 'pv'),
  carts AS ({SHOPPER_EVENTS} AND behavior = 'cart'),
  buys AS ({SHOPPER_EVENTS} AND behavior = 'buy')"""


def _follows_condition_sql(later: str, earlier: str) -> str:
    return f"""{later}.user_id = {earlier}.user_id AND {later}.item_id = {earlier}.item_id
  AND ({later}.event_time, {later}.seq) > ({earlier}.event_time, {earlier}.seq)"""


CART_OUTCOMES = f"""{BEHAVIOR_CTES}
SELECT c.seq AS cart_seq, c.user_id, c.item_id, c.event_time AS cart_time,
  CASE WHEN count(b.seq) > 0 THEN 'bought' ELSE 'abandoned' END AS outcome,
  min(b.event_time) AS buy_time
FROM carts c LEFT JOIN buys b ON {_follows_condition_sql("b", "c")} AND b.event_time < c.event_time + 3600
GROUP BY ALL"""

FUNNEL = f"""{BEHAVIOR_CTES}
SELECT v.item_id, count(DISTINCT v.user_id) AS viewers, count(DISTINCT c.user_id) AS carters,
  count(DISTINCT b.user_id) AS buyers
FROM views v
LEFT JOIN carts c ON {_follows_condition_sql("c", "v")} AND c.event_time < v.event_time + 3600
LEFT JOIN buys b ON {_follows_condition_sql("b", "c")} AND b.event_time < v.event_time + 3600
GROUP BY v.item_id"""

PURCHASE_ATTRIBUTION = f"""{BEHAVIOR_CTES}
SELECT b.seq AS buy_seq, b.user_id, b.item_id, count(v.seq) AS views,
  last(v.seq ORDER BY v.event_time, v.seq) AS view_seq,
  min(b.event_time - v.event_time) AS seconds_since_view
FROM buys b LEFT JOIN views v ON {_follows_condition_sql("b", "v")} AND b.event_time < v.event_time + 86400
GROUP BY b.seq, b.user_id, b.item_id"""

VISITS = f"""
WITH spaced AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq) AS gap
  FROM ({TIMED_EVENTS}) WHERE user_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY user_id ORDER BY event_time, seq)
    AS visit
  FROM spaced
)
SELECT user_id, min(event_time) AS start_time, max(event_time) AS end_time,
  count(*) AS event_count, count(*) FILTER (WHERE behavior = 'pv') AS views,
  count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit"""

NEXT_VIEWED_ITEMS = f"""
WITH steps AS (
  SELECT user_id, item_id, lead(item_id) OVER shopper AS next_item_id
  FROM ({SHOPPER_EVENTS}) WHERE behavior = 'pv'
  WINDOW shopper AS (PARTITION BY user_id ORDER BY event_time, seq)
  QUALIFY next_item_id <> item_id AND lead(event_time) OVER shopper - event_time < 1800
)
SELECT item_id,
  row_number() OVER (PARTITION BY item_id ORDER BY users DESC, next_item_id)::INTEGER AS rank,
  next_item_id, users
FROM (SELECT item_id, next_item_id, count(DISTINCT user_id) AS users FROM steps GROUP BY ALL)
QUALIFY rank <= 3"""

TRAFFIC_ROLLUP = f"""
SELECT CASE WHEN clock_hour IS NOT NULL THEN 'hour' WHEN clock_day IS NOT NULL THEN 'day'
    ELSE 'all' END AS grain,
  coalesce(clock_hour, clock_day, 'all') AS period,
  count(*) FILTER (WHERE behavior = 'pv') AS views,
  count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
  count(*) FILTER (WHERE behavior = 'buy') AS buys,
  count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM (
  SELECT *, strftime(make_timestamp(event_time * 1000000), '%Y-%m-%d %H') AS clock_hour,
    left(clock_hour, 10) AS clock_day
  FROM ({TIMED_EVENTS}) WHERE behavior IN ('pv', 'buy')
)
GROUP BY ROLLUP (clock_day, clock_hour)"""

SHOPPER_VIEWS = f"{TIMED_EVENTS} AND user_id IS NOT NULL AND behavior = 'pv'"

WINDOW_VIEWERS = f"""
SELECT window_end, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM ({sliding_windows_sql(SHOPPER_VIEWS, 3600, 300)}) GROUP BY window_end"""

CATEGORY_REACH = f"""
SELECT category_id, DATE '1970-01-01' + (event_time // 86400 + days_later)::INTEGER AS event_date,
  count(DISTINCT user_id) FILTER (WHERE days_later = 0) AS day_viewers,
  count(DISTINCT user_id) AS week_viewers
FROM (SELECT *, unnest(range(7)) AS days_later FROM ({SHOPPER_VIEWS}))
WHERE category_id IS NOT NULL GROUP BY ALL HAVING day_viewers > 0"""

FREQUENT_SETS = f"""
WITH RECURSIVE contents AS MATERIALIZED (
  SELECT DISTINCT user_id, event_time // 86400 AS bought_on, item_id
  FROM ({SHOPPER_EVENTS}) WHERE behavior = 'buy'
), sets AS (
  SELECT user_id, bought_on, [item_id] AS items, 0::BIGINT AS baskets FROM contents
  UNION ALL
  SELECT user_id, bought_on, list_append(items, item_id),
    count(*) OVER (PARTITION BY items, item_id) AS support
  FROM sets JOIN contents USING (user_id, bought_on) WHERE item_id > items[-1]
  QUALIFY support >= 3
    AND support * 1000 >= (SELECT count(DISTINCT (user_id, bought_on)) FROM contents)
)
SELECT DISTINCT array_to_string(items, ',') AS item_ids, len(items)::INTEGER AS set_size, baskets
FROM sets WHERE len(items) >= 2"""

RETENTION_COHORTS = """
WITH active AS (
  SELECT DISTINCT user_id, make_timestamp(event_time * 1000000)::DATE AS day
  FROM behavior_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), cohorts AS (
  SELECT user_id, min(day) AS cohort_date, count(*) OVER (PARTITION BY min(day)) AS cohort_users
  FROM active GROUP BY user_id
)
SELECT cohort_date, (day - cohort_date)::INTEGER AS days_since, cohort_users,
  count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) GROUP BY cohort_date, day, cohort_users"""
