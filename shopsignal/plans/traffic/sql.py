"""DuckDB SQL equivalents of the access log queries, run against the shop's tables."""

from shopsignal.plans.ingest.sql import REQUESTS
from shopsignal.plans.sql import (
    sliding_windows_sql,
    ranking_reports_sql,
    top_per_window_sql,
)

GET_REQUESTS = f"SELECT seq, ip, url, event_time FROM ({REQUESTS}) WHERE method = 'GET'"

HOT_URLS = top_per_window_sql(sliding_windows_sql(GET_REQUESTS, 60, 5), "url")

HOT_URL_REPORTS = ranking_reports_sql(HOT_URLS, "url", "URL", "流量")

URL_WINDOW_COUNTS = f"""
SELECT window_end, url, count(*) AS cnt FROM ({sliding_windows_sql(GET_REQUESTS, 60, 5)}) GROUP BY ALL"""

HOURLY_URL_COUNTS = f"""
SELECT window_end,
  row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url)::INTEGER AS rank,
  url, count(*) AS est_cnt, (sum(count(*)) OVER (PARTITION BY window_end))::BIGINT AS requests
FROM ({sliding_windows_sql(GET_REQUESTS, 3600, 3600)}) GROUP BY window_end, url"""

WATERMARKED_GETS = f"""
SELECT seq, url, event_time,
  max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10
    AS watermark
FROM ({REQUESTS})
QUALIFY method = 'GET'"""

LATE_REQUESTS = f"""
SELECT seq, url, make_timestamp(event_time * 1000000) AS ts, watermark - event_time AS seconds_late,
  (count(*) FILTER (WHERE end_second <= watermark))::INTEGER AS missed_windows
FROM ({sliding_windows_sql(WATERMARKED_GETS, 60, 5)})
WHERE event_time < watermark
GROUP BY ALL"""

HOT_URLS_IN_ARRIVAL_ORDER = top_per_window_sql(
    f"{sliding_windows_sql(WATERMARKED_GETS, 60, 5)} WHERE watermark IS NULL OR end_second > watermark",
    "url",
)

TOP_CLIENTS = f"""
SELECT window_end,
  row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, ip)::INTEGER AS rank,
  ip, cnt, urls, cnt / sum(cnt) OVER (PARTITION BY window_end) AS share
FROM (
  SELECT window_end, ip, count(*) AS cnt, count(DISTINCT url) AS urls
  FROM ({sliding_windows_sql(REQUESTS, 60, 5)}) GROUP BY ALL
)
QUALIFY rank <= 3"""

URL_SPIKES = f"""
WITH per_minute AS (
  SELECT event_time // 60 AS number, url, count(*) AS cnt FROM ({GET_REQUESTS}) GROUP BY ALL
)
SELECT make_timestamp(number * 60000000) AS minute_start, url, cnt, coalesce(
    sum(cnt) OVER (PARTITION BY url ORDER BY number RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING), 0
  )::BIGINT AS previous_cnt
FROM per_minute
QUALIFY cnt >= 5 AND 6 * cnt >= previous_cnt AND number >= min(number) OVER () + 30"""

REQUEST_BURSTS = f"""
WITH anchored AS (
  SELECT seq, ip, url, event_time,
    min(event_time) OVER (PARTITION BY ip ORDER BY event_time RANGE 2 PRECEDING) AS anchor_time
  FROM ({REQUESTS})
)
SELECT seq, ip, make_timestamp(event_time * 1000000) AS ts, url, count(*) OVER burst AS requests
FROM anchored
WINDOW burst AS (PARTITION BY ip, anchor_time)
QUALIFY requests >= 5 AND row_number() OVER (burst ORDER BY event_time, seq) = 1"""

PAGE_REQUESTS = f"""
SELECT seq, ip, event_time, split_part(url, '?', 1) AS page
FROM ({GET_REQUESTS}) WHERE NOT starts_with(url, '/static/')"""

PAGE_MOVES = f"""
SELECT lag(page) OVER client AS from_page, page AS to_page,
  event_time - lag(event_time) OVER client AS apart
FROM ({PAGE_REQUESTS})
WINDOW client AS (PARTITION BY ip ORDER BY event_time, seq)
QUALIFY from_page <> to_page AND apart < 1800"""

PAGE_TRANSITIONS = f"""
SELECT from_page, to_page, count(*) AS moves,
  count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share, avg(apart) AS mean_seconds
FROM ({PAGE_MOVES}) GROUP BY from_page, to_page"""

CLICK_DEPTHS = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT from_page, to_page FROM ({PAGE_MOVES})),
reached (page, depth) USING KEY (page) AS (
  SELECT '/', 0
  UNION ALL
  SELECT DISTINCT to_page, depth + 1 FROM reached JOIN links ON from_page = page
  WHERE to_page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, count(*) AS requests, depth
FROM ({PAGE_REQUESTS}) LEFT JOIN reached USING (page) GROUP BY ALL"""
