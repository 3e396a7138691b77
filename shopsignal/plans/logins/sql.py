"""DuckDB SQL equivalents of the login queries over the source tables."""

from shopsignal.plans.ingest.sql import REQUESTS
from shopsignal.plans.sql import sliding_windows_sql, top_per_window_sql

LOGINS = (
    "SELECT * FROM login_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL"
)
FAILURES = f"{LOGINS} AND event_type = 'fail'"
BY_USER = "WINDOW account AS (PARTITION BY user_id ORDER BY event_time, seq)"


def _burst_members_sql(gap: int) -> str:
    return f"""
SELECT seq, user_id, ip, event_time, anchor_time, count(*) OVER burst AS failures,
  first_value(seq) OVER (burst ORDER BY event_time, seq) AS alert_seq
FROM (
  SELECT *, min(event_time) OVER (PARTITION BY user_id ORDER BY event_time RANGE {gap} PRECEDING)
    AS anchor_time
  FROM ({FAILURES})
)
WINDOW burst AS (PARTITION BY user_id, anchor_time)
QUALIFY failures >= 2"""


def _failure_pairs_sql(within: int) -> str:
    return f"""
SELECT user_id, seq AS first_seq, ip AS first_ip, event_time AS first_time,
  lead(seq) OVER account AS next_seq, lead(ip) OVER account AS next_ip,
  lead(event_time) OVER account AS next_time
FROM ({LOGINS}) {BY_USER}
QUALIFY event_type = 'fail' AND lead(event_type) OVER account = 'fail'
  AND next_time - first_time < {within}"""


BURST_MEMBERS = _burst_members_sql(2)
FAILURE_PAIRS = _failure_pairs_sql(2)

BURST_ALERTS = f"""
SELECT user_id, ip, 'fail' AS event_type, event_time FROM ({BURST_MEMBERS}) WHERE seq = alert_seq"""

PAIR_ALERTS = f"SELECT user_id, first_ip, 'fail' AS event_type FROM ({FAILURE_PAIRS})"

TIMED_ALERTS = (
    f"SELECT user_id, next_seq AS seq, next_time AS event_time FROM ({FAILURE_PAIRS})"
)

GUESSED_PASSWORDS = f"""
SELECT seq, user_id, ip, event_time, lag(event_time, 3) OVER account AS first_fail_time
FROM ({LOGINS}) {BY_USER}
QUALIFY event_type = 'success' AND event_time - first_fail_time < 60
  AND lag(event_type, 1) OVER account = 'fail' AND lag(event_type, 2) OVER account = 'fail'
  AND lag(event_type, 3) OVER account = 'fail'"""

FAILURE_RUNS = f"""
WITH marked AS (
  SELECT *, event_type = 'fail' AND lag(event_type) OVER account = 'fail'
    AND event_time - lag(event_time) OVER account < 2 AS continues
  FROM ({LOGINS}) {BY_USER}
), numbered AS (
  SELECT *, sum(CASE WHEN continues THEN 0 ELSE 1 END) OVER account AS run FROM marked {BY_USER}
)
SELECT user_id, first(seq ORDER BY event_time, seq) AS first_seq, min(event_time) AS start_time,
  max(event_time) AS end_time, count(*) AS failures, count(DISTINCT ip) AS ips
FROM numbered GROUP BY user_id, run HAVING count(*) >= 2"""


def _detector_comparison_sql(bound: int) -> str:
    return f"""(
WITH pairs AS ({_failure_pairs_sql(bound)}),
  bursts AS (SELECT * FROM ({_burst_members_sql(bound)}) WHERE seq = alert_seq)
SELECT {bound} AS bound_seconds,
  (SELECT count(*) FROM pairs) AS pair_alerts, (SELECT count(*) FROM bursts) AS burst_alerts,
  (SELECT count(DISTINCT user_id) FROM pairs) AS pair_users,
  (SELECT count(DISTINCT user_id) FROM bursts) AS burst_users,
  (SELECT count(DISTINCT user_id) FROM pairs SEMI JOIN bursts USING (user_id)) AS both_users
)"""


DETECTOR_COMPARISON = " UNION ALL ".join(
    map(_detector_comparison_sql, (1, 2, 5, 10, 60))
)

NOTIFICATIONS = f"""
WITH RECURSIVE alerts AS MATERIALIZED ({TIMED_ALERTS}), notified AS (
  SELECT user_id, min(event_time) AS alert_time FROM alerts GROUP BY user_id
  UNION ALL
  SELECT user_id, min(event_time) FROM notified JOIN alerts USING (user_id)
  WHERE event_time >= alert_time + 900 GROUP BY user_id
)
SELECT user_id, first(seq ORDER BY event_time, seq) AS alert_seq, alert_time,
  count(*) - 1 AS suppressed
FROM notified JOIN alerts USING (user_id)
WHERE event_time - alert_time BETWEEN 0 AND 899
GROUP BY user_id, alert_time"""

MOST_ALERTED_USERS = top_per_window_sql(
    sliding_windows_sql(TIMED_ALERTS, 3600, 300), "user_id"
)

SUSPECT_PURCHASES = f"""
SELECT b.seq, b.user_id, b.item_id, b.event_time, max(a.event_time) AS alert_time
FROM behavior_events b JOIN ({TIMED_ALERTS}) a USING (user_id)
WHERE b.behavior = 'buy' AND b.event_time - a.event_time BETWEEN 0 AND 86399
GROUP BY ALL"""

RECENT_FAILURE_COUNTS = f"""
SELECT seq, user_id,
  count(failure) OVER (
    PARTITION BY user_id ORDER BY event_time RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING
  ) AS user_failures,
  CASE WHEN ip <> '' THEN count(failure) OVER (
    PARTITION BY ip ORDER BY event_time RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING
  ) END AS ip_failures,
  event_time - max(CASE WHEN event_type = 'success' THEN event_time END) OVER (
    PARTITION BY user_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS seconds_since_success
FROM (SELECT *, CASE WHEN event_type = 'fail' THEN 1 END AS failure FROM ({LOGINS}))"""

SPRAYING_ADDRESSES = f"""
SELECT window_end, ip, count(DISTINCT user_id) AS users, count(*) AS failures
FROM ({sliding_windows_sql(FAILURES, 600, 60)}) WHERE ip <> '' GROUP BY ALL HAVING users >= 5"""

REQUESTS_AFTER_ALERTS = f"""
SELECT ip, count(*) AS requests, count(DISTINCT url) AS urls,
  make_timestamp(min(event_time) * 1000000) AS first_ts,
  make_timestamp(max(event_time) * 1000000) AS last_ts
FROM ({REQUESTS}) r
WHERE ip <> '' AND EXISTS (
  SELECT 1 FROM ({FAILURE_PAIRS}) a
  WHERE a.first_ip = r.ip AND r.event_time - a.next_time BETWEEN 0 AND 86399
)
GROUP BY ip"""

ATTACK_RINGS = f"""
WITH RECURSIVE links AS MATERIALIZED (
  SELECT DISTINCT user_id, nullif(ip, '') AS ip
  FROM (SELECT user_id, unnest([first_ip, next_ip]) AS ip FROM ({FAILURE_PAIRS}))
), reachable AS (
  SELECT user_id, user_id AS origin FROM links
  UNION
  SELECT b.user_id, r.origin
  FROM reachable r JOIN links a USING (user_id) JOIN links b ON a.ip = b.ip
  WHERE r.origin < b.user_id
), members AS (
  SELECT user_id, min(origin) AS ring_id FROM reachable GROUP BY user_id
), rings AS (
  SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT ip) AS ring_ips
  FROM members JOIN links USING (user_id) GROUP BY ring_id
)
SELECT user_id, ring_id, ring_users, ring_ips FROM members JOIN rings USING (ring_id)"""

NEW_ADDRESS_SIGN_INS = f"""
SELECT seq, user_id, ip, event_time, row_number() OVER account - 1 AS known_ips
FROM (
  {LOGINS} AND event_type = 'success' AND ip <> ''
  QUALIFY row_number() OVER (PARTITION BY user_id, ip ORDER BY event_time, seq) = 1
)
{BY_USER}
QUALIFY known_ips > 0"""
