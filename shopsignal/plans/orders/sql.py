"""DuckDB SQL equivalents of the order queries."""

from shopsignal.plans.sql import sliding_windows_sql

ORDERS = (
    "SELECT * FROM order_events WHERE order_id IS NOT NULL AND event_time IS NOT NULL"
)

ORDER_OUTCOMES = f"""
WITH placed AS ({ORDERS})
SELECT c.seq AS create_seq, c.order_id, c.event_time AS create_time,
  first(p.seq ORDER BY p.event_time, p.seq) AS pay_seq,
  min(p.event_time) - c.event_time AS delay_seconds,
  CASE WHEN delay_seconds < 900 THEN 'success' ELSE 'timeout' END AS outcome
FROM placed c
LEFT JOIN (SELECT * FROM placed WHERE event_type = 'pay') p
  ON p.order_id = c.order_id AND (p.event_time, p.seq) > (c.event_time, c.seq)
WHERE c.event_type = 'create'
GROUP BY c.seq, c.order_id, c.event_time"""

OUTCOME_LABELS = f"SELECT order_id, outcome FROM ({ORDER_OUTCOMES})"

SETTLED_CREATES = f"""
SELECT *, create_time + CASE WHEN outcome = 'success' THEN delay_seconds ELSE 900 END AS settle_time
FROM ({ORDER_OUTCOMES})"""

ORDER_STATUS = f"""
SELECT order_id, count(*) AS event_count,
  min(event_time) FILTER (WHERE event_type = 'create') AS first_create_time,
  min(event_time) FILTER (WHERE event_type = 'pay') AS first_pay_time,
  list(event_type ORDER BY event_time, seq)[-1] AS last_event_type,
  max(event_time) AS last_event_time
FROM ({ORDERS}) GROUP BY order_id"""

DAILY_BALANCE = f"""
WITH dated AS (
  SELECT outcome, make_timestamp(create_time * 1000000)::DATE AS made,
    make_timestamp(settle_time * 1000000)::DATE AS settled
  FROM ({SETTLED_CREATES})
)
SELECT run_date, count(*) FILTER (WHERE made < run_date) AS carried_in,
  count(*) FILTER (WHERE made = run_date) AS creates,
  count(*) FILTER (WHERE settled = run_date AND outcome = 'success') AS successes,
  count(*) FILTER (WHERE settled = run_date AND outcome = 'timeout') AS timeouts,
  count(*) FILTER (WHERE settled > run_date) AS carried_out
FROM (SELECT *, unnest(list_distinct([made, settled])) AS run_date FROM dated)
GROUP BY run_date"""

UNMATCHED_PAYMENTS = f"""
WITH scanned AS (
  SELECT *, max(CASE WHEN event_type = 'create' THEN event_time END) OVER steps AS create_time,
    lag(event_type) OVER steps AS type_before
  FROM ({ORDERS}) WHERE event_type IN ('create', 'pay')
  WINDOW steps AS (PARTITION BY order_id ORDER BY event_time, seq)
)
SELECT seq AS pay_seq, order_id, event_time AS pay_time, create_time, CASE
    WHEN create_time IS NULL THEN 'no_create' WHEN type_before = 'pay' THEN 'repeat'
    WHEN event_time - create_time >= 900 THEN 'late'
  END AS reason
FROM scanned WHERE event_type = 'pay' AND reason IS NOT NULL"""

TIMED_OUTCOMES = f"SELECT *, create_time AS event_time FROM ({ORDER_OUTCOMES})"

TIMEOUT_RATE = f"""
SELECT window_end, count(*) AS creates, count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
  timeouts / creates AS timeout_rate,
  avg(delay_seconds) FILTER (WHERE outcome = 'success') AS mean_delay_seconds
FROM ({sliding_windows_sql(TIMED_OUTCOMES, 3600, 300)}) GROUP BY window_end"""

PAYMENT_OUTAGES = f"""
WITH periods AS (
  SELECT create_time // 1800 AS number, count(*) AS creates,
    count(*) FILTER (WHERE outcome = 'timeout') AS timeouts
  FROM ({SETTLED_CREATES})
  WHERE settle_time <= (SELECT max(event_time) FROM ({ORDERS}))
  GROUP BY ALL
), best AS (
  SELECT quantile_cont((timeouts + 1) / (creates + 2), 0.1) AS share FROM periods
), healthy AS (
  SELECT (sum(timeouts) + 1) / (sum(creates) + 2) AS share
  FROM (SELECT *, creates * share AS usual FROM periods, best)
  WHERE NOT (timeouts >= 2 * usual AND timeouts > usual + 4 * sqrt(usual * (1 - share)))
), unusual AS (
  SELECT * FROM (SELECT *, creates * share AS usual FROM periods, healthy)
  WHERE timeouts >= 2 * usual AND timeouts > usual + 4 * sqrt(usual * (1 - share))
)
SELECT make_timestamp(min(number) * 1800000000) AS outage_start,
  make_timestamp((max(number) + 1) * 1800000000) AS outage_end,
  sum(creates)::BIGINT AS creates, sum(timeouts)::BIGINT AS timeouts,
  sum(timeouts - usual) AS excess_timeouts
FROM (SELECT *, number - row_number() OVER (ORDER BY number) AS outage FROM unusual)
GROUP BY outage"""

BACKLOG = f"""
SELECT make_timestamp(instant * 1000000) AS ts, count(*) AS open_orders,
  instant - min(create_time) AS oldest_age_seconds
FROM (SELECT *, (create_time // 60 + unnest(range(17))) * 60 AS instant FROM ({SETTLED_CREATES}))
WHERE instant >= create_time AND instant < settle_time
GROUP BY instant"""

DAILY_PAY_DELAYS = f"""
SELECT make_timestamp(create_time * 1000000)::DATE AS create_date,
  list(delay_seconds ORDER BY delay_seconds) AS delays
FROM ({ORDER_OUTCOMES}) WHERE delay_seconds IS NOT NULL GROUP BY ALL"""

OUTCOMES_IN_ARRIVAL_ORDER = f"""
WITH placed AS (
  SELECT *, event_time < max(event_time) OVER (ORDER BY seq) AS late FROM ({ORDERS})
)
SELECT c.seq AS create_seq, c.order_id,
  CASE WHEN c.late THEN 'dropped' WHEN bool_or(NOT p.late) THEN 'success' ELSE 'timeout' END
    AS live_outcome,
  CASE WHEN count(p.seq) > 0 THEN 'success' ELSE 'timeout' END AS full_outcome
FROM placed c
LEFT JOIN (SELECT * FROM placed WHERE event_type = 'pay') p
  ON p.order_id = c.order_id AND (p.event_time, p.seq) > (c.event_time, c.seq)
  AND p.event_time < c.event_time + 900
WHERE c.event_type = 'create'
GROUP BY c.seq, c.order_id, c.late"""
