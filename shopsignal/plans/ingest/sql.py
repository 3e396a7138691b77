"""DuckDB SQL reference implementations of the ingestion queries and feed quality checks."""


def _parse_integer_sql(field_index: int, data_type: str) -> str:
    is_integer = f"regexp_full_match(f[{field_index}], '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast(f[{field_index}] AS {data_type}) END"


def _parse_behavior_sql(table: str) -> str:
    return f"""
SELECT *, CASE
    WHEN f[5] IS NULL THEN 'too_few_fields'
    WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'bad_id'
    WHEN event_time IS NULL OR event_time NOT BETWEEN 0 AND 4102444799 THEN 'bad_time'
  END AS reason
FROM (
  SELECT *, {_parse_integer_sql(1, "BIGINT")} AS user_id, {_parse_integer_sql(2, "BIGINT")} AS item_id,
    {_parse_integer_sql(3, "INTEGER")} AS category_id, f[4] AS behavior,
    {_parse_integer_sql(5, "BIGINT")} AS event_time
  FROM (SELECT *, string_split(line, ',') AS f FROM {table})
)"""


PARSED_BEHAVIOR_LINES = _parse_behavior_sql("behavior_lines")
PARSED_TOPIC_RECORDS = _parse_behavior_sql("behavior_topic")

PARSED_ACCESS_LINES = """
SELECT seq, line, t[1] AS ip, t[2] AS user_id, t[6] AS method, t[7] AS url,
  epoch(stamp)::BIGINT AS event_time,
  CASE
    WHEN coalesce(t[7], '') = '' THEN 'too_few_fields'
    WHEN stamp IS NULL OR strftime(stamp, '%d/%m/%Y:%H:%M:%S') <> t[4]
      OR NOT isfinite(stamp) OR year(stamp) NOT BETWEEN 1970 AND 2099 THEN 'bad_time'
  END AS reason
FROM (
  SELECT *, string_split(line, ' ') AS t, try_strptime(t[4], '%d/%m/%Y:%H:%M:%S') AS stamp
  FROM access_lines
)"""

LINE_EVENTS = f"SELECT * FROM ({PARSED_BEHAVIOR_LINES}) WHERE reason IS NULL"
TOPIC_EVENTS = f"SELECT * FROM ({PARSED_TOPIC_RECORDS}) WHERE reason IS NULL"
REQUESTS = f"SELECT * FROM ({PARSED_ACCESS_LINES}) WHERE reason IS NULL"

TYPED_BEHAVIOR_LINES = f"""
SELECT seq, user_id, item_id, category_id, behavior,
  make_timestamp(event_time * 1000000) AS ts, ts::DATE AS event_date
FROM ({LINE_EVENTS})"""

TYPED_ACCESS_LINES = f"""
SELECT seq, ip, user_id, make_timestamp(event_time * 1000000) AS ts, method, url,
  ts::DATE AS event_date
FROM ({REQUESTS})"""

MALFORMED_LINES = f"""
SELECT 'behavior_lines' AS feed, seq, line, reason
FROM ({PARSED_BEHAVIOR_LINES}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'access_lines', seq, line, reason FROM ({PARSED_ACCESS_LINES}) WHERE reason IS NOT NULL"""

PUBLISHED_RECORDS = (
    "SELECT 'hotitems' AS topic, NULL::VARCHAR AS msg_key, line FROM behavior_lines"
)

LANDED_RECORDS = f"""
SELECT DISTINCT msg_partition, msg_offset, user_id, item_id, category_id, behavior,
  make_timestamp(event_time * 1000000) AS ts
FROM ({TOPIC_EVENTS})"""

DELIVERY_AUDIT = f"""
SELECT msg_partition, count(DISTINCT msg_offset) AS records, count(*) - records AS redeliveries,
  min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
  last_offset - first_offset + 1 - records AS missing_offsets,
  count(DISTINCT msg_offset) FILTER (
    WHERE reason IS NULL AND epoch(appended_at) - event_time > 300
  ) AS slow_records
FROM ({PARSED_TOPIC_RECORDS})
GROUP BY msg_partition"""

DISTINCT_BEHAVIOR_EVENTS = """
SELECT DISTINCT user_id, item_id, category_id, behavior, event_time
FROM behavior_events WHERE event_time IS NOT NULL"""


def _feed_quality_sql(table: str, key: str, is_known_type: str) -> str:
    return f"""
SELECT '{table}' AS feed, count(*) AS total_rows, count(*) - count({key}) AS null_keys,
  count(*) - count(event_time) AS null_times,
  count(*) - count(*) FILTER (WHERE {is_known_type}) AS unknown_types,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (seq) FROM {table})) AS repeats
FROM {table}"""


FEED_QUALITY = " UNION ALL ".join(
    [
        _feed_quality_sql(
            "behavior_events", "item_id", "behavior IN ('pv', 'cart', 'fav', 'buy')"
        ),
        _feed_quality_sql(
            "login_events", "user_id", "event_type IN ('success', 'fail', 'challenge')"
        ),
        _feed_quality_sql(
            "order_events",
            "order_id",
            "event_type IN ('create', 'pay', 'modify', 'cancel')",
        ),
    ]
)

OUT_OF_ORDER_PROFILE = f"""
WITH timed AS (
  SELECT 'behavior_events' AS feed, seq, event_time FROM behavior_events
  UNION ALL SELECT 'login_events', seq, event_time FROM login_events
  UNION ALL SELECT 'order_events', seq, event_time FROM order_events
  UNION ALL SELECT 'access_lines', seq, event_time FROM ({REQUESTS})
), lags AS (
  SELECT feed, max(event_time) OVER (PARTITION BY feed ORDER BY seq) - event_time AS seconds
  FROM timed WHERE event_time IS NOT NULL
)
SELECT feed, allowed_seconds, count(*) AS event_count,
  count(*) FILTER (WHERE seconds > allowed_seconds) AS late_count, max(seconds) AS max_lag_seconds
FROM (SELECT *, unnest([0, 2, 10, 60, 900, 3600]) AS allowed_seconds FROM lags)
GROUP BY feed, allowed_seconds"""

LATE_DELIVERIES = f"""
WITH records AS (
  SELECT date_trunc('hour', appended_at::TIMESTAMP) AS delivery_start,
    CASE WHEN reason IS NULL THEN event_time END AS time, reason IS NULL AND behavior = 'pv' AS view
  FROM ({PARSED_TOPIC_RECORDS})
), marked AS (
  SELECT *, max(time) OVER (
      ORDER BY delivery_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ) AS mark,
    mark // 300 - time // 300 AS missed
  FROM records
)
SELECT delivery_start, make_timestamp(mark * 1000000) AS watermark, count(*) AS records,
  count(*) FILTER (WHERE view) AS views, count(*) FILTER (WHERE time < mark) AS late_events,
  count(*) FILTER (WHERE view AND missed >= 12) AS dropped_views,
  count(*) FILTER (WHERE view AND missed BETWEEN 1 AND 11) AS partly_counted_views
FROM marked GROUP BY delivery_start, mark"""
