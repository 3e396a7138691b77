"""DuckDB SQL fragments shared by each package's `sql` module."""


def sliding_windows_sql(source_sql: str, size: int, slide: int) -> str:
    """Build SQL that repeats each row with the `window_end` of each window containing it."""
    return f"""
SELECT *, make_timestamp(end_second * 1000000) AS window_end
FROM (
  SELECT *, (event_time // {slide} + unnest(range(1, {size // slide + 1}))) * {slide} AS end_second
  FROM ({source_sql})
)"""


def top_per_window_sql(windowed_sql: str, key: str, top: int = 3) -> str:
    """Build SQL for the most frequent `key` values per `window_end`, with `rank` and `cnt`."""
    return f"""
SELECT window_end,
  row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, {key})::INTEGER AS rank,
  {key}, count(*) AS cnt
FROM ({windowed_sql})
GROUP BY window_end, {key}
QUALIFY rank <= {top}"""


def ranking_reports_sql(
    ranking_sql: str, key: str, key_label: str, count_label: str
) -> str:
    """Build SQL that formats a ranking as one text `report` per window."""
    return f"""
SELECT window_end, concat(
    repeat('=', 36), chr(10), '时间: ', strftime(window_end, '%Y-%m-%d %H:%M:%S.0'), chr(10),
    string_agg(
      concat('No', rank, ':  {key_label}=', {key}, '  {count_label}=', cnt, chr(10)), ''
      ORDER BY rank
    ),
    repeat('=', 36), chr(10), chr(10)
  ) AS report
FROM ({ranking_sql})
GROUP BY window_end"""
