"""Brute-force DuckDB reference queries for validating the exact reports on small tables."""

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words_sql(pattern: str) -> str:
    lowercased = f"translate(coalesce(text, ''), '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    return f"regexp_extract_all({lowercased}, '{pattern}')"


def _components_sql(vertex_table: str) -> str:
    """Build CTEs that map each `id` to the minimum ID in its connected component over `links`."""
    return f"""reached(id, other) AS (
  SELECT id, id FROM {vertex_table}
  UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""


_WHITESPACE_SPLIT_WORDS = _words_sql(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_WORDS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

SHINGLE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
placed AS (
  SELECT id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS (
  SELECT DISTINCT id, string_agg(word, ' ') OVER (
      PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
    ) AS shingle
  FROM placed QUALIFY place = 0 OR place + 3 <= n
), sizes AS (
  SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id
), sized AS (SELECT * FROM shingles JOIN sizes USING (id)),
links AS (
  SELECT a.id, b.id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.id, b.id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_components_sql("texts")}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
FROM sizes JOIN components USING (id)"""

BENCHMARK_HITS = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
windows AS (
  SELECT item_id, least(len(words), 13) AS size,
    unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))])
      AS phrase
  FROM items WHERE len(words) > 0
), phrases AS (
  SELECT doc_id, size, unnest(range(len(words))) AS place,
    unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words))]) AS phrase
  FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
  FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
  sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

CONVERSATION_DIGESTS = """
WITH turns AS (
  SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
  SELECT conv_id, count(*) AS n_turns,
    string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS said,
    string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
  FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(loss) AS loss_chars,
  sha256(loss) AS loss_sha256
FROM joined"""
