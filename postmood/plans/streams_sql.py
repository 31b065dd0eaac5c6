"""DuckDB statements stating what the jobs of :mod:`postmood.plans.streams` that keep tables or drop copies return."""

from __future__ import annotations

from postmood.plans.sql_parts import HASHTAG_RE, LEXICON_CTE, TRAINING_COLUMNS_SQL, scored_cte

LATEST_POST_LABELS_SQL = f"""WITH {LEXICON_CTE},
landed AS (
  SELECT post_id, ingested_at, text FROM posts WHERE lang = 'en' AND text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC, encode(text) DESC) = 1
),
{scored_cte('landed', 'post_id', 'text', extra=', ingested_at')}
SELECT {TRAINING_COLUMNS_SQL.replace('id,', 'id, ingested_at,', 1)} FROM labelled"""

HASHTAG_TRENDS_SQL = f"""WITH used AS (
  SELECT CAST(floor(epoch(created_at) / 3600) * 3600 AS BIGINT) AS second, user_id,
         lower(unnest(regexp_extract_all(text, '{HASHTAG_RE}', 1))) AS hashtag
  FROM posts
),
counted AS (SELECT second, hashtag, count(DISTINCT user_id) AS n_users FROM used GROUP BY second, hashtag),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY second ORDER BY n_users DESC, encode(hashtag)) AS INTEGER) AS rank FROM counted
)
SELECT make_timestamp(second * 1000000) AS hour, rank, hashtag, n_users FROM ranked WHERE rank <= 10"""

MESSAGE_STREAM_ONCE_SQL = """SELECT DISTINCT msg_key, msg_value FROM messages WHERE msg_key IS NOT NULL
UNION ALL SELECT msg_key, msg_value FROM messages WHERE msg_key IS NULL"""
