"""DuckDB statements stating what the jobs of :mod:`postmood.plans.opinion` return."""

from __future__ import annotations

from postmood.plans.ingest_sql import PHRASES_CTE
from postmood.plans.sql_parts import LEXICON_CTE, letter_runs, scored_cte

_ENGLISH = "(SELECT * FROM posts WHERE lang = 'en' AND text IS NOT NULL)"

PHRASE_SENTIMENT_DAILY_SQL = f"""WITH {PHRASES_CTE},
{LEXICON_CTE},
english AS (SELECT *, row_number() OVER () AS row FROM post_words WHERE lang = 'en'),
{scored_cte('english', 'row', 'text')}
SELECT p.phrase_id, CAST(e.created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT e.post_id) AS n_posts,
       count(DISTINCT e.post_id) FILTER (WHERE l.label = 'positive') AS n_positive,
       count(DISTINCT e.post_id) FILTER (WHERE l.label = 'negative') AS n_negative
FROM phrases p JOIN english e ON list_has_all(e.words, p.words) JOIN labelled l ON l.id = e.row
GROUP BY ALL"""

LEXICON_CANDIDATES_SQL = f"""WITH {LEXICON_CTE},
{scored_cte(_ENGLISH, 'post_id', 'text')},
texts AS (SELECT DISTINCT text, label FROM labelled),
held AS (SELECT label, unnest(list_distinct({letter_runs('text')})) AS word FROM texts),
totals AS (SELECT count(*) FILTER (WHERE label = 'positive') AS p, count(*) FILTER (WHERE label = 'negative') AS n FROM texts),
leaning AS (
  SELECT word, count(*) FILTER (WHERE label = 'positive') AS n_positive, count(*) FILTER (WHERE label = 'negative') AS n_negative
  FROM held WHERE word NOT IN (SELECT word FROM lex WHERE list_name IN ('positive', 'negative')) GROUP BY word
)
SELECT word, n_positive, n_negative, ((n_positive + 1) / (p + 2)) / ((n_negative + 1) / (n + 2)) AS lean FROM leaning, totals"""
