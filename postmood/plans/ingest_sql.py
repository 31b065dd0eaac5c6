"""DuckDB statements stating what the ingest jobs of :mod:`postmood.plans.ingest` return."""

from __future__ import annotations

from postmood.plans.sql_parts import HASHTAG_RE, LEXICON_CTE, WORD_RE, scored_cte

_POST_COLUMNS = "post_id, user_id, lang, text, created_at, ingested_at"

# Phrases with at least one word, as distinct lower-cased words.
PHRASES_CTE = f"""phrases AS (
  SELECT phrase_id, words FROM (
    SELECT phrase_id, list_distinct(list_transform(regexp_extract_all(phrase, '{WORD_RE}'), lambda w: lower(w))) AS words
    FROM track_phrases
  ) WHERE len(words) > 0
),
post_words AS (
  SELECT {_POST_COLUMNS},
         list_transform(regexp_extract_all(text, '{WORD_RE}'), lambda w: lower(w)) AS words
  FROM posts WHERE text IS NOT NULL
)"""

KEYWORD_TRACK_SQL = f"""WITH {PHRASES_CTE}
SELECT {_POST_COLUMNS} FROM post_words w
WHERE EXISTS (SELECT 1 FROM phrases p WHERE list_has_all(w.words, p.words))"""

PHRASE_MATCH_COUNTS_SQL = f"""WITH {PHRASES_CTE}
SELECT p.phrase_id, count(w.post_id) AS n_posts
FROM phrases p LEFT JOIN post_words w ON list_has_all(w.words, p.words)
GROUP BY p.phrase_id"""

_FANOUT_OF = """SELECT post_id, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS tag_pos, unnest(tags) AS hashtag, text
FROM (SELECT post_id, text, regexp_extract_all(text, '{re}', 1) AS tags FROM {src} WHERE text IS NOT NULL)"""

HASHTAG_FANOUT_SQL = _FANOUT_OF.format(re=HASHTAG_RE, src="posts")

MESSAGE_KEYING_SQL = f"""SELECT CAST(post_id AS VARCHAR) || ':' || CAST(tag_pos AS VARCHAR) AS msg_key, text AS msg_value
FROM ({HASHTAG_FANOUT_SQL})"""

_TRACKED = f"""WITH {PHRASES_CTE},
tracked AS (
  SELECT {_POST_COLUMNS} FROM post_words w
  WHERE EXISTS (SELECT 1 FROM phrases p WHERE list_has_all(w.words, p.words))
)"""

INGEST_TRACK_FANOUT_SQL = f"""{_TRACKED},
fanout AS ({_FANOUT_OF.format(re=HASHTAG_RE, src='tracked')})
SELECT CAST(post_id AS VARCHAR) || ':' || CAST(tag_pos AS VARCHAR) AS msg_key, text AS msg_value FROM fanout"""

TOPIC_PUBLISH_SQL = INGEST_TRACK_FANOUT_SQL
INGEST_FANOUT_STREAM_SQL = INGEST_TRACK_FANOUT_SQL

FANOUT_THEN_SCORE_SQL = f"""{_TRACKED},
{LEXICON_CTE},
fanout AS ({_FANOUT_OF.format(re=HASHTAG_RE, src='tracked')}),
{scored_cte('fanout', 'post_id', 'text', extra=', tag_pos')}
SELECT id, tag_pos, text, ratio_pos_words, ratio_neg_words, label FROM labelled"""
