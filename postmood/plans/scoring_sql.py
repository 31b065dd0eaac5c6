"""DuckDB statements stating what the scoring jobs of :mod:`postmood.plans.scoring` return."""

from __future__ import annotations

from postmood.plans.sql_parts import (
    HASHTAG_RE,
    LEXICON_CTE,
    TRAINING_COLUMNS_SQL,
    letter_runs,
    normalized,
    scored_cte,
    split_tokens,
    stop_free,
)

_TEXT_POSTS = "(SELECT * FROM posts WHERE text IS NOT NULL) p"
_ENGLISH_POSTS = "(SELECT * FROM posts WHERE lang = 'en' AND text IS NOT NULL) p"

LEXICON_SCAN_SQL = f"""WITH {LEXICON_CTE}
SELECT list_name, word FROM lex"""

UNMATCHABLE_LEXICON_ENTRIES_SQL = f"""WITH {LEXICON_CTE},
stops AS (SELECT DISTINCT word FROM lex WHERE list_name = 'stop'),
polar AS (
  SELECT l.list_name, l.word,
         CASE WHEN NOT regexp_full_match(l.word, '[a-z]+') THEN 'not_lowercase_letters'
              WHEN s.word IS NOT NULL THEN 'stop_word' END AS reason
  FROM lex l LEFT JOIN stops s ON l.word = s.word
  WHERE l.list_name IN ('positive', 'negative')
)
SELECT list_name, word, reason FROM polar WHERE reason IS NOT NULL"""

NORMALIZE_TEXT_SQL = f"""SELECT post_id, {normalized('text')} AS clean_text FROM posts WHERE text IS NOT NULL"""

REMOVE_STOP_WORDS_SQL = f"""WITH {LEXICON_CTE}
SELECT post_id, {stop_free(normalized('text'))} AS text
FROM posts, lists WHERE text IS NOT NULL"""

REMOVE_STOP_WORDS_WILDCARD_SQL = f"""WITH {LEXICON_CTE}
SELECT post_id, {stop_free(normalized('text'), prefixes='prefixes')} AS text
FROM posts, lists WHERE text IS NOT NULL"""

_STOP_FREE = f"""WITH {LEXICON_CTE},
stopped AS (SELECT post_id, {stop_free(normalized('text'))} AS text FROM posts, lists WHERE text IS NOT NULL)"""

TOKENIZE_SPLIT_SQL = f"""{_STOP_FREE}
SELECT post_id, {split_tokens('text')} AS tokens, CAST(len({split_tokens('text')}) AS INTEGER) AS no_words
FROM stopped"""

TOKENIZE_LETTER_RUNS_SQL = f"""{_STOP_FREE}
SELECT post_id, {letter_runs('text')} AS tokens, CAST(len({letter_runs('text')}) AS INTEGER) AS no_words
FROM stopped"""

_ALL_SCORED = f"""WITH {LEXICON_CTE},
{scored_cte(_TEXT_POSTS, 'post_id', 'text')}"""

LEXICON_HIT_COUNTS_SQL = f"""{_ALL_SCORED}
SELECT id AS post_id, pos_hits, neg_hits FROM labelled"""

LEXICON_JOIN_HIT_COUNTS_SQL = LEXICON_HIT_COUNTS_SQL

SENTIMENT_RATIOS_SQL = f"""{_ALL_SCORED}
SELECT id AS post_id, ratio_pos_words, ratio_neg_words FROM labelled"""

SENTIMENT_LABELS_SQL = f"""{_ALL_SCORED}
SELECT id AS post_id, label FROM labelled"""

LENGTH_FEATURES_SQL = f"""{_ALL_SCORED}
SELECT id AS post_id, no_words, no_chars FROM labelled"""


def _training_table(**kw) -> str:
    return f"""WITH {LEXICON_CTE},
{scored_cte(_ENGLISH_POSTS, 'post_id', 'text', **kw)}
SELECT {TRAINING_COLUMNS_SQL} FROM labelled"""


SCORE_POSTS_TO_TRAINING_TABLE_SQL = _training_table()
SCORE_POSTS_LETTER_RUNS_SQL = _training_table(tokenizer="letter_runs")
SCORE_POSTS_WILDCARD_STOPS_SQL = _training_table(wildcard=True)

BATCH_PREVIEW_SQL = f"""{SCORE_POSTS_TO_TRAINING_TABLE_SQL}
ORDER BY id, text LIMIT 10"""

LABEL_COUNTS_SQL = f"""WITH {LEXICON_CTE},
{scored_cte(_ENGLISH_POSTS, 'post_id', 'text')}
SELECT label, count(*) AS n FROM labelled GROUP BY label"""

HASHTAG_SENTIMENT_SQL = f"""WITH {LEXICON_CTE},
{scored_cte(_ENGLISH_POSTS, 'post_id', 'text', extra=f", regexp_extract_all(text, '{HASHTAG_RE}', 1) AS tags")},
tagged AS (SELECT lower(unnest(tags)) AS hashtag, label FROM labelled)
SELECT hashtag, count(*) AS n_rows,
       count(*) FILTER (WHERE label = 'positive') AS n_positive,
       count(*) FILTER (WHERE label = 'negative') AS n_negative
FROM tagged GROUP BY hashtag"""

LEXICON_TOKEN_MATCHES_SQL = f"""WITH {LEXICON_CTE},
{scored_cte(_ENGLISH_POSTS, 'post_id', 'text')},
positions AS (
  SELECT id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS token_pos, unnest(tokens) AS token
  FROM labelled
)
SELECT p.id, p.token_pos, p.token, l.list_name
FROM positions p JOIN lex l ON l.word = p.token AND l.list_name IN ('positive', 'negative')"""

TRAINING_CSV_ROUNDTRIP_SQL = SCORE_POSTS_TO_TRAINING_TABLE_SQL
STREAM_TRAINING_SINK_SQL = SCORE_POSTS_TO_TRAINING_TABLE_SQL

HASHTAG_EXTRACT_SQL = f"""SELECT post_id, regexp_extract_all(text, '{HASHTAG_RE}', 1) AS hashtags
FROM posts WHERE text IS NOT NULL"""
