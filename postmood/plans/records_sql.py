"""DuckDB statements stating what the topic-record jobs of :mod:`postmood.plans.records` return."""

from __future__ import annotations

from postmood.plans.sql_parts import HASHTAG_RE, LEXICON_CTE, TRAINING_COLUMNS_SQL, jvm_number_text, normalized, scored_cte

TOPIC_READ_SQL = "SELECT msg_partition, msg_offset, msg_key, msg_value FROM messages"

_KEY_HEAD = "split_part(msg_key, ':', 1)"

RAW_MESSAGE_RECORDS_SQL = f"""SELECT msg_partition, msg_offset, CAST({_KEY_HEAD} AS BIGINT) AS id,
       {normalized('msg_value')} AS clean_text
FROM messages
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
  AND regexp_full_match({_KEY_HEAD}, '-?[0-9]+') AND TRY_CAST({_KEY_HEAD} AS BIGINT) IS NOT NULL"""

# UTF-16 length: one unit per character, two for characters beyond the Basic Multilingual Plane.
_UTF16_LENGTH = "length(msg_value) + len(regexp_extract_all(msg_value, '[\\x{10000}-\\x{10FFFF}]'))"

LENGTH_ID_RECORDS_SQL = f"""SELECT msg_partition, msg_offset, CAST({_UTF16_LENGTH} AS BIGINT) AS id,
       {normalized('msg_value')} AS clean_text
FROM messages WHERE msg_value IS NOT NULL"""

_JSON_KEPT = """CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
  AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')
  AND TRY_CAST(json_extract(payload, '$.id') AS VARCHAR) IS NOT NULL
  AND TRY_CAST(CAST(json_extract(payload, '$.id') AS VARCHAR) AS BIGINT) IS NOT NULL
  AND json_type(payload, '$.text') = 'VARCHAR'
  AND json_type(payload, '$.lang') = 'VARCHAR' AND json_extract_string(payload, '$.lang') = 'en' ELSE false END"""

JSON_POST_RECORDS_SQL = f"""SELECT msg_offset, CAST(CAST(json_extract(payload, '$.id') AS VARCHAR) AS BIGINT) AS id,
       {normalized("json_extract_string(payload, '$.text')")} AS clean_text
FROM post_json WHERE {_JSON_KEPT}"""

JSON_POST_REJECTS_SQL = f"""SELECT msg_offset, payload FROM post_json
WHERE NOT coalesce(({_JSON_KEPT}), false)"""

_RAW_RECORDS = f"({RAW_MESSAGE_RECORDS_SQL}) r"
_LENGTH_RECORDS = f"({LENGTH_ID_RECORDS_SQL}) r"

_LABELLED_MESSAGES = f"""WITH {LEXICON_CTE},
{scored_cte(_RAW_RECORDS, 'id', 'clean_text', cleaned=True)}"""


def _float_text(col: str) -> str:
    return f"coalesce({jvm_number_text(f'CAST({col} AS FLOAT)')}, 'NaN')"


RESULT_LINES_SQL = f"""{_LABELLED_MESSAGES}
SELECT id, '(' || CAST(id AS VARCHAR) || ',' || translate(text, chr(13) || chr(10), '  ') || ',' ||
       {_float_text('ratio_pos_words')} || ',' || {_float_text('ratio_neg_words')} || ',' || label || ')' AS line
FROM labelled"""

SCORE_JOIN_SQL = f"""{_LABELLED_MESSAGES}
SELECT a.id, a.text, a.ratio_pos_words, b.ratio_neg_words
FROM labelled a JOIN labelled b ON a.id = b.id AND a.text = b.text"""

SCORE_MESSAGES_BY_LENGTH_ID_SQL = f"""WITH {LEXICON_CTE},
{scored_cte(_LENGTH_RECORDS, 'id', 'clean_text', cleaned=True)}
SELECT a.id, a.text, a.ratio_pos_words, b.ratio_neg_words,
       CASE WHEN a.ratio_pos_words >= b.ratio_neg_words THEN 'positive' ELSE 'negative' END AS label
FROM labelled a JOIN labelled b ON a.id = b.id AND a.text = b.text"""

MESSAGE_TRAINING_CSV_SQL = f"""{_LABELLED_MESSAGES}
SELECT {TRAINING_COLUMNS_SQL} FROM labelled"""

REPUBLISH_MISSING_RECORDS_SQL = f"""WITH usable AS (
  SELECT split_part(msg_key, ':', 1) AS id, TRY_CAST(split_part(msg_key, ':', 2) AS INTEGER) AS tag_pos, msg_value
  FROM messages
  WHERE msg_value IS NOT NULL AND regexp_full_match(msg_key, '(0|-?[1-9][0-9]*):(0|[1-9][0-9]*)')
    AND TRY_CAST(split_part(msg_key, ':', 1) AS BIGINT) IS NOT NULL
),
known AS (SELECT id, msg_value, list(tag_pos) AS found FROM usable WHERE tag_pos IS NOT NULL GROUP BY id, msg_value),
wanted AS (SELECT id, msg_value, found, unnest(range(len(regexp_extract_all(msg_value, '{HASHTAG_RE}', 1)))) AS tag_pos FROM known)
SELECT id || ':' || tag_pos AS msg_key, msg_value FROM wanted WHERE NOT list_contains(found, tag_pos)"""
