"""DuckDB statements stating what the training-file jobs of :mod:`postmood.plans.training` return."""

from __future__ import annotations

from postmood.plans.sql_parts import jvm_number_text

# One CSV field: double-quoted (commas are data, "" is a quote) or bare.
_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_SEVEN = "^" + ",".join([_FIELD] * 7) + "$"
_NAMES = ["f_id", "f_text", "f_pos", "f_neg", "f_words", "f_chars", "f_label"]
_INTEGER = "-?[0-9]+"
_DECIMAL = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN"


def _unquoted(f: str) -> str:
    return f"CASE WHEN starts_with({f}, '\"') THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END"


def _ratio(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '{_DECIMAL}') AND {f} <> 'NaN' THEN TRY_CAST({f} AS DOUBLE) END"


_NAME_LIST = "[" + ", ".join(f"'{n}'" for n in _NAMES) + "]"

_CHECKED = f"""shaped AS (
  SELECT line_no, line, regexp_full_match(line, '{_SEVEN}') AS ok,
         regexp_extract(line, '{_SEVEN}', {_NAME_LIST}) AS f
  FROM training_lines
),
fields AS (
  SELECT line_no, line, ok,
         {', '.join(f"{_unquoted(f'f.{n}')} AS {n}" for n in _NAMES)}
  FROM shaped
),
checked AS (
  SELECT line_no, line,
         CASE WHEN regexp_full_match(f_id, '{_INTEGER}') THEN TRY_CAST(f_id AS BIGINT) END AS id,
         f_text AS text,
         {_ratio('f_pos')} AS ratio_pos_words,
         {_ratio('f_neg')} AS ratio_neg_words,
         CASE WHEN regexp_full_match(f_words, '{_INTEGER}') THEN TRY_CAST(f_words AS INTEGER) END AS no_words,
         CASE WHEN regexp_full_match(f_chars, '{_INTEGER}') THEN TRY_CAST(f_chars AS INTEGER) END AS no_chars,
         f_label AS label,
         coalesce(ok AND regexp_full_match(f_id, '{_INTEGER}') AND TRY_CAST(f_id AS BIGINT) IS NOT NULL
           AND regexp_full_match(f_pos, '{_DECIMAL}') AND regexp_full_match(f_neg, '{_DECIMAL}')
           AND (f_pos = 'NaN' OR TRY_CAST(f_pos AS DOUBLE) IS NOT NULL)
           AND (f_neg = 'NaN' OR TRY_CAST(f_neg AS DOUBLE) IS NOT NULL)
           AND regexp_full_match(f_words, '{_INTEGER}') AND TRY_CAST(f_words AS INTEGER) IS NOT NULL
           AND regexp_full_match(f_chars, '{_INTEGER}') AND TRY_CAST(f_chars AS INTEGER) IS NOT NULL
           AND f_label IN ('positive', 'negative'), false) AS valid
  FROM fields
)"""

TRAINING_CSV_PARSE_SQL = f"""WITH {_CHECKED}
SELECT line_no, id, text, ratio_pos_words, ratio_neg_words, no_words, no_chars, label FROM checked WHERE valid"""

TRAINING_CSV_REJECTS_SQL = f"""WITH {_CHECKED}
SELECT line_no, line FROM checked WHERE NOT valid"""

_BUCKET = "CAST(CAST('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER)"

_ROWS = f"""WITH {_CHECKED},
model_rows AS (
  SELECT * FROM checked WHERE valid AND ratio_pos_words IS NOT NULL AND ratio_neg_words IS NOT NULL
),
split AS (SELECT *, {_BUCKET} AS bucket FROM model_rows),
train AS (SELECT * FROM split WHERE bucket < 70)"""

HASH_SPLIT_SQL = f"""{_ROWS}
SELECT line_no, id, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS side FROM split"""

LABEL_INDEX_SQL = f"""{_ROWS},
counts AS (SELECT label, count(*) AS n FROM train GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index, n FROM counts"""

_LONG = """long AS (
  SELECT 'ratio_pos_words' AS feature, ratio_pos_words AS value, {pos} AS value_text FROM train
  UNION ALL SELECT 'ratio_neg_words', ratio_neg_words, {neg} FROM train
  UNION ALL SELECT 'no_words', CAST(no_words AS DOUBLE), CAST(no_words AS VARCHAR) FROM train
  UNION ALL SELECT 'no_chars', CAST(no_chars AS DOUBLE), CAST(no_chars AS VARCHAR) FROM train
)""".format(pos=jvm_number_text("ratio_pos_words"), neg=jvm_number_text("ratio_neg_words"))

FEATURE_INDEX_SQL = f"""{_ROWS},
{_LONG},
counts AS (SELECT feature, value, value_text, count(*) AS n FROM long GROUP BY feature, value, value_text)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value_text) - 1 AS DOUBLE) AS value_index, n
FROM counts"""

FEATURE_VECTORS_SQL = f"""{_ROWS}
SELECT line_no, ratio_pos_words AS f0, ratio_neg_words AS f1, CAST(no_words AS DOUBLE) AS f2,
       CAST(no_chars AS DOUBLE) AS f3, label
FROM split"""

CATEGORY_DETECTION_SQL = f"""{_ROWS},
{_LONG}
SELECT feature, count(DISTINCT value) AS n_distinct, count(DISTINCT value) <= 4 AS categorical
FROM long GROUP BY feature"""
