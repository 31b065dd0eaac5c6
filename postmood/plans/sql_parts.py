"""Building blocks of the DuckDB statements that restate the jobs.

Each job module has a ``*_sql`` sibling whose constants state, in plain SQL
over the landed tables (registered as views under their table names), what
the job returns. The tests run both and compare. The pieces below are the
shared expressions: text cleaning, stop-word removal, the two tokenisers,
hit counts and the JVM's number-to-text form. They are written for DuckDB,
whose regular expressions are RE2 (so white space is spelled out: RE2's
``\\s`` has no vertical tab) and whose lambdas use ``lambda x: ...``.
"""

from __future__ import annotations

# The six white-space characters cleaned text may hold: space, tab, LF, VT, FF, CR.
WS_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
WS_CLASS = r" \t\n\x0B\f\r"

HASHTAG_RE = r"(?:^|[" + WS_CLASS + r"])#([\p{L}_][\p{L}\p{N}_]*)"
WORD_RE = r"[\p{L}\p{N}_]+"


def normalized(expr: str) -> str:
    """Keep ASCII letters and the six white-space characters, trim them, lower-case."""
    return f"lower(trim(regexp_replace({expr}, '[^A-Za-z{WS_CLASS}]', '', 'g'), {WS_CHARS}))"


def stop_free(expr: str, stop: str = "stop", prefixes: str | None = None) -> str:
    """Delete letter runs equal to a word of list ``stop`` (and, with ``prefixes``, prefix + one letter)."""
    hit = f"list_contains({stop}, r)"
    if prefixes:
        hit = f"({hit} OR (length(r) > 1 AND list_contains({prefixes}, r[1:length(r) - 1])))"
    runs = f"regexp_extract_all({expr}, '[a-z]+|[^a-z]+')"
    return f"array_to_string(list_filter({runs}, lambda r: NOT {hit}), '')"


def split_tokens(expr: str) -> str:
    """Single-space split: '' gives [''], only spaces give [], trailing empties dropped."""
    return (
        f"CASE WHEN {expr} = '' THEN [''] WHEN rtrim({expr}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({expr}, ' '), ' ') END"
    )


def letter_runs(expr: str) -> str:
    return f"regexp_extract_all({expr}, '[a-z]+')"


def hits(tokens: str, words: str) -> str:
    return f"CAST(len(list_filter({tokens}, lambda t: list_contains({words}, t))) AS INTEGER)"


def ratio(hit: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN CAST({hit} AS DOUBLE) / {n} END"


def label(pos: str, neg: str) -> str:
    return f"CASE WHEN {pos} >= {neg} THEN 'positive' ELSE 'negative' END"


def jvm_number_text(value: str) -> str:
    """The JVM's text form of a float or double ``value`` (shortest digits).

    Plain decimals from 1e-3 up, with at least one digit after the point;
    below that the JVM's scientific form ``d.dddE-n``.
    """
    s = f"CAST({value} AS VARCHAR)"
    mant = f"split_part({s}, 'e', 1)"
    frac = f"split_part({s}, '.', 2)"
    digits = f"ltrim({frac}, '0')"
    zeros = f"(length({frac}) - length({digits}))"
    return (
        f"CASE WHEN {value} IS NULL THEN NULL "
        f"WHEN {s} LIKE '%e%' THEN split_part({mant}, '.', 1) || '.' || "
        f"coalesce(nullif(split_part({mant}, '.', 2), ''), '0') || 'E' || "
        f"CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR) "
        f"WHEN {value} <> 0 AND abs({value}) < 0.001 THEN "
        f"(CASE WHEN {value} < 0 THEN '-' ELSE '' END) || {digits}[1] || '.' || "
        f"coalesce(nullif({digits}[2:], ''), '0') || 'E-' || CAST({zeros} + 1 AS VARCHAR) "
        f"ELSE {s} END"
    )


# The three word lists: trimmed entries, blanks dropped, one row per (list, word).
LEXICON_CTE = f"""lex AS (
  SELECT DISTINCT list_name, trim(entry, {WS_CHARS}) AS word
  FROM lexicon_lines
  WHERE trim(entry, {WS_CHARS}) <> ''
),
lists AS (
  SELECT coalesce(list(word) FILTER (WHERE list_name = 'positive'), []::VARCHAR[]) AS pos,
         coalesce(list(word) FILTER (WHERE list_name = 'negative'), []::VARCHAR[]) AS neg,
         coalesce(list(word) FILTER (WHERE list_name = 'stop'), []::VARCHAR[]) AS stop,
         coalesce(list(DISTINCT word[1:length(word) - 1])
                  FILTER (WHERE list_name = 'stop' AND regexp_full_match(word, '[a-z]+\\.')), []::VARCHAR[]) AS prefixes
  FROM lex
)"""


def scored_cte(source: str, id_col: str, text_expr: str, *, cleaned: bool = False, wildcard: bool = False,
               tokenizer: str = "split", extra: str = "") -> str:
    """CTEs ``stopped`` and ``scored`` over ``source``: stop-free text, tokens, ratios, lengths, label.

    ``extra`` lists further source columns to carry (comma-led, e.g. ``, lang``).
    """
    clean = text_expr if cleaned else normalized(text_expr)
    remove = stop_free("clean", prefixes="prefixes" if wildcard else None)
    tokens = split_tokens("text") if tokenizer == "split" else letter_runs("text")
    return f"""cleaned AS (
  SELECT {id_col} AS id{extra}, {clean} AS clean FROM {source}
),
stopped AS (
  SELECT c.*, {remove} AS text FROM cleaned c, lists
),
tokenized AS (
  SELECT s.*, {tokens} AS tokens FROM stopped s
),
counted AS (
  SELECT t.*, CAST(len(tokens) AS INTEGER) AS no_words, {hits('tokens', 'pos')} AS pos_hits,
         {hits('tokens', 'neg')} AS neg_hits
  FROM tokenized t, lists
),
scored AS (
  SELECT *, {ratio('pos_hits', 'no_words')} AS ratio_pos_words, {ratio('neg_hits', 'no_words')} AS ratio_neg_words,
         CAST(length(text) AS INTEGER) AS no_chars
  FROM counted
),
labelled AS (
  SELECT *, {label('ratio_pos_words', 'ratio_neg_words')} AS label FROM scored
)"""


TRAINING_COLUMNS_SQL = "id, text, ratio_pos_words, ratio_neg_words, no_words, no_chars, label"
