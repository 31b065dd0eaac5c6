"""Column expressions for post text.

Every function returns a ``Column`` built from Spark's built-in functions, so
it runs inside the JVM and works unchanged on batch and streaming frames.
Functions that test words against a list (stop-word removal, hit counts)
take the name of their input column and build one SQL expression, so a list
of thousands of words costs one call to create and becomes a hash-set lookup.
Instead of words they also take the name of an array column that holds each
row's own list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six white-space characters of Java's \s class: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\x0c\r"
_WS_CLASS = r" \t\n\x0B\f\r"

# A hashtag: '#' at the start or right after white space, then a letter or '_',
# then letters, digits and '_'. Group 1 is the tag without '#'.
HASHTAG_PATTERN = r"(?<![^" + _WS_CLASS + r"])#([\p{L}_][\p{L}\p{N}_]*)"
# A word for phrase tracking: a maximal run of letters, digits and '_'.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Cleaned text split into letter runs and the runs between them.
_RUNS_PATTERN = r"[a-z]+|[^a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Keep ASCII letters and white space, trim white space at both ends, lower-case.

    Characters are deleted, not replaced, so ``well-known`` becomes ``wellknown``
    and ``café`` becomes ``caf``. Inner white space is kept exactly. The kept
    runs are extracted and joined: the same result as deleting the rest with
    ``regexp_replace``, several times faster on long texts.
    """
    kept = F.array_join(F.regexp_extract_all(_col(text), F.lit(r"[A-Za-z" + _WS_CLASS + "]+"), 0), "")
    return F.lower(F.btrim(kept, F.lit(WHITESPACE)))


def letter_word(word: str) -> bool:
    """True when ``word`` is a run of a-z letters, the only shape cleaned text holds."""
    return bool(word) and all("a" <= ch <= "z" for ch in word)


def token_word(word: str) -> bool:
    """True when ``word`` could equal a token: a-z letters and white space only."""
    return bool(word) and all("a" <= ch <= "z" or ch in WHITESPACE for ch in word)


def wildcard_prefixes(stop_words: Iterable[str]) -> list[str]:
    """Prefixes of stop entries that end in '.', read as 'prefix plus one letter'."""
    out = {w[:-1] for w in stop_words if w.endswith(".") and letter_word(w[:-1])}
    return sorted(out)


def wildcard_entry(word: Column) -> Column:
    """The stop entry that would delete ``word`` as 'prefix plus one letter'."""
    return F.concat(F.substring(word, F.lit(1), F.length(word) - 1), F.lit("."))


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(expr: str, words: Iterable[str]) -> str:
    """SQL text ``expr IN (...)``; false for no words.

    Word lists go into the plan as one SQL expression: the optimizer turns a
    long literal ``IN`` into a hash-set lookup, and building it from text
    costs one call instead of one per word.
    """
    ws = sorted(set(words))
    if not ws:
        return "false"
    return f"{expr} IN ({', '.join(sql_string(w) for w in ws)})"


def sql_listed(token: str, words: Iterable[str] | str) -> str:
    """SQL text: whether ``token`` is one of ``words`` (strings, or the name of an array column)."""
    if isinstance(words, str):
        return f"array_contains({quoted(words)}, {token})"
    return sql_in(token, filter(token_word, words))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def remove_stop_words(
    clean_text: str,
    stop_words: Iterable[str] | str,
    wildcard: bool = False,
) -> Column:
    """Delete whole letter runs equal to a stop entry and keep all white space.

    ``clean_text`` names a column holding output of :func:`normalize_text`.
    Entries are literal, so only entries made of a-z letters can match. With
    ``wildcard`` an entry ``p.`` also deletes every word that is ``p``
    followed by exactly one letter. The text is cut into letter runs and the
    runs between them; removing a run and joining the rest back keeps the
    surrounding white space in place.
    """
    if isinstance(stop_words, str):
        hit = f"array_contains({quoted(stop_words)}, r)"
        if wildcard:
            hit = f"({hit} OR (length(r) > 1 AND array_contains({quoted(stop_words)}, concat(substring(r, 1, length(r) - 1), '.'))))"
        return _without_runs(clean_text, hit)
    stop = list(stop_words)
    literal = [w for w in stop if letter_word(w)]
    prefixes = wildcard_prefixes(stop) if wildcard else []
    if not literal and not prefixes:
        return F.col(clean_text)
    hit = sql_in("r", literal)
    if prefixes:
        hit = f"({hit} OR (length(r) > 1 AND {sql_in('substring(r, 1, length(r) - 1)', prefixes)}))"
    return _without_runs(clean_text, hit)


def _without_runs(clean_text: str, hit: str) -> Column:
    runs = f"regexp_extract_all({quoted(clean_text)}, '{_RUNS_PATTERN}', 0)"
    return F.expr(f"array_join(filter({runs}, r -> NOT {hit}), '')")


def split_tokens(text: Column | str) -> Column:
    """Split at single spaces, keeping leading and inner empty tokens.

    Trailing empty tokens are dropped, ``''`` gives ``['']`` and text made of
    spaces only gives no tokens. Tabs and newlines do not split.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def letter_run_tokens(text: Column | str) -> Column:
    """The maximal runs of a-z letters, in order; no empty tokens."""
    return F.regexp_extract_all(_col(text), F.lit("[a-z]+"), 0)


def count_in(tokens: str, words: Iterable[str] | str) -> Column:
    """Number of elements of array column ``tokens`` equal to one of ``words``; each occurrence counts."""
    return F.expr(f"size(filter({quoted(tokens)}, t -> {sql_listed('t', words)}))")


def ratio(hits: Column, no_words: Column) -> Column:
    """``hits / no_words`` as a double, null when there are no tokens."""
    return F.when(no_words > 0, hits.cast("double") / no_words.cast("double"))


def sentiment_label(pos: Column, neg: Column) -> Column:
    """'positive' when pos >= neg (ties included), else 'negative'; null ratios give 'negative'."""
    return F.when(pos >= neg, F.lit("positive")).otherwise(F.lit("negative"))


def hashtags(text: Column | str) -> Column:
    """Every hashtag occurrence in text order, case kept, without the '#'."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1)


def words_lower(text: Column | str) -> Column:
    """Runs of Unicode letters, digits and '_', each lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units: characters beyond the BMP count twice."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("bigint")
