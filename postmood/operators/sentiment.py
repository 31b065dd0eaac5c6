"""Scoring cleaned posts against the word lists.

``score_posts`` is the core operator: from raw text it derives the stop-word
free text, its tokens, positive and negative hit counts, the two ratios, the
label and the two length features in a single projection. It adds no shuffle
and no state, so it runs the same on a table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.operators.lexicon import Lexicon
from postmood.operators.lexicon_join import LexiconTable

SCORE_COLUMNS = ["text", "ratio_pos_words", "ratio_neg_words", "no_words", "no_chars", "label"]

TOKENIZERS = ("split", "letter_runs")


def _tokens(text: Column, tokenizer: str) -> Column:
    if tokenizer == "split":
        return tx.split_tokens(text)
    if tokenizer == "letter_runs":
        return tx.letter_run_tokens(text)
    raise ValueError(f"unknown tokenizer {tokenizer!r}; expected one of {TOKENIZERS}")


def score(
    df: DataFrame,
    lexicon: Lexicon | LexiconTable,
    text_col: str = "text",
    tokenizer: str = "split",
    wildcard_stops: bool = False,
    cleaned: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Score each row of ``df`` from its ``text_col``.

    Output: the ``keep`` columns followed by ``text`` (cleaned, stop words
    removed), ``ratio_pos_words``, ``ratio_neg_words``, ``no_words``,
    ``no_chars`` and ``label``. One output row per input row.
    ``tokenizer`` is ``split`` (single spaces, empty tokens counted) or
    ``letter_runs``. ``wildcard_stops`` makes stop entries ending in '.'
    delete the prefix plus one letter. ``cleaned`` says ``text_col`` is
    already normalised.
    """
    stop_free = stop_free_text(df, lexicon, text_col, wildcard_stops, cleaned, keep)
    return score_stop_free(stop_free, lexicon, tokenizer, keep)


def stop_free_text(
    df: DataFrame,
    lexicon: Lexicon | LexiconTable,
    text_col: str = "text",
    wildcard_stops: bool = False,
    cleaned: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """The ``keep`` columns and ``text``: ``text_col`` cleaned (unless ``cleaned``) with stop words removed."""
    keep = list(keep or [])
    raw = F.col(text_col)
    clean = raw if cleaned else tx.normalize_text(raw)
    stage0 = df.select(*keep, clean.alias("_clean"))
    stage0, stop = lexicon.with_stop_words(stage0, "_clean", wildcard_stops)
    return stage0.select(*keep, tx.remove_stop_words("_clean", stop, wildcard=wildcard_stops).alias("text"))


def score_stop_free(df: DataFrame, lexicon: Lexicon | LexiconTable, tokenizer: str = "split", keep: list[str] | None = None) -> DataFrame:
    """Tokens, hits, ratios, lengths and label of stop-word-free ``text`` (see :func:`score`)."""
    keep = list(keep or [])
    tokens = _tokens(F.col("text"), tokenizer)
    stage2 = df.select(*keep, "text", tokens.alias("_tokens"))
    stage2, positive, negative = lexicon.with_polar_words(stage2, "text", lambda text: _tokens(text, tokenizer))
    n = F.size("_tokens")
    stage3 = stage2.select(
        *keep,
        "text",
        n.alias("no_words"),
        tx.count_in("_tokens", positive).alias("_pos"),
        tx.count_in("_tokens", negative).alias("_neg"),
    )
    pos = tx.ratio(F.col("_pos"), F.col("no_words"))
    neg = tx.ratio(F.col("_neg"), F.col("no_words"))
    return stage3.select(
        *keep,
        "text",
        pos.alias("ratio_pos_words"),
        neg.alias("ratio_neg_words"),
        F.col("no_words").cast("int").alias("no_words"),
        F.length("text").cast("int").alias("no_chars"),
        tx.sentiment_label(pos, neg).alias("label"),
    )


def english_posts(posts: DataFrame) -> DataFrame:
    """Posts whose ``lang`` is exactly ``en`` and whose text is present."""
    return posts.filter((F.col("lang") == "en") & F.col("text").isNotNull())


def training_table(posts: DataFrame, lexicon: Lexicon | LexiconTable, tokenizer: str = "split", wildcard_stops: bool = False) -> DataFrame:
    """English posts scored into the seven-column training layout."""
    scored = score(
        english_posts(posts).select("post_id", "text"),
        lexicon,
        tokenizer=tokenizer,
        wildcard_stops=wildcard_stops,
        keep=["post_id"],
    )
    return scored.select(F.col("post_id").alias("id"), *SCORE_COLUMNS)


def hit_counts(stop_free: DataFrame, lexicon: Lexicon | LexiconTable, id_col: str) -> DataFrame:
    """``id_col``, ``pos_hits`` and ``neg_hits``: tokens of stop-word-free ``text`` in the two lists."""
    listed, positive, negative = lexicon.with_polar_words(stop_free.select(id_col, "text"), "text", tx.split_tokens)
    tokens = listed.withColumn("_tokens", tx.split_tokens("text"))
    return tokens.select(
        id_col,
        tx.count_in("_tokens", positive).cast("int").alias("pos_hits"),
        tx.count_in("_tokens", negative).cast("int").alias("neg_hits"),
    )


def token_matches(scored: DataFrame, lexicon: Lexicon | LexiconTable, id_col: str = "id") -> DataFrame:
    """One row per token occurrence found in the positive or negative list.

    ``scored`` has ``id_col`` and stop-word-free ``text``. Only matching tokens
    are exploded, and a word in both lists gives one row per list.
    """
    listed, positive, negative = lexicon.with_polar_words(scored.select(F.col(id_col).alias("id"), "text"), "text", tx.split_tokens)
    tokens = listed.withColumn("_tokens", tx.split_tokens("text"))
    indexed = "transform(_tokens, (t, i) -> named_struct('token_pos', i, 'token', t))"

    def matches(name: str, words) -> str:
        tagged = f"s -> named_struct('token_pos', s.token_pos, 'token', s.token, 'list_name', {tx.sql_string(name)})"
        return f"transform(filter({indexed}, s -> {tx.sql_listed('s.token', words)}), {tagged})"

    both = F.expr(f"concat({matches('positive', positive)}, {matches('negative', negative)})")
    return (
        tokens.select("id", F.explode(both).alias("m"))
        .select("id", F.col("m.token_pos").cast("int").alias("token_pos"), "m.token", "m.list_name")
    )


def label_counts(scored: DataFrame) -> DataFrame:
    """Rows per label; partial aggregation keeps the shuffle to a few rows per task."""
    return scored.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def hashtag_sentiment(tagged: DataFrame) -> DataFrame:
    """Per lower-cased hashtag: occurrences and their split by label.

    ``tagged`` has ``hashtags`` (array) and ``label``. Each occurrence counts,
    so a tag twice in one post counts twice. The aggregation combines on the
    map side, so a very common tag does not overload one task.
    """
    exploded = tagged.select(F.explode("hashtags").alias("tag"), "label")
    return (
        exploded.groupBy(F.lower("tag").alias("hashtag"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("label") == "positive", 1)).alias("n_positive"),
            F.count(F.when(F.col("label") == "negative", 1)).alias("n_negative"),
        )
    )
