"""Jobs that clean, tokenise, score and label landed posts.

The step jobs (cleaning, stop words, tokens, hits, ratios, labels, lengths)
expose one stage of the scorer each, over every post with text. The table
jobs score English posts into the seven-column training layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.functions.rows import rows_where
from postmood.operators import sentiment as sn
from postmood.operators.ingest import extract_hashtags
from postmood.operators.lexicon import Lexicon, unmatchable_entries
from postmood.operators.lexicon_join import LexiconTable
from postmood.plans.common import lexicon_words, load_lexicon, posts, posts_with_text
from postmood.sources.training_csv import read_training_csv, write_training_csv
from postmood.sources.workspace import fresh_folder

PREVIEW_ROWS = 10


def lexicon_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three word lists as (list_name, word) rows."""
    return lexicon_words(spark, tables_dir)


def unmatchable_lexicon_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative words that scoring can never count, with the reason."""
    return unmatchable_entries(lexicon_words(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of every post with text."""
    return posts_with_text(spark, tables_dir).select("post_id", tx.normalize_text("text").alias("clean_text"))


def _stop_free(spark: SparkSession, tables_dir: str, wildcard: bool = False, lexicon: Lexicon | LexiconTable | None = None) -> DataFrame:
    lex = lexicon or load_lexicon(spark, tables_dir)
    return sn.stop_free_text(posts_with_text(spark, tables_dir), lex, wildcard_stops=wildcard, keep=["post_id"])


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text with whole stop words deleted and white space kept."""
    return _stop_free(spark, tables_dir)


def remove_stop_words_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As remove_stop_words; stop entries ending in '.' also delete prefix-plus-one-letter words."""
    return _stop_free(spark, tables_dir, wildcard=True)


def tokenize_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of stop-word-free text split at single spaces, and their number."""
    tokens = _stop_free(spark, tables_dir).select("post_id", tx.split_tokens("text").alias("tokens"))
    return tokens.select("post_id", "tokens", F.size("tokens").cast("int").alias("no_words"))


def tokenize_letter_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter runs of stop-word-free text, and their number."""
    tokens = _stop_free(spark, tables_dir).select("post_id", tx.letter_run_tokens("text").alias("tokens"))
    return tokens.select("post_id", "tokens", F.size("tokens").cast("int").alias("no_words"))


def _all_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    lex = load_lexicon(spark, tables_dir)
    return sn.score(posts_with_text(spark, tables_dir).select("post_id", "text"), lex, keep=["post_id"])


def lexicon_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens found in the positive and in the negative list, per post."""
    lex = load_lexicon(spark, tables_dir)
    return sn.hit_counts(_stop_free(spark, tables_dir, lexicon=lex), lex, "post_id")


def lexicon_join_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As lexicon_hit_counts, with all three lists joined as a table instead of embedded."""
    lex = LexiconTable(lexicon_words(spark, tables_dir))
    return sn.hit_counts(_stop_free(spark, tables_dir, lexicon=lex), lex, "post_id")


def sentiment_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive and negative hits divided by the token count, null without tokens."""
    return _all_scored(spark, tables_dir).select("post_id", "ratio_pos_words", "ratio_neg_words")


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'positive' when the positive ratio is at least the negative one, else 'negative'."""
    return _all_scored(spark, tables_dir).select("post_id", "label")


def length_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and character count of stop-word-free text."""
    return _all_scored(spark, tables_dir).select("post_id", "no_words", "no_chars")


def training_table(
    spark: SparkSession, tables_dir: str, tokenizer: str = "split", wildcard_stops: bool = False,
    lexicon: Lexicon | LexiconTable | None = None,
) -> DataFrame:
    """English posts scored into the seven-column training layout (not written)."""
    lex = lexicon or load_lexicon(spark, tables_dir)
    return sn.training_table(posts(spark, tables_dir), lex, tokenizer, wildcard_stops)


def write_training_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the seven-column training table as Parquet; an existing folder fails unless mode says otherwise."""
    rows.write.mode(mode).parquet(path)


def score_posts_to_training_table(
    spark: SparkSession, tables_dir: str, output: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Score English posts, write the training table and return it as written.

    ``output`` names the table's folder (default: a new folder under the
    session's checkpoint folder); an existing folder is an error unless
    ``overwrite``.
    """
    path = output or fresh_folder(spark, "training_table")
    write_training_table(training_table(spark, tables_dir), path, mode="overwrite" if overwrite else "errorifexists")
    return spark.read.parquet(path)


def score_posts_letter_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts scored with letter-run tokens, so stop-word gaps are not counted."""
    return training_table(spark, tables_dir, tokenizer="letter_runs")


def score_posts_wildcard_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts scored with stop entries ending in '.' read as one-letter wildcards."""
    return training_table(spark, tables_dir, wildcard_stops=True)


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten scored English posts by id, then text."""
    return training_table(spark, tables_dir).orderBy("id", "text").limit(PREVIEW_ROWS)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored English posts per label."""
    return sn.label_counts(training_table(spark, tables_dir))


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lower-cased hashtag, its occurrences in English posts split by label."""
    lex = load_lexicon(spark, tables_dir)
    english = sn.english_posts(posts(spark, tables_dir)).select("text", tx.hashtags("text").alias("hashtags"))
    # Only tagged posts count, so untagged ones are dropped before scoring.
    tagged = rows_where(english.withColumn("_tagged", F.size("hashtags") > 0), "_tagged", ["text", "hashtags"])
    scored = sn.score(tagged, lex, keep=["hashtags"])
    return sn.hashtag_sentiment(scored)


def lexicon_token_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of a scored English post that is in the positive or negative list."""
    lex = load_lexicon(spark, tables_dir)
    return sn.token_matches(training_table(spark, tables_dir, lexicon=lex), lex)


def training_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write scored posts as the headerless training CSV and read them back."""
    path = fresh_folder(spark, "training_csv")
    write_training_csv(training_table(spark, tables_dir), path)
    return read_training_csv(spark, path)


def hashtag_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's hashtags in text order."""
    return extract_hashtags(posts(spark, tables_dir))
