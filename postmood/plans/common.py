"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmood.operators.ingest import MAX_PHRASES, PhraseTable, TrackedPhrases, tracked_phrases
from postmood.operators.lexicon import MAX_PLAN_WORDS, Lexicon, scan_lexicon, word_lists
from postmood.operators.lexicon_join import LexiconTable
from postmood.sources.tables import read_table


def lexicon_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_lexicon(read_table(spark, tables_dir, "lexicon_lines"))


def load_lexicon(spark: SparkSession, tables_dir: str, max_words: int | None = MAX_PLAN_WORDS) -> Lexicon | LexiconTable:
    """The three word lists, shipped to every executor inside the plan, or kept as a table beyond ``max_words``."""
    return word_lists(lexicon_words(spark, tables_dir), max_words)


def load_phrases(spark: SparkSession, tables_dir: str, max_phrases: int | None = MAX_PHRASES) -> TrackedPhrases | PhraseTable:
    """The tracked phrases, embedded in the plan, or kept as a table beyond ``max_phrases``."""
    return tracked_phrases(read_table(spark, tables_dir, "track_phrases"), max_phrases)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def posts_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).filter("text IS NOT NULL")
