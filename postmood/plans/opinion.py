"""Jobs on what posts say: opinion on tracked phrases over time, and words that the lists lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.ingest import phrase_words, with_phrases
from postmood.operators.opinion import daily_opinion, word_leanings
from postmood.operators.sentiment import english_posts, score
from postmood.plans.common import lexicon_words, load_lexicon, load_phrases, posts
from postmood.plans.scoring import training_table
from postmood.sources.tables import read_table
from postmood.sources.workspace import fresh_folder


def phrase_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tracked phrase and day, how many English posts were positive and how many negative."""
    if phrase_words(read_table(spark, tables_dir, "track_phrases")).isEmpty():
        return spark.createDataFrame([], "phrase_id int, day date, n_posts bigint, n_positive bigint, n_negative bigint")
    english = english_posts(posts(spark, tables_dir)).select("post_id", "text", "created_at")
    matched = with_phrases(english, load_phrases(spark, tables_dir))
    return daily_opinion(score(matched, load_lexicon(spark, tables_dir), keep=["post_id", "created_at", "phrase_ids"]))


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in neither the positive nor the negative list, with how much they lean towards posts of either label."""
    path = fresh_folder(spark, "distinct_texts")
    training_table(spark, tables_dir).select("text", "label").distinct().write.parquet(path)
    return word_leanings(spark.read.parquet(path), lexicon_words(spark, tables_dir))
