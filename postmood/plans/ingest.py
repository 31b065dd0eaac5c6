"""Jobs that track posts, fan them out per hashtag and publish keyed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.functions.rows import rows_where
from postmood.operators import ingest as ig
from postmood.operators.sentiment import score
from postmood.plans.common import load_lexicon, load_phrases, posts
from postmood.sources.topic import publish_to_folder, read_published
from postmood.sources.workspace import fresh_folder


def keyword_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts holding every word of at least one tracked phrase, all columns."""
    return ig.keyword_track(posts(spark, tables_dir), load_phrases(spark, tables_dir))


def phrase_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts matched by each tracked phrase that has a word."""
    return ig.phrase_match_counts(posts(spark, tables_dir), load_phrases(spark, tables_dir))


def hashtag_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence with the post's whole text."""
    return ig.hashtag_fanout(posts(spark, tables_dir))


def message_keying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fanned-out texts keyed by ``<post_id>:<tag position>``."""
    return ig.key_messages(ig.hashtag_fanout(posts(spark, tables_dir)))


def ingest_track_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked posts published as one keyed record per hashtag, read back from the landing folder."""
    phrases = load_phrases(spark, tables_dir)
    path = fresh_folder(spark, "topic_posts")
    publish_to_folder(ig.track_and_fan_out(posts(spark, tables_dir), phrases), path)
    return read_published(spark, path)


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records found in the topic after publishing the tracked fan-out."""
    return ingest_track_fanout(spark, tables_dir)


def fanout_then_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked posts fanned out per hashtag, each copy carrying its post's score.

    Each post is scored once, before the fan-out; its copies share the score.
    """
    lex = load_lexicon(spark, tables_dir)
    tracked = ig.keyword_track(posts(spark, tables_dir), load_phrases(spark, tables_dir))
    with_tags = tracked.select("post_id", "text", tx.hashtags("text").alias("_tags"))
    tagged = rows_where(with_tags.withColumn("_tagged", F.size("_tags") > 0), "_tagged", ["post_id", "text", "_tags"])
    scored = score(tagged, lex, keep=["post_id", "_tags"])
    return scored.select(
        F.col("post_id").alias("id"),
        F.posexplode("_tags").alias("tag_pos", "_tag"),
        "text", "ratio_pos_words", "ratio_neg_words", "label",
    ).select("id", F.col("tag_pos").cast("int"), "text", "ratio_pos_words", "ratio_neg_words", "label")
