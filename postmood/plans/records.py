"""Jobs over topic records: reading, scoring, joining and rendering them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.functions.render import result_line
from postmood.operators import records as rc
from postmood.operators.joins import score_join as join_scores
from postmood.operators.joins import score_join_labelled
from postmood.operators.sentiment import score
from postmood.plans.common import load_lexicon
from postmood.sources.tables import read_table
from postmood.sources.topic import landed_records, publish_to_folder, read_published
from postmood.sources.training_csv import TRAINING_COLUMNS, read_training_csv, write_training_csv
from postmood.sources.workspace import fresh_folder


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def topic_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the landed post-text topic, key and value as stored."""
    return landed_records(_messages(spark, tables_dir))


def raw_message_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records keyed by source post id with cleaned text; unusable records dropped."""
    return rc.raw_message_records(_messages(spark, tables_dir))


def length_id_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose id is the raw text's UTF-16 length."""
    return rc.length_id_records(_messages(spark, tables_dir))


def json_post_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid English JSON posts with integer id and cleaned text."""
    return rc.json_post_records(read_table(spark, tables_dir, "post_json"))


def json_post_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON payloads the English-post reader drops, kept for inspection."""
    return rc.json_post_rejects(read_table(spark, tables_dir, "post_json"))


def labelled_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records scored and labelled once each (id, text, ratios, label, lengths)."""
    lex = load_lexicon(spark, tables_dir)
    records = rc.raw_message_records(_messages(spark, tables_dir))
    return score(records, lex, text_col="clean_text", cleaned=True, keep=["id"])


def result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled record rendered as ``(id,text,pos,neg,label)``."""
    scored = labelled_messages(spark, tables_dir)
    line = result_line(F.col("id"), F.col("text"), F.col("ratio_pos_words"), F.col("ratio_neg_words"), F.col("label"))
    return scored.select("id", line.alias("line"))


def score_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-side and negative-side scores joined on equal id and text."""
    lex = load_lexicon(spark, tables_dir)
    return join_scores(rc.raw_message_records(_messages(spark, tables_dir)), lex)


def score_messages_by_length_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with length ids, sides joined on id and text, then labelled."""
    lex = load_lexicon(spark, tables_dir)
    return score_join_labelled(rc.length_id_records(_messages(spark, tables_dir)), lex)


def message_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored topic records in the seven-column training layout."""
    return labelled_messages(spark, tables_dir).select(*TRAINING_COLUMNS)


def message_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored topic records written as the headerless training CSV and read back."""
    path = fresh_folder(spark, "message_training_csv")
    write_training_csv(message_training_rows(spark, tables_dir), path)
    return read_training_csv(spark, path)


def republish_missing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag records of known posts that never reached the topic, published and read back."""
    path = fresh_folder(spark, "missing_records")
    publish_to_folder(rc.missing_records(_messages(spark, tables_dir)), path)
    return read_published(spark, path)
