"""Counting labelled posts by phrase and day, and by word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions import text as tx

POSITIVE, NEGATIVE = 1, 2


def daily_opinion(posts: DataFrame) -> DataFrame:
    """Distinct posts per phrase and UTC day, in all and by label.

    ``posts`` has ``post_id``, ``created_at``, ``label`` and ``phrase_ids``. A
    post that lands again counts once; one that landed with several texts can
    count under both labels. The labels of each post are combined as flags, so
    one pass gives all three distinct counts.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    flag = F.when(F.col("label") == "positive", POSITIVE).otherwise(NEGATIVE)
    matched = posts.select(F.explode("phrase_ids").alias("phrase_id"), day.alias("day"), "post_id", flag.alias("flag"))
    per_post = matched.groupBy("phrase_id", "day", "post_id").agg(F.bit_or("flag").alias("flags"))
    having = lambda flag: F.count(F.when(F.col("flags").bitwiseAND(F.lit(flag)) != 0, 1))
    return per_post.groupBy("phrase_id", "day").agg(
        F.count(F.lit(1)).alias("n_posts"), having(POSITIVE).alias("n_positive"), having(NEGATIVE).alias("n_negative"))


def word_leanings(texts: DataFrame, words: DataFrame) -> DataFrame:
    """How much each unlisted word leans towards positive texts (above 1) or negative ones (below 1).

    ``texts`` has distinct stop-word-free ``text`` with its ``label``;
    ``words`` are the scanned lists. ``lean`` compares the shares of positive
    and negative texts that hold the word, each as if two more texts, one of
    them with the word, had been seen.
    """
    of = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    held = texts.select("label", F.explode(F.array_distinct(tx.letter_run_tokens("text"))).alias("word"))
    counts = held.groupBy("word").agg(
        F.count(F.when(F.col("label") == "positive", 1)).alias("n_positive"), F.count(F.when(F.col("label") == "negative", 1)).alias("n_negative"))
    share = lambda name: (F.col(f"n_{name}") + 1) / F.lit(of.get(name, 0) + 2)
    listed = words.where(F.col("list_name").isin("positive", "negative")).select("word")
    return counts.join(listed, "word", "left_anti").select("word", "n_positive", "n_negative", (share("positive") / share("negative")).alias("lean"))
