"""Selecting posts by tracked phrases and fanning them out per hashtag.

Tracked phrases are mostly a short list (a feed tracks at most a few hundred
keywords). They are embedded in the plan as literal expressions, so matching
is a per-row expression with no join or shuffle: each post's words are reduced
to the phrase vocabulary by a hash-set lookup, then every phrase is tested
against that small set. A longer list stays a table, joined with the words of
each distinct text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.functions.rows import rows_where
from postmood.operators.per_text import with_text_results

# Phrases up to which each becomes one expression in the plan; more are joined as a table.
MAX_PHRASES = 400


@dataclass(frozen=True)
class TrackedPhrases:
    """Phrases that have at least one word: (phrase_id, distinct lower-case words)."""

    phrases: tuple[tuple[int, tuple[str, ...]], ...]

    @property
    def vocabulary(self) -> list[str]:
        """Every word of every phrase, once."""
        return sorted({w for _, words in self.phrases for w in words})

    def tracked_words(self, text: Column | str) -> Column:
        """The distinct lower-cased words of ``text`` that occur in some phrase.

        Words outside the phrase vocabulary are dropped by a hash-set lookup
        first, so the phrase tests compare against a handful of words, not
        every word of a long post.
        """
        vocab = self.vocabulary
        return F.array_distinct(F.filter(tx.words_lower(text), lambda w: w.isin(vocab)))

    def _phrase_tests(self, words: Column) -> list[tuple[int, Column]]:
        # Plain expressions rather than a lambda over the phrase list: a column
        # used inside a lambda would be re-derived for every phrase word.
        return [(pid, reduce(and_, [F.array_contains(words, w) for w in ws])) for pid, ws in self.phrases]

    def matched_ids(self, words: Column) -> Column:
        """Ids of the phrases all of whose words are in ``words`` (see :meth:`tracked_words`)."""
        return F.array_compact(F.array(*[F.when(test, F.lit(pid)) for pid, test in self._phrase_tests(words)]))

    def matches(self, words: Column) -> Column:
        """True when every word of at least one phrase is in ``words`` (see :meth:`tracked_words`)."""
        # A flat list of tests: thousands of nested ORs would overflow the planner's stack.
        return F.coalesce(*[F.when(test, F.lit(True)) for _, test in self._phrase_tests(words)], F.lit(False))


@dataclass(frozen=True)
class PhraseTable:
    """Tracked phrases kept as a table (``phrase_id``, ``words``), for lists too long to embed in a plan."""

    phrases: DataFrame

    def with_matches(self, posts: DataFrame) -> DataFrame:
        """``posts`` with ``_phrases``, the ids of the phrases all of whose words are in the text; null for none.

        Each phrase is filed under its rarest word, the one that the fewest
        texts hold. Only texts with that word are tested for the others, so a
        common word doesn't meet every phrase that has it.
        """
        listed = self.phrases.groupBy("phrase_id", "words").agg(F.count(F.lit(1)).alias("rows"))
        vocabulary = listed.select(F.explode("words").alias("word")).distinct()

        def derive(texts: DataFrame) -> DataFrame:
            words = texts.select("_key", F.explode(F.array_distinct(tx.words_lower("_text"))).alias("word"))
            # The words of each text that any phrase has, found once: both steps below read them.
            held = words.join(vocabulary, "word").groupBy("_key").agg(F.collect_list("word").alias("held")).checkpoint(eager=True)
            posted = held.select("_key", "held", F.explode("held").alias("word"))
            texts_with = posted.groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
            filed = listed.select("*", F.explode("words").alias("word")).join(texts_with, "word").groupBy("phrase_id", "words", "rows").agg(
                F.min(F.struct("texts", "word")).alias("rarest"), F.count(F.lit(1)).alias("known")).where("known = size(words)")
            matched = posted.join(filed.select("phrase_id", "words", "rows", F.col("rarest.word").alias("word")), "word").where(
                F.size(F.array_except("words", "held")) == 0)
            return matched.groupBy("_key").agg(F.flatten(F.collect_list(F.expr("array_repeat(phrase_id, int(rows))"))).alias("_phrases"))

        return with_text_results(posts, "text", derive)


def phrase_words(phrases: DataFrame) -> DataFrame:
    """(``phrase_id``, ``words``): the distinct lower-cased words of each phrase that has any."""
    return phrases.select("phrase_id", F.array_sort(F.array_distinct(tx.words_lower("phrase"))).alias("words")).where("size(words) > 0")


def tracked_phrases(phrases: DataFrame, max_phrases: int | None = MAX_PHRASES) -> TrackedPhrases | PhraseTable:
    """Read ``phrase_id``, ``phrase`` rows; words are runs of letters, digits and '_'.

    Up to ``max_phrases`` phrases are embedded in the plan; a longer list stays
    a table and is joined. Both match alike. None embeds any number. Phrases
    without a word are ignored; ``ValueError`` if no phrase has one.
    """
    split = phrase_words(phrases)
    rows = (split if max_phrases is None else split.limit(max_phrases + 1)).collect()
    if not rows:
        raise ValueError("no tracked phrase has a word: nothing to track")
    if max_phrases is not None and len(rows) > max_phrases:
        return PhraseTable(split)
    return TrackedPhrases(tuple(sorted((int(r["phrase_id"]), tuple(r["words"])) for r in rows)))


def _with_words(posts: DataFrame, phrases: TrackedPhrases) -> DataFrame:
    return posts.filter(F.col("text").isNotNull()).withColumn("_words", phrases.tracked_words("text"))


def keyword_track(posts: DataFrame, phrases: TrackedPhrases | PhraseTable) -> DataFrame:
    """The posts rows, unchanged, that contain every word of some tracked phrase.

    Words compare after lower-casing; null text never matches. Each post's
    words are extracted once (see :func:`~postmood.functions.rows.rows_where`).
    """
    cols = posts.columns
    if isinstance(phrases, PhraseTable):
        return phrases.with_matches(posts.filter("text IS NOT NULL")).where("size(_phrases) > 0").select(*cols)
    flagged = _with_words(posts, phrases).withColumn("_tracked", phrases.matches(F.col("_words")))
    return rows_where(flagged, "_tracked", cols)


def with_phrases(posts: DataFrame, phrases: TrackedPhrases | PhraseTable) -> DataFrame:
    """The posts rows that match a tracked phrase, with ``phrase_ids``, the ids of all that they match."""
    if isinstance(phrases, PhraseTable):
        found = phrases.with_matches(posts.filter("text IS NOT NULL")).withColumnRenamed("_phrases", "phrase_ids")
    else:
        found = _with_words(posts, phrases).withColumn("phrase_ids", phrases.matched_ids(F.col("_words"))).drop("_words")
    return rows_where(found.withColumn("_tracked", F.size("phrase_ids") > 0), "_tracked", [*posts.columns, "phrase_ids"])


def phrase_match_counts(posts: DataFrame, phrases: TrackedPhrases | PhraseTable) -> DataFrame:
    """Posts rows matched per phrase, 0 for phrases that match nothing.

    Matched phrase ids are exploded and counted with map-side combining, so
    the shuffle carries at most one row per phrase per task.
    """
    if isinstance(phrases, PhraseTable):
        all_ids = phrases.phrases.select(F.col("phrase_id").cast("int"))
        matched = phrases.with_matches(posts.filter("text IS NOT NULL")).select(F.explode("_phrases").alias("phrase_id"))
    else:
        all_ids = posts.sparkSession.createDataFrame([(pid,) for pid, _ in phrases.phrases], "phrase_id int")
        matched = _with_words(posts, phrases).select(F.explode(phrases.matched_ids(F.col("_words"))).alias("phrase_id"))
    counts = matched.groupBy("phrase_id").agg(F.count(F.lit(1)).alias("n_posts"))
    return (
        all_ids.join(counts, "phrase_id", "left")
        .select("phrase_id", F.coalesce("n_posts", F.lit(0)).cast("bigint").alias("n_posts"))
    )


def extract_hashtags(posts: DataFrame) -> DataFrame:
    """``post_id`` and the post's hashtags in order; rows with null text are skipped."""
    return posts.filter(F.col("text").isNotNull()).select("post_id", tx.hashtags("text").alias("hashtags"))


def hashtag_fanout(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence with the whole raw text; untagged posts give none."""
    return posts.filter(F.col("text").isNotNull()).select(
        "post_id", F.posexplode(tx.hashtags("text")).alias("tag_pos", "hashtag"), "text"
    ).select("post_id", F.col("tag_pos").cast("int"), "hashtag", "text")


def key_messages(fanout: DataFrame) -> DataFrame:
    """``msg_key`` = ``<post_id>:<tag_pos>``, ``msg_value`` = the text; stable on replay."""
    key = F.concat(F.col("post_id").cast("string"), F.lit(":"), F.col("tag_pos").cast("string"))
    return fanout.select(key.alias("msg_key"), F.col("text").alias("msg_value"))


def track_and_fan_out(posts: DataFrame, phrases: TrackedPhrases | PhraseTable) -> DataFrame:
    """Tracked posts as keyed records, one per hashtag occurrence (all languages)."""
    return key_messages(hashtag_fanout(keyword_track(posts.select("post_id", "text"), phrases)))
