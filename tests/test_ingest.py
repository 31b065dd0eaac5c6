"""Phrase tracking, hashtags, fan-out and keys, on hand-written posts."""

import pytest
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.operators import ingest as ig

POSTS_SCHEMA = "post_id long, user_id long, lang string, text string, created_at timestamp, ingested_at timestamp"


def _posts(spark, texts):
    rows = [(i, 1, "en", t, None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def _phrases(spark, phrases):
    return ig.tracked_phrases(spark.createDataFrame(list(enumerate(phrases)), "phrase_id int, phrase string"))


def test_hashtag_rules(spark):
    df = spark.createDataFrame(
        [("#a b\t#Çedilla #a #2026go a#b #-x #zorbit, #_u1 #x_y9",), ("no tags",), ("#",)], "t string"
    )
    got = [r[0] for r in df.select(tx.hashtags("t")).collect()]
    assert got == [["a", "Çedilla", "a", "zorbit", "_u1", "x_y9"], [], []]


def test_keyword_track_words_and_case(spark):
    # Post texts and phrases are made up for the test.
    posts = _posts(spark, ["I LOVE #Zorbit today", "zorbit-love", "love", None, "bad coffee, good food", "coffee"])
    phrases = _phrases(spark, ["zorbit love", "  ", "", "Bad COFFEE", "bad coffee"])
    kept = sorted(r["post_id"] for r in ig.keyword_track(posts, phrases).collect())
    assert kept == [0, 1, 4]
    counts = {r["phrase_id"]: r["n_posts"] for r in ig.phrase_match_counts(posts, phrases).collect()}
    assert counts == {0: 2, 3: 1, 4: 1}


def test_keyword_track_rejects_empty_phrase_list(spark):
    with pytest.raises(ValueError):
        _phrases(spark, ["", "  ", "#!"])


def test_keyword_track_keeps_repeated_rows(spark):
    posts = _posts(spark, ["zorbit", "zorbit"]).withColumn("post_id", F.lit(5).cast("long"))
    assert ig.keyword_track(posts, _phrases(spark, ["ZORBIT"])).count() == 2


def test_fanout_rows_equal_tag_occurrences(spark):
    texts = ["#a #b #a", "none", "x #c", None]
    posts = _posts(spark, texts)
    fan = ig.hashtag_fanout(posts).collect()
    assert len(fan) == 4
    assert sorted((r["post_id"], r["tag_pos"], r["hashtag"]) for r in fan) == [
        (0, 0, "a"), (0, 1, "b"), (0, 2, "a"), (2, 0, "c")
    ]
    assert all(r["text"] == texts[r["post_id"]] for r in fan)
    keys = sorted(r["msg_key"] for r in ig.key_messages(ig.hashtag_fanout(posts)).collect())
    assert keys == ["0:0", "0:1", "0:2", "2:0"]


def test_more_phrases_than_a_plan_holds(spark):
    # Posts and phrases made up for the test: one matching text repeats, one phrase repeats, one has no word.
    texts = ["Love my zorbit"] * 10 + ["word7 and word8", "word400", "love", "", None]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    listed = ["zorbit love", "zorbit LOVE", "word8 word7 word7", "?"] + [f"word{i} tail" for i in range(400)] + ["word400"]
    phrases = spark.createDataFrame(list(enumerate(listed)), "phrase_id int, phrase string")
    joined, embedded = ig.tracked_phrases(phrases), ig.tracked_phrases(phrases, max_phrases=None)
    assert isinstance(joined, ig.PhraseTable) and isinstance(embedded, ig.TrackedPhrases)
    tracked = sorted(map(tuple, ig.keyword_track(posts, joined).collect()))
    assert tracked == sorted(map(tuple, ig.keyword_track(posts, embedded).collect())) and len(tracked) == 12
    counts = sorted(map(tuple, ig.phrase_match_counts(posts, joined).collect()))
    assert counts == sorted(map(tuple, ig.phrase_match_counts(posts, embedded).collect()))
    assert counts[:3] == [(0, 10), (1, 10), (2, 1)] and len(counts) == 404
