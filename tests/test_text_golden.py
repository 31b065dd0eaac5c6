"""Hand-worked rows for cleaning, stop words, tokens, ratios and labels."""

import pytest

from postmood.functions import text as tx
from postmood.operators.lexicon import Lexicon
from postmood.operators.sentiment import score

LEX = Lexicon.of(
    positive=["good", "great", "love", "best", "well-known"],
    negative=["bad", "awful", "slow"],
    stop=["the", "is", "not", "and", "this", "best"],
)

# Post texts made up for the test, worked out by hand:
# (id, raw text, cleaned stop-free text, no_words, no_chars, pos hits, neg hits, label)
GOLDEN = [
    (1, "I love this GREAT phone! #tech", "i love  great phone tech", 6, 24, 2, 0, "positive"),
    (2, "The service is slow and awful #fail #food", " service  slow  awful fail food", 8, 31, 0, 2, "negative"),
    (3, "good food, bad coffee", "good food bad coffee", 4, 20, 1, 1, "positive"),
    (4, "not good", " good", 2, 5, 1, 0, "positive"),
    (5, "this is the", "  ", 0, 2, 0, 0, "negative"),
    (6, "12345 !!!", "", 1, 0, 0, 0, "positive"),
    (7, "good\nbad", "good\nbad", 1, 8, 0, 0, "positive"),
    (8, "The best well-known café 😀", "  wellknown caf", 4, 15, 0, 0, "positive"),
    (9, "good http://t.example/Ab1 @bob", "good httptexampleab bob", 3, 23, 1, 0, "positive"),
    (10, "\n bad bad good this\t", "bad bad good ", 3, 13, 1, 2, "negative"),
]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([(g[0], g[1]) for g in GOLDEN], "id long, text string")
    rows = score(df, LEX, keep=["id"]).collect()
    return {r["id"]: r for r in rows}


@pytest.mark.parametrize("row", GOLDEN, ids=[str(g[0]) for g in GOLDEN])
def test_golden_row(scored, row):
    rid, _, text, no_words, no_chars, pos, neg, label = row
    r = scored[rid]
    assert r["text"] == text
    assert r["no_words"] == no_words
    assert r["no_chars"] == no_chars
    if no_words == 0:
        assert r["ratio_pos_words"] is None and r["ratio_neg_words"] is None
    else:
        assert r["ratio_pos_words"] == pytest.approx(pos / no_words)
        assert r["ratio_neg_words"] == pytest.approx(neg / no_words)
    assert r["label"] == label


def test_split_tokens_rules(spark):
    cases = [(" service  slow", ["", "service", "", "slow"]), ("bad bad good ", ["bad", "bad", "good"]),
             ("good\nbad", ["good\nbad"]), ("", [""]), ("   ", []), ("a\t ", ["a\t"])]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = [r[0] for r in df.select(tx.split_tokens("t")).collect()]
    assert got == [c[1] for c in cases]


def test_wildcard_stop_entries(spark):
    df = spark.createDataFrame([("cow co coat cop inch the",)], "t string")
    stop = ["co.", "inc.", "the", "no-one"]
    plain = df.select(tx.remove_stop_words("t", stop)).first()[0]
    wild = df.select(tx.remove_stop_words("t", stop, wildcard=True)).first()[0]
    assert plain == "cow co coat cop inch "
    assert wild == " co coat   "


def test_normalize_keeps_inner_whitespace(spark):
    df = spark.createDataFrame([("\x0b  Ab-c\t d\r\n",), ("",), ("😀!!",)], "t string")
    got = [r[0] for r in df.select(tx.normalize_text("t")).collect()]
    assert got == ["abc\t d", "", ""]
