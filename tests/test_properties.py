"""Scoring against a plain-Python model of its rules, on random strings.

The strings are made up for the test from an alphabet of letters, accented
letters, emoji, the six white-space characters, punctuation and digits, so
every cleaning, stop-word and tokenising rule is exercised.
"""

import random
import re

import pytest

from postmood.operators.lexicon import Lexicon
from postmood.operators.sentiment import score

WHITESPACE = " \t\n\x0b\x0c\r"
ALPHABET = list("abcdeAB") + list("  \t\n\x0b\x0c\r") + list("-.,#@'!1é") + ["😀", "ß"]
WORDS = ["good", "bad", "the", "is", "co", "cow", "a", "b", "ab", "ba"]
LEX = Lexicon.of(positive=["good", "ab", "a"], negative=["bad", "ba", "a"], stop=["the", "is", "b", "co."])


def _random_text(rng: random.Random) -> str:
    parts = []
    for _ in range(rng.randint(0, 12)):
        parts.append(rng.choice(WORDS) if rng.random() < 0.5 else "".join(rng.choices(ALPHABET, k=rng.randint(1, 4))))
    return "".join(parts)


def _model(raw: str):
    kept = "".join(ch for ch in raw if ("A" <= ch <= "Z") or ("a" <= ch <= "z") or ch in WHITESPACE)
    clean = kept.strip(WHITESPACE).lower()
    stop = {w for w in LEX.stop if re.fullmatch("[a-z]+", w)}
    text = "".join(r for r in re.findall("[a-z]+|[^a-z]+", clean) if r not in stop)
    if text == "":
        tokens = [""]
    elif text.rstrip(" ") == "":
        tokens = []
    else:
        tokens = text.rstrip(" ").split(" ")
    n = len(tokens)
    pos = sum(t in LEX.positive for t in tokens)
    neg = sum(t in LEX.negative for t in tokens)
    rp, rn = (pos / n, neg / n) if n else (None, None)
    label = "positive" if rp is not None and rp >= rn else "negative"
    return text, rp, rn, n, len(text), label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(20260302)
    return [(i, _random_text(rng)) for i in range(600)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_scoring_matches_model(spark, texts, partitions):
    df = spark.createDataFrame(texts, "id long, text string").repartition(partitions)
    got = {r["id"]: r for r in score(df, LEX, keep=["id"]).collect()}
    assert len(got) == len(texts)
    for i, raw in texts:
        text, rp, rn, n, chars, label = _model(raw)
        r = got[i]
        assert (r["text"], r["no_words"], r["no_chars"], r["label"]) == (text, n, chars, label), repr(raw)
        if rp is None:
            assert r["ratio_pos_words"] is None and r["ratio_neg_words"] is None
        else:
            assert r["ratio_pos_words"] == pytest.approx(rp) and r["ratio_neg_words"] == pytest.approx(rn)
            assert 0 <= r["ratio_pos_words"] <= 1 and 0 <= r["ratio_neg_words"] <= 1


HASHTAG_ALPHABET = list("#aZé日ß_9 \t\n-.,!") + ["😀", "#", "#"]


def test_hashtags_and_phrases_match_model(spark):
    import regex

    from postmood.functions import text as tx
    from postmood.operators import ingest as ig

    rng = random.Random(7)
    texts = [(i, "".join(rng.choices(HASHTAG_ALPHABET, k=rng.randint(0, 30)))) for i in range(600)]
    df = spark.createDataFrame(texts, "post_id long, text string")
    got = {r["post_id"]: r["tags"] for r in df.select("post_id", tx.hashtags("text").alias("tags")).collect()}
    tag = regex.compile(r"(?:^|(?<=[ \t\n\x0b\x0c\r]))#([\p{L}_][\p{L}\p{N}_]*)")
    for i, s in texts:
        assert got[i] == tag.findall(s), repr(s)

    phrases = [(1, "aZ"), (2, "é 9"), (3, "日 ß_9"), (4, "Z")]
    tracked = ig.tracked_phrases(spark.createDataFrame(phrases, "phrase_id int, phrase string"))
    posts = df.selectExpr("post_id", "1L AS user_id", "'en' AS lang", "text", "NULL AS created_at", "NULL AS ingested_at")
    kept = {r["post_id"] for r in ig.keyword_track(posts, tracked).collect()}
    word = regex.compile(r"[\p{L}\p{N}_]+")
    want = set()
    for i, s in texts:
        words = {w.lower() for w in word.findall(s)}
        if any({w.lower() for w in word.findall(p)} <= words for _, p in phrases):
            want.add(i)
    assert kept == want


def _random_payload(rng: random.Random) -> str:
    import json

    fields = {}
    kind = rng.random()
    choices = {
        "id": [7, -3, 0, 2**63 - 1, 2**63, 2**70, "7", 7.5, 1e3, None, True, [1]],
        "text": ["Good day!", "😀 fine", "", "a{b}[c]", 5, None, ["x"], {"a": "}"}, False],
        "lang": ["en", "EN", "fr", None, 1, "en "],
    }
    valid = {"id": [7, -3, 0, 2**63 - 1], "text": ["Good day!", "😀 fine", "", "a{b}[c]"], "lang": ["en"]}
    for name, values in choices.items():
        if rng.random() < 0.9:
            fields[name] = rng.choice(valid[name] if rng.random() < 0.6 else values)
    if rng.random() < 0.3:
        fields["user"] = {"id": rng.randint(0, 9), "tags": ["#a", "}"]}
    keys = list(fields)
    rng.shuffle(keys)
    body = json.dumps({k: fields[k] for k in keys}, ensure_ascii=rng.random() < 0.5)
    pad = rng.choice(["", " ", "\n\t ", "\r\n"])
    if kind < 0.08:
        body = body[: rng.randint(0, len(body))]
    elif kind < 0.12:
        body = body + rng.choice(["}", " {}", " 5", "]"])
    elif kind < 0.15:
        body = "[" + body + "]"
    elif kind < 0.18:
        body = body.replace('"', "'")
    return pad + body + pad


def _json_model(payload: str):
    import json

    def no_constants(name):
        raise ValueError(name)

    try:
        doc = json.loads(payload, parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    i, t, lang = doc.get("id"), doc.get("text"), doc.get("lang")
    if type(i) is not int or not -(2**63) <= i < 2**63 or not isinstance(t, str) or lang != "en":
        return None
    kept = "".join(ch for ch in t if ("A" <= ch <= "Z") or ("a" <= ch <= "z") or ch in WHITESPACE)
    return i, kept.strip(WHITESPACE).lower()


def test_json_reader_matches_model(spark):
    from postmood.operators import records as rc

    rng = random.Random(11)
    payloads = [(i, _random_payload(rng)) for i in range(800)]
    df = spark.createDataFrame(payloads, "msg_offset long, payload string")
    kept = {r["msg_offset"]: (r["id"], r["clean_text"]) for r in rc.json_post_records(df).collect()}
    rejected = {r["msg_offset"] for r in rc.json_post_rejects(df).collect()}
    assert len(kept) > 20
    for offset, payload in payloads:
        want = _json_model(payload)
        if want is None:
            assert offset not in kept and offset in rejected, repr(payload)
        else:
            assert kept.get(offset) == want and offset not in rejected, repr(payload)


# Field pools for training lines: (text in the line, parsed value) or (text, INVALID).
INVALID = object()
NAN = "nan"
FIELD_POOLS = {
    "id": [("7", 7), ("-22", -22), ("9223372036854775807", 2**63 - 1), ('"8"', 8), ("9223372036854775808", INVALID),
           ("\\N", INVALID), ("", INVALID), ("1.0", INVALID), (" 7", INVALID)],
    "text": [("hello", "hello"), ("", ""), ("  two  spaces ", "  two  spaces "), ("tab\tx", "tab\tx"),
             ('"a, b"', "a, b"), ('""', ""), ('"say ""hi"""', 'say "hi"'), ('ab"c', INVALID), ('"open', INVALID)],
    "ratio": [("0.5", 0.5), ("5.0E-4", 5.0e-4), ("NaN", NAN), ("1", 1.0), (".5", 0.5), ("-0.25", -0.25),
              ("1e-3", 1e-3), ("abc", INVALID), ("", INVALID), ("NaN ", INVALID), ("Infinity", INVALID)],
    "count": [("3", 3), ("0", 0), ("2147483647", 2**31 - 1), ("2147483648", INVALID), ("3.0", INVALID),
              ("", INVALID), ("x", INVALID)],
    "label": [("positive", "positive"), ("negative", "negative"), ("Positive", INVALID), (" negative", INVALID),
              ("neutral", INVALID), ("", INVALID)],
}
LINE_FIELDS = ["id", "text", "ratio", "ratio", "count", "count", "label"]


def _random_line(rng: random.Random):
    picks = [rng.choice(FIELD_POOLS[f]) if rng.random() < 0.5 else FIELD_POOLS[f][0] for f in LINE_FIELDS]
    shape = rng.random()
    if shape < 0.05:
        picks = picks[:6]
    elif shape < 0.1:
        picks = picks + [("extra", "extra")]
    line = ",".join(text for text, _ in picks)
    if len(picks) != 7 or any(value is INVALID for _, value in picks):
        return line, None
    values = [None if v == NAN else v for _, v in picks]
    return line, tuple(values)


def test_training_line_validation_matches_model(spark):
    from postmood.sources import training_csv as tc

    rng = random.Random(5)
    lines = [(i,) + _random_line(rng) for i in range(1500)]
    df = spark.createDataFrame([(i, line) for i, line, _ in lines], "line_no long, line string")
    good = {r["line_no"]: tuple(r)[1:] for r in tc.parse_training_lines(df).collect()}
    bad = {r["line_no"] for r in tc.reject_training_lines(df).collect()}
    assert 100 < len(good) < len(lines)
    for i, line, want in lines:
        if want is None:
            assert i not in good and i in bad, repr(line)
        else:
            assert good.get(i) == want and i not in bad, repr(line)
