"""Opinion per phrase and day, leanings of words, word-list files, missing records and the chain from messages to a model."""

import io
from contextlib import redirect_stdout
from datetime import date, datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postmood.ml.split import test_side as held_out_side
from postmood.operators import ingest as ig
from postmood.operators.opinion import daily_opinion, word_leanings
from postmood.operators.records import missing_records
from postmood.plans import models
from postmood.sources.training_csv import read_training_csv, stage_training_lines, with_ratios, write_training_csv
from postmood.sources.word_lists import read_word_lists
from tests.rowsets import spark_rows


def test_posts_count_once_per_phrase_and_day(spark):
    # Posts made up for the test: one lands again unchanged, one with another label; two are either side of midnight.
    late, early = datetime(2026, 3, 2, 23, 59, 59, tzinfo=timezone.utc), datetime(2026, 3, 3, tzinfo=timezone.utc)
    rows = [(1, late, "positive", [1, 2])] * 2 + [(2, late, "positive", [1]), (2, late, "negative", [1]), (3, early, "negative", [1])]
    posts = spark.createDataFrame(rows, "post_id long, created_at timestamp, label string, phrase_ids array<int>")
    want = {(1, date(2026, 3, 2), 2, 2, 1), (2, date(2026, 3, 2), 1, 1, 0), (1, date(2026, 3, 3), 1, 0, 1)}
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert set(map(tuple, daily_opinion(posts).collect())) == want
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)


def test_leanings_of_words(spark):
    texts = [("sun  sun good", "positive"), ("sun rain", "positive"), ("rain bad", "negative"), ("", "negative")]
    words = spark.createDataFrame([("positive", "good"), ("negative", "bad"), ("stop", "rain")], "list_name string, word string")
    found = {r.word: tuple(r)[1:] for r in word_leanings(spark.createDataFrame(texts, "text string, label string"), words).collect()}
    assert found == {"sun": (2, 0, pytest.approx((3 / 4) / (1 / 4))), "rain": (1, 1, pytest.approx(1.0))}


def test_common_words_do_not_meet_every_phrase(spark):
    # Phrases made up for the test: all share a common word, and each has a rare one.
    texts = [f"common word w{i}" for i in range(50)] + ["common only", "w1 w2", None]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    phrases = spark.createDataFrame([(i, f"common w{i}") for i in range(0, 60, 2)] + [(1, "absent common"), (0, "w0 common")], "phrase_id int, phrase string")
    table = ig.PhraseTable(ig.phrase_words(phrases))
    got = {r.post_id: sorted(r.phrase_ids) for r in ig.with_phrases(posts, table).collect()}
    assert got == {i: [i] if i else [0, 0] for i in range(0, 50, 2)}
    embedded = ig.with_phrases(posts, ig.tracked_phrases(phrases))
    assert got == {r.post_id: sorted(r.phrase_ids) for r in embedded.collect()}


def test_word_list_files(spark, tmp_path):
    # Entries made up for the test: all three line ends, and characters that end no line.
    (tmp_path / "positive.txt").write_bytes("good\r\n Great \rfine\x0bart\n\n;; note\ngood\x85x y".encode())
    (tmp_path / "stop.txt").write_bytes(b"")
    files = {"positive": str(tmp_path / "positive.txt"), "stop": str(tmp_path / "stop.txt")}
    got = sorted(map(tuple, read_word_lists(spark, files).collect()))
    assert got == sorted(("positive", w) for w in ("good", "Great", "fine\x0bart", ";; note", "good\x85x y"))
    with pytest.raises(AnalysisException, match="negative.txt"):
        read_word_lists(spark, {**files, "negative": str(tmp_path / "negative.txt")})


def test_missing_records_are_found_once(spark):
    # Records made up for the test.
    rows = [("7:0", "#a #b #c"), ("7:2", "#a #b #c"), ("7:2", "#a #b #c"), ("7:1", "other #b"), ("8:5", "#x"), ("9:0", "none"), (" 5:0", "#a #b"),
            ("05:0", "#a #b"), ("5:00", "#a #b"), ("5", "#a #b"), (None, "#a #b"), ("6:0", None), ("99999999999999999999:0", "#a #b"), ("-3:1", "#a #b")]
    messages = spark.createDataFrame(rows, "msg_key string, msg_value string")
    found = missing_records(messages)
    assert sorted(map(tuple, found.collect())) == sorted([("7:1", "#a #b #c"), ("7:0", "other #b"), ("8:0", "#x"), ("-3:0", "#a #b")])
    assert missing_records(messages.unionByName(found)).isEmpty()


def test_messages_to_model(spark, sf001, tmp_path):
    csv, model = str(tmp_path / "csv"), str(tmp_path / "model")
    with redirect_stdout(io.StringIO()) as printed:
        found = models.messages_to_model(spark, sf001, csv, model)
    rows = with_ratios(read_training_csv(spark, csv))
    assert spark_rows(found.select("id", "label")) == spark_rows(held_out_side(rows).select("id", "label"))
    assert found.where("label = predicted_label").count() >= 0.9 * found.count() > 100
    assert "Test Error" in printed.getvalue()
    assert models.tr.load_model(model).stages


def test_prediction_preview(spark, sf0001):
    with redirect_stdout(io.StringIO()) as printed:
        rows = models.prediction_preview(spark, sf0001).collect()
    order = [tuple(r)[:6] for r in rows]
    assert len(rows) == 20 and order == sorted(order)
    lines = printed.getvalue().splitlines()
    assert sum(line.startswith("|") for line in lines) == 1 + 20 + 1 + 5 and "only showing top 5 rows" in lines


def test_staged_columns_and_rows_per_file(spark, tmp_path):
    lines = spark.createDataFrame([(i, f"{i},some text,0.5,0.25,2,9,positive") for i in range(25)] + [(99, "1,x,1e999,0,1,1,positive")], "line_no long, line string")
    rows, rejects = stage_training_lines(lines, str(tmp_path / "staged"), ["id", "label"])
    assert "text" not in spark.read.parquet(str(tmp_path / "staged")).columns
    assert rows.count() == 25 and [r.line_no for r in rejects.collect()] == [99]
    full, _ = stage_training_lines(lines, str(tmp_path / "whole"))
    write_training_csv(full.coalesce(1), str(tmp_path / "csv"), rows_per_file=10)
    assert len(list((tmp_path / "csv").glob("part-*"))) == 3
    assert spark_rows(read_training_csv(spark, str(tmp_path / "csv")).orderBy("id")) == spark_rows(full.drop("line_no"))
    assert full.where(F.col("text") != "some text").isEmpty()
