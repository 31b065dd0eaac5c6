"""Unusual inputs: line breaks after numbers, negative zero, no training rows, streams that keep nothing."""

import pytest
from pyspark.sql import functions as F

from postmood.ml import features, tree
from postmood.operators.lexicon import unmatchable_entries
from postmood.operators.records import raw_message_records
from postmood.plans import streams
from postmood.sources.tables import MESSAGES
from postmood.sources.training_csv import parse_training_lines

ROW = "ratio_pos_words double, ratio_neg_words double, no_words int, no_chars int, label string"


def test_numbers_with_a_trailing_line_break_are_refused(spark):
    keys = ["123", "123\n", "123\r:0", "-5:1"]
    records = spark.createDataFrame([(i, 0, "t", k, "text", None) for i, k in enumerate(keys)], MESSAGES)
    assert sorted(r["id"] for r in raw_message_records(records).collect()) == [-5, 123]
    lines = ["7,good,0.5,0.1,1,4,positive", "7\r,good,0.5,0.1,1,4,positive", "7,good,0.5,0.1,1\r,4,positive"]
    parsed = parse_training_lines(spark.createDataFrame(list(enumerate(lines)), "line_no long, line string"))
    assert [r["line_no"] for r in parsed.collect()] == [0]
    words = spark.createDataFrame([("positive", "good\u0085"), ("positive", "good")], "list_name string, word string")
    assert [r["word"] for r in unmatchable_entries(words).collect()] == ["good\u0085"]


def test_negative_zero_is_zero(spark):
    rows = spark.createDataFrame([(0.0, 0.5, 1, 1, "positive"), (-0.0, 0.5, 1, 1, "negative")], ROW)
    ratios = features.feature_index(rows).where("feature = 'ratio_pos_words'").collect()
    assert [(r["value"], r["n"]) for r in ratios] == [(0.0, 2)]


def test_category_detection_without_rows_has_every_feature(spark):
    found = features.category_detection(spark.createDataFrame([], ROW)).collect()
    assert sorted(r["feature"] for r in found) == sorted(features.FEATURES) and {r["n_distinct"] for r in found} == {0}


def test_tree_has_two_classes_and_names_a_feature_without_repeats(spark):
    # Scores made up for the test; every ratio is different.
    rows = spark.createDataFrame([(i / 40, 0.5, 3, 9, "positive" if i >= 20 else "negative") for i in range(40)], ROW)
    assert tree.fit_tree(rows).tree.numClasses == 2
    with pytest.raises(ValueError, match="ratio_pos_words"):
        tree.fit_tree(rows, mode="indexed")


def test_streams_that_keep_no_record_are_empty(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/messages.parquet").withColumn("msg_value", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/messages.parquet")
    spark.read.parquet(f"{sf0001}/lexicon_lines.parquet").write.parquet(f"{tmp_path}/lexicon_lines.parquet")
    for job, columns in ((streams.score_message_stream, 6), (streams.nonempty_batch_counts, 2), (streams.stream_text_sink, 2)):
        found = job(spark, str(tmp_path))
        assert found.count() == 0 and len(found.columns) == columns
