"""Stream jobs that join within a micro-batch, and records passed on once."""

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest

from postmood.operators.ingest import PhraseTable, phrase_words, track_and_fan_out, tracked_phrases
from postmood.operators.lexicon import Lexicon, scan_lexicon
from postmood.operators.lexicon_join import LexiconTable
from postmood.plans import records
from postmood.plans.common import load_lexicon
from postmood.plans.streams import join_message_scores
from postmood.sources.tables import MESSAGES, read_folder_stream, read_table, read_table_stream
from postmood.sources.training_csv import TRAINING_COLUMNS
from postmood.streaming import jobs as sj
from tests.rowsets import spark_rows


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "out"), str(tmp_path / "chk")


@pytest.fixture
def long_lists(spark, sf0001):
    return LexiconTable(scan_lexicon(read_table(spark, sf0001, "lexicon_lines")))


@pytest.mark.parametrize("start", [sj.start_message_scoring, sj.start_result_lines])
def test_messages_with_lists_kept_as_a_table(spark, sf0001, folders, long_lists, start):
    sj.drain(start(read_table_stream(spark, sf0001, "messages"), long_lists, *folders))
    want = sj.labelled_records(records.raw_message_records(spark, sf0001), load_lexicon(spark, sf0001))
    if start is sj.start_result_lines:
        assert spark_rows(spark.read.text(folders[0]).select("value")) == spark_rows(want.select("line"))
    else:
        assert spark_rows(spark.read.parquet(folders[0]).select(want.columns)) == spark_rows(want)


def test_posts_with_lists_kept_as_a_table(spark, sf0001, tmp_path, long_lists):
    posts, stream = read_table(spark, sf0001, "posts"), read_table_stream(spark, sf0001, "posts")
    sj.drain(sj.start_training_sink(stream, long_lists, str(tmp_path / "rows"), str(tmp_path / "chk1")))
    want = sj.training_table(posts, load_lexicon(spark, sf0001))
    assert spark_rows(spark.read.parquet(str(tmp_path / "rows")).select(TRAINING_COLUMNS)) == spark_rows(want)

    phrases = read_table(spark, sf0001, "track_phrases")
    sj.drain(sj.start_ingest_fanout(stream, PhraseTable(phrase_words(phrases)), str(tmp_path / "keyed"), str(tmp_path / "chk2")))
    want = track_and_fan_out(posts, tracked_phrases(phrases))
    assert spark_rows(spark.read.parquet(str(tmp_path / "keyed")).select(want.columns)) == spark_rows(want)


def land(spark, folder, name, keyed):
    """Records made up for the test, as one file."""
    rows = [(i, len(name), "t", key, value, None) for i, (key, value) in enumerate(keyed)]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{folder}/{name}")


def test_scores_meet_within_their_batch_only(spark, tmp_path):
    lexicon, landing, job = Lexicon.of({"good"}, {"bad"}, set()), str(tmp_path / "landing"), str(tmp_path / "job")
    land(spark, landing, "a", [("1:0", "good day"), ("1:1", "good day"), ("2:0", "bad one"), (None, "good day"), ("3:0", None)])
    land(spark, landing, "ab", [("1:0", "good day"), ("9", "BAD one")])
    first = join_message_scores(spark, landing, lexicon, job)
    per_batch = Counter((r.text, r.label, r.batch_ms) for r in first.collect())
    assert sorted((text, label, n) for (text, label, _), n in per_batch.items()) == [
        ("bad one", "negative", 1), ("bad one", "negative", 1), ("good day", "positive", 1), ("good day", "positive", 9)]
    land(spark, landing, "abc", [("4:0", "good day")] * 2)
    assert join_message_scores(spark, landing, lexicon, job).count() == 12 + 4
    assert join_message_scores(spark, landing, lexicon, job).count() == 16


def test_records_pass_once_across_batches_and_restarts(spark, tmp_path, folders):
    landing = str(tmp_path / "landing")

    def run():
        sj.drain(sj.start_records_once(read_folder_stream(spark, f"{landing}/*", "messages", max_files_per_trigger=1), *folders))
        return Counter(map(tuple, spark.read.parquet(folders[0]).select("msg_key", "msg_value").collect()))

    land(spark, landing, "a", [("1:0", "x"), ("1:0", "x"), ("1:1", "x"), (None, "x"), (None, "x"), ("2", None), ("2", "null"), ("1", "0=x")])
    land(spark, landing, "ab", [("1:0", "x"), ("1:0", "y"), (None, "x"), ("2", None)])
    want = Counter({("1:0", "x"): 1, ("1:1", "x"): 1, (None, "x"): 3, ("2", None): 1, ("2", "null"): 1, ("1", "0=x"): 1, ("1:0", "y"): 1})
    assert run() == want
    land(spark, landing, "abc", [("1:1", "x"), ("3:0", "z")])
    assert run() == want + Counter({("3:0", "z"): 1})
    assert run() == want + Counter({("3:0", "z"): 1})


def test_preview_shows_ten_rows_of_each_batch(spark, sf0001, folders):
    shown = io.StringIO()
    with redirect_stdout(shown):
        lexicon = load_lexicon(spark, sf0001)
        sj.start_message_scoring(read_table_stream(spark, sf0001, "messages"), lexicon, *folders, preview_rows=10).awaitTermination()
    lines = shown.getvalue().splitlines()
    assert lines[0] == "Batch 0:" and lines[2].split("|")[1].strip() == "id"
    ids = {str(r.id) for r in spark.read.parquet(folders[0]).select("id").collect()}
    assert "only showing top 10 rows" in lines and sum(line[1:].split("|")[0].strip() in ids for line in lines if line.startswith("|")) == 10
