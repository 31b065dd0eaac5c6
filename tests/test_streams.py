"""Streaming jobs: equal to the batch result, exactly once across restarts, no empty batch folders."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postmood.plans import records, streams
from postmood.plans.common import load_lexicon
from postmood.sources.tables import read_folder_stream, read_table
from postmood.streaming import jobs as sj
from tests.rowsets import spark_rows


def _batch_dirs(path):
    return sorted(d for d in os.listdir(path) if d.startswith("batch_ms="))


@pytest.mark.parametrize("preview_rows", [0, 10])
def test_message_stream_restart_and_empty_batches(spark, sf0001, tmp_path, preview_rows):
    lexicon = load_lexicon(spark, sf0001)
    messages = read_table(spark, sf0001, "messages").orderBy("msg_partition", "msg_offset").collect()
    landing = tmp_path / "landing"
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    schema = read_table(spark, sf0001, "messages").schema
    third = len(messages) // 3
    for i, part in enumerate([messages[:third], messages[third:2 * third], messages[2 * third:]]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(landing / f"part{i}"))

    def run():
        stream = read_folder_stream(spark, str(landing / "*"), "messages", max_files_per_trigger=1)
        sj.drain(sj.start_message_scoring(stream, lexicon, out, chk, preview_rows=preview_rows))

    run()
    first = _batch_dirs(out)
    assert len(first) == 3
    written = spark.read.parquet(out)
    batch = records.labelled_messages(spark, sf0001).select(*sj.LABELLED_COLUMNS)
    assert spark_rows(written.select(*sj.LABELLED_COLUMNS)) == spark_rows(batch)

    run()
    assert _batch_dirs(out) == first

    # Records made up for the test: none of them has a usable key, so the batch writes nothing.
    unusable = [(0, 10_000 + i, "t", None, "text without key", None) for i in range(3)]
    spark.createDataFrame(unusable, schema).coalesce(1).write.parquet(str(landing / "part3"))
    run()
    assert _batch_dirs(out) == first

    # Records made up for the test, landing after the restart: resumed, written once.
    late = [(1, 20_000 + i, "t", f"{900 + i}:0", "late good news", None) for i in range(2)]
    spark.createDataFrame(late, schema).coalesce(1).write.parquet(str(landing / "part4"))
    run()
    assert len(_batch_dirs(out)) == 4
    assert spark.read.parquet(out).count() == batch.count() + 2


def test_stream_jobs_equal_batch_results(spark, sf0001):
    scored = streams.score_message_stream(spark, sf0001)
    batch = records.labelled_messages(spark, sf0001).select(*sj.LABELLED_COLUMNS)
    assert spark_rows(scored.drop("batch_ms")) == spark_rows(batch)
    assert scored.filter(F.col("batch_ms").isNull()).count() == 0

    counts = streams.nonempty_batch_counts(spark, sf0001).collect()
    assert all(r["n_rows"] > 0 for r in counts)
    assert sum(r["n_rows"] for r in counts) == batch.count()

    lines = streams.stream_text_sink(spark, sf0001)
    assert Counter(r["line"] for r in lines.collect()) == Counter(
        r["line"] for r in records.result_lines(spark, sf0001).collect()
    )

    json_scored = streams.score_json_stream(spark, sf0001).drop("batch_ms")
    json_batch = sj.labelled_records(records.json_post_records(spark, sf0001), load_lexicon(spark, sf0001))
    assert json_scored.count() > 0
    assert spark_rows(json_scored) == spark_rows(json_batch.select(*sj.LABELLED_COLUMNS))


@pytest.mark.parametrize("name", ["stream_training_sink", "ingest_fanout_stream"])
def test_stream_outputs_are_plain_tables(spark, sf0001, name):
    df = getattr(streams, name)(spark, sf0001)
    assert df.count() > 0


def test_table_stream_reads_file_and_folder_layouts(spark, sf0001, tmp_path):
    from postmood.sources.tables import read_table_stream

    folder = tmp_path / "tables"
    read_table(spark, sf0001, "messages").repartition(3).write.parquet(str(folder / "messages.parquet"))
    for tables_dir in (sf0001, str(folder)):
        out, chk = tmp_path / f"out{len(tables_dir)}", tmp_path / f"chk{len(tables_dir)}"
        stream = read_table_stream(spark, tables_dir, "messages")
        query = (stream.writeStream.format("parquet").option("path", str(out)).option("checkpointLocation", str(chk))
                 .trigger(availableNow=True).start())
        sj.drain(query)
        assert spark.read.parquet(str(out)).count() == read_table(spark, sf0001, "messages").count()


def test_processing_time_trigger_runs_continuously(spark, sf0001, tmp_path):
    from postmood.sources.tables import read_table_stream

    lexicon = load_lexicon(spark, sf0001)
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    stream = read_table_stream(spark, sf0001, "messages")
    query = sj.start_message_scoring(stream, lexicon, out, chk, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    batch = records.labelled_messages(spark, sf0001).select(*sj.LABELLED_COLUMNS)
    assert spark_rows(spark.read.parquet(out).select(*sj.LABELLED_COLUMNS)) == spark_rows(batch)


def test_batch_folder_rewrite_is_idempotent(spark, tmp_path):
    # Rows made up for the test: two micro-batches, the first written twice as a rerun would.
    path = str(tmp_path / "out")
    first = spark.createDataFrame([(1, "a", 100), (2, "b", 100)], "id long, text string, batch_ms long")
    second = spark.createDataFrame([(3, "c", 200)], "id long, text string, batch_ms long")
    sj.write_batch_folder(first, path)
    sj.write_batch_folder(second, path)
    sj.write_batch_folder(first, path)
    sj.write_batch_folder(first.limit(0), path)
    got = sorted(map(tuple, spark.read.parquet(path).select("id", "text", "batch_ms").collect()))
    assert got == [(1, "a", 100), (2, "b", 100), (3, "c", 200)]
    assert sorted(d for d in os.listdir(path) if d.startswith("batch_ms=")) == ["batch_ms=100", "batch_ms=200"]
