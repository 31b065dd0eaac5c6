"""Streaming jobs over landing tables, drained to completion.

Each job reads its table as a stream of files, runs until everything that
has landed is processed (``availableNow``), and returns the sink's content.
Started with a processing-time trigger instead, the same queries run
continuously; their checkpoints let a restart resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.operators.lexicon import Lexicon
from postmood.operators.lexicon_join import LexiconTable
from postmood.plans.common import load_lexicon, load_phrases
from postmood.sources.tables import read_folder_stream, read_table_stream
from postmood.sources.topic import read_published
from postmood.sources.training_csv import TRAINING_SCHEMA
from postmood.sources.workspace import fresh_folder
from postmood.streaming import jobs as sj


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    root = fresh_folder(spark, job)
    return f"{root}/output", f"{root}/checkpoint"


PREVIEW_ROWS = 10


def run_message_scoring(spark: SparkSession, tables_dir: str, preview_rows: int = PREVIEW_ROWS) -> str:
    """Drain the message scoring stream, showing ``preview_rows`` rows of each batch; returns its output folder."""
    out, chk = _folders(spark, "message_stream")
    lexicon = load_lexicon(spark, tables_dir)
    stream = read_table_stream(spark, tables_dir, "messages")
    sj.drain(sj.start_message_scoring(stream, lexicon, out, chk, preview_rows=preview_rows))
    return out


_LABELLED_SCHEMA = "id bigint, text string, ratio_pos_words double, ratio_neg_words double, label string, batch_ms bigint"


def _has_batches(spark: SparkSession, path: str) -> bool:
    """Whether a stream has written any batch; one that kept no record hasn't."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_ms=*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def _read_batches(spark: SparkSession, path: str) -> DataFrame:
    if not _has_batches(spark, path):
        return spark.createDataFrame([], _LABELLED_SCHEMA)
    return spark.read.schema(_LABELLED_SCHEMA).parquet(path)


def score_message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records read as a stream, labelled, written per micro-batch."""
    out = run_message_scoring(spark, tables_dir)
    return _read_batches(spark, out).select(*sj.LABELLED_COLUMNS, "batch_ms")


def resume_message_scoring(spark: SparkSession, landing: str, lexicon: Lexicon | LexiconTable, job: str) -> DataFrame:
    """Score the topic records that landed in folders below ``landing`` since the last run, and return all that is written.

    ``job`` is the folder of the job's output and checkpoint. The checkpoint
    says where the last run stopped, so nothing is repeated or lost.
    """
    stream = read_folder_stream(spark, f"{landing}/*", "messages")
    sj.drain(sj.start_message_scoring(stream, lexicon, f"{job}/output", f"{job}/checkpoint"))
    return _read_batches(spark, f"{job}/output").select(*sj.LABELLED_COLUMNS, "batch_ms")


def join_message_scores(spark: SparkSession, landing: str, lexicon: Lexicon | LexiconTable, job: str) -> DataFrame:
    """Positive and negative scores of the records that landed in folders below ``landing``, one batch per file, joined within each batch.

    ``job`` is the folder of the job's output and checkpoint; a further run goes on from there.
    """
    stream = read_folder_stream(spark, f"{landing}/*", "messages", max_files_per_trigger=1)
    sj.drain(sj.start_score_join(stream, lexicon, f"{job}/output", f"{job}/checkpoint"))
    return _read_batches(spark, f"{job}/output").select(*sj.LABELLED_COLUMNS, "batch_ms")


def message_stream_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record of the post-text topic once, though its writer may have sent it again."""
    out, chk = _folders(spark, "messages_once")
    sj.drain(sj.start_records_once(read_table_stream(spark, tables_dir, "messages"), out, chk))
    return read_published(spark, out)


def latest_post_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row per English post, from its latest landing, kept in a stored table."""
    out, chk = _folders(spark, "latest_labels")
    table = sj.latest_labels_table(spark, out)
    sj.drain(sj.start_latest_labels(read_table_stream(spark, tables_dir, "posts"), load_lexicon(spark, tables_dir), table, chk))
    return table.read().drop("raw_text")


def hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags that the most accounts used in each hour, kept in a stored table."""
    out, chk = _folders(spark, "hashtag_trends")
    tables = sj.hashtag_tables(spark, out)
    sj.drain(sj.start_hashtag_trends(read_table_stream(spark, tables_dir, "posts"), tables, chk))
    return tables[1].read()


def nonempty_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written by each non-empty micro-batch of the message scoring stream."""
    out = run_message_scoring(spark, tables_dir)
    return _read_batches(spark, out).groupBy("batch_ms").agg(F.count(F.lit(1)).alias("n_rows"))


def stream_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled topic records streamed as text lines, one folder per non-empty batch."""
    out, chk = _folders(spark, "result_lines")
    stream = read_table_stream(spark, tables_dir, "messages")
    sj.drain(sj.start_result_lines(stream, load_lexicon(spark, tables_dir), out, chk))
    if not _has_batches(spark, out):
        return spark.createDataFrame([], "batch_ms bigint, line string")
    lines = spark.read.text(out)
    return lines.select(F.col("batch_ms").cast("bigint"), F.col("value").alias("line"))


def score_json_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON posts read as a stream, valid English ones labelled per micro-batch."""
    out, chk = _folders(spark, "json_stream")
    stream = read_table_stream(spark, tables_dir, "post_json")
    sj.drain(sj.start_json_scoring(stream, load_lexicon(spark, tables_dir), out, chk))
    return _read_batches(spark, out).select(*sj.LABELLED_COLUMNS, "batch_ms")


def stream_training_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing English posts scored and appended to a Parquet training table."""
    out, chk = _folders(spark, "training_stream")
    stream = read_table_stream(spark, tables_dir, "posts")
    sj.drain(sj.start_training_sink(stream, load_lexicon(spark, tables_dir), out, chk))
    return spark.read.schema(TRAINING_SCHEMA).parquet(out)


def ingest_fanout_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked hashtag fan-out over posts landing as a stream, published to a folder."""
    out, chk = _folders(spark, "fanout_stream")
    stream = read_table_stream(spark, tables_dir, "posts")
    sj.drain(sj.start_ingest_fanout(stream, load_phrases(spark, tables_dir), out, chk))
    return read_published(spark, out)
