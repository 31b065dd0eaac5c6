"""Streaming scorers and ingest.

Each job is the batch operator applied to a streaming frame. Output goes to
Spark's file sink, whose commit log in the checkpoint makes every micro-batch
land exactly once: a restart on the same checkpoint neither repeats nor loses
rows. Scored output is partitioned by ``batch_ms``, the micro-batch's
processing time in milliseconds, so each non-empty batch gets its own folder
and an empty batch writes none.

Word lists and phrases too long for a plan stay tables. They can't be joined
with a stream, so such jobs join them with each micro-batch instead and write
its folder themselves; a batch that runs again replaces its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postmood.functions.render import result_line
from postmood.functions.text import hashtags
from postmood.operators.ingest import PhraseTable, TrackedPhrases, track_and_fan_out
from postmood.operators.joins import score_join_labelled
from postmood.operators.lexicon import Lexicon
from postmood.operators.lexicon_join import LexiconTable
from postmood.operators.records import json_post_records, length_id_records, raw_message_records
from postmood.operators.sentiment import english_posts, score, training_table
from postmood.sources.topic import kafka_payload
from postmood.streaming.stored_table import StoredTable, latest

LABELLED_COLUMNS = ["id", "text", "ratio_pos_words", "ratio_neg_words", "label"]


def batch_millis() -> Column:
    """The micro-batch's processing time in ms; one value for every row of a batch."""
    return F.unix_millis(F.current_timestamp())


def labelled_records(records: DataFrame, lexicon: Lexicon | LexiconTable) -> DataFrame:
    """Cleaned records (``id``, ``clean_text``) scored and labelled, with their result line."""
    scored = score(records.select("id", "clean_text"), lexicon, text_col="clean_text", cleaned=True, keep=["id"])
    line = result_line(F.col("id"), F.col("text"), F.col("ratio_pos_words"), F.col("ratio_neg_words"), F.col("label"))
    return scored.select(*LABELLED_COLUMNS, line.alias("line"))


def _start(frame: DataFrame, fmt: str, path: str, checkpoint: str, trigger: dict, partition_by: list[str]) -> StreamingQuery:
    writer = (
        frame.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


DRAIN = {"availableNow": True}


def _start_per_batch(
    source: DataFrame, derive: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, trigger: dict | None,
    fmt: str = "parquet", preview_rows: int = 0,
) -> StreamingQuery:
    """Run ``derive``, which may join and aggregate, on each micro-batch for itself and write its ``batch_ms=`` folder.

    With ``preview_rows`` that many rows of each batch are shown first, on the
    driver's console.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch's time comes with its rows: it is kept in the checkpoint, so a batch that runs again has the same one.
        first = batch.select("batch_ms").first()
        rows = derive(batch.drop("batch_ms"))
        if preview_rows:
            print(f"Batch {batch_id}:")
            rows.drop("line").show(preview_rows, truncate=False)
        if first:
            write_batch_folder(rows.withColumn("batch_ms", F.lit(first["batch_ms"])), path, fmt)

    return (
        source.withColumn("batch_ms", batch_millis()).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def start_message_scoring(
    messages: DataFrame, lexicon: Lexicon | LexiconTable, path: str, checkpoint: str, trigger: dict | None = None,
    preview_rows: int = 0,
) -> StreamingQuery:
    """Score a stream of topic records into ``path``, one ``batch_ms=`` folder per non-empty batch.

    Each row holds the labelled record and its result line. With word lists
    that are embedded in the plan, and without a preview, the query uses
    Spark's file sink. With ``preview_rows``, or lists kept as a table, each
    micro-batch is scored for itself.
    """

    def derive(records: DataFrame) -> DataFrame:
        return labelled_records(raw_message_records(records), lexicon)

    if preview_rows or isinstance(lexicon, LexiconTable):
        return _start_per_batch(messages, derive, path, checkpoint, trigger, preview_rows=preview_rows)
    return _start(derive(messages).withColumn("batch_ms", batch_millis()), "parquet", path, checkpoint, trigger or DRAIN, ["batch_ms"])


def write_batch_folder(batch: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one micro-batch under ``path`` as its own ``batch_ms=`` folder, idempotently.

    The batch's processing time is kept in the checkpoint's offset log and
    reused when a failed batch runs again, so the rerun writes the same
    folder; a dynamic partition overwrite replaces that folder only, and a
    batch with no rows touches none.
    """
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_ms")
        .format(fmt)
        .save(path)
    )


def start_score_join(
    messages: DataFrame, lexicon: Lexicon | LexiconTable, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Join positive and negative scores of topic records within each micro-batch, with the text's length as id.

    A text with m records in a batch gives m x m rows; records of different
    batches never meet.
    """
    return _start_per_batch(messages, lambda batch: score_join_labelled(length_id_records(batch), lexicon), path, checkpoint, trigger)


def start_result_lines(
    messages: DataFrame, lexicon: Lexicon | LexiconTable, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write labelled topic records as text lines, one ``batch_ms=`` folder per non-empty batch."""

    def derive(records: DataFrame) -> DataFrame:
        return labelled_records(raw_message_records(records), lexicon).select("line")

    if isinstance(lexicon, LexiconTable):
        return _start_per_batch(messages, derive, path, checkpoint, trigger, "text")
    return _start(derive(messages).withColumn("batch_ms", batch_millis()), "text", path, checkpoint, trigger or DRAIN, ["batch_ms"])


def start_json_scoring(
    post_json: DataFrame, lexicon: Lexicon | LexiconTable, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep valid English JSON posts from a stream, label them and write them by batch."""

    def derive(records: DataFrame) -> DataFrame:
        return labelled_records(json_post_records(records), lexicon).drop("line")

    if isinstance(lexicon, LexiconTable):
        return _start_per_batch(post_json, derive, path, checkpoint, trigger)
    return _start(derive(post_json).withColumn("batch_ms", batch_millis()), "parquet", path, checkpoint, trigger or DRAIN, ["batch_ms"])


def start_training_sink(
    posts: DataFrame, lexicon: Lexicon | LexiconTable, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append landing English posts, scored, to a seven-column Parquet training table.

    With word lists kept as a table, the rows lie in a ``batch_ms=`` folder for each batch.
    """
    if isinstance(lexicon, LexiconTable):
        return _start_per_batch(posts, lambda batch: training_table(batch, lexicon), path, checkpoint, trigger)
    return _start(training_table(posts, lexicon), "parquet", path, checkpoint, trigger or DRAIN, [])


def start_ingest_fanout(
    posts: DataFrame, phrases: TrackedPhrases | PhraseTable, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish tracked posts as keyed records per hashtag as they land (folder sink).

    With phrases kept as a table, the records lie in a ``batch_ms=`` folder for each batch.
    """
    if isinstance(phrases, PhraseTable):
        return _start_per_batch(posts, lambda batch: track_and_fan_out(batch, phrases), path, checkpoint, trigger)
    return _start(track_and_fan_out(posts, phrases), "parquet", path, checkpoint, trigger or DRAIN, [])


def records_once(messages: DataFrame, keep_for: str = "1 day") -> DataFrame:
    """Each record of a stream once, though its writer may have sent it again.

    Records with the same key and value are one record; a record without a key
    can't be recognised, so only its own partition and offset identify it. What
    has passed is remembered by a digest, for at least ``keep_for`` after it
    landed, and then forgotten. The time of landing counts, not the time in the
    record, so no record is too late.
    """
    value = F.coalesce(F.concat(F.lit("="), "msg_value"), F.lit("null"))
    own = F.when(F.col("msg_key").isNull(), F.concat_ws(":", F.lit("offset"), "msg_partition", "msg_offset")).otherwise(
        F.concat(F.lit("key:"), F.length("msg_key").cast("string"), F.lit(":"), "msg_key", value))
    keyed = messages.withColumns({"_record": F.unhex(F.sha2(own, 256)), "_landed": F.current_timestamp()})
    return keyed.withWatermark("_landed", keep_for).dropDuplicatesWithinWatermark(["_record"]).drop("_record", "_landed")


def start_records_once(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish each record of a topic once to a folder (see :func:`records_once`)."""
    return _start(records_once(messages).select("msg_key", "msg_value"), "parquet", path, checkpoint, trigger or DRAIN, [])


LATEST_LABELS_SCHEMA = (
    "id bigint, ingested_at timestamp, raw_text string, text string, ratio_pos_words double, ratio_neg_words double, "
    "no_words int, no_chars int, label string"
)


def latest_labels_table(spark: SparkSession, path: str, ids_per_part: int = 1_000_000) -> StoredTable:
    """The stored table of :func:`start_latest_labels`. Feeds number their posts upwards, so the newest posts share few parts."""
    return StoredTable(spark, path, LATEST_LABELS_SCHEMA, F.floor(F.col("id") / ids_per_part),
                       lambda rows: latest(rows, "id", ["ingested_at", "raw_text"]))


def start_latest_labels(
    posts: DataFrame, lexicon: Lexicon | LexiconTable, table: StoredTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep one labelled row per English post in ``table``: that of its latest landing, in whatever order landings arrive.

    Of landings at the same time, the one whose text comes last counts.
    """

    def update(batch: DataFrame, _: int) -> None:
        landed = english_posts(batch).select(F.col("post_id").alias("id"), "ingested_at", F.col("text").alias("raw_text"))
        table.update(score(latest(landed, "id", ["ingested_at", "raw_text"]), lexicon, "raw_text", keep=["id", "ingested_at", "raw_text"]))

    return posts.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)).start()


def _hour(time: Column) -> Column:
    """The number of a time's hour, in UTC."""
    return F.floor(F.unix_seconds(time) / 3600)


def hashtag_tables(spark: SparkSession, path: str) -> tuple[StoredTable, StoredTable]:
    """The stored tables of :func:`start_hashtag_trends`: which accounts used each hashtag, and the lists made from that."""
    part = _hour(F.col("hour"))
    return (StoredTable(spark, f"{path}/uses", "hour timestamp, hashtag string, user_id bigint", part, DataFrame.distinct),
            StoredTable(spark, f"{path}/trends", "hour timestamp, rank int, hashtag string, n_users bigint", part, DataFrame.distinct))


def start_hashtag_trends(
    posts: DataFrame, tables: tuple[StoredTable, StoredTable], checkpoint: str, trigger: dict | None = None, top: int = 10
) -> StreamingQuery:
    """Keep a list of the ``top`` hashtags used by the most accounts in each hour; late posts count in the hour they were written."""
    uses, trends = tables

    def update(batch: DataFrame, _: int) -> None:
        used = batch.where("text IS NOT NULL").select(
            F.timestamp_seconds(_hour(F.col("created_at")) * 3600).alias("hour"), F.explode(hashtags("text")).alias("hashtag"), "user_id")
        hours = uses.update(used.withColumn("hashtag", F.lower("hashtag")).distinct())
        counts = uses.read(hours).groupBy("hour", "hashtag").agg(F.count("*").alias("n_users"))
        rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("n_users"), "hashtag"))
        trends.write(counts.withColumn("rank", rank).where(F.col("rank") <= top).select("hour", "rank", "hashtag", "n_users"), hours)

    return posts.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(**(trigger or DRAIN)).start()


def start_ingest_fanout_to_topic(
    posts: DataFrame, phrases: TrackedPhrases, bootstrap_servers: str, topic: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """The same fan-out published to a broker topic (at least once)."""
    records = kafka_payload(track_and_fan_out(posts, phrases))
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DRAIN))
        .start()
    )


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
