"""Topic records: reading and publishing keyed post text.

Against a broker the functions use Spark's Kafka source and sink (the
``spark-sql-kafka`` package must be on the classpath). A topic that has been
landed as a table has the same shape: ``msg_partition``, ``msg_offset``,
``msg_key``, ``msg_value``; the scoring jobs accept either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["msg_partition", "msg_offset", "msg_key", "msg_value"]


def kafka_records(raw: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source as topic records, key and value decoded as UTF-8 strings."""
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("topic"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("produced_at"),
    )


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str) -> DataFrame:
    """All records of one topic as a table, key and value decoded as strings."""
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", "earliest")
        .load()
    )
    return kafka_records(raw)


def read_topic_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str, max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """The topic as a stream; progress is kept in the query's checkpoint, not by the group."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("kafka.group.id", group_id)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return kafka_records(reader.load())


def landed_records(messages: DataFrame) -> DataFrame:
    """Records of a landed topic table, every record kept, nulls included."""
    return messages.select(*RECORD_COLUMNS)


def kafka_payload(records: DataFrame) -> DataFrame:
    """``msg_key``/``msg_value`` records in the ``key``/``value`` shape Spark's Kafka sink writes."""
    return records.select(F.col("msg_key").cast("string").alias("key"), F.col("msg_value").cast("string").alias("value"))


def publish(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``msg_key``/``msg_value`` as string records and wait until all are acknowledged.

    The batch write finishes only after every producer has flushed with
    ``acks=all``; delivery is at least once, so a retried task may resend.
    """
    (
        kafka_payload(records)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("topic", topic)
        .save()
    )


def publish_to_folder(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Land ``msg_key``/``msg_value`` records as Parquet, the broker-free stand-in for a topic."""
    records.select("msg_key", "msg_value").write.mode(mode).parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("msg_key string, msg_value string").parquet(path)
