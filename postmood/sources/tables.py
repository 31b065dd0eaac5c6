"""Declared schemas and readers for the landed input tables.

Every reader passes an explicit schema, so Spark infers nothing and a file
with a drifted schema fails instead of silently changing types. Readers take
the folder that holds the tables; each table is ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
])

POST_JSON = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

TRAINING_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LEXICON_LINES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("entry", T.StringType()),
])

TRACK_PHRASES = T.StructType([
    T.StructField("phrase_id", T.IntegerType()),
    T.StructField("phrase", T.StringType()),
])

SCHEMAS = {
    "posts": POSTS,
    "messages": MESSAGES,
    "post_json": POST_JSON,
    "training_lines": TRAINING_LINES,
    "lexicon_lines": LEXICON_LINES,
    "track_phrases": TRACK_PHRASES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a file (not a folder) on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(hadoop_path)


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed table as a stream of its Parquet files.

    A table stored as a folder of part files is watched as that folder: new
    part files are picked up by later micro-batches. A table stored as one
    file is watched through its parent folder, filtered to that name.
    ``max_files_per_trigger`` bounds each batch; by default a batch takes
    every file that has landed since the last one.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files holding rows of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
