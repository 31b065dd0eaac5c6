"""Jobs over the training file: parsing, quarantine, splits and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmood.ml import features as ft
from postmood.ml.split import hash_split as add_hash_side
from postmood.ml.split import random_split as add_random_side
from postmood.ml.split import train_side
from postmood.sources.tables import read_table
from postmood.sources.training_csv import reject_training_lines, stage_training_lines, training_rows
from postmood.sources.workspace import fresh_folder

DEFAULT_SEED = 42


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_lines")


def training_csv_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Well-formed training lines as typed seven-column rows; invalid lines go to a quarantine folder.

    Lines are validated once into a staged table; the rejected ones are
    written to ``quarantine`` (default: a new folder under the session's
    checkpoint folder) with their line numbers, unchanged.
    """
    valid, rejects = stage_training_lines(_lines(spark, tables_dir), fresh_folder(spark, "training_lines_checked"))
    rejects.write.parquet(quarantine or fresh_folder(spark, "training_quarantine"))
    return valid


def training_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines that fail validation, unchanged."""
    return reject_training_lines(_lines(spark, tables_dir))


def model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid training rows with both ratios present."""
    return training_rows(_lines(spark, tables_dir))


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_side(model_rows(spark, tables_dir))


def hash_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's MD5 bucket of its id and its side."""
    return add_hash_side(model_rows(spark, tables_dir)).select("line_no", "id", "bucket", "side")


def random_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded random 70/30 side for each training row."""
    return add_random_side(model_rows(spark, tables_dir), seed).select("line_no", "side")


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the training side numbered by descending frequency."""
    return ft.label_index(train_rows(spark, tables_dir))


def feature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct training value of each feature numbered by descending frequency."""
    return ft.feature_index(train_rows(spark, tables_dir))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four features of every training row in the model's order."""
    return ft.feature_vectors(model_rows(spark, tables_dir), keep=["line_no"])


def category_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with at most four distinct training values are categorical."""
    return ft.category_detection(train_rows(spark, tables_dir))
