"""Feature tables of the classifier: label and value indexes, vectors, categories."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.operators.ranking import frequency_index

# Fixed order of the model's feature vector.
FEATURES = ["ratio_pos_words", "ratio_neg_words", "no_words", "no_chars"]
MAX_CATEGORIES = 4


def long_features(rows: DataFrame) -> DataFrame:
    """One row per (training row, feature): ``feature``, ``value`` (double), ``value_text``.

    ``value_text`` is the value's default text form in its own type, the form
    a string indexer orders ties by (``10`` before ``9``, ``5.0E-4``).
    """
    pairs = F.array(*[
        # Adding zero turns -0.0 into 0.0, so both are one value.
        F.struct(F.lit(f).alias("feature"), (F.col(f) + F.lit(0)).cast("double").alias("value"), (F.col(f) + F.lit(0)).cast("string").alias("value_text"))
        for f in FEATURES
    ])
    return rows.select(F.explode(pairs).alias("p")).select("p.feature", "p.value", "p.value_text")


def label_index(train: DataFrame) -> DataFrame:
    """``label``, ``label_index`` (0 = most frequent, ties by label), ``n``."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).withColumn("_g", F.lit(0))
    ranked = frequency_index(counts, "_g", [F.col("n").desc(), F.col("label").asc()], "label_index")
    return ranked.select("label", F.col("label_index").cast("double"), "n")


def feature_index(train: DataFrame) -> DataFrame:
    """Per feature and distinct training value: its count and frequency index.

    Index 0 is the most frequent value; equal counts are ordered by the value's
    text form. A value unseen in training maps to the number of distinct values.
    """
    counts = long_features(train).groupBy("feature", "value", "value_text").agg(F.count(F.lit(1)).alias("n"))
    ranked = frequency_index(counts, "feature", [F.col("n").desc(), F.col("value_text").asc()], "value_index")
    return ranked.select("feature", "value", F.col("value_index").cast("double"), "n")


def distinct_counts(train: DataFrame) -> DataFrame:
    """``feature``, ``n_distinct``: distinct training values per feature, 0 without training rows."""
    values = long_features(train).select("feature", "value").distinct()
    counts = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n_distinct"))
    features = train.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    return features.join(counts, "feature", "left").select("feature", F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct"))


def category_detection(train: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """Which features have at most ``max_categories`` distinct training values."""
    counts = distinct_counts(train)
    return counts.select("feature", "n_distinct", (F.col("n_distinct") <= max_categories).alias("categorical"))


def feature_vectors(rows: DataFrame, keep: list[str]) -> DataFrame:
    """The assembled feature vector of each row, unpacked to ``f0`` .. ``f3``."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.select(*keep, *[F.col(f).cast("double").alias(f) for f in FEATURES], "label")
    )
    arr = vector_to_array("features")
    return assembled.select(*keep, *[arr[i].alias(f"f{i}") for i in range(len(FEATURES))], "label")
