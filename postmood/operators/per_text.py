"""Work that depends on a text alone, done once per distinct text and joined back to its rows.

Posts repeat texts (a bot posting one template, hashtag copies, redelivered
records), so joins with long word lists run over distinct texts. A text is
keyed by its SHA-256 digest, and map-side combining collapses a hot text
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.sources.workspace import checkpoint_root

# Texts with the most rows, whose results are broadcast instead of shuffled.
HOT_TEXTS = 10_000


def with_text_results(
    df: DataFrame, text_col: str, derive: Callable[[DataFrame], DataFrame], hot_texts: int = HOT_TEXTS
) -> DataFrame:
    """``df`` with the columns that ``derive`` finds for the text in ``text_col``, null where it finds none.

    ``derive`` takes distinct texts (``_key``, ``_text``) and returns at most
    one row per ``_key`` with the new columns.
    """
    checkpoint_root(df.sparkSession)
    # Written once: texts are mostly derived by regular expressions, and the steps below read the rows several times.
    keyed = df.withColumn("_key", F.unhex(F.sha2(F.col(text_col), 256))).checkpoint(eager=True)
    # Grouping by the text beside its digest lets Spark hash; first(text) would sort all texts.
    texts = keyed.filter(F.col("_key").isNotNull()).groupBy("_key", F.col(text_col).alias("_text")).agg(F.count(F.lit(1)).alias("_rows"))
    # One small row per distinct text, written once: both joins below read it.
    found = texts.select("_key", "_rows").join(derive(texts.select("_key", "_text")), "_key", "left").checkpoint(eager=True)
    # The texts with the most rows are joined by a broadcast of at most ``hot_texts`` rows, so no task
    # receives a hot text's rows; any other text holds at most 1/hot_texts of all rows. Ties are ordered
    # by the unique key, so every evaluation picks the same texts.
    hot = found.orderBy(F.col("_rows").desc(), "_key").limit(hot_texts).drop("_rows")
    hot_rows = keyed.join(F.broadcast(hot), "_key")
    cold_rows = keyed.join(F.broadcast(hot.select("_key")), "_key", "left_anti").join(found.drop("_rows"), "_key", "left")
    return hot_rows.unionByName(cold_rows).drop("_key")
