"""The positive/negative score join and its row multiplicity.

Scoring one side on positive words and the other on negative words, then
inner-joining them on ``(id, text)``, gives ``m * m`` rows for ``m`` records
that share an id and text. Both ratios are functions of the text alone, so
every one of those rows is the same. Instead of matching pairs, the operator
counts the records of each key (combining on the map side, so a hot key
costs one row per task), scores each distinct key once, then writes the
``m * m`` copies in bounded chunks that are spread over tasks, so even a key
holding a third of all records is expanded in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.operators.lexicon import Lexicon
from postmood.operators.sentiment import score, score_stop_free, stop_free_text

CHUNK_ROWS = 1 << 16


def replicate(df: DataFrame, count_col: str, chunk_rows: int = CHUNK_ROWS, partitions: int | None = None) -> DataFrame:
    """Emit every row ``count_col`` times (count_col is dropped).

    Copies are produced in chunks of at most ``chunk_rows``; the chunks are
    hash-partitioned before expansion so one large count spreads over tasks.
    The chunk table is tiny next to its expansion, so the repartition names
    its partition count (default: the session's shuffle partitions):
    adaptive execution would otherwise coalesce the small shuffle into one
    partition and expand every copy in a single task.
    """
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col).cast("bigint")
    last_chunk = F.floor((n - 1) / chunk_rows).cast("bigint")
    chunks = df.filter(n > 0).select(*cols, n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk"))
    sized = chunks.select(*cols, F.least(F.lit(chunk_rows).cast("bigint"), F.col("_n") - F.col("_chunk") * chunk_rows).alias("_rows"), "_chunk")
    spread = sized.repartition(partitions, F.xxhash64(*cols, "_chunk"))
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_rows"))).alias("_copy")).select(*cols)


def side_scores(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``id``, stop-word-free ``text`` and both ratios of cleaned records (``id``, ``clean_text``)."""
    scored = score(records.select("id", "clean_text"), lexicon, text_col="clean_text", cleaned=True, keep=["id"])
    return scored.select("id", "text", "ratio_pos_words", "ratio_neg_words")


def score_join(records: DataFrame, lexicon: Lexicon, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Inner join of positive-side and negative-side scores on equal ``(id, text)``.

    ``m`` records with the same id and text give ``m * m`` identical rows.
    """
    stop_free = stop_free_text(records.select("id", "clean_text"), lexicon, "clean_text", cleaned=True, keep=["id"])
    per_key = stop_free.groupBy("id", "text").agg(F.count(F.lit(1)).alias("_m"))
    scored = score_stop_free(per_key, lexicon, keep=["id", "_m"])
    pairs = scored.select("id", "text", "ratio_pos_words", "ratio_neg_words", (F.col("_m") * F.col("_m")).alias("_pairs"))
    return replicate(pairs, "_pairs", chunk_rows).select("id", "text", "ratio_pos_words", "ratio_neg_words")


def score_join_labelled(records: DataFrame, lexicon: Lexicon, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """:func:`score_join` with the label of each joined row."""
    joined = score_join(records, lexicon, chunk_rows)
    return joined.withColumn("label", tx.sentiment_label(F.col("ratio_pos_words"), F.col("ratio_neg_words")))
