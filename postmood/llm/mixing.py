"""Mixing sources to target weights, in whole blocks of words.

A mixture has a size in words and a weight for each source. Blocks of equal
size are handed out by the Sainte-Laguë method: the next block always goes to
the source with the highest quotient of its target and 2 k + 1, k being the
blocks it has. The blocks of a source go to its shards in the same way, and
each shard fills its quota from its documents in a seeded random order.

Neither step loops over blocks. Two thresholds on the quotient enclose the
result to within one block per party, and only the blocks between them are
ranked, so the cost follows the number of sources and shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Words in a block.
BLOCK_WORDS = 64
#: Words of a shard, on average: what one task puts in order.
SHARD_WORDS = 500_000


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))).otherwise(0).cast("long")


def apportion(parties: DataFrame, group: list[str], keys: list[str], votes: str, seats: str) -> DataFrame:
    """(group, keys, won): the seats of each group divided among its parties by the Sainte-Laguë method.

    ``seats`` is the same for all parties of a group. Ties go by the order of ``keys``.
    """
    all_of = Window.partitionBy(*group)
    share, half = F.try_divide(F.col(votes).cast("double"), F.sum(votes).over(all_of)), F.count("*").over(all_of) / 2
    rounded = lambda of: F.coalesce(F.greatest(F.lit(0), F.floor(share * of + 0.5)), F.lit(0))
    bounded = parties.withColumns({"least": rounded(F.col(seats) - half), "most": rounded(F.col(seats) + half)}).withColumn(
        "open", F.col(seats) - F.sum("least").over(all_of))
    claims = bounded.withColumn("seat", F.explode_outer(F.when(F.col("most") > F.col("least"), F.sequence(F.col("least") + 1, F.col("most")))))
    ranked = claims.withColumn("rank", F.row_number().over(
        Window.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("seat") - 1)).desc_nulls_last(), *keys, "seat")))
    won = F.first("least") + F.count(F.when(F.col("seat").isNotNull() & (F.col("rank") <= F.col("open")), 1))
    return ranked.groupBy(*group, *keys).agg(won.alias("won"))


def source_targets(sizes: DataFrame, weights: list[float], size_share: float, most_repeats: int) -> DataFrame:
    """(source, source_no, source_size, target) from (source, size).

    Sources in code-point order, null last, take the ``weights`` in turn. They
    share ``size_share`` times all words by weight. No target is above
    ``most_repeats`` times its source; the excess goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int")))
    # Sources in the order in which rising targets reach their limits: each level is the words per weight if all before are full.
    most = F.col("source_size") * most_repeats
    fill = Window.orderBy(most / F.col("weight"), "source_no")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) * size_share
    level = (total - F.coalesce(F.sum(most).over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = sources.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") < most)
    reached = F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_no", "source_size", F.coalesce(F.least(most, reached * F.col("weight")), most).cast("double").alias("target"))


def mix_sources(
    docs: DataFrame, weights: list[float], size_share: float, most_repeats: int = 2, id_col: str = "doc_id",
    source_col: str = "source", text_col: str = "text", seed: int = 0,
) -> DataFrame:
    """How many words of each document a weighted mixture takes.

    Returns (``id_col``, source, size, source_size, target, taken), one row per
    row of ``docs``. ``taken`` counts repeats: a document of a source that is
    taken more than once over is used whole and then, if its block is picked
    again, once more. At most ``most_repeats`` times its size is taken. Texts
    that are null or have no words have size 0 and give nothing. The picks
    depend on ids, sizes and ``seed`` only, so reruns agree. Other columns are ignored.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sources = source_targets(sizes, weights, size_share, most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)
    quotas = apportion(sources.withColumn("blocks", blocks), [], ["source_no"], "target", "blocks").withColumnRenamed("won", "blocks")
    sources = sources.join(quotas, "source_no")

    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS))
    draw = F.xxhash64(F.lit(seed), "id", "size")
    placed = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).withColumns(
        {"draw": draw, "shard": F.pmod(F.xxhash64(draw), shards)})
    totals = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("words"), F.first("blocks").alias("blocks"))
    shard_quotas = apportion(totals, ["source_no"], ["shard"], "words", "blocks").join(
        totals.select("source_no", "shard", "words"), ["source_no", "shard"]).select("source_no", "shard", "words", (F.col("won") * BLOCK_WORDS).alias("quota"))

    order = Window.partitionBy("source_no", "shard").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = placed.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0))).join(shard_quotas, ["source_no", "shard"])
    whole = F.floor(F.col("quota") / F.greatest("words", F.lit(1)))
    part = F.greatest(F.lit(0), F.least("size", F.col("quota") - whole * F.col("words") - F.col("start")))
    return laid.select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                       F.least(F.col("size") * most_repeats, whole * F.col("size") + part).cast("long").alias("taken"))
