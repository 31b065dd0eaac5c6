"""How filters on documents interact: what each of them removes in every order of applying them.

A document is removed by the first filter that it fails, so what happens to it
depends only on the set of filters that it fails, its mask. The orders are
numbered by their Lehmer rank, that is alphabetically. Orders with the same
first filters then stand together, so a mask is removed at a given step over
whole intervals of ranks. Each part's documents are counted by mask, the
counts are added where such an interval begins and taken off where it ends,
and running sums over the ranks give the numbers for every order.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTED = ["n", "n_good", "n_toxic"]


def failed(conditions: list[Column]) -> Column:
    """The mask of failed filters: bit i tells whether condition i holds; null counts as false."""
    return reduce(Column.bitwiseOR, [F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(conditions)])


def with_copies_marked(counts: DataFrame, bit: int) -> DataFrame:
    """Counts by (part, mask), where all documents but the first of each text have ``bit`` set in their mask.

    ``counts`` has one row per (digest, part, mask, good, toxic) with the
    number ``n`` of such documents and their smallest id ``first_id``. Only
    these rows meet in one place, not the copies of a text. If several rows
    have a text's smallest id, one of them is the first.
    """
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last(), "part", "mask", "good", "toxic")) == 1
    of = lambda mask, n: F.struct(mask.alias("mask"), n.cast("long").alias("n"))
    kinds = F.array(of(F.col("mask"), F.col("first").cast("int")), of(F.col("mask").bitwiseOR(F.lit(1 << bit)), F.col("n") - F.col("first").cast("int")))
    split = counts.withColumn("first", first).select("part", "good", "toxic", F.explode(kinds).alias("kind"))
    return split.groupBy("part", "kind.mask").agg(
        F.sum("kind.n").alias("n"), F.sum(F.when(F.col("good"), F.col("kind.n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("kind.n")).otherwise(0)).alias("n_toxic"))


def interval_ends(n_filters: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, rank, sign): where the orders that remove a mask at a step begin (1) and where they have ended (-1)."""
    ends: dict[tuple[int, int, int], int] = {}
    for step in range(1, n_filters + 1):
        width = factorial(n_filters - step)  # orders that share their first filters
        for place, first in enumerate(permutations(range(n_filters), step)):
            passed = sum(1 << f for f in first[:-1])
            for mask in range(1 << n_filters):
                if mask & 1 << first[-1] and not mask & passed:
                    for rank, sign in ((place * width, 1), (place * width + width, -1)):
                        ends[mask, step, rank] = ends.get((mask, step, rank), 0) + sign
    return [(*key, sign) for key, sign in ends.items() if sign]


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """What each filter removes, for each part, order of the filters and step.

    ``filters`` names each bit of the masks by one letter, in alphabetical
    order; ``counts`` has one row per (part, mask) with the number of documents
    (n) and of good and toxic ones. Returns, for every part, one row per order
    and step: documents ``kept`` after the step and ``removed`` by it, those
    failing its filter that earlier steps removed (``redundant``) or that fail
    no other (``unique_fails``), good and toxic ones among the removed, and
    ``shapley``, the filter's removals summed over all orders. No documents
    give no rows.
    """
    spark, n = counts.sparkSession, len(filters)
    orders = ["".join(order) for order in permutations(filters)]
    ends = spark.createDataFrame(interval_ends(n), "mask int, step int, rank int, sign int")
    changes = counts.join(F.broadcast(ends), "mask").groupBy("part", "step", "rank").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in COUNTED])

    fails = lambda test: F.array(*[F.sum(F.when(test(1 << i), F.col("n")).otherwise(0)) for i in range(n)])
    parts = counts.groupBy("part").agg(
        F.sum("n").alias("total"), fails(lambda bit: F.col("mask").bitwiseAND(F.lit(bit)) != 0).alias("fails"),
        fails(lambda bit: F.col("mask") == bit).alias("unique"))
    ranked = parts.select("*", F.posexplode(F.array(*map(F.lit, orders))).alias("rank", "filter_order"))
    steps = ranked.select("*", F.explode(F.array(*map(F.lit, range(1, n + 1)))).alias("step")).withColumn(
        "filter", F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1)

    up_to_rank = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    up_to_step = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    removed = steps.join(changes, ["part", "step", "rank"], "left").withColumns(
        {c: F.sum(F.coalesce(c, F.lit(0))).over(up_to_rank) for c in COUNTED})
    return removed.select(
        "part", "filter_order", "step", (F.col("total") - F.sum("n").over(up_to_step)).alias("kept"), F.col("n").alias("removed"),
        (F.get("fails", "filter") - F.col("n")).alias("redundant"), F.get("unique", "filter").alias("unique_fails"),
        F.col("n_good").alias("good_lost"), F.col("n_toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"))
