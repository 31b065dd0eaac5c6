"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits.

Every term of a text (a run of five words) votes on each of 64 bits with the
bits of its hash, once for every time it occurs; the sign of each sum is the
bit of the fingerprint. The share of equal bits estimates the angle between
two texts' term vectors.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
WHITE_SPACE = " \t\n\x0b\x0c\r"


def terms(text: Column, width: int) -> Column:
    """Hashes of each run of ``width`` words; fewer words, down to none, make one run."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITE_SPACE)), "[\\x20\\x09-\\x0D]+")
    starts = F.greatest(F.size("words") - width, F.lit(0))
    run = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(width)])
    return words, F.transform(F.sequence(F.lit(0), starts), run)


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", width: int = 5) -> DataFrame:
    """(keys, bits): the SimHash of each text as a 64-bit number.

    ``keys`` must identify a text; texts under equal keys are taken as one.
    Equal texts have equal fingerprints; null counts as the empty text. Two
    32-bit counters share each sum, so 32 sums count the votes of 64 bits, and
    a text's votes are combined where it is read, before the shuffle.
    """
    words, runs = terms(F.col(text_col), width)
    votes = texts.select(*keys, words.alias("words")).select(*keys, F.explode(runs).alias("term"))
    low = 0x0000000100000001
    summed = votes.groupBy(*keys).agg(F.count("*").alias("votes"), *[
        F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(low))).alias(f"votes_{i}") for i in range(BITS // 2)])

    def bit(i: int) -> Column:
        both = F.col(f"votes_{i % 32}")
        own = F.shiftrightunsigned(both, 32) if i >= 32 else both.bitwiseAND(F.lit(0xFFFFFFFF))
        return F.when(own * 2 > F.col("votes"), F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))

    return summed.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("bits"))


def as_hex(bits: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The cosine similarity of two texts' term vectors as their fingerprints estimate it, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """(query, found, distance): all pairs of fingerprints that differ in at most ``radius`` bits.

    Both inputs have a column ``bits``; equal fingerprints count once, and a
    null one matches nothing. The bits are cut into ``blocks`` blocks (radius
    + 3 by default). Whatever ``radius`` differing bits are, some choice of
    blocks - radius blocks is free of them, so there is a table for each choice
    in which such pairs meet on equal bits. A pair counts in the first table
    where it meets.
    """
    blocks = blocks or radius + 3
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = lambda i: ((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1)
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    masks = [signed(sum(map(block, chosen))) for chosen in combinations(range(blocks), blocks - radius)]

    def tables(of: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])
        return of.where("bits IS NOT NULL").select("bits").distinct().select(F.col("bits").alias(name), F.posexplode(keys).alias("at", "key"))

    met = F.array(*[F.lit(m) for m in masks])
    apart = F.col("query").bitwiseXOR(F.col("found"))
    first = F.array_position(F.transform(met, lambda m: apart.bitwiseAND(m) == 0), True) - 1 == F.col("at")
    return tables(queries, "query").join(tables(corpus, "found"), ["at", "key"]).where(
        (F.bit_count(apart) <= radius) & first).select("query", "found", F.bit_count(apart).alias("distance"))
