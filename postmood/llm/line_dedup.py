"""Removal of lines that many documents share, kept reversible as documents come and go.

The exact state is a table of reference counts: for each line key, the number
of documents that hold it. Adding documents raises counts and removing them
lowers counts, so a line comes back as soon as too few documents share it.
Over that table stand cuckoo filters, sharded by key, that hold the keys at or
above the limit. Unlike Bloom filters they support deletion, so a change of
the counts touches only the keys that cross the limit. Tasks test their lines
against the filters where the text is, without shuffling lines or texts; the
few counted keys that a filter would pass by chance are listed beside it, so
the answer is exact for every line that has been counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Keys for which one shard's filter is made, on average.
SHARD_KEYS = 1 << 16
#: Repeated lines up to which their filters (about 6 bytes a key) are sent to every task.
FILTER_KEYS = 4_000_000
#: Parts in which the lines of a shard are tested if they are sent to its filter, so that a very common line isn't left to one task.
SHARD_PARTS = 32


class CuckooFilter:
    """A set of 128-bit digests kept as 32-bit fingerprints, with deletion."""

    SLOTS = 4

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of_size(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(1, int(np.ceil(np.log2(keys / cls.SLOTS / 0.85 + 1)))), cls.SLOTS), dtype=np.uint32))

    def _places(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and the two buckets of each digest; each bucket follows from the other and the fingerprint."""
        prints = np.maximum(digests[:, 1].astype(np.uint32), 1)
        first = digests[:, 0].astype(np.int64) & (len(self.table) - 1)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ ((prints.astype(np.int64) * 0x5BD1E995) & (len(self.table) - 1))

    def contains(self, digests: np.ndarray) -> np.ndarray:
        prints, a, b = self._places(digests)
        return (self.table[a] == prints[:, None]).any(axis=1) | (self.table[b] == prints[:, None]).any(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Add digests that aren't in the set; false if the filter is too full and has to be built anew."""
        for fingerprint, a, b in zip(*self._places(digests)):
            bucket = b if (self.table[b] == 0).sum() > (self.table[a] == 0).sum() else a
            for kick in range(500):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = fingerprint
                    break
                slot = (int(fingerprint) + kick) % self.SLOTS
                fingerprint, self.table[bucket, slot] = self.table[bucket, slot], fingerprint
                bucket = self._other(bucket, fingerprint)
            else:
                return False
        return True

    def delete(self, digests: np.ndarray) -> None:
        """Remove digests that are in the set."""
        for fingerprint, a, b in zip(*self._places(digests)):
            bucket = a if (self.table[a] == fingerprint).any() else b
            self.table[bucket, np.flatnonzero(self.table[bucket] == fingerprint)[:1]] = 0


def _digests(hexes: bytes) -> np.ndarray:
    """MD5 texts, one after the other, as pairs of 64-bit numbers."""
    return np.frombuffer(bytes.fromhex(hexes.decode()), dtype=">u8").reshape(-1, 2).astype(np.uint64)


def lines(text: Column) -> Column:
    """The lines of a text; null counts as one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column, min_chars: int) -> Column:
    """The key of each line: the MD5 of the trimmed line with A-Z lower-cased, or '' if it is shorter than ``min_chars``."""

    def key(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(F.length(trimmed) >= min_chars, F.md5(F.translate(trimmed, UPPER, LOWER))).otherwise("")

    return F.transform(lines(text), key)


def line_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 1) -> DataFrame:
    """(key, n_docs): in how many documents each line occurs."""
    keys = docs.select(F.explode(F.array_distinct(line_keys(F.col(text_col), max(1, min_chars)))).alias("key"))
    return keys.where("key != ''").groupBy("key").agg(F.count("*").alias("n_docs"))


def add_documents(counts: DataFrame, docs: DataFrame, text_col: str = "text", min_chars: int = 1, sign: int = 1) -> DataFrame:
    """The counts after ``docs`` joined the corpus."""
    change = line_counts(docs, text_col, min_chars).withColumn("n_docs", F.col("n_docs") * sign)
    return counts.unionByName(change).groupBy("key").agg(F.sum("n_docs").alias("n_docs")).where("n_docs != 0")


def remove_documents(counts: DataFrame, docs: DataFrame, text_col: str = "text", min_chars: int = 1) -> DataFrame:
    """The counts after ``docs``, counted before, left the corpus."""
    return add_documents(counts, docs, text_col, min_chars, sign=-1)


def _shard(n_shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(n_shards)).cast("int").alias("shard")


def build_filters(counts: DataFrame, min_docs: int, n_shards: int) -> DataFrame:
    """(shard, table): for each shard, a cuckoo filter of its keys found in at least ``min_docs`` documents."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        digests, size = _digests("".join(rows["key"]).encode()), len(rows)
        while not (made := CuckooFilter.of_size(size)).insert(digests):
            size *= 2
        return pd.DataFrame({"shard": rows["shard"][:1], "table": [made.table.tobytes()]})

    return counts.where(F.col("n_docs") >= min_docs).select("key", _shard(n_shards)).groupBy("shard").applyInPandas(
        build, "shard int, table binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int, n_shards: int) -> DataFrame:
    """The filters after the counts changed from ``before`` to ``after``: keys that crossed the limit go in or out.

    A shard whose filter gets too full is doubled by building it anew from ``after``.
    """
    was = before.where(F.col("n_docs") >= min_docs).select("key", F.lit(-1).alias("sign"))
    now = after.where(F.col("n_docs") >= min_docs).select("key", F.lit(1).alias("sign"))
    crossed = was.unionByName(now).groupBy("key").agg(F.sum("sign").alias("sign")).where("sign != 0").select("key", "sign", _shard(n_shards))

    def update(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter(np.frombuffer(old["table"].iloc[0], dtype=np.uint32).reshape(-1, 4).copy()) if len(old) else CuckooFilter.of_size(len(rows))
        made.delete(_digests("".join(rows["key"][rows["sign"] < 0]).encode()))
        full = not made.insert(_digests("".join(rows["key"][rows["sign"] > 0]).encode()))
        shard = (old if len(old) else rows)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "table": [None if full else made.table.tobytes()]})

    updated = staged(filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(update, "shard int, table binary"), "line_filters")
    full = updated.where("table IS NULL").select("shard")
    again = after.join(full, _shard(n_shards) == full["shard"], "left_semi")
    return updated.where("table IS NOT NULL").unionByName(build_filters(again, min_docs, n_shards))


def flag_repeated_lines(
    docs: DataFrame, counts: DataFrame, flags_col: str, text_col: str = "text", min_docs: int = 10, min_chars: int = 1,
    filter_keys: int = FILTER_KEYS,
) -> DataFrame:
    """``docs`` with ``flags_col``: for each line, whether at least ``min_docs`` documents share it.

    ``counts`` must cover the lines of ``docs`` (see :func:`line_counts`). An existing
    column of that name is replaced. With more than ``filter_keys`` repeated lines the
    filters would be too large to send to every task; lines are then sent to the filter of their shard.
    """
    n = counts.where(F.col("n_docs") >= min_docs).count()
    keys = line_keys(F.col(text_col), max(1, min_chars))
    n_shards = n // SHARD_KEYS + 1
    if n > filter_keys:
        return _flag_in_shards(docs, counts, keys, flags_col, text_col, min_docs, n_shards)
    tables = {r["shard"]: r["table"] for r in build_filters(counts, min_docs, n_shards).toLocalIterator()}
    sent = docs.sparkSession.sparkContext.broadcast(tables)

    def passing(digests: np.ndarray, shards: np.ndarray) -> np.ndarray:
        found = np.zeros(len(digests), dtype=bool)
        for shard in np.unique(shards):
            if int(shard) in sent.value:
                own = shards == shard
                found[own] = CuckooFilter(np.frombuffer(sent.value[int(shard)], dtype=np.uint32).reshape(-1, 4)).contains(digests[own])
        return found

    def chance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = passing(_digests("".join(batch.column(0).to_pylist()).encode()), batch.column(1).to_numpy())
            yield batch.select([0]).filter(pa.array(own))

    rare = counts.where(F.col("n_docs") < min_docs).select("key", _shard(n_shards))
    spared = docs.sparkSession.sparkContext.broadcast({r["key"] for r in rare.mapInArrow(chance, "key string").toLocalIterator()})

    @F.arrow_udf("array<boolean>")
    def flags(keys: pa.Array, shards: pa.Array) -> pa.Array:
        flat = keys.flatten()
        real = flat.to_numpy(zero_copy_only=False).astype(bool)
        found = np.zeros(len(flat), dtype=bool)
        hexes = [k for k in flat.to_pylist() if k]
        found[real] = passing(_digests("".join(hexes).encode()), shards.flatten().to_numpy()[real])
        if spared.value:
            found[real] &= [k not in spared.value for k in hexes]
        counts = keys.value_lengths().to_numpy(zero_copy_only=False)
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(found))

    shards = F.transform(keys, lambda key: F.pmod(F.xxhash64(key), F.lit(n_shards)).cast("int"))
    return docs.withColumn(flags_col, flags(keys, shards))


def _in_filters(rows: DataFrame, filters: DataFrame, n_shards: int) -> DataFrame:
    """(digest, at, key, hit): whether the filter of its shard holds the key of each row; '' is in none.

    A shard's filter is put before its rows, so a task holds one filter at a time.
    """
    part = F.pmod(F.xxhash64("digest", "at"), F.lit(SHARD_PARTS)).cast("int")
    # Lines without a key can go anywhere.
    shard = F.when(F.col("key") == "", F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")).otherwise(_shard(n_shards))
    asked = rows.select(shard.alias("shard"), part.alias("part"), "digest", "at", "key", F.lit(None).cast("binary").alias("table"))
    held = filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(SHARD_PARTS - 1))).alias("part"), F.lit(None).cast("string").alias("digest"),
                          F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("key"), "table")

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_shard, made = -1, None
        for batch in batches:
            shards, keys = batch.column("shard").to_numpy(), np.array(batch.column("key").to_pylist(), dtype=object)
            found = np.zeros(len(keys), dtype=bool)
            for shard in np.unique(shards):
                own = np.flatnonzero(shards == shard)
                tables = [i for i in own if keys[i] is None]
                if tables and shard != held_shard:
                    held_shard, made = shard, CuckooFilter(np.frombuffer(batch.column("table")[int(tables[0])].as_py(), dtype=np.uint32).reshape(-1, 4))
                real = [i for i in own if keys[i]]
                if shard == held_shard and real:
                    found[real] = made.contains(_digests("".join(keys[real]).encode()))
            answer = pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("digest", "at", "key")), pa.array(found)], ["digest", "at", "key", "hit"])
            yield answer.filter(pa.array([k is not None for k in keys], pa.bool_()))

    # Filters come first in their shard: nulls sort before keys.
    return asked.unionByName(held).repartition("shard", "part").sortWithinPartitions("shard", F.col("key").isNotNull()).mapInArrow(
        test, "digest string, at int, key string, hit boolean")


def _flag_in_shards(docs: DataFrame, counts: DataFrame, keys: Column, flags_col: str, text_col: str, min_docs: int, n_shards: int) -> DataFrame:
    """The same flags with each distinct text's lines sent to the filters, and the answers brought back to the text."""
    filters = staged(build_filters(counts, min_docs, n_shards), "line_filters")
    rare = counts.where(F.col("n_docs") < min_docs).select(F.col("key").alias("digest"), F.lit(0).alias("at"), "key")
    spared = _in_filters(rare, filters, n_shards).where("hit").select("key", F.lit(True).alias("spared"))
    digest = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    each = docs.select(digest.alias("digest"), keys.alias("keys")).dropDuplicates(["digest"]).select("digest", F.posexplode("keys").alias("at", "key"))
    hit = F.col("hit") & F.col("spared").isNull()
    marked = _in_filters(each, filters, n_shards).join(F.broadcast(spared), "key", "left").groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct("at", hit.alias("hit")))).alias("marks"))
    plain = docs.drop(flags_col)
    return plain.join(marked, digest == marked["digest"]).select(*[plain[c] for c in plain.columns], F.col("marks.hit").alias(flags_col))


def without_flagged(text: Column, flags: Column) -> Column:
    """The text without its flagged lines; null stays null."""
    kept = F.filter(F.arrays_zip(lines(text).alias("line"), flags.alias("flag")), lambda x: ~x["flag"])
    return F.when(~F.exists(flags, lambda x: x), text).when(text.isNotNull(), F.array_join(kept["line"], "\n"))
