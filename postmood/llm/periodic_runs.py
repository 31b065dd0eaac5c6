"""Stretches of text that repeat themselves: word sequences with a period that go on for several periods.

Periods are searched by octaves, each at its own scale. Texts are cut into
overlapping tiles whose length grows with the octave's periods, and a tile is
solved without looking at the rest of its text: Z-functions at regular
boundaries tell, for each period, how far the words before and after the
boundary equal those one period earlier. A run that is longer than a tile
gives a fragment in each. Fragments meet again by text and period and are
joined where they touch.

Most tiles hold no run. A run of an octave repeats at least one aligned block
of words one period earlier, so only tiles with such a block are sent on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmood.llm.staging import staged
from postmood.llm.words import AS_IS, NOT_SPACE, mix, words_of

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Texts handled at once.
ROWS = 1000
#: Boundaries that share a tile.
TILE_BOUNDARIES = 16
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

TILE = "struct<block:int, start:long, boundaries:array<int>, periods:array<int>, words:array<long>>"
_TILE_TYPE = pa.struct([("block", pa.int32()), ("start", pa.int64()), ("boundaries", pa.list_(pa.int32())),
                        ("periods", pa.list_(pa.int32())), ("words", pa.list_(pa.int64()))])
RUNS = "array<struct<start:long, length:long, period:long>>"


@lru_cache
def _prime_factors(below: int) -> np.ndarray:
    """The largest prime factor of each number below ``below``, 1 for 0 and 1."""
    out = np.ones(below, dtype=np.int64)
    for n in range(2, below):
        if out[n] == 1:
            out[n::n] = n
    return out


def _repeated_blocks(words: np.ndarray, text_of: np.ndarray, longest: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each octave, its longest period and block length, and the aligned places and periods where a block equals the one a period earlier.

    A period that only repeats a shorter one is left to that one's octave.
    """
    hashes = {1: words}  # of the runs of 1, 2, 4, ... words from each place

    def double(n: int) -> None:
        hashes[2 * n] = mix(hashes[n][:-n] * _FIRST + hashes[n][n:] * _SECOND) if len(hashes[n]) > n else hashes[n][:0]

    for n in (1, 2, 4):
        double(n)
    first, last, block = 1, 7, 8
    while longest >= max(LEAST_WORDS, LEAST_PERIODS * first) and len(hashes[block]):
        own = hashes[block]
        padded = np.concatenate([np.zeros(last, np.uint64), own])
        earlier = np.lib.stride_tricks.sliding_window_view(padded, last - first + 1)[:len(own):block]
        at, back = np.nonzero(earlier == own[::block, None])
        at, period = at * block, last - back
        inside = period <= at
        at, period = at[inside], period[inside]
        inside = text_of[at - period] == text_of[at + block - 1]
        at, period = at[inside], period[inside]
        rest = period.copy() if first > 1 else np.ones_like(period)
        while len(some := np.flatnonzero(rest > 1)):
            factor = _prime_factors(last + 1)[rest[some]]
            rest[some] //= factor
            shorter, stop = period[some] // factor, at[some]
            start, left = stop - period[some], period[some] - shorter
            n = np.where(left >= block, block, block // 2)  # two blocks of n words cover what is left
            same = np.zeros(len(some), dtype=bool)
            for size in (block, block // 2):
                here = n == size
                x, y, end, s = start[here], start[here] + shorter[here], stop[here], shorter[here]
                same[here] = (hashes[size][x] == hashes[size][y]) & (hashes[size][end - s - size] == hashes[size][end - size])
            rest[some[same]] = 0
        yield last, block, at[rest == 1], period[rest == 1]
        if first > 1:
            hashes.pop(block // 2)
            double(block)
            first, last, block = first * 2, last * 2 + 1, block * 2
        else:
            first, last = 8, 15


def _tiles(texts: pa.Array) -> Iterator[list[dict]]:
    """The tiles of each text in which a run may be."""
    for words in words_of(texts, NOT_SPACE, AS_IS):
        bounds, found = words.bounds, [[] for _ in words.bounds[1:]]
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for last, block, places, periods in _repeated_blocks(words.hashes, text_of, int(np.diff(bounds).max(initial=0))):
            tile = text_of[places] * (len(text_of) + 1) + places // (TILE_BOUNDARIES * block)
            edges = np.flatnonzero(np.diff(tile, prepend=-1)).tolist()
            for a, b in zip(edges, [*edges[1:], len(places)]):
                text = text_of[places[a]]
                start, stop = max(bounds[text], places[a] - last - block), min(bounds[text + 1], places[b - 1] + 2 * block)
                found[text].append({"block": block, "start": start - bounds[text], "boundaries": places[a:b] - start,
                                    "periods": periods[a:b], "words": words.hashes[start:stop].view(np.int64)})
        yield from found


def z_function(items: list) -> list[int]:
    """For each place of a list, how many items from there on equal those from the beginning."""
    out, left, right = [len(items)] * len(items), 0, 0
    for i in range(1, len(items)):
        n = min(right - i, out[i - left]) if i < right else 0
        while i + n < len(items) and items[n] == items[i + n]:
            n += 1
        out[i] = n
        if i + n > right:
            left, right = i, i + n
    return out


def fragments(block: int, boundaries: list[int], periods: list[int], words: list[int]) -> list[tuple[int, int, int]]:
    """(period, start, stop): the words from start to stop equal those one period earlier, as far as the tile's boundaries tell."""
    found: dict[int, list[list[int]]] = {}
    for at, own in groupby(zip(boundaries, periods), key=lambda pair: pair[0]):
        own = [period for _, period in own]
        begin, after, before = at - max(own), words[at:at + 2 * block], words[max(at - block, 0):at][::-1]
        ahead = z_function([*after, None, *words[begin:at + 2 * block]])[len(after) + 1:]
        behind = [*z_function([*before, None, *words[max(begin - block, 0):at][::-1]])[len(before) + 1:], 0]
        for period in own:
            start, stop = at - behind[period], at + ahead[at - period - begin]
            joined = found.setdefault(period, [])
            if joined and start <= joined[-1][1]:
                joined[-1][1] = stop
            else:
                joined.append([start, stop])
    return [(period, *ends) for period, joined in found.items() for ends in joined]


def _joined(fragments: DataFrame) -> DataFrame:
    """(row, start, length, period): the runs that fragments (row, period, start, stop) make where they touch."""
    order = Window.partitionBy("row", "period").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = fragments.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("run", F.sum("new").over(order))
    whole = numbered.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = whole.select("row", (F.col("start") - F.col("period")).alias("start"), (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")
    # A stretch with a period also repeats itself after two or three of them.
    return runs.where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period"))).groupBy(
        "row", "start", "length").agg(F.min("period").alias("period"))


def _without_repeats(texts: pa.Array, runs: list[list[dict] | None]) -> pa.Array:
    """The words of each text, joined by single spaces, with only the first period of every run."""
    out, row = [], 0
    for words in words_of(texts, NOT_SPACE, AS_IS):
        n = len(words.bounds) - 1
        change = np.zeros(len(words.start) + 1, dtype=np.int64)
        for first, own in zip(words.bounds.tolist(), runs[row:row + n]):
            for run in own or ():
                change[first + run["start"] + run["period"]] += 1
                change[first + run["start"] + run["length"]] -= 1
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        size = words.end[kept] - words.start[kept] + 1  # with a space after each word
        ends = np.cumsum(size)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start[kept] - ends + size, size)
        joined = np.append(words.data, np.uint8(32))[places]
        joined[ends - 1] = 32
        edges = np.concatenate([[0], ends])[np.searchsorted(kept, words.bounds)].tolist()
        joined = joined.tobytes()
        out += [joined[a:max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:])]
        row += n
    return pa.array(out, pa.binary()).cast(pa.string())


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``text_col``, runs): each text with only the first period of every run, and its runs by start, then period.

    A run is a stretch of at least 24 words and three periods in which every
    word equals the one a period earlier. It can't be extended to either side,
    and no shorter period fits it. Words are separated by ASCII white space,
    compared exactly and counted from 0; single spaces join those that stay.
    Null and empty texts have no runs and become empty; ids may repeat or be
    null. Other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, ROWS):
                ids, texts = batch.slice(row, ROWS).columns
                tiles = list(_tiles(texts))
                texts = pc.if_else(pa.array(list(map(bool, tiles)), pa.bool_()), texts, _without_repeats(texts, [None] * len(texts)))
                yield pa.RecordBatch.from_arrays([ids, texts, pa.array(tiles, pa.list_(_TILE_TYPE))], ["id", "text", "tiles"])

    @F.arrow_udf("array<struct<period:int, start:long, stop:long>>")
    def solve(tiles: pa.Array) -> pa.Array:
        out = [[{"period": p, "start": tile["start"] + a, "stop": tile["start"] + b} for p, a, b in fragments(
            *(tile[name] for name in ("block", "boundaries", "periods", "words")))] for tile in tiles.to_pylist()]
        return pa.array(out, pa.list_(pa.struct([("period", pa.int32()), ("start", pa.int64()), ("stop", pa.int64())])))

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _without_repeats(texts, runs.to_pylist())

    id_type = docs.schema[id_col].dataType.simpleString()
    # A text without tiles comes back as it will be; one with tiles stays whole until its runs are known.
    searched = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(search, f"id {id_type}, text string, tiles array<{TILE}>")
    # Only texts in which something repeats are written and joined; the others are searched once more instead.
    repeating = staged(searched.where("size(tiles) > 0").withColumn("row", F.monotonically_increasing_id()), "repeating_texts")
    tiles = repeating.select("row", F.explode("tiles").alias("tile")).repartition("row", "tile.start", "tile.block")
    found = tiles.select("row", F.explode(solve("tile")).alias("f")).select("row", "f.period", "f.start", "f.stop")
    runs = _joined(found).groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.col("period").cast("long").alias("period"), F.col("length").cast("long").alias("length")))).alias("runs"))
    ordered = F.transform("runs", lambda r: F.struct(r.start.alias("start"), r.length.alias("length"), r.period.alias("period")))
    none = F.array().cast(RUNS)
    joined = repeating.select("row", "id", "text").join(runs, "row", "left").select("id", "text", F.coalesce(ordered, none).alias("runs"))
    both = joined.select("id", collapse("text", "runs").alias("text"), "runs").unionByName(
        searched.where("size(tiles) = 0").select("id", "text", none.alias("runs")))
    return both.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "runs")
