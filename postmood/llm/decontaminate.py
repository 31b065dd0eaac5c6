"""Detection and removal of benchmark passages in training texts.

Every window of 13 consecutive benchmark words is hashed. The set of hashes is
small enough to send to every task, so texts are scanned where they are and
nothing is shuffled. A hash that is found is verified on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.staging import staged
from postmood.llm.words import ALNUM, window_hashes, words_of

#: Characters of benchmark text whose windows are sent to every task at a time.
BLOCK_CHARS = 10_000_000

_FIELDS = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("runs", pa.list_(pa.int64())), ("clean", pa.string())]
_HITS = "n_words long, n_hit long, items array<string>, runs array<long>, clean string"


class Windows:
    """The windows of benchmark items by length and hash, in arrays that take about 40 bytes for each benchmark word."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.ids = [item for item, _ in items]
        slices = list(words_of(pa.array([text for _, text in items], pa.string()), ALNUM))
        before = np.cumsum([0, *(len(words.data) for words in slices)])
        joined = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        self.data = joined([words.data for words in slices], np.uint8)
        self.start = joined([words.start + at for words, at in zip(slices, before)], np.int32)
        self.end = joined([words.end + at for words, at in zip(slices, before)], np.int32)
        hashes = joined([words.hashes for words in slices], np.uint64)
        sizes = joined([np.diff(words.bounds) for words in slices], np.int64)
        item_of = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.hashes, self.places, self.maybe = {}, {}, {}
        for n in np.unique(np.minimum(sizes[sizes > 0], width)).tolist():
            codes = window_hashes(hashes, n)
            # Windows shorter than ``width`` are whole items.
            first = np.flatnonzero((item_of[:len(codes)] == item_of[n - 1:]) & ((n == width) | (sizes[item_of[:len(codes)]] == n)))
            first = first[np.argsort(codes[first])]
            self.hashes[n] = codes[first]
            self.places[n] = first.astype(np.int32), item_of[first]
            self.maybe[n] = np.zeros(1 << 20, dtype=bool)
            self.maybe[n][self.hashes[n] & np.uint64((1 << 20) - 1)] = True

    def find(self, hashes: np.ndarray, n: int) -> np.ndarray:
        """Positions in ``hashes`` that may start a window of ``n`` words."""
        near = np.flatnonzero(self.maybe[n][hashes & np.uint64((1 << 20) - 1)])
        at = np.searchsorted(self.hashes[n], hashes[near])
        return near[self.hashes[n][np.minimum(at, len(self.hashes[n]) - 1)] == hashes[near]]

    def items(self, code: np.uint64, n: int) -> dict[bytes, set[str]]:
        """The windows with this hash, each with the ids of its items."""
        a, b = np.searchsorted(self.hashes[n], code), np.searchsorted(self.hashes[n], code, side="right")
        found = defaultdict(set)
        for first, item in zip(*(places[a:b].tolist() for places in self.places[n])):
            window = b" ".join(self.data[i:j].tobytes() for i, j in zip(self.start[first:first + n], self.end[first:first + n]))
            found[window].update([self.ids[item]] if self.ids[item] is not None else [])
        return found


def scan(column: pa.Array, windows: Windows, before: list[dict | None]) -> pa.Array:
    """The hits of each text, added to those found before."""
    out = []
    known = cache(windows.items)
    for words in words_of(column, ALNUM):
        hit = np.zeros(len(words.start), dtype=bool)
        items = defaultdict(set)
        base = len(out)
        for row, old in enumerate(before[base:base + len(words.bounds) - 1]):
            if old:
                items[row].update(old["items"])
                for first, end in zip(old["runs"][::2], old["runs"][1::2]):
                    hit[words.bounds[row] + first:words.bounds[row] + end] = True
        for n in windows.hashes:
            codes = window_hashes(words.hashes, n)
            for i in windows.find(codes, n):
                row = int(np.searchsorted(words.bounds, i, side="right")) - 1
                if i + n <= words.bounds[row + 1] and (found := known(codes[i], n).get(words.text(i, n))) is not None:
                    hit[i:i + n] = True
                    items[row] |= found
        total = np.concatenate([[0], np.cumsum(hit)])
        for row, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            n_hit, runs, clean = int(total[b] - total[a]), [], None
            if n_hit:
                runs = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]))).tolist()
                clean = _without(column[base + row].as_py().encode(), words.start[a:b] - words.offsets[row], words.end[a:b] - words.offsets[row], runs)
            out.append(dict(zip([name for name, _ in _FIELDS], (b - a, n_hit, sorted(items.get(row, ())), runs, clean))))
    return pa.array(out, pa.struct(_FIELDS))


def _without(text: bytes, start: np.ndarray, end: np.ndarray, runs: list[int]) -> str:
    """The text without the given runs of words."""
    kept, at = [], 0
    for first, stop in zip(runs[::2], runs[1::2]):
        kept.append(text[at:start[first]])
        at = int(end[stop - 1])
    return b"".join([*kept, text[at:]]).decode()


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, hits_col: str, text_col: str = "text", width: int = 13, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` with ``hits_col``, a struct of what each text shares with the benchmark.

    n_words: the words of the text (runs of letters, digits and non-ASCII
    characters, A-Z lower-cased); n_hit: those inside any occurrence of a
    benchmark window; items: ids of the items with such windows, as sorted
    strings; runs: word positions where runs of hit words begin and end; clean:
    the text without the hit words, null if there are none. A window is
    ``width`` consecutive words of an item (item_id, text), or all words of a
    shorter item. Items without words, and null texts, match nothing; an item
    with a null id counts for the hit words only. A column named ``hits_col``
    is replaced. A benchmark of more than ``block_chars`` is taken in blocks,
    with one scan of the texts for each, so that what tasks hold stays bounded.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    docs = docs.withColumn(hits_col, F.lit(None).cast(_HITS.join(["struct<", ">"])))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        sent = docs.sparkSession.sparkContext.broadcast(Windows([tuple(r) for r in part.collect()], width))
        docs = (staged(docs, "benchmark_hits") if block else docs).withColumn(hits_col, _scanner(sent)(F.col(text_col), F.col(hits_col)))
    return docs


def _scanner(sent):
    @F.arrow_udf(_HITS)
    def hits(texts: pa.Array, before: pa.Array) -> pa.Array:
        return scan(texts, sent.value, before.to_pylist() if before.null_count < len(before) else [])

    return hits


def contaminated(hits: Column, percent: int = 5) -> Column:
    """True where benchmark words make up at least ``percent`` % of a text's words."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * 100 >= hits["n_words"] * percent)
