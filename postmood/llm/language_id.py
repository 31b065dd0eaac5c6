"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent letter n-grams in order. A text
gets the same kind of profile, and its distance to a language is how far its
n-grams are out of place there; one that is missing counts as far as possible.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and the longest n-gram.
PROFILE, LONGEST = 300, 3
#: Characters counted at once.
SLICE = 1 << 20

_LETTERS = np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once, with all of its counts added up."""
    found, place = np.unique(grams, return_inverse=True)
    return found, np.bincount(place, counts, minlength=len(found)).astype(np.int64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of 1 to 3 characters of a text's words and their counts. Words are runs of letters; each of their edges counts as a character.

    No n-gram reaches into the next word, so texts that are counted together don't change each other's.
    A long text is counted slice by slice; the last characters of a slice go on into the next.
    """
    text, before = text.lower(), np.zeros(0, dtype=np.int64)
    total = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for start in range(0, max(len(text), 1), SLICE):
        points = np.frombuffer(text[start:start + SLICE].encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
        points = np.where(_LETTERS[points], points, 0)
        points = np.concatenate([before if start else [0], points, [0] if start + SLICE >= len(text) else []]).astype(np.int64)
        new = np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])
        new[:len(before)] = True
        points = points[new]
        grams = [points[len(before):][points[len(before):] != 0]]
        # An edge is written as 1, so that an n-gram at the start of a word isn't taken for the shorter one after its edge.
        codes = marked = np.maximum(points, 1)
        in_word = np.ones(len(points), dtype=bool)
        for n in range(2, LONGEST + 1):
            codes = (codes[:-1] << 21) | marked[n - 1:]
            in_word = in_word[:-1] & ((points[n - 2:-1] != 0) | (n == 2))
            first = max(0, len(before) - n + 1)
            grams.append(codes[first:][in_word[first:]])
        own = np.unique(np.concatenate(grams), return_counts=True)
        total = own if not start else summed(*map(np.concatenate, zip(total, own)))
        before = points[1 - LONGEST:]
    return total


def top(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties go by code."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def language_profiles(texts: DataFrame) -> DataFrame:
    """(lang, rank, gram): the most frequent n-grams of each language in (lang, text), from 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        size: dict[str, int] = {}

        def counted(lang: str) -> pa.RecordBatch:
            size[lang] = 0
            grams, counts = ngrams("\n".join(waiting.pop(lang)))
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

        for batch in batches:
            for lang, text in zip(*batch.columns):
                if lang.is_valid and text.is_valid:
                    name, text = lang.as_py(), text.as_py()
                    waiting.setdefault(name, []).append(text)
                    size[name] = size.get(name, 0) + len(text)
                    if size[name] >= SLICE:
                        yield counted(name)
        for lang in list(waiting):
            yield counted(lang)

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("rank", rank).where(F.col("rank") < PROFILE).select("lang", "rank", "gram")


def language_of(text: Column, profiles: DataFrame):
    """A column (lang, score) with the nearest language of each whole text.

    ``score`` is 1 for a profile in the language's own order and 0 for one
    without any of its n-grams. A text without letters, or null, is ``und``
    with score 0, as is every text if there are no profiles. Ties go to the
    first language by name. ``profiles`` has at most 300 rows a language and is
    sent to every task.
    """
    known = profiles.toPandas().sort_values(["lang", "gram"])
    table = {lang: (own["gram"].to_numpy(), own["rank"].to_numpy()) for lang, own in known.groupby("lang")}

    def nearest(text: str | None) -> tuple[str, float]:
        own = top(*ngrams(text)) if text else np.zeros(0)
        if len(own) == 0 or not table:
            return "und", 0.0
        best = ("und", -1.0)
        for lang, (grams, ranks) in table.items():
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            away = np.where(grams[at] == own, np.minimum(np.abs(ranks[at] - np.arange(len(own))), PROFILE), PROFILE)
            best = max(best, (lang, 1 - float(away.sum()) / (PROFILE * len(own))), key=lambda x: x[1])
        return best

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*[nearest(t.as_py()) for t in texts]) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)
