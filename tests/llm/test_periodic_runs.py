"""Periodic runs against comparing every word with the one a period earlier, for every period."""

import random

from pyspark.sql import functions as F

from postmood.llm import periodic_runs


def runs_of(words):
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        i = period
        while i < n:
            j = i
            while j < n and words[j] == words[j - period]:
                j += 1
            if j - i + period >= max(24, 3 * period) and j > i:
                found.setdefault((i - period, j - i + period), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def texts_with_repeats(n, rng):
    """Texts made up for the test: repeated units of few different words, so that many periods nearly fit, between random words."""
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 4)):
            if rng.random() < 0.7:
                unit = rng.choices(rng.choice(["a", "ab", "aAb", "abcdefghijkl"]), k=rng.choice([1, 2, 3, 5, 8, 13, 20, 40, 70]))
                words += (unit * 400)[:rng.randint(1, 400)]
            else:
                words += rng.choices("abcdefgh", k=rng.randint(0, 30))
        yield words


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("another column"))
    found = periodic_runs.without_repeats(docs).collect()
    key = lambda row: (row[0] is None, *map(repr, row))
    want = [(d, collapsed((t or "").split(), runs_of((t or "").split())), runs_of((t or "").split())) for d, t in rows]
    assert sorted(((r.doc_id, r.text, list(map(tuple, r.runs))) for r in found), key=key) == sorted(want, key=key)
    return want


def test_random_texts(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(words)) for i, words in enumerate(texts_with_repeats(300, rng))]
    assert sum(len(runs) for _, _, runs in check(spark, rows)) > 200


def test_odd_texts(spark):
    words = " ".join("abcdefgh" * 3)
    rows = [(1, None), (2, ""), (3, " \n "), (4, words), (4, words), (None, words), (5, words[:-2]), (6, "A a " * 12), (7, "é " * 24), (8, "a " * 23)]
    found = {(doc_id, text): runs for (doc_id, text), (_, _, runs) in zip(rows, check(spark, rows))}
    assert found[4, words] == [(0, 24, 8)] and found[5, words[:-2]] == [] and found[7, "é " * 24] == [(0, 24, 1)]


def test_run_over_many_tiles(spark):
    rng = random.Random(4)
    unit = [str(rng.randrange(10**6)) for _ in range(701)]
    words = [*map(str, range(500)), *(unit * 12)[:8000], *map(str, range(500))]
    row = periodic_runs.without_repeats(spark.createDataFrame([(1, " ".join(words)), (2, "same " * 100_000)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in row[0].runs] == [(500, 8000, 701)]
    assert [tuple(r) for r in row[1].runs] == [(0, 100_000, 1)]


def test_no_documents(spark):
    assert periodic_runs.without_repeats(spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_z_function():
    items = list("aabaaabaaab")
    assert periodic_runs.z_function(items) == [next((n for n in range(len(items) - i) if items[n] != items[i + n]), len(items) - i) for i in range(len(items))]
