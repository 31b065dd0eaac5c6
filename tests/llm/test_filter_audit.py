"""The filter audit against applying all filters in every order, document by document."""

import re
from collections import Counter
from itertools import permutations

import pytest

from postmood.llm import filter_audit, jobs

# Documents made up for the test: copies across sources, texts on both sides of each limit, nulls and nothing.
LONG = " ".join(f"word{i}" for i in range(220))
TEXTS = [LONG, LONG, LONG + " $", "a " * 300, "a " * 300 + "#", None, "", "", "UPPER lower", LONG + " CAPITALS" * 40, "x", LONG, "x | y"]


def applied(docs, labels):
    """What each filter removes, found by removing documents one by one."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails = {}
    for doc_id, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first[text] < doc_id)
        fails[doc_id] = {name for name, failed in zip("ABCDE", tests) if failed}
    rows, total = {}, Counter()
    for part in {source or "" for _, _, source in docs}:
        own = [doc_id for doc_id, _, source in docs if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in fails[d]}
                redundant = sum(name in fails[d] for d in own) - len(gone)
                left -= gone
                total[part, name] += len(gone)
                rows[part, order, step] = (len(left), len(gone), redundant, sum(fails[d] == {name} for d in own),
                                           sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone))
    return {(*key, *row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def _audited(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d, *label) for d, label in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return [tuple(row) for row in jobs.filter_interactions(spark, str(folder)).collect()]


def test_every_order_equals_removing_one_by_one(spark, tmp_path):
    docs = [(3 * i % 41, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(TEXTS * 2)]
    labels = {3 * i % 41: (i % 2, i % 3 // 2) for i in range(0, 26, 2)} | {0: (None, 1)}
    got = _audited(spark, tmp_path, docs, labels)
    assert len(got) == 3 * 120 * 5
    assert set(got) == applied(docs, labels)


def test_documents_of_a_table(spark, sf0001, tmp_path):
    docs = [tuple(r) for r in jobs.table(spark, sf0001, "documents").select("doc_id", "text", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in jobs.table(spark, sf0001, "labels").collect()}
    assert {tuple(r) for r in jobs.filter_interactions(spark, sf0001).collect()} == applied(docs, labels)


def test_no_documents(spark, tmp_path):
    assert _audited(spark, tmp_path, [], {}) == []


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_intervals_remove_each_mask_once_in_every_order(n):
    removed = Counter()
    for mask, _, rank, sign in filter_audit.interval_ends(n):
        for later in range(rank, len(list(permutations(range(n))))):
            removed[mask, later] += sign
    assert all(removed[mask, rank] == 1 for mask in range(1, 1 << n) for rank in range(len(list(permutations(range(n))))))
