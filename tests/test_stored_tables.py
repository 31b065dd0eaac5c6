"""Tables that streams keep up to date: any order of landing, repeated and interrupted updates, untouched parts."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from postmood.operators.lexicon import Lexicon
from postmood.sources.tables import POSTS, read_folder_stream
from postmood.streaming import jobs as sj
from postmood.streaming.stored_table import StoredTable, latest

START = datetime(2026, 3, 2, 23, 30, tzinfo=timezone.utc)
LEXICON = Lexicon.of({"good"}, {"bad"}, {"the"})


def _parts(path):
    return {part: sorted(os.listdir(path / part)) for part in os.listdir(path) if part.startswith("part=")}


def _table(spark, path):
    return StoredTable(spark, str(path), "id long, at int, name string", F.floor(F.col("id") / 10), lambda rows: latest(rows, "id", ["at", "name"]))


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, at int, name string")


def _content(table, parts=None):
    return sorted(map(tuple, table.read(parts).collect()))


def test_updates_touch_their_parts_only(spark, tmp_path):
    table = _table(spark, tmp_path)
    assert _content(table) == []
    assert sorted(table.update(_rows(spark, (1, 1, "a"), (11, 1, "b"), (-5, 1, "c")))) == [-1, 0, 1]
    assert table.update(_rows(spark, (11, 2, "new"), (12, 1, "d"), (11, 0, "old"))) == [1]
    assert _content(table) == [(-5, 1, "c"), (1, 1, "a"), (11, 2, "new"), (12, 1, "d")]
    assert _content(table, [0]) == [(1, 1, "a")]
    assert _parts(tmp_path) == {"part=-1": ["version=1"], "part=0": ["version=1"], "part=1": ["version=1", "version=2"]}
    assert table.update(_rows(spark)) == []


def test_repeated_and_interrupted_updates(spark, tmp_path):
    first, second = _rows(spark, (1, 1, "a"), (11, 1, "b")), _rows(spark, (1, 2, "x"), (11, 2, "y"), (21, 1, "z"))
    table = _table(spark, tmp_path)
    table.update(first)
    # The update stops after one part; another writer then takes over and does all of it again.
    table.write(table.merge(second.unionByName(table.read([1])).where("id = 11")), [1])
    assert _content(table) == [(1, 1, "a"), (11, 2, "y")]
    other = _table(spark, tmp_path)
    for _ in range(4):
        other.update(second)
        assert _content(other) == _content(table) == [(1, 2, "x"), (11, 2, "y"), (21, 1, "z")]
    # It removes the versions that it made itself, but for the last two.
    assert _parts(tmp_path)["part=1"] == ["version=1", "version=2", "version=5", "version=6"]


def landings(rng, n=120):
    """Posts made up for the test: few ids that land again with other texts, times or languages, in two hours of two days."""
    texts = ["good #a", "bad #A #b", "the good bad #b", "#c_1 #c_1", "", None, "good  good"]
    for _ in range(n):
        post = rng.randrange(25)
        yield (post * 700_000, rng.randrange(6), rng.choice(["en", "en", "de", None]), rng.choice(texts),
               START + timedelta(minutes=3 * post), START + timedelta(hours=rng.randrange(4)))


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_batches_do_not_matter(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = list(landings(random.Random(0)))
    rng.shuffle(rows)
    landing = tmp_path / "landing"
    labels, trends = sj.latest_labels_table(spark, str(tmp_path / "labels")), sj.hashtag_tables(spark, str(tmp_path / "trends"))

    def run():
        stream = lambda: read_folder_stream(spark, f"{landing}/*", "posts", max_files_per_trigger=1)
        sj.drain(sj.start_latest_labels(stream(), LEXICON, labels, str(tmp_path / "chk1")))
        sj.drain(sj.start_hashtag_trends(stream(), trends, str(tmp_path / "chk2"), top=2))

    cuts = [0, *sorted(rng.sample(range(1, len(rows)), 2)), len(rows)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(rows[a:b], POSTS).coalesce(1).write.parquet(str(landing / f"part{i}"))
        if i:  # stopped and resumed
            run()

    newest = {}
    for post, _, lang, text, _, at in rows:
        if lang == "en" and text is not None:
            newest[post] = max(newest.get(post, (at, text)), (at, text))
    got = {r.id: (r.ingested_at.astimezone(timezone.utc), r.raw_text) for r in labels.read().collect()}
    assert got == newest
    label = {"good #a": "positive", "bad #A #b": "negative", "the good bad #b": "positive", "#c_1 #c_1": "positive", "": "positive", "good  good": "positive"}
    assert all(r.label == label[r.raw_text] for r in labels.read().collect())

    users = {}
    for _, user, _, text, written, _ in rows:
        for tag in {w[1:].lower() for w in (text or "").split() if w.startswith("#")}:
            users.setdefault((written.replace(minute=0), tag), set()).add(user)
    want = set()
    for hour in {hour for hour, _ in users}:
        counts = sorted((-len(found), tag) for (at, tag), found in users.items() if at == hour)
        want |= {(hour, rank, tag, -n) for rank, (n, tag) in enumerate(counts[:2], 1)}
    assert {(r.hour.astimezone(timezone.utc), *r[1:]) for r in trends[1].read().collect()} == want
