"""Physical plans: scoring is narrow and JVM-only, scans are pruned, skewed keys are spread."""

import pytest
from pyspark.sql import functions as F

from postmood.operators import joins
from postmood.operators.lexicon import Lexicon
from postmood.operators.ranking import frequency_index
from postmood.operators.sentiment import training_table
from postmood.sources.tables import read_table

LEX = Lexicon.of(positive=["good", "great"], negative=["bad"], stop=["the", "is"])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_is_narrow_and_pruned(spark, sf001):
    plan = _plan(training_table(read_table(spark, sf001, "posts"), LEX))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en), IsNotNull(text)]" in plan
    assert "ReadSchema: struct<post_id:bigint,lang:string,text:string>" in plan


def test_score_join_expands_hot_keys_exactly(spark):
    # Records made up for the test: one hot (id, text) key with 40 copies and a few others.
    rows = [(1, "good good bad")] * 40 + [(2, "bad")] * 3 + [(3, "")] + [(4, "the is")]
    records = spark.createDataFrame(rows, "id long, clean_text string")
    got = joins.score_join(records, LEX, chunk_rows=7)
    sides = joins.side_scores(records, LEX)
    brute = sides.alias("a").join(sides.alias("b"), ["id", "text"]).select(
        "id", "text", F.col("a.ratio_pos_words"), F.col("b.ratio_neg_words")
    )
    assert got.count() == 40 * 40 + 9 + 1 + 1
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))
    # The hot key's copies are expanded in many tasks, even with adaptive coalescing on.
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    per_task = got.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 40 * 40


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_frequency_index_matches_row_number(spark, partitions):
    rows = [("f", v, n) for v, n in [("b", 3), ("a", 3), ("c", 9), ("10", 1), ("9", 1)]] + [("g", "x", 2), ("g", "y", 5)]
    df = spark.createDataFrame(rows, "g_name string, value string, n long").repartition(partitions)
    got = frequency_index(df, "g_name", [F.col("n").desc(), F.col("value").asc()], "idx")
    assert sorted((r["g_name"], r["value"], r["idx"]) for r in got.collect()) == [
        ("f", "10", 3), ("f", "9", 4), ("f", "a", 1), ("f", "b", 2), ("f", "c", 0), ("g", "x", 1), ("g", "y", 0)
    ]


def test_join_hits_equal_embedded_hits(spark):
    from postmood.operators.lexicon_join import LexiconTable
    from postmood.operators.sentiment import hit_counts

    # Texts and lists made up for the test: repeated texts, a word in both lists, an empty text.
    rows = [(1, "good bad good"), (2, "good bad good"), (3, ""), (4, "  x  both"), (5, "good\tbad")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    words = spark.createDataFrame(
        [("positive", "good"), ("negative", "bad"), ("positive", "both"), ("negative", "both"),
         ("positive", "Good"), ("negative", "good\tbad"), ("stop", "x")],
        "list_name string, word string",
    )
    got = hit_counts(df, LexiconTable(words), "post_id")
    lex = Lexicon.of(positive=["good", "both", "Good"], negative=["bad", "both", "good\tbad"], stop=["x"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, hit_counts(df, lex, "post_id").collect()))
    assert sorted(map(tuple, got.select("post_id", "pos_hits", "neg_hits").collect())) == [
        (1, 2, 1), (2, 2, 1), (3, 0, 0), (4, 1, 1), (5, 0, 1)
    ]


def test_expensive_row_work_appears_once_in_plans(spark):
    from postmood.operators import ingest as ig
    from postmood.operators import records as rc

    posts = spark.createDataFrame(
        [(1, 1, "en", "zorbit love", None, None)],
        "post_id long, user_id long, lang string, text string, created_at timestamp, ingested_at timestamp",
    )
    phrases = ig.TrackedPhrases(((1, ("love", "zorbit")), (2, ("kas",))))
    tracked = ig.keyword_track(posts, phrases)._jdf.queryExecution().optimizedPlan().toString()
    assert tracked.count("regexp_extract_all") == 1
    payloads = spark.createDataFrame([(1, '{"id":1,"text":"a","lang":"en"}')], "msg_offset long, payload string")
    parsed = rc.json_post_records(payloads)._jdf.queryExecution().optimizedPlan().toString()
    assert parsed.count(".parseJson(") == 1


@pytest.mark.parametrize("hot_keys", [0, 1, 2, 100])
def test_join_hits_with_hot_texts(spark, hot_keys):
    from postmood.operators.lexicon_join import LexiconTable
    from postmood.operators.sentiment import hit_counts

    # Rows made up for the test: one text repeated far more than the others.
    rows = [(i, "good good bad") for i in range(50)] + [(100 + i, f"bad x{i}") for i in range(20)] + [(200, "")]
    df = spark.createDataFrame(rows, "post_id long, text string")
    words = spark.createDataFrame([("positive", "good"), ("negative", "bad")], "list_name string, word string")
    got = sorted(map(tuple, hit_counts(df, LexiconTable(words, hot_keys), "post_id").collect()))
    want = sorted([(i, 2, 1) for i in range(50)] + [(100 + i, 0, 1) for i in range(20)] + [(200, 0, 0)])
    assert got == want
