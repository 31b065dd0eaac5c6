"""Laws of the count jobs, checked on the sf0.01 tables."""

from pyspark.sql import functions as F

from postmood.plans import ingest, scoring


def test_hashtag_counts_split_by_label(spark, sf001):
    rows = scoring.hashtag_sentiment(spark, sf001).collect()
    assert rows and all(r["n_positive"] + r["n_negative"] == r["n_rows"] for r in rows)
    tags = scoring.hashtag_extract(spark, sf001)
    posts = spark.read.parquet(f"{sf001}/posts.parquet").filter("lang = 'en' AND text IS NOT NULL")
    english_tags = posts.select(F.size(F.regexp_extract_all("text", F.lit(r"(?<![^ \t\n\x0B\f\r])#([\p{L}_][\p{L}\p{N}_]*)"), 1)).alias("n"))
    assert sum(r["n_rows"] for r in rows) == english_tags.agg(F.sum("n")).first()[0]
    assert tags.count() == spark.read.parquet(f"{sf001}/posts.parquet").filter("text IS NOT NULL").count()


def test_label_counts_cover_english_posts(spark, sf001):
    counts = {r["label"]: r["n"] for r in scoring.label_counts(spark, sf001).collect()}
    assert set(counts) <= {"positive", "negative"}
    english = spark.read.parquet(f"{sf001}/posts.parquet").filter("lang = 'en' AND text IS NOT NULL").count()
    assert sum(counts.values()) == english


def test_fanout_records_equal_tag_occurrences(spark, sf001):
    records = ingest.ingest_track_fanout(spark, sf001)
    tracked = ingest.keyword_track(spark, sf001)
    occurrences = tracked.select(F.size(F.regexp_extract_all("text", F.lit(r"(?<![^ \t\n\x0B\f\r])#([\p{L}_][\p{L}\p{N}_]*)"), 1)).alias("n"))
    assert records.count() == occurrences.agg(F.sum("n")).first()[0]


def test_hashtag_counts_with_a_hot_tag(spark):
    from postmood.operators.lexicon import Lexicon
    from postmood.operators.sentiment import hashtag_sentiment, score
    from postmood.functions import text as tx

    # Posts made up for the test: one tag on a third of them, in both cases and repeated.
    texts = [f"good day #Hot #hot {i}" for i in range(300)] + [f"bad day #t{i}" for i in range(600)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    lex = Lexicon.of(positive=["good"], negative=["bad"], stop=[])
    scored = score(df.select("text", tx.hashtags("text").alias("hashtags")), lex, keep=["hashtags"])
    got = {r["hashtag"]: (r["n_rows"], r["n_positive"], r["n_negative"]) for r in hashtag_sentiment(scored).collect()}
    assert got["hot"] == (600, 600, 0)
    assert len(got) == 601 and all(got[f"t{i}"] == (1, 0, 1) for i in range(600))
