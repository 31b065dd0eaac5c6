"""Runnable jobs over the text tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmood.llm import byte_bpe, decontaminate, filter_audit, html_text, language_id, line_dedup, pseudonyms, simhash, token_counts, toxicity
from postmood.llm.jaccard_join import similar_groups
from postmood.llm.mixing import mix_sources
from postmood.llm.staging import staged

#: Share of toxic probability from which a document is rejected.
TOXIC = 0.5
#: Documents that share a line from which it is removed.
REPEATED_IN = 10
#: The weights that sources take in turn, and the size of a mixture as a share of all words.
SOURCE_WEIGHTS, MIX_SHARE = [5, 2, 1], 1.5


#: ASCII white space, and the pattern that separates words.
WHITE_SPACE, BETWEEN_WORDS = " \t\n\x0b\x0c\r", "[\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_models(spark: SparkSession, tables_dir: str) -> dict[str, toxicity.LinearModel]:
    """A chain fitted on the labelled documents: junk text first, then toxic text."""
    labels = table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    texts = table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.fit_chain(texts.join(labels, "doc_id"), ["junk", "toxic"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probabilities of being junk and of being toxic, and whether it is rejected as toxic."""
    docs = table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), toxicity_models(spark, tables_dir)).alias("p"))
    return scored.select("doc_id", F.col("p.junk").alias("p_junk"), F.col("p.toxic").alias("p_toxic"), (F.col("p.toxic") >= TOXIC).alias("toxic"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, of which items, and whether that makes it contaminated."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = decontaminate.benchmark_hits(docs, table(spark, tables_dir, "benchmark"), "hits").select("doc_id", "hits")
    return hits.select(
        "doc_id", F.col("hits.n_words").alias("n_words"), F.col("hits.n_hit").alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), decontaminate.contaminated(F.col("hits")).alias("contaminated"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled two thirds of the others (by a checksum of the id)."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = language_id.language_profiles(docs.where(~F.col("held_out") & F.col("lang").isNotNull()))
    found = docs.select("doc_id", "held_out", language_id.language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"pass the path of a rank file such as {name}, or name its folder in TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Words and tokens of each document under a public vocabulary (by default the one in TOKENIZER_DIR)."""
    path = ranks_path or tokenizer_file("byte_bpe_50k.tiktoken")
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_counts.token_counts(spark, F.col("text"), path).alias("n")).select("doc_id", "n.*")


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = "replace this secret") -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced; pass your own secret ``key``."""
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", pseudonyms.pseudonymised(F.col("text"), key).alias("new")).select(
        "doc_id", "new.text", F.col("new.found").alias("n_found"), F.col("new.changed").alias("n_changed"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % of their four-word shingles."""
    return similar_groups(table(spark, tables_dir, "documents"), width=4, percent=85)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture with weighted sources takes."""
    return mix_sources(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", html_text.extracted(F.col("html")).alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = staged(line_dedup.line_counts(docs), "line_counts")
    flagged = line_dedup.flag_repeated_lines(docs, counts, "flags", min_docs=REPEATED_IN)
    kept = line_dedup.without_flagged(F.coalesce("text", F.lit("")), F.col("flags"))
    return flagged.select("doc_id", F.size("flags").cast("long").alias("n_lines"),
                          F.size(F.filter("flags", lambda x: x)).cast("long").alias("n_dropped"), F.sha2(kept, 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source in every order of applying them.

    A: fewer than 200 words. B: under half of the words are distinct. C: over
    2 % capital letters. D: a character of source code or markup. E: the same
    text as a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    split = docs.withColumn("words", F.split(F.btrim("text", F.lit(WHITE_SPACE)), BETWEEN_WORDS))
    # An empty text counts as one word here, which fails the same filters as none.
    mask = filter_audit.failed([
        F.size("words") < 200, F.size(F.array_distinct("words")) * 100 < F.size("words") * 50,
        F.regexp_count("text", F.lit("[A-Z]")) * 100 > F.length("text") * 2, F.col("text").rlike("[#$%&*|]")])
    checked = split.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    counts = checked.join(labels, "doc_id", "left").groupBy(
        "digest", "part", "mask", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    return filter_audit.audit(staged(filter_audit.with_copies_marked(counts, 4), "filter_masks"), "ABCDE")


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids under a public vocabulary, and of the bytes that they decode to."""
    tokens = byte_bpe.vocabulary(ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encoded(F.col("text"), tokens).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoded(F.col("ids"), tokens), 256).alias("decoded_sha256"))


def edit_likeness(texts: DataFrame) -> DataFrame:
    """How alike a text, an edited copy of it and the next text look by their SimHash.

    ``texts`` has doc_id, text, edited, and next_id, the document to compare
    with. For every hundredth id, n_near tells how many documents have a
    fingerprint within three bits, itself included.
    """
    both = texts.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        F.explode(F.create_map(F.lit(False), "text", F.lit(True), "edited")).alias("is_edited", "text"))
    prints = simhash.fingerprints(both, ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"])
    of = lambda edited: F.max(F.when(F.col("is_edited") == edited, F.col("bits")))
    rows = staged(prints.groupBy("doc_id", "next_id", "n_chars", "edited_sha256").agg(
        of(False).alias("bits"), of(True).alias("edited_bits")), "fingerprints")

    near = simhash.within_radius(rows.where("doc_id % 100 = 0"), rows, 3).join(
        rows.groupBy(F.col("bits").alias("found")).agg(F.count("*").alias("copies")), "found").groupBy(
        F.col("query").alias("bits")).agg(F.sum("copies").alias("n_near"))
    searched = rows.where("doc_id % 100 = 0").join(near, "bits").select("doc_id", "n_near")
    following = rows.select(F.col("doc_id").alias("next_id"), F.col("bits").alias("next_bits"))
    return rows.join(following, "next_id").join(searched, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", simhash.as_hex(F.col("bits")).alias("fingerprint"),
        simhash.as_hex(F.col("edited_bits")).alias("edited_fingerprint"),
        simhash.likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
        simhash.likeness(F.col("bits"), F.col("next_bits")).alias("near_next"), "n_near")


def run_summary(texts: DataFrame) -> DataFrame:
    """Per document of (doc_id, text, runs): the run with the most repetitions, and digests of all runs and of the text without them."""
    line = F.concat(F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n"), F.lit("\n"))
    # Runs are in order of start and period, so the first of the best ones stays.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a))
    return texts.select("doc_id", "text", "runs", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, line).otherwise(""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
