"""Byte-level BPE against the tokenizer library that the vocabulary is made for."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from postmood.llm import byte_bpe, jobs


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.vocabulary(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("library", pat_str=byte_bpe.PIECES, mergeable_ranks=tokens.ranks, special_tokens={})


def test_random_texts(tokens, library):
    parts = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", " ", "　", "​", "a", "B", "é", "中", "٣", "1",
             "½", "!", "-", "😀", "\U000323b5", "Ᲊ", "͸", "ß", "\x00", "\U0010ffff", "'S", "ing", " the", "tion"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(20_000)]
    ids, counts = tokens.encode(texts)
    at = 0
    for text, n in zip(texts, counts.tolist()):
        assert ids[at:at + n].tolist() == library.encode_ordinary(text), repr(text)
        at += n


@pytest.mark.parametrize("piece", ["a" * 3000, "ab" * 700 + "c", "-" * 129, "é" * 64, "中文字" * 200, "xq" * 64, "=" * 1000 + "a"])
def test_long_pieces(tokens, library, piece):
    assert tokens.encode([piece])[0].tolist() == library.encode_ordinary(piece)


def test_columns(spark, tokens, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "STRETCH", 50)
    long = "many words, with  spaces and\n\nlines 'll " * 40
    rows = [(1, long), (2, None), (3, ""), (4, " "), (5, "naïve 😀"), (6, long)]
    groups = list(byte_bpe._stretches(iter([text for _, text in rows])))
    assert max(map(len, groups[0][0])) < 100
    assert "".join(part for parts, _ in groups for part in parts) == "".join(text or "" for _, text in rows)
    docs = spark.createDataFrame(rows, "doc_id int, text string").select("doc_id", "text", byte_bpe.encoded(F.col("text"), tokens).alias("ids"))
    for row in docs.select("*", byte_bpe.decoded(F.col("ids"), tokens).alias("bytes")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.bytes.decode() == (row.text or "")
    assert docs.select(byte_bpe.decoded(F.lit(None).cast("array<int>"), tokens).alias("b")).first().b is None


def test_unknown_ids(tokens):
    with pytest.raises(ValueError, match="vocabulary"):
        tokens.decode(byte_bpe.np.array([10**6]))


def test_perfect_hash_has_one_place_per_key():
    keys = byte_bpe.mix(byte_bpe.np.arange(5000, dtype="uint64"))
    for n in (0, 1, 2, 5000):
        assert sorted(byte_bpe.PerfectHash(keys[:n]).places(keys[:n]).tolist()) == list(range(n))


def test_digests_of_documents(spark, sf0001, library):
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, sf0001, "documents").collect()}
    rows = jobs.document_tokens(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_missing_folder_is_named(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        jobs.tokenizer_file("some.tiktoken")
