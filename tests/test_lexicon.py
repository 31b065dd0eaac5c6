"""Lexicon scan and the word lists embedded in plans, on hand-written list lines."""

import pytest

from postmood.operators.lexicon import scan_lexicon, unmatchable_entries, word_lists
from postmood.operators.lexicon_join import LexiconTable
from postmood.operators.sentiment import score, token_matches


@pytest.fixture(scope="module")
def lines(spark):
    # List lines made up for the test: comments, CRLF endings, case, repeats, blanks, dots, hyphens.
    rows = [
        ("positive", 1, ";;"), ("positive", 2, ";; comment"), ("positive", 3, "good"), ("positive", 4, " good "),
        ("positive", 5, "Great"), ("positive", 6, "well-known"), ("positive", 7, ""), ("positive", 8, "best"),
        ("negative", 1, "bad\r"), ("negative", 2, "awful\r"), ("negative", 3, "\r"), ("negative", 4, "good\r"),
        ("stop", 1, "the"), ("stop", 2, "best"), ("stop", 3, "co."), ("stop", 4, "no-one"), ("stop", 5, "the"),
    ]
    return spark.createDataFrame(rows, "list_name string, line_no int, entry string")


def test_scan_trims_dedupes_and_keeps_case(lines):
    got = sorted(map(tuple, scan_lexicon(lines).collect()))
    assert got == sorted([
        ("positive", ";;"), ("positive", ";; comment"), ("positive", "good"), ("positive", "Great"),
        ("positive", "well-known"), ("positive", "best"), ("negative", "bad"), ("negative", "awful"),
        ("negative", "good"), ("stop", "the"), ("stop", "best"), ("stop", "co."), ("stop", "no-one"),
    ])


def test_unmatchable_reasons(lines):
    got = sorted(map(tuple, unmatchable_entries(scan_lexicon(lines)).collect()))
    assert got == sorted([
        ("positive", ";;", "not_lowercase_letters"), ("positive", ";; comment", "not_lowercase_letters"),
        ("positive", "Great", "not_lowercase_letters"), ("positive", "well-known", "not_lowercase_letters"),
        ("positive", "best", "stop_word"),
    ])


def test_loaded_lists_and_long_lists(lines):
    lex = word_lists(scan_lexicon(lines))
    assert "good" in lex.positive and "good" in lex.negative and "bad" in lex.negative
    assert lex.stop == ("best", "co.", "no-one", "the")
    assert isinstance(word_lists(scan_lexicon(lines), max_words=5), LexiconTable)


@pytest.mark.parametrize("hot_texts,tokenizer,wildcard_stops", [(0, "split", False), (1, "split", True), (100, "letter_runs", True)])
def test_joined_lists_score_as_embedded_ones(spark, lines, hot_texts, tokenizer, wildcard_stops):
    # Texts made up for the test: repeated, empty and null ones, gaps, tabs, wildcard stops, words in two lists.
    texts = ["The good, the bad"] * 20 + ["", None, "  ", "cop co coat best  good", "good\tbad awful", "c o the", "a"]
    posts = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    words = scan_lexicon(lines)

    def rows(lexicon):
        scored = score(posts, lexicon, tokenizer=tokenizer, wildcard_stops=wildcard_stops, keep=["post_id"])
        matches = token_matches(scored.where("text IS NOT NULL"), lexicon, id_col="post_id")
        return sorted(map(repr, scored.collect())), sorted(map(repr, matches.collect()))

    assert rows(LexiconTable(words, hot_texts)) == rows(word_lists(words))
