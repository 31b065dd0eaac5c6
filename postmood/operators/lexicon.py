"""Word lists: scanning raw list files and shipping the lists to the executors.

The positive, negative and stop lists are small, fixed-size inputs. They are
read once on the driver (after a size check) and embedded in the query plan as
literal sets, which Spark evaluates as hash-set lookups (``InSet``) on every
executor. No executor ever depends on driver-side state. Longer lists stay a
table (:mod:`postmood.operators.lexicon_join`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions.text import WHITESPACE
from postmood.operators.lexicon_join import LexiconTable

LIST_NAMES = ("positive", "negative", "stop")
# Words up to which the lists are shipped inside the plan; longer lists are joined as a table.
MAX_PLAN_WORDS = 200_000


def scan_lexicon(lines: DataFrame) -> DataFrame:
    """One row per distinct (list_name, word) of raw list lines.

    ``lines`` has ``list_name`` and ``entry`` (one file line each). Entries are
    trimmed of the six white-space characters at both ends; blank lines go;
    case and inner characters stay.
    """
    return lexicon_entries(lines).distinct()


def lexicon_entries(lines: DataFrame) -> DataFrame:
    """Trimmed, non-blank (list_name, word) rows of raw list lines, repeats kept."""
    word = F.btrim(F.col("entry"), F.lit(WHITESPACE))
    return lines.select(F.col("list_name"), word.alias("word")).filter(F.col("word").isNotNull() & (F.length("word") > 0))


@dataclass(frozen=True)
class Lexicon:
    """The three word lists, as sorted tuples ready to embed in a plan."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    stop: tuple[str, ...]

    @classmethod
    def of(cls, positive, negative, stop) -> "Lexicon":
        return cls(tuple(sorted(set(positive))), tuple(sorted(set(negative))), tuple(sorted(set(stop))))

    def with_stop_words(self, df: DataFrame, text_col: str, wildcard: bool = False) -> tuple[DataFrame, tuple[str, ...]]:
        """``df`` as it is, and the stop words to test its texts against."""
        return df, self.stop

    def with_polar_words(
        self, df: DataFrame, text_col: str, tokens: Callable[[Column], Column]
    ) -> tuple[DataFrame, tuple[str, ...], tuple[str, ...]]:
        """``df`` as it is, and the positive and negative words to test its tokens against."""
        return df, self.positive, self.negative


def word_lists(words: DataFrame, max_words: int | None = MAX_PLAN_WORDS) -> Lexicon | LexiconTable:
    """Scanned lists (``list_name``, ``word``) ready for scoring.

    Up to ``max_words`` words are embedded in the plan; longer lists stay a
    table and are joined. Both score alike. None embeds lists of any length.
    """
    found = words.select("list_name", "word")
    rows = (found if max_words is None else found.limit(max_words + 1)).collect()
    if max_words is not None and len(rows) > max_words:
        return LexiconTable(words)
    return Lexicon.of(*[[r["word"] for r in rows if r["list_name"] == name] for name in LIST_NAMES])


def unmatchable_entries(words: DataFrame) -> DataFrame:
    """Positive and negative words that can never equal a scored token.

    A word holding anything but a-z letters never matches cleaned text
    (``not_lowercase_letters``); a word that is also a stop word is deleted
    before counting (``stop_word``).
    """
    polar = words.filter(F.col("list_name").isin("positive", "negative"))
    stop = words.filter(F.col("list_name") == "stop").select("word").distinct().withColumn("_stop", F.lit(True))
    joined = polar.join(stop, "word", "left")
    reason = (
        F.when(~F.col("word").rlike(r"^[a-z]+\z"), F.lit("not_lowercase_letters"))
        .when(F.col("_stop"), F.lit("stop_word"))
    )
    return (
        joined.select("list_name", "word", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
