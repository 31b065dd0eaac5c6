"""Word lists kept as a table, for lists too long to embed in a plan.

The lists are joined with the words of each distinct text. What comes back to
a row is its own short list: the listed words that its text holds. Scoring
then tests words against that list with the same expressions as for embedded
lists. No list is ever collected or broadcast by force.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.functions import text as tx
from postmood.operators.per_text import HOT_TEXTS, with_text_results


@dataclass(frozen=True)
class LexiconTable:
    """The three word lists as a table of (``list_name``, ``word``); a drop-in for an embedded lexicon."""

    words: DataFrame
    hot_texts: int = HOT_TEXTS

    def with_stop_words(self, df: DataFrame, text_col: str, wildcard: bool = False) -> tuple[DataFrame, str]:
        """``df`` with each text's own stop words, and the name of their column."""

        def entries(text: Column) -> Column:
            runs = tx.letter_run_tokens(text)
            return F.concat(runs, F.transform(runs, tx.wildcard_entry)) if wildcard else runs

        return self._with_own_words(df, text_col, entries, {"stop": "_stop_words"}), "_stop_words"

    def with_polar_words(self, df: DataFrame, text_col: str, tokens: Callable[[Column], Column]) -> tuple[DataFrame, str, str]:
        """``df`` with the positive and negative words among each text's ``tokens``, and the names of their columns."""
        names = {"positive": "_positive_words", "negative": "_negative_words"}
        return self._with_own_words(df, text_col, tokens, names), *names.values()

    def _with_own_words(self, df: DataFrame, text_col: str, entries: Callable[[Column], Column], names: dict[str, str]) -> DataFrame:
        lists = self.words.where(F.col("list_name").isin(*names)).select("list_name", "word").distinct()

        def derive(texts: DataFrame) -> DataFrame:
            # Empty tokens can't be listed, and there are more of them than of any word.
            held = texts.select("_key", F.explode(F.array_distinct(entries(F.col("_text")))).alias("word")).where("word != ''")
            own = [F.collect_list(F.when(F.col("list_name") == name, F.col("word"))).alias(column) for name, column in names.items()]
            return held.join(lists, "word").groupBy("_key").agg(*own)

        found = with_text_results(df, text_col, derive, self.hot_texts)
        none = F.array().cast("array<string>")
        return found.withColumns({column: F.coalesce(column, none) for column in names.values()})
