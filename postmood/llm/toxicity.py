"""Toxicity scoring with a chain of linear classifiers.

Categories are predicted one after the other. Each model sees the words of a
text and the probabilities of the categories before it. In training, those
probabilities come from models that haven't seen the row (out-of-fold), so
later models learn how far earlier predictions can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmood.llm.words import ALNUM, byte_class, words_of

#: Labelled texts to train on, at most (up to chance).
TRAINING_ROWS = 10_000
SLOTS, FOLDS = 1 << 20, 3
#: Texts handled at once.
BLOCK = 500
#: Chi-square above which a word tells something about a category: by chance, about one word in a million gets there.
TELLING = 24.0
#: Words that a model uses, at most.
MODEL_WORDS = 400

#: Bytes of the word beginnings that count as features.
BEGINNINGS = (4, 5)
#: ASCII punctuation.
_MARKS = byte_class((0x00, 0x20), (0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x7F, 0xFF))


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the distinct slots of its words (A-Z lower-cased), their beginnings and its runs of punctuation.

    Beginnings stand for words with many endings.
    """
    for words, marks in zip(words_of(texts, ALNUM), words_of(texts, _MARKS)):
        slots = np.column_stack([words.hashes, *(words.beginnings(n) + np.uint64(n) for n in BEGINNINGS)]) & np.uint64(SLOTS - 1)
        signs = marks.hashes & np.uint64(SLOTS - 1)
        for i in range(len(words.bounds) - 1):
            own = slots[words.bounds[i]:words.bounds[i + 1]].ravel(), signs[marks.bounds[i]:marks.bounds[i + 1]]
            yield np.unique(np.concatenate(own).astype(np.int32))


@dataclass
class LinearModel:
    """Weights of telling slots and of earlier categories' probabilities."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def inputs(self, slots: np.ndarray, texts: np.ndarray, n: int, before: np.ndarray) -> np.ndarray:
        """One row per text: a flag for each of the model's slots, then the earlier probabilities. ``texts`` tells whose slot is whose."""
        at = np.minimum(np.searchsorted(self.slots, slots), max(len(self.slots) - 1, 0))
        own = self.slots[at] == slots if len(self.slots) else np.zeros(len(slots), dtype=bool)
        out = np.zeros((n, len(self.slots) + before.shape[1]), dtype=np.float32)
        out[texts[own], at[own]] = 1
        out[:, len(self.slots):] = before
        return out

    def probability(self, slots: np.ndarray, texts: np.ndarray, n: int, before: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.inputs(slots, texts, n, before) @ self.weights + self.bias, -30, 30)))


@dataclass
class Sample:
    """Slots of labelled texts, one text after the other; text i has slots[offsets[i]:offsets[i + 1]]."""

    slots: np.ndarray
    offsets: np.ndarray

    def blocks(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The texts flagged in ``rows``, some hundred at a time: their numbers, slots, and whose slot is whose."""
        for start in range(0, len(rows), BLOCK):
            own = start + np.flatnonzero(rows[start:start + BLOCK])
            if len(own):
                slots = [self.slots[self.offsets[i]:self.offsets[i + 1]] for i in own]
                yield own, np.concatenate(slots), np.repeat(np.arange(len(own)), list(map(len, slots)))


def fit_linear(sample: Sample, rows: np.ndarray, before: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Logistic regression on the slots that tell most about ``labels`` (0 or 1) of the flagged ``rows``, by Newton's method.

    Only one block of rows at a time is turned into numbers, so the training needs little memory.
    """
    n, positive = rows.sum(), labels[rows].sum()
    if positive in (0, n):
        return LinearModel(np.zeros(0, np.int32), np.zeros(before.shape[1]), -30.0 if positive == 0 else 30.0)
    seen, with_label = np.zeros(SLOTS), np.zeros(SLOTS)
    for own, slots, texts in sample.blocks(rows):
        np.add.at(seen, slots, 1)
        np.add.at(with_label, slots[labels[own][texts] == 1], 1)
    expected = seen * positive / n
    spread = expected * (1 - positive / n) * (1 - seen / n)
    telling = np.where((spread > 0) & (seen > 2), (with_label - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    chosen = np.argsort(-telling, kind="stable")[:MODEL_WORDS]
    model = LinearModel(np.sort(chosen[telling[chosen] > TELLING]).astype(np.int32), np.zeros(0), 0.0)
    # Flags as single bytes; each step turns them into numbers block by block.
    blocks = [(own, model.inputs(slots, texts, len(own), before[own][:, :0]).astype(np.int8)) for own, slots, texts in sample.blocks(rows)]
    size = len(model.slots) + before.shape[1] + 1
    ridge = np.full(size, 0.3)
    ridge[-1] = 1e-6
    weights = np.zeros(size)
    weights[-1] = np.log(positive / (n - positive))
    for _ in range(25):
        slope, curve = -ridge * weights, np.diag(ridge)
        for own, flags in blocks:
            x = np.hstack([flags, before[own], np.ones((len(own), 1))])
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (labels[own] - p)
            curve += (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(curve, slope)
        weights += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(model.slots, weights[:-1], float(weights[-1]))


def fit_chain(labelled: DataFrame, categories: list[str], text_col: str = "text", training_rows: int = TRAINING_ROWS) -> dict[str, LinearModel]:
    """Fit a model for each of ``categories`` (0/1 columns) in turn; a null label leaves a row out for that category.

    At most about ``training_rows`` rows are used, chosen by a hash of the text,
    which also puts copies of a text in the same fold. Without labelled rows a
    category gets probability 0.
    """
    share = min(1.0, training_rows / max(labelled.count(), 1))
    text = F.coalesce(F.col(text_col), F.lit(""))

    @F.arrow_udf("array<int>")
    def slots_of(texts: pa.Array) -> pa.Array:
        own = list(features(texts))
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, own)], dtype=np.int32), np.concatenate([np.zeros(0, np.int32), *own]))

    rows = labelled.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(share * 1_000_000)).select(
        F.pmod(F.xxhash64(text, F.lit("fold")), F.lit(FOLDS)).alias("_fold"), F.xxhash64(text).alias("_order"),
        *[F.col(c).cast("double").alias(c) for c in categories], slots_of(text).alias("_slots")).toArrow()
    rows = rows.take(np.argsort(rows["_order"].to_numpy(), kind="stable"))  # the same order in every run
    n, folds, lists = len(rows), rows["_fold"].to_numpy(), rows["_slots"].combine_chunks()
    labels_of = {c: rows[c].to_numpy().astype(float) for c in categories}
    del rows
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False) if n else []
    sample = Sample(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64))
    before, models = np.zeros((n, 0)), {}
    for category in categories:
        labels = labels_of[category]
        known = ~np.isnan(labels)
        models[category] = fit_linear(sample, known, before, labels)
        unseen = np.zeros(n)
        for fold in range(FOLDS) if category != categories[-1] else ():
            model = fit_linear(sample, known & (folds != fold), before, labels)
            for own, slots, texts in sample.blocks(folds == fold):
                unseen[own] = model.probability(slots, texts, len(own), before[own])
        before = np.column_stack([before, unseen])
    del sample, lists
    pa.default_memory_pool().release_unused()
    return models


def probabilities(texts: pa.Array, models: dict[str, LinearModel]) -> np.ndarray:
    """A row per text and a column per category; only a block of texts at a time is turned into slots, so long batches need little memory."""
    found = [np.zeros((0, len(models)))]
    for own in batched(features(texts), BLOCK):
        slots, rows = np.concatenate(own), np.repeat(np.arange(len(own)), list(map(len, own)))
        before = np.zeros((len(own), 0))
        for model in models.values():
            before = np.column_stack([before, model.probability(slots, rows, len(own), before)])
        found.append(before)
    return np.concatenate(found)


def toxicity(text: Column, models: dict[str, LinearModel]) -> Column:
    """A struct with the probability of each category for the whole text; null texts are scored as empty."""

    @F.arrow_udf(", ".join(f"`{name}` double" for name in models))
    def score(column: pa.Array) -> pa.Array:
        found = probabilities(column, models)
        return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(len(models))], list(models))

    return score(text)
