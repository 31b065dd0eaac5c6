"""Token counts of texts under a unigram segmentation, computed on a trie of words.

Each distinct word of a batch is put in a trie once. The best segmentation of
every prefix is computed from those of its own prefixes, level by level and
for all words at the same time, so words with a common beginning share the
work. A word's token count is then read off its end. Very long words, which
hardly share anything, are followed one by one, as single paths.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How the vocabulary's tokenizer cuts text into words before it looks for tokens.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose counts a task remembers.
REMEMBERED = 200_000
#: Bytes up to which a word goes into the trie; longer ones, such as rules of dashes, are followed one by one.
LONGEST_WORD = 256
#: Bytes of such a path for which tokens are looked up at once.
STRETCH = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line) in order of rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def _hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes along rows of bytes."""
    out = np.zeros((len(data), data.shape[1] + 1), dtype=np.uint64)
    for i in range(data.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + data[:, i] + np.uint64(1)
    return out


class Unigrams:
    """A token vocabulary with a log-probability for each token.

    The file has ranks, not probabilities; by Zipf's law the probability of a
    token is taken as inversely proportional to its rank.
    """

    def __init__(self, tokens: list[bytes]):
        self.longest = max(map(len, tokens))
        self.powers = np.multiply.accumulate(np.full(LONGEST_WORD + 2, _BASE, dtype=np.uint64))
        scores = -np.log(np.arange(1, len(tokens) + 1) * np.sum(1 / np.arange(1, len(tokens) + 1)))
        self.by_length = {}
        lengths = np.array(list(map(len, tokens)))
        for n in range(1, self.longest + 1):
            if (own := np.flatnonzero(lengths == n)).size:
                keys = _hashes(np.frombuffer(b"".join(tokens[i] for i in own), dtype=np.uint8).reshape(-1, n))[:, n]
                order = np.argsort(keys)
                self.by_length[n] = keys[order], scores[own][order]

    def _scores(self, n: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes of ``n`` bytes are tokens, as positions, and the scores of those."""
        known, values = self.by_length[n]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = np.flatnonzero(known[at] == keys)
        return hit, values[at[hit]]

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Tokens in the most probable segmentation of each distinct word; ties go to the longer last token."""
        order = sorted(range(len(words)), key=words.__getitem__)
        width = max(map(len, words))
        data = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in order), dtype=np.uint8).reshape(-1, width)
        lengths = np.array([len(words[i]) for i in order])
        hashes = _hashes(data)
        # Sorted words share a trie node at depth d with the word before if their first d bytes are equal.
        shared = np.concatenate([[0], np.minimum(np.where((same := data[1:] == data[:-1]).all(axis=1), width, same.argmin(axis=1)), lengths[:-1])])
        best, tokens = [np.zeros(len(words))], [np.zeros(len(words), dtype=np.int32)]
        node = np.zeros((len(words), width + 1), dtype=np.int32)  # the first word with the same prefix
        for depth in range(1, width + 1):
            node[:, depth] = np.maximum.accumulate(np.where(shared < depth, np.arange(len(words)), 0))
            own = np.flatnonzero((shared < depth) & (lengths >= depth))
            score, count = np.full(len(words), -np.inf), np.zeros(len(words), dtype=np.int32)
            for n in range(min(depth, self.longest), 0, -1):
                if n in self.by_length:
                    hit, values = self._scores(n, hashes[own, depth] - hashes[own, depth - n] * self.powers[n - 1])
                    found = own[hit]
                    before = node[found, depth - n]
                    total = best[depth - n][before] + values
                    better = total > score[found]
                    score[found[better]] = total[better]
                    count[found[better]] = tokens[depth - n][before[better]] + 1
            best.append(score)
            tokens.append(count)
        out = np.empty(len(words), dtype=np.int64)
        at_end = np.array([tokens[n][node[i, n]] for i, n in enumerate(lengths)])
        out[order] = at_end
        return out

    def count_long(self, word: bytes) -> int:
        """The same count for one word of any length; between stretches, the scores of as many bytes as the longest token are carried on."""
        best, tokens = [0.0] + [-np.inf] * self.longest, [0] * (self.longest + 1)
        for start in range(0, len(word), STRETCH):
            size = min(STRETCH, len(word) - start)
            data = np.frombuffer(word[start:start + size + self.longest - 1], dtype=np.uint8)
            best += [-np.inf] * size
            tokens += [0] * size
            hashes, found = np.zeros(size, dtype=np.uint64), []
            for n in range(1, min(self.longest, len(data)) + 1):
                hashes = hashes[:len(data) - n + 1]
                hashes = hashes * _BASE + data[n - 1:n - 1 + len(hashes)] + np.uint64(1)
                if n in self.by_length:
                    hit, values = self._scores(n, hashes)
                    found.append((hit, np.full(len(hit), n), values))
            begins, lengths, values = map(np.concatenate, zip(*found))
            order = np.argsort(begins, kind="stable")
            for at, n, value in zip(begins[order].tolist(), lengths[order].tolist(), values[order].tolist()):
                if (total := best[at] + value) > best[at + n]:
                    best[at + n], tokens[at + n] = total, tokens[at] + 1
            best, tokens = best[size:], tokens[size:]
        return tokens[0]


def token_counts(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """(n_words, n_tokens) of each whole text; 0 for null and empty texts.

    ``ranks_path`` names a byte-level rank file on the driver; the vocabulary is
    sent to every task. It must hold every single byte, so that any text can be
    segmented.
    """
    sent = spark.sparkContext.broadcast(Unigrams(read_ranks(ranks_path)))
    pattern = WORDS

    @F.arrow_udf("n_words long, n_tokens long")
    def count(texts: pa.Array) -> pa.Array:
        known: dict[str, int] = {}
        find = regex.compile(pattern).findall
        out = []
        for start in range(0, len(texts), 256):
            words = [find(t.as_py() or "") for t in texts[start:start + 256]]
            if len(known) > REMEMBERED:
                known.clear()
            new = list({w for own in words for w in own if w not in known})
            if new:
                encoded = {w.encode(): w for w in new}
                for lot in _lots([b for b in encoded if len(b) <= LONGEST_WORD]):
                    known.update(zip(map(encoded.get, lot), sent.value.counts(lot).tolist()))
                known.update((w, sent.value.count_long(b)) for b, w in encoded.items() if len(b) > LONGEST_WORD)
            out += [(len(own), sum(map(known.__getitem__, own))) for own in words]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in (0, 1)], ["n_words", "n_tokens"])

    return count(text)


def _lots(words: list[bytes]) -> list[list[bytes]]:
    """Short and long words apart, so that the table of prefixes stays small."""
    return [lot for lot in ([w for w in words if len(w) <= 24], [w for w in words if len(w) > 24]) if lot]
