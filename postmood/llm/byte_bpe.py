"""Byte-level BPE: token ids of texts under a given vocabulary, and texts of token ids.

Text is cut into pieces (a word with the space before it, a number, a run of
signs or of white space), and each piece is encoded for itself. Most pieces
are tokens already. A minimal perfect hash, a table with exactly one place per
token, finds those for a whole stretch of text at once. Any other piece is
merged from its bytes: the bytes are linked, and a heap gives the pair of
neighbours that the vocabulary joins first.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postmood.llm.words import SpanHashes, hash_spans, mix

#: How the vocabulary's tokenizer cuts text into pieces; ``Vocabulary.pieces`` finds the same ones for many texts at once.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once; longer texts are cut, where they have spaces.
STRETCH = 1 << 20
#: Merged pieces that a task remembers.
REMEMBERED = 200_000

#: Bytes up to which pieces are merged together, many at a time.
LONG = 128
NO_JOIN = np.int64(2**62)

SIGN, LETTER, DIGIT, SPACE, END = range(5)
_CUT = re.compile(r"\w(?= )")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def character_kinds() -> np.ndarray:
    """Whether each code point is a letter, digit, white space or another sign to the tokenizer.

    The tokenizer's tables and Python's may be of different Unicode versions,
    so the tokenizer is asked about letters and digits that Python's older
    table lacks: it joins such a character to a letter or digit before it.
    """
    every = "".join(map(chr, range(0xD800))) + "\n" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    kinds = np.full(len(every), SIGN, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    kinds[0xD800:0xE000] = SIGN
    for kind, before, old in ((LETTER, "a", str.isalpha), (DIGIT, "0", str.isnumeric)):
        ranks = {bytes([i]): i for i in range(256)} | {before.encode() + bytes([i]): 256 + i for i in range(256)}
        tokenizer = tiktoken.Encoding("kinds", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        for i in np.flatnonzero(kinds == kind).tolist():
            if not old(chr(i)) and tokenizer.encode_ordinary(before + chr(i))[0] < 256:
                kinds[i] = SIGN
    return kinds


class PerfectHash:
    """A minimal perfect hash of 64-bit keys: ``n`` keys have the places 0 to n - 1.

    Keys are dealt into buckets. Fullest first, each bucket gets the first
    displacement that sends all of its keys to free places; the last buckets,
    of one key, are told their place directly (as a negative number).
    """

    def __init__(self, keys: np.ndarray):
        self.n, self.n_buckets = len(keys), len(keys) // 2 + 1
        self.displaced = np.zeros(self.n_buckets, dtype=np.int64)
        bucket = (keys % np.uint64(self.n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = sorted(np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1), key=len, reverse=True) if self.n else []
        taken = np.zeros(self.n, dtype=bool)
        for own in groups:
            if len(own) == 1:
                break
            tried, found = 0, None
            while found is None:
                places = np.sort(self._places(keys[own][None, :], np.arange(tried, tried + 64)[:, None]), axis=1)
                free = ~taken[places].any(axis=1) & (np.diff(places, axis=1) > 0).all(axis=1)
                found = places[free.argmax()] if free.any() else None
                self.displaced[bucket[own[0]]] = tried + free.argmax()
                tried += 64
            taken[found] = True
        single = np.array([own[0] for own in groups if len(own) == 1], dtype=np.int64)
        self.displaced[bucket[single]] = -np.flatnonzero(~taken) - 1

    def _places(self, keys: np.ndarray, displaced: np.ndarray) -> np.ndarray:
        return (mix(keys + displaced.astype(np.uint64) * _STEP) % np.uint64(max(self.n, 1))).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; any place for a value that isn't one of the keys."""
        displaced = self.displaced[(keys % np.uint64(self.n_buckets)).astype(np.int64)]
        return np.where(displaced < 0, -displaced - 1, self._places(keys, displaced))


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank on each line) with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece: of all neighbours that make a token, those with the lowest rank are joined first, from the left."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that begins at each byte; end 0: joined to an earlier one
    heap = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not 0 < middle < stop or end[middle] != stop:
            continue  # one of the two has been joined to another part since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
        for a, b in ((before[i], stop), (i, end[stop] if stop < n else 0)):
            if a >= 0 and b and (rank := ranks.get(piece[a:b])) is not None:
                heapq.heappush(heap, (rank, a, b))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of consecutive stretches: starts[0], starts[0] + 1, ... for each length."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Vocabulary:
    """Tokens with their ids, ready to encode and decode many texts at once."""

    def __init__(self, ranks: dict[bytes, int], kinds: np.ndarray):
        self.ranks, self.kinds = ranks, kinds
        tokens = list(ranks)
        lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        ends, joined = np.cumsum(lengths), np.frombuffer(b"".join(tokens), dtype=np.uint8)
        keys = hash_spans(joined, ends - lengths, ends)
        self.hash = PerfectHash(keys)
        place = self.hash.places(keys)
        self.keys, self.ids = np.zeros(len(tokens), np.uint64), np.zeros(len(tokens), np.int32)
        self.keys[place], self.ids[place] = keys, list(ranks.values())
        self.bytes, n_ids = joined, max(ranks.values(), default=-1) + 1
        self.starts, self.lengths = np.zeros(n_ids, np.int64), np.full(n_ids, -1, np.int64)
        self.starts[list(ranks.values())], self.lengths[list(ranks.values())] = ends - lengths, lengths
        self.known: dict[bytes, list[int]] = {}

    def pieces(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces begin in texts given as code points, one after the other, each followed by one more at ``ends``."""
        kind = self.kinds[points]
        kind[ends] = END
        run = np.ones(len(kind), dtype=bool)
        run[1:] = kind[1:] != kind[:-1]
        solid = kind < SPACE
        solid |= kind == SIGN
        solid[kind == SPACE] = False
        after_blank = np.zeros(len(kind), dtype=bool)
        after_blank[1:] = (points[:-1] == 32) & (kind[:-1] == SPACE)
        # The last white space before other characters stands alone, and a plain space belongs to what follows.
        begins = run & ~(solid & after_blank)
        begins[:-1] |= (kind[:-1] == SPACE) & solid[1:]
        # 's, 't, 'm, 'd, 're, 've and 'll are pieces of their own, whatever letters follow.
        quote = np.flatnonzero(run & ~after_blank & (points == 39) & (kind == SIGN))
        quote = quote[kind[quote + 1] == LETTER]
        one = np.isin(points[quote + 1], [ord(c) for c in "stmd"])
        pair = points[quote + 1] << 32 | points[np.minimum(quote + 2, len(points) - 1)]
        two = np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")]) & (kind[np.minimum(quote + 2, len(kind) - 1)] == LETTER)
        begins[quote[one | two] + 1] = False
        begins[quote[one] + 2] = True
        begins[quote[two] + 3] = True
        begins[ends] = False
        return np.flatnonzero(begins)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        joined = "\n".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        first = self.pieces(points, ends)
        data = np.frombuffer(joined.encode(), dtype=np.uint8)
        at = np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))  # where the next character begins
        text_of = np.searchsorted(ends, first)
        start = at[first - 1] if len(first) and first[0] else np.concatenate([[0], at[first[1:] - 1]]).astype(np.int64)[:len(first)]
        stop = np.minimum(np.append(start[1:], len(data)), at[ends[text_of]] - 1)
        hashes = SpanHashes(data)
        keys = hashes.of(start, stop)
        place = self.hash.places(keys)
        whole = self.keys[place] == keys
        own, sample, which = np.unique(keys[~whole], return_index=True, return_inverse=True)
        parts = self._merged(own, data, hashes, start[~whole][sample], stop[~whole][sample])
        n_parts = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        counts = np.ones(len(keys), dtype=np.int64)
        counts[~whole] = n_parts[which]
        ids, offset = np.zeros(counts.sum(), dtype=np.int32), np.cumsum(counts) - counts
        ids[offset[whole]] = self.ids[place[whole]]
        flat = np.fromiter(chain.from_iterable(parts), dtype=np.int32)
        ids[_spread(offset[~whole], counts[~whole])] = flat[_spread((np.cumsum(n_parts) - n_parts)[which], n_parts[which])]
        return ids, np.bincount(text_of, counts, minlength=len(texts)).astype(np.int64)

    def _merged(self, keys: np.ndarray, data: np.ndarray, hashes: SpanHashes, start: np.ndarray, stop: np.ndarray) -> list[list[int]]:
        """The token ids of distinct pieces (by hash, and where they are in ``data``) that aren't tokens."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, names, size = self.known, keys.tolist(), stop - start
        new = np.array([name not in known for name in names], dtype=bool)
        long = {i: merged(data[start[i]:stop[i]].tobytes(), self.ranks) for i in np.flatnonzero(size > LONG).tolist()}
        least, width = 0, 8
        while width <= LONG:
            own = np.flatnonzero(new & (size > least) & (size <= width))
            known |= zip(keys[own].tolist(), self._merged_together(hashes, start[own], size[own], width))
            least, width = width, width * 2
        return [long[i] if i in long else known[name] for i, name in enumerate(names)] if long else [known[name] for name in names]

    def _merged_together(self, hashes: SpanHashes, offset: np.ndarray, size: np.ndarray, width: int) -> list[list[int]]:
        """As ``merged``, for many pieces of at most ``width`` bytes in step: each has its links and its heap in a stretch of an array.

        Node i of a heap is the lesser of nodes 2i and 2i + 1, so node 1 is the
        best join. The last ``width`` nodes are the joins at each byte, as
        numbers with the rank first, then the place.
        """
        n = len(size)

        def joins(row: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            keys = hashes.of(offset[row] + start, offset[row] + stop)
            place = self.hash.places(keys)
            return np.where(self.keys[place] == keys, self.ids[place].astype(np.int64) * width + start, NO_JOIN)

        end = np.tile(np.arange(1, width + 1), n)
        before = end - 2
        heap = np.full((n, 2 * width), NO_JOIN)
        row, at = np.nonzero(np.arange(1, width + 1) < size[:, None])
        heap[row, width + at] = joins(row, at, at + 2)
        for node in range(width - 1, 0, -1):
            heap[:, node] = np.minimum(heap[:, 2 * node], heap[:, 2 * node + 1])
        heap, row = heap.ravel(), np.arange(n)
        while True:
            best = heap[row * 2 * width + 1]
            row, best = row[best != NO_JOIN], best[best != NO_JOIN]
            if not len(row):
                break
            links, nodes, first = row * width, row * 2 * width, best % width
            gone = end[links + first]
            stop = end[links + gone]
            end[links + first], end[links + gone] = stop, 0
            heap[nodes + width + gone] = heap[nodes + width + first] = NO_JOIN
            more = np.flatnonzero(stop < size[row])
            a, b = first[more], stop[more]
            before[links[more] + b] = a
            heap[nodes[more] + width + a] = joins(row[more], a, end[links[more] + b])
            more = np.flatnonzero(first)
            left = before[links + first]
            heap[nodes[more] + width + left[more]] = joins(row[more], left[more], stop[more])
            for changed in (gone, first, np.maximum(left, 0)):
                node = (width + changed) // 2
                while node[0]:
                    heap[nodes + node] = np.minimum(heap[nodes + 2 * node], heap[nodes + 2 * node + 1])
                    node = node // 2
        row, start = np.nonzero((end.reshape(n, width) > 0) & (np.arange(width) < size[:, None]))
        ids = self.ids[self.hash.places(hashes.of(offset[row] + start, offset[row] + end[row * width + start]))].tolist()
        edges = np.searchsorted(row, np.arange(n + 1)).tolist()
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, one after the other, and each token's length."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.lengths) or self.lengths[ids].min() < 0):
            raise ValueError("a token id isn't in the vocabulary")
        lengths = self.lengths[ids]
        return self.bytes[_spread(self.starts[ids], lengths)], lengths


def _stretches(texts: Iterator[str | None]) -> Iterator[tuple[list[str], list[int]]]:
    """Texts in groups of about STRETCH characters, each with the number of its text; a longer text is cut before spaces.

    No piece goes on across a single space after a letter or digit.
    """
    group, rows, size = [], [], 0
    for row, text in enumerate(texts):
        start = 0
        while text and start < len(text):
            cut = _CUT.search(text, start + STRETCH) if len(text) - start > STRETCH else None
            stop = cut.end() if cut else len(text)
            group.append(text[start:stop])
            rows.append(row)
            size, start = size + stop - start, stop
            if size >= STRETCH:
                yield group, rows
                group, rows, size = [], [], 0
    if group:
        yield group, rows


def vocabulary(ranks_path: str) -> Vocabulary:
    """The vocabulary of a rank file, read on the driver and sent to the tasks with the functions below."""
    return Vocabulary(read_ranks(ranks_path), character_kinds())


def encoded(text: Column, tokens: Vocabulary) -> Column:
    """The token ids of each whole text, without special tokens; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        counts, ids = np.zeros(len(column), dtype=np.int64), [np.zeros(0, dtype=np.int32)]
        for group, rows in _stretches(t.as_py() for t in column):
            own, n = tokens.encode(group)
            ids.append(own)
            np.add.at(counts, rows, n)
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), pa.array(np.concatenate(ids)))

    return encode(text)


def decoded(ids: Column, tokens: Vocabulary) -> Column:
    """The bytes that token ids stand for; null for null, and an error for an id outside the vocabulary."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        out, row = [], 0
        sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        flat = column.flatten().to_numpy(zero_copy_only=False)
        while row < len(column):
            last = max(row + 1, int(np.searchsorted(edges, edges[row] + STRETCH, side="right")) - 1)
            data, lengths = tokens.decode(flat[edges[row]:edges[last]])
            ends = np.concatenate([[0], np.cumsum(lengths)])[edges[row:last + 1] - edges[row]]
            data = data.tobytes()
            out += [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            row = last
        return pa.array(out, pa.binary(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)
