"""Finding benchmark passages in documents.

A window as long as the passage slides over each document. Window and passage
are compared by SimHash of their words. Fingerprints are cut into one block
more than the radius has bits: two fingerprints within the radius agree in at
least one block, so looking blocks up finds every such pair. What is found is
then checked exactly, by the shingles that window and passage share.

Windows start only where they would hold a shingle of some passage, as others
share none and can't be similar.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 16
"""Differing bits allowed. A passage at similarity 0.8 has about one word in
fifteen exchanged at most, which moves 8 of 64 bits, give or take 3."""
ITEMS_PER_PASS = 20_000
"""Passages compared at a time. More are handled in further passes over the
documents, so the index shipped to the executors stays some tens of MB."""
BLOCK = 1 << 14
PAIRS = 1 << 20
"""Fingerprint pairs looked at together, which bounds a task's memory."""
TABLE_BITS = 20

_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str) -> np.ndarray:
    """A hash for each word, without case and punctuation."""
    words = _WORD.findall(text.lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _shingles(words: np.ndarray) -> np.ndarray:
    size = min(SHINGLE, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k : k + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _window_fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every run of ``length`` words; each word votes once per occurrence."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[length:] - sums[:-length]) > length, axis=1).view(np.uint64).reshape(-1)


class HammingIndex:
    """Finds all stored fingerprints within ``radius`` bits of given ones."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.lists = []
        for shift, mask in self.blocks:
            values = (fingerprints >> shift) & mask
            order = np.argsort(values, kind="stable")
            self.lists.append((order, np.searchsorted(values[order], np.arange(int(mask) + 2, dtype=np.uint64))))

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``queries``, position in the index), each once."""
        step = max(1, PAIRS // max(1, len(self.fingerprints)))
        parts = [self._within(queries[i : i + step]) + [[i], [0]] for i in range(0, len(queries), step)]
        return tuple(np.concatenate(parts, axis=1)) if parts else (np.empty(0, np.int64), np.empty(0, np.int64))

    def _within(self, queries: np.ndarray) -> np.ndarray:
        found = []
        for (shift, mask), (order, starts) in zip(self.blocks, self.lists):
            values = ((queries >> shift) & mask).astype(np.int64)
            counts = starts[values + 1] - starts[values]
            query = np.repeat(np.arange(len(queries)), counts)
            nth = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
            item = order[starts[values[query]] + nth]
            near = np.bitwise_count(queries[query] ^ self.fingerprints[item]) <= self.radius
            found.append(query[near] * len(self.fingerprints) + item[near])
        pairs = np.unique(np.concatenate(found))
        return np.array(np.divmod(pairs, max(1, len(self.fingerprints))))


class PassageIndex:
    """Passages by length, with their fingerprints and shingles.

    Passages are told apart by their place in ``items``, as ids can repeat or be
    missing.
    """

    def __init__(self, items: list[tuple[int | None, str]]):
        self.ids = [item for item, _ in items]
        hashed = [(place, words) for place, (_, text) in enumerate(items) if len(words := _words(text or ""))]
        self.shingles = {place: Counter(_shingles(words).tolist()) for place, words in hashed}
        by_length = defaultdict(list)
        for place, words in hashed:
            by_length[len(words)].append((place, _window_fingerprints(words, len(words))[0]))
        self.lengths = {n: ([i for i, _ in x], HammingIndex(np.array([f for _, f in x], np.uint64), RADIUS)) for n, x in by_length.items()}
        self.holders = defaultdict(set)
        for place, words in hashed:
            if len(words) >= SHINGLE:
                for shingle in self.shingles[place]:
                    self.holders[shingle].add(len(words))
        self.short = sorted({n for n in by_length if n < SHINGLE})
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[np.fromiter(self.holders, np.uint64, len(self.holders)) >> np.uint64(64 - TABLE_BITS)] = True

    def _starts(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """Where windows of each length hold a shingle of a passage that long."""
        shingles = _shingles(words)
        marks: dict[int, list[int]] = defaultdict(list)
        for at in np.flatnonzero(self.table[shingles >> np.uint64(64 - TABLE_BITS)]).tolist():
            for length in self.holders.get(int(shingles[at]), ()):
                marks[length].append(at)
        starts = {}
        for length, at in marks.items():
            last = max(0, len(words) - length)
            first = np.array(at)[:, None] - np.arange(length - SHINGLE + 1)
            starts[length] = np.unique(np.clip(first, 0, last))
        return starts

    def matches(self, text: str) -> list[dict]:
        words = _words(text)
        if not len(words):
            return []
        starts = self._starts(words) if len(words) >= SHINGLE else {}
        starts |= {n: np.arange(len(words) - n + 1) for n in self.short if n <= len(words)}
        best: dict[int, tuple[float, int, int]] = {}
        for length, firsts in starts.items():
            places, index = self.lengths[length]
            size = min(length, len(words))
            for base in range(int(firsts[0]), int(firsts[-1]) + 1, BLOCK):
                here = firsts[(firsts >= base) & (firsts < base + BLOCK)]
                if not len(here):
                    continue
                prints = _window_fingerprints(words[base : here[-1] + size], size)[here - base]
                for query, stored in zip(*index.within(prints)):
                    first, place = int(here[query]), places[stored]
                    alike = _similarity(Counter(_shingles(words[first : first + size]).tolist()), self.shingles[place])
                    if alike >= SIMILARITY and (place not in best or (-alike, first) < (-best[place][0], best[place][1])):
                        best[place] = (alike, first, size)
        return [{"item_id": self.ids[i], "similarity": s, "first_word": f, "n_words": n} for i, (s, f, n) in sorted(best.items())]


def _similarity(a: Counter, b: Counter) -> float:
    """Shared weight over joint weight; a shingle weighs as often as it occurs."""
    return (a & b).total() / (a | b).total()


def _passes(items: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The passages in lists of bounded size."""
    rows = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    passes = -(-rows.count() // ITEMS_PER_PASS)
    for number in range(passes):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        yield [tuple(r) for r in part.collect()]


MATCH = "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"


def find_passages(text: Column, items: list[tuple[int | None, str]]) -> Column:
    """The passages that a text holds, each with its best window.

    Words are compared without case and punctuation. A passage counts as found
    if window and passage share 80% of their five-word shingles by weight; one
    of fewer words must occur in full. Null and empty texts hold none.
    """
    index = PassageIndex(items)

    @F.arrow_udf(MATCH)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
        return pa.array((index.matches(t.as_py() or "") for t in texts), kind)

    return search(text)


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """A row for each document and benchmark passage it holds: doc_id, item_id,
    similarity, first_word (from 0) and n_words of the window.

    Clean documents have no row. Without passages the result is empty. If an
    item_id is used for several texts, each text is searched under it and has
    its own row. Passages without an id are searched too; their item_id is null.
    """
    found = None
    for part in _passes(items):
        rows = docs.select("doc_id", F.inline(find_passages(F.col("text"), part)))
        found = rows if found is None else found.union(rows)
    if found is None:
        return docs.select("doc_id", F.inline(F.lit(None).cast(MATCH)))
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, columns unchanged."""
    for part in _passes(items):
        judged = docs.select(F.struct("*").alias("row"), find_passages(F.col("text"), part).alias("found"))
        docs = judged.where(F.size("found") == 0).select("row.*")
    return docs
