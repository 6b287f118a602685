"""Grouping the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Each word's edits are made and looked up in Bloom filters of the
vocabulary, one for each word length. Only the few edits that may be words are
shuffled to an exact join with the vocabulary.

An inserted character is a deleted one seen from the other word, so insertions
are not made: a pair found by a deletion counts for both of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.text import lower_ascii
from fxledger.session import cut_lineage

WORD_PATTERN = "[A-Za-z\\u00C0-\\u00FF]+"
BITS_PER_WORD = 24
MOST_BLOCKS = 1 << 21
"""Blocks of 64 bits in all filters together: what is sent to each executor has
at most 16 MB. A larger vocabulary leaves more edits to the exact join."""
BITS_SET = 5
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
CHUNK = 4_096
"""Words whose edits are made at a time."""


def words(docs: DataFrame, *kept: str) -> DataFrame:
    """A row with ``word`` for each run of letters in the column ``text``, with
    the columns ``kept`` of its document. Only A-Z are lower-cased."""
    runs = docs.select(*kept, F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    return runs.withColumn("word", lower_ascii(F.col("word")))


def vocabulary(found: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs in the column ``word`` of
    ``found``. Null, short and rare words are left out."""
    counted = found.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_count)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, FACTOR)]))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of one length, and their code points, a word in each row."""
    found = batch.column("word").to_pylist()
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        step = max(1, CHUNK * 16 // max(int(size), 16))
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            codes = np.frombuffer("".join(found[i] for i in part).encode("utf-32-le"), np.uint32)
            yield part, codes.reshape(len(part), size)


class Filters:
    """Bloom filters over a vocabulary, one for each word length, in an array of
    64-bit blocks. A word sets its bits in a single block."""

    def __init__(self, counts: dict[int, int]):
        wanted = {size: -(-n * BITS_PER_WORD // 64) for size, n in counts.items()}
        shrink = min(1.0, MOST_BLOCKS / max(sum(wanted.values()), 1))
        self.blocks = {size: max(1, int(n * shrink)) for size, n in wanted.items()}
        ends = np.cumsum(list(self.blocks.values()))
        self.first = dict(zip(self.blocks, (ends - list(self.blocks.values())).tolist()))
        self.bits = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)

    def places(self, sums: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of the words of ``size`` characters with these sums."""
        hashes = _mixed(sums)
        block = ((hashes >> np.uint64(32)) * np.uint64(self.blocks[size])) >> np.uint64(32)
        mask = np.zeros_like(hashes)
        for k in range(BITS_SET):
            mask |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
        return block.astype(np.int64) + self.first[size], mask

    def may_hold(self, sums: np.ndarray, size: int) -> np.ndarray:
        block, mask = self.places(sums, size)
        return self.bits[block] & mask == mask


def _filters(vocab: DataFrame) -> Filters:
    """Filters of all words. Tasks combine the bits of each block; what comes to
    the driver is no larger than ``MOST_BLOCKS`` allows."""
    filters = Filters(dict(vocab.groupBy(F.length("word")).count().collect()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch):
                size = codes.shape[1]
                block, mask = filters.places((_mixed(codes.astype(np.uint64)) * _powers(size)[:size]).sum(axis=1), size)
                yield pa.RecordBatch.from_pydict({"block": block, "mask": mask.view(np.int64)})

    placed = vocab.select("word").mapInArrow(place, "block long, mask long")
    filled = placed.groupBy("block").agg(F.bit_or("mask").alias("mask")).toArrow()
    filters.bits[filled["block"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return filters


def _possible_edits(vocab: DataFrame, alphabet: np.ndarray, filters: Filters) -> DataFrame:
    """Edits of each word that the filters don't rule out: ``edit`` (a text),
    ``word``, ``n`` and ``shorter``, whether a character was deleted."""
    shared = vocab.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        letters = _mixed(alphabet.astype(np.uint64))
        for batch in batches:
            for rows, codes in _by_length(batch):
                size = codes.shape[1]
                powers = _powers(size)
                terms = _mixed(codes.astype(np.uint64)) * powers[:size]
                total, before = terms.sum(axis=1), np.zeros(len(rows), np.uint64)
                found: list[tuple[int, str, bool]] = []
                for i in range(size):
                    replaced = (total - terms[:, i])[:, None] + letters * powers[i]
                    hits = known.may_hold(replaced, size) & (codes[:, i, None] != alphabet)
                    for k, a in zip(*np.nonzero(hits)):
                        edit = codes[k].copy()
                        edit[i] = alphabet[a]
                        found.append((rows[k], edit.tobytes().decode("utf-32-le"), False))
                    if size - 1 in known.blocks:
                        after = (total - before - terms[:, i]) * INVERSE
                        # deleting either of two equal neighbours gives the same text
                        once = codes[:, i] != codes[:, i - 1] if i else True
                        for k in np.flatnonzero(known.may_hold(before + after, size - 1) & once):
                            found.append((rows[k], np.delete(codes[k], i).tobytes().decode("utf-32-le"), True))
                    before = before + terms[:, i]
                at, edits, shorter = zip(*found) if found else ((), (), ())
                own = batch.take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edits, pa.string()), own.column("word"), own.column("n"), pa.array(shorter, pa.bool_())],
                    ["edit", "word", "n", "shorter"],
                )

    return vocab.mapInArrow(probe, "edit string, word string, n long, shorter boolean")


def near_words(vocab: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of near words in
    ``vocab`` (``word``, ``n``; each word once)."""
    letters = vocab.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter <> ''")
    alphabet = np.array(sorted(ord(r.letter) for r in letters.collect()), np.uint32)
    edits = _possible_edits(vocab, alphabet, _filters(vocab))
    known = vocab.select(F.col("word").alias("edit"), F.col("n").alias("edit_n"))
    pairs = edits.join(known, "edit")
    there = F.struct(F.col("word"), F.col("edit").alias("near"), F.col("edit_n").alias("near_n"))
    back = F.struct(F.col("edit").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.when(F.col("shorter"), F.array(there, back)).otherwise(F.array(there))))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to. Each round
    doubles the steps taken."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        links = cut_lineage(links)
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = cut_lineage(links.join(further, "root", "left"))
        if stepped.where("next is not null").isEmpty():
            return links
        links = stepped.select("word", F.coalesce("next", "root").alias("root"))


def variants(vocab: DataFrame, least_ratio: float = 2) -> DataFrame:
    """Lead each word of ``vocab`` (``word``, ``n``; each word once) to the
    spelling it is probably a variant of.

    Returns ``word``, ``form`` (its most frequent near word, the first in code
    point order among equals; null unless that occurs at least ``least_ratio``
    times as often), ``root`` (where forms lead to in the end; the word itself
    without a form), ``n``, ``n_near`` (how many near words it has) and
    ``form_n``. A vocabulary without words gives no rows.
    """
    if least_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    vocab = cut_lineage(vocab.select("word", "n"))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocab).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    counted = vocab.join(near, "word", "left").withColumn("form_n", -F.col("first.less"))
    counted = cut_lineage(counted.withColumn("leads", F.coalesce(F.col("form_n") >= least_ratio * F.col("n"), F.lit(False))))
    roots = _roots(counted.where("leads").select("word", "first.form"))
    return counted.join(roots, "word", "left").select(
        "word",
        F.when(F.col("leads"), F.col("first.form")).alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("leads"), F.col("form_n")).alias("form_n"),
    )
