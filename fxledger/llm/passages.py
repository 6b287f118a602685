"""Removing passages that occur more than once, wherever they start.

A passage is any run of ``window`` bytes. Sorting all of them would take a row
for each byte of text. They are ordered by a radix sort of limited depth instead,
most significant digit first:

* The first digit of a passage is an extract of half its length, the one with
  the smallest hash. Neighbouring passages mostly share theirs, so one row
  stands for a whole stretch of them.
* Each further digit adds bytes until all of the passage counts. Stretches are
  cut into shorter ones on the way, down to single passages.
* After each digit, what is alone in its group is done: none of its passages
  repeats. So are stretches that equal another one in full: all of theirs do.
  Only groups with different stretches take the next digit, with one stretch
  of each kind.

The groups that are left after the last digit are the repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.llm.text import row_key
from fxledger.operators.joins import bounded_broadcast
from fxledger.session import cut_lineage

KEY = ["_id", "_text"]
WINDOW = 400
WIDTHS = (32, 4, 1)
"""Passages in a stretch, digit by digit."""
BLOCK = 1 << 20
"""Passages that a task looks at together; a power of two."""
FACTOR = 0x9E3779B97F4A7C15
BROADCAST_ROWS = 500_000
STRETCH = "head long, whole long"


def _digests(head: bytes, whole: bytes) -> tuple[int, int]:
    """Signed 64-bit hashes with different seeds, 128 bits together."""
    found = xxhash.xxh3_64_intdigest(head, 1), xxhash.xxh3_64_intdigest(whole, 2)
    return tuple(x - (1 << 64) if x >> 63 else x for x in found)


class _Extracts:
    """Finds the first digit of every passage of a text."""

    def __init__(self, window: int):
        self.window, self.size = window, window // 2
        count = BLOCK + window
        self.powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, FACTOR, np.uint64)]))
        self.inverses = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count, pow(FACTOR, -1, 1 << 64), np.uint64)]))
        self.values = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)

    def stretches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(first, last, place) for each stretch of passages that start from
        ``first`` to ``last`` and have their extract at ``place``."""
        for start in range(0, len(text) - self.window + 1, BLOCK):
            part = text[start : start + BLOCK + self.window - 1]
            for stretch in self._of_block(np.frombuffer(part, np.uint8)):
                yield tuple(start + x for x in stretch)

    def _of_block(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.values[codes] * self.powers[: len(codes)], out=sums[1:])
        hashes = (sums[self.size :] - sums[: -self.size]) * self.inverses[: len(codes) - self.size + 1]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        # the low bits hold the place, so that the first of equal extracts counts
        low = np.uint64(2 * BLOCK - 1)
        hashes = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        choice, starts = self.window - self.size + 1, len(codes) - self.window + 1
        runs = np.pad(hashes, (0, -len(hashes) % choice), constant_values=~np.uint64(0)).reshape(-1, choice)
        up = np.minimum.accumulate(runs, axis=1).ravel()
        down = np.minimum.accumulate(runs[:, ::-1], axis=1)[:, ::-1].ravel()
        places = (np.minimum(down[:starts], up[choice - 1 : choice - 1 + starts]) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        last = np.concatenate([first[1:], [starts]]) - 1
        return zip(first.tolist(), last.tolist(), places[first].tolist())


def _first_digit(window: int):
    """Stretches of all texts: where they lie, and their digests."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extracts = _Extracts(window)
        for batch in batches:
            for row in range(len(batch)):
                text = batch.column("text")[row].as_py() or b""
                if len(text) < window:
                    continue
                found = list(extracts.stretches(text))
                first, last, place = zip(*found)
                digests = (_digests(text[p : p + extracts.size], text[a : b + window]) for a, b, p in found)
                head, whole = zip(*digests)
                own = batch.select(KEY).take(pa.array([row] * len(found), pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, *(pa.array(x, pa.int64()) for x in (head, whole, first, last, place))],
                    [*KEY, "head", "whole", "first", "last", "place"],
                )

    return find


def _next_digit(window: int, width: int):
    """Cuts open stretches into parts of ``width`` passages, counted from their
    extract, so that equal passages lie in parts of the same number. ``head``
    covers what all passages of a full part share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for x in batch.to_pylist():
                text, place, last = x["text"], x["place"], len(x["text"]) - window
                for wanted in x["parts"] or [{"low": -place, "high": last - place}]:
                    low, high = max(wanted["low"], -place), min(wanted["high"], last - place)
                    for part in range(low // width, high // width + 1):
                        begin = place + part * width
                        a, b = max(begin, 0), min(begin + width - 1, last)
                        digests = _digests(text[begin + width - 1 : begin + window], text[a : b + window])
                        rows.append((x["stretch"], part * width, part * width + width - 1, x["open"], a, b, *digests))
            columns = zip(*rows) if rows else [()] * 8
            types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), *[pa.int64()] * 4]
            names = ["stretch", "low", "high", "open", "first", "last", "head", "whole"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return cut


def _kinds(parts: DataFrame, *kept: str) -> tuple[DataFrame, DataFrame]:
    """Kinds of stretches that repeat, and one stretch of each kind in groups
    that hold several kinds, with ``alone``: whether it is the only one."""
    one = F.min(F.struct(*kept)).alias("one")
    kinds = cut_lineage(parts.groupBy("head", "whole").agg(F.count(F.lit(1)).alias("copies"), one))
    mixed = kinds.groupBy("head").count().where("count > 1").select("head")
    different = kinds.join(mixed, "head", "left_semi").select("one.*", (F.col("copies") == 1).alias("alone"))
    return kinds.where("copies > 1").select("head", "whole"), different


def _texts_of(docs: DataFrame, stretches: DataFrame, window: int) -> DataFrame:
    """``stretches`` with their bytes. Only texts that hold one are looked at."""
    wanted = stretches.groupBy(KEY).agg(F.collect_list(F.struct("first", "last", "place", "alone")).alias("wanted"))
    texts = docs.select(*row_key(), F.col("text").cast("binary").alias("text")).join(bounded_broadcast(wanted, BROADCAST_ROWS), KEY)
    each = texts.select(*KEY, "text", F.explode("wanted").alias("x"))
    size = (F.col("x.last") - F.col("x.first") + window).cast("int")
    return each.select(
        *KEY, F.col("x.first").alias("offset"), (F.col("x.place") - F.col("x.first")).alias("place"),
        F.col("x.alone").alias("open"), F.substring("text", (F.col("x.first") + 1).cast("int"), size).alias("text"),
        F.monotonically_increasing_id().alias("stretch"),
    )


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where ``docs`` (doc_id, text) repeat passages: the row key, ``first`` and
    ``last``, between which each byte starts a passage that also starts
    elsewhere, in the same text or another one."""
    found = docs.select(*row_key(), F.col("text").cast("binary").alias("text")).mapInArrow(
        _first_digit(window), f"_id long, _text long, {STRETCH}, first long, last long, place long"
    )
    found = cut_lineage(found)
    shared = found.groupBy("head").count().where("count > 1").select("head")
    found = cut_lineage(found.join(bounded_broadcast(shared), "head", "left_semi"))
    repeated, different = _kinds(found, *KEY, "first", "last", "place")
    spans = [found.join(repeated, ["head", "whole"]).select(*KEY, "first", "last")]

    stretches = cut_lineage(_texts_of(docs, different, window))
    open_parts = stretches.select("stretch", F.lit(None).cast("array<struct<low: long, high: long>>").alias("parts"))
    for width in WIDTHS:
        parts = stretches.join(open_parts, "stretch").mapInArrow(
            _next_digit(window, width), f"stretch long, low long, high long, open boolean, first long, last long, {STRETCH}"
        )
        parts = cut_lineage(parts)
        repeated, different = _kinds(parts, "stretch", "low", "high")
        done = parts.where("open").join(repeated, ["head", "whole"]).select("stretch", "first", "last")
        spans.append(stretches.join(done, "stretch").select(*KEY, (F.col("offset") + done["first"]).alias("first"), (F.col("offset") + done["last"]).alias("last")))
        open_parts = different.groupBy("stretch").agg(F.collect_list(F.struct("low", "high")).alias("parts"))
    every = spans[0]
    for more in spans[1:]:
        every = every.union(more)
    return every


def _cut(window: int):
    """Takes all bytes of repeated passages out of a text."""

    @F.arrow_udf(T.StructType().add("kept", "binary").add("n_spans", "long"))
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, runs = [], []
        for text, found in zip(texts, spans):
            rest, pieces, end = text.as_py() or b"", [], None
            for first, last in sorted((x["first"], x["last"]) for x in found.as_py() or ()):
                if end is None or first > end:
                    pieces.append(rest[end or 0 : first])
                    end = last + window
                end = max(end, last + window)
            kept.append(b"".join([*pieces, rest[end or 0 :]]))
            runs.append(len(pieces))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(runs, pa.int64())], ["kept", "n_spans"])

    return cut


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row`` (the document as it came), ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept``, the remaining bytes.

    Texts count as UTF-8. Each byte goes that lies in a passage of ``window``
    bytes which also starts elsewhere, in the same text or another; all copies
    go, the first included. Passages are judged on the texts as they came, and
    never reach from one text into the next. A null text has no bytes.
    """
    found = repeated_spans(docs, window).groupBy(KEY).agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    text = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    rows = docs.select(F.struct("*").alias("row"), *row_key()).join(cut_lineage(found), KEY, "left")
    cut = rows.select("row", F.octet_length(text).cast("long").alias("n_bytes"), _cut(window)(text, F.col("spans")).alias("cut"))
    return cut.select("row", "n_bytes", (F.col("n_bytes") - F.octet_length("cut.kept")).alias("n_removed"), "cut.n_spans", "cut.kept")
