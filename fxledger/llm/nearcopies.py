"""Near-copies by SimHash: documents whose 64-bit fingerprints almost agree.

Fingerprints are compared exactly, tile by tile, with numpy. Two numbers that
differ in at most ``radius`` bits agree in at least one of ``radius + 1`` parts.
They also have population counts (numbers of set bits) that differ by at most
``radius``. A tile therefore holds fingerprints that share a part, in the order
of their counts, and those with counts further apart than the radius never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.text import row_key
from fxledger.operators.components import connected_components, cut_lineage

SEED = 42
MOST_RADIUS = 4
PART_BITS = 16
"""Bits of a part at most, so there are few enough parts to count."""
TILE = 4_096
"""Fingerprints in a tile, on average at most."""
BLOCK = 1 << 16
"""Shingles hashed, or fingerprints compared, at a time: bounds a task's memory."""


def _fingerprint(text: bytes, words_per_shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : min(start + BLOCK, total) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """64-bit SimHash of a text, as a signed long.

    ASCII letters are lower-cased and words joined to shingles by one space;
    repeated shingles count each time. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. A text of fewer words is one shingle;
    null and blank texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(t.as_py() or b"", words_per_shingle) for t in texts), pa.int64())

    return simhash(text.cast("binary"))


def _parts(value: Column, radius: int) -> Column:
    """``radius + 1`` parts of the value, each with its place above its bits."""
    bits = min(PART_BITS, 64 // (radius + 1))
    return F.array(*(F.shiftrightunsigned(value, bits * k).bitwiseAND((1 << bits) - 1) + (k << bits) for k in range(radius + 1)))


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each value to the smallest in its group."""
    values, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    group = np.arange(len(values))
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group[group] != group).any():
            group = group[group]
    linked = np.flatnonzero(group != np.arange(len(values)))
    return values[linked], values[group[linked]]


def _near(tiles: pa.ListArray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of the same tile. All tiles are compared at once:
    each value with the next one, the one after that and so on, while counts are
    near enough. Large tiles come first, so that small ones drop out at the end."""
    values = tiles.flatten().to_numpy(zero_copy_only=False)
    sizes = tiles.value_lengths().to_numpy(zero_copy_only=False)
    rank = np.argsort(np.argsort(-sizes))
    place = 128 * np.repeat(rank, sizes) + np.bitwise_count(values.view(np.uint64))  # other tiles are beyond any radius
    order = np.argsort(place)
    values, place = values[order], place[order]
    bits = values.view(np.uint64)
    found, held, step, n = [(values[:0], values[:0])], 0, 1, len(values) - 1
    while n > 0:
        later = slice(step, step + n)
        close = place[later] - place[:n] <= radius
        near = np.flatnonzero(close & (np.bitwise_count(bits[:n] ^ bits[later]) <= radius))
        found.append((values[near], values[near + step]))
        held += len(near)
        if held > BLOCK + 2 * len(values):
            found = [_forest(*map(np.concatenate, zip(*found)))]
            held = len(found[0][0])
        step += 1
        n = min(n - int(close[::-1].argmax()), len(values) - step) if close.any() else 0
    return _forest(*map(np.concatenate, zip(*found)))


def _links(radius: int):
    """Links between the fingerprints of each tile, fewer than there are
    fingerprints, however dense a group of copies is."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch.column("tile")
            rows = max(1, BLOCK * len(tiles) // max(1, len(tiles.flatten())))
            for start in range(0, len(tiles), rows):
                a, b = _near(tiles.slice(start, rows), radius)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return compare


def link_fingerprints(values: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct longs in the column
    ``fingerprint`` with at most ``radius`` differing bits.

    Chains of links are kept, not each single pair: two values are connected
    here exactly if they are connected by pairs within the radius.
    """
    if not 0 <= radius <= MOST_RADIUS:
        raise ValueError(f"the radius is 0 to {MOST_RADIUS}")
    single = cut_lineage(values.select("fingerprint").distinct())
    shared = single.select("fingerprint", F.explode(_parts(F.col("fingerprint"), radius)).alias("part"))
    halves = F.ceil(2 * F.count(F.lit(1)) / TILE)
    large = shared.groupBy("part").agg(halves.alias("halves")).where("halves > 2")
    # A tile is two halves. Most parts have no more; in others each half meets every other one.
    halved = shared.join(F.broadcast(large), "part", "left").withColumn("halves", F.coalesce("halves", F.lit(2)))
    halved = halved.withColumn("half", F.pmod(F.xxhash64("fingerprint"), "halves"))
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("halves") - 1), F.col("half"))
    meeting = halved.select("fingerprint", "part", "half", F.explode(others).alias("other")).select(
        "fingerprint", "part", F.least("half", "other").alias("low"), F.greatest("half", "other").alias("high")
    )
    tiles = meeting.groupBy("part", "low", "high").agg(F.collect_list("fingerprint").alias("tile"))
    return tiles.where(F.size("tile") > 1).select("tile").mapInArrow(_links(radius), "a long, b long")


def near_copy_groups(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: doc_id, ``_text`` (hash of the text), fingerprint,
    ``group`` (a number the group's documents share) and component_id, the
    smallest doc_id that links lead to.

    Rows without a doc_id are linked too, but never name a group; a group of
    such rows alone has a null component_id.
    """
    rows = cut_lineage(docs.select("doc_id", row_key()[1], fingerprint(F.col("text"), words_per_shingle).alias("fingerprint")))
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    groups = connected_components(link_fingerprints(smallest, radius), "a", "b")
    grouped = smallest.join(groups, F.col("fingerprint") == F.col("vertex"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("group"), "low"
    )
    named = grouped.join(grouped.groupBy("group").agg(F.min("low").alias("component_id")), "group")
    return rows.join(named.select("fingerprint", "group", "component_id"), "fingerprint")


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group of near-copies, the one with the smallest
    doc_id; columns unchanged. Of repeated rows one stays."""
    groups = near_copy_groups(docs, words_per_shingle, radius)
    id_key, text_key = row_key()
    chosen = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("group", "component_id")
        .agg(F.min("_text").alias("_text"))
        .select(F.coalesce("component_id", F.lit(-1)).alias("_id"), "_text")
    )
    rows = docs.select(F.struct("*").alias("row"), id_key, text_key)
    return rows.join(chosen, ["_id", "_text"]).dropDuplicates(["_id", "_text"]).select("row.*")
