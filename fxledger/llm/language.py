"""Language identification with bit-sliced Bloom filters of letter n-grams.

Every slot of the filter holds one bit per language. Looking an n-gram up
reads a few slots and keeps the bits set in all of them, which gives every
language that knows the n-gram at once. A text is given to the language that
knows most of its n-grams, after taking off the hits that the filter's false
positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.text import bounded_sample

UNKNOWN = "und"
GRAM = 4
"""Letters in an n-gram; a gap between words counts as one letter."""
SLOT_BITS = 16
"""The filter has 2**16 slots."""
GRAMS_PER_LANGUAGE = 4_000
"""The most frequent n-grams of each language enter the filter."""
SAMPLE_ROWS = 2_000
"""Labelled documents per language that the filter is built from."""
PIECE = 1 << 20
"""Letters looked up at a time, so a very long text needs little memory."""

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text; each run of other characters is one 0."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, 0)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    return np.concatenate(([0], codes[keep], [0])).astype(np.uint64)


def _grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the text's n-grams, a piece at a time; nothing without letters."""
    letters = _letters(text)
    if not letters.any():
        return
    for start in range(0, max(1, len(letters) - GRAM + 1), PIECE):
        part = letters[start : start + PIECE + GRAM - 1]
        part = np.pad(part, (0, max(0, GRAM - len(part))))
        size = len(part) - GRAM + 1
        mixed = sum((part[k : k + size] * _MULTIPLIERS[k] for k in range(GRAM)), np.zeros(size, np.uint64))
        yield (mixed ^ (mixed >> np.uint64(29))) * _MULTIPLIERS[0]


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return grams >> np.uint64(64 - SLOT_BITS), (grams >> np.uint64(64 - 2 * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)


@dataclass
class LanguageFilter:
    """``planes[i][slot]`` holds the bits of languages ``8 * i`` to ``8 * i + 7``."""

    languages: list[str]
    planes: np.ndarray

    @classmethod
    def of(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        planes = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
        for number, language in enumerate(languages):
            for slots in _slots(grams[language]):
                planes[number // 8][slots] |= np.uint8(1 << number % 8)
        return cls(languages, planes)

    def false_positives(self) -> np.ndarray:
        """Chance that a language seems to know an n-gram it never saw."""
        bits = np.unpackbits(self.planes[:, :, None], axis=2, bitorder="little")
        return bits.mean(axis=1).reshape(-1)[: len(self.languages)] ** 2

    def known_shares(self, text: str, false_positives: np.ndarray) -> np.ndarray | None:
        """For each language, the share of the text's n-grams that it knows."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in _grams(text):
            first, second = _slots(grams)
            total += len(grams)
            counts = [np.bincount(plane[first] & plane[second], minlength=256) for plane in self.planes]
            hits += np.concatenate([c @ _BITS for c in counts])[: len(hits)]
        if not total:
            return None
        return np.clip((hits / total - false_positives) / np.maximum(1 - false_positives, 1e-9), 0, 1)


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageFilter:
    """Build the filter from ``labelled`` rows (doc_id, text, lang).

    ``sample_rows`` bounds the documents used per language. Rows without text
    or language are left out; without any row the filter knows no language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, languages = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for language in sorted(set(languages)):
                grams = [g for i in np.flatnonzero(languages == language) for g in _grams(texts[i])]
                if grams:
                    gram, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [language] * len(gram), "gram": gram.view(np.int64), "n": n})

    rows = labelled.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = bounded_sample(rows, sample_rows, "lang").select("text", "lang").mapInArrow(counted, "lang string, gram long, n long")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(by_count))
        .where(F.col("place") <= GRAMS_PER_LANGUAGE)
        .groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    )
    return LanguageFilter.of({lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in top.collect()})


def predict(text: Column, model: LanguageFilter) -> Column:
    """A struct of ``lang`` and ``score``.

    The score is the share of n-grams that the language knows, 0 to 1. Text
    that is null or has no letters is ``und`` with score 0, as is all text if
    the filter knows no language. Ties go to the first language by name.
    """
    false_positives = model.false_positives() if model.languages else None

    @F.arrow_udf("struct<lang: string, score: double>")
    def guess(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for text in texts:
            value = text.as_py()
            shares = model.known_shares(value, false_positives) if value and model.languages else None
            best = 0 if shares is None else int(shares.argmax())
            languages.append(UNKNOWN if shares is None else model.languages[best])
            scores.append(0.0 if shares is None else float(shares[best]))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return guess(text)


def keep_known(docs: DataFrame, model: LanguageFilter, least_score: float = 0.1) -> DataFrame:
    """The documents in a language that the filter knows, columns unchanged.

    Dropped are texts that are null, have no letters, or of whose n-grams no
    language knows a share of ``least_score``.
    """
    judged = docs.select(F.struct("*").alias("row"), predict(F.col("text"), model).alias("guess"))
    kept = judged.where((F.col("guess.lang") != UNKNOWN) & (F.col("guess.score") >= least_score))
    return kept.select("row.*")
