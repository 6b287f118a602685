"""A quality score from how well a text compresses.

Two zstandard dictionaries are built, one from good and one from bad labelled
text. A text compresses better with the dictionary of its own kind; the
difference in size, divided by the text's length, is turned into a probability.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.llm.text import bounded_sample

PIECE = 1_024
"""Bytes compressed at a time. Each piece starts from the dictionary alone, so
the end of a long text counts as much as its start."""
DICTIONARY_BYTES = 32_768
SAMPLE_ROWS = 5_000
"""Labelled documents that the classifier is built from."""
MOST_PIECES = 6_000
"""Pieces per label that a dictionary is trained on."""


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    random.Random(0).shuffle(pieces)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces[:MOST_PIECES]).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(pieces)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=1)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


class SizeDifference:
    """(size with the bad dictionary - size with the good one) / length."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = _compressor(good), _compressor(bad)

    def __call__(self, text: str) -> float:
        pieces = _pieces(text)
        saved = sum(len(self.bad.compress(p)) - len(self.good.compress(p)) for p in pieces)
        return saved / max(1, sum(map(len, pieces)))


def _stretched(differences: np.ndarray) -> np.ndarray:
    """Small differences spread out: text that mostly repeats itself hardly
    needs a dictionary, so its kind shows in a few bytes."""
    return np.arcsinh(differences * 500)


def _calibrate(differences: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method."""
    x = np.stack([_stretched(differences), np.ones(len(differences))], axis=1)
    w, ridge = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    @classmethod
    def fit(cls, texts: list[str], labels: list[int]) -> QualityModel:
        """Dictionaries from all texts. The curve is fitted on differences that
        each half of the texts gets from the other half's dictionaries."""
        marks = np.array(labels, float)
        if len(set(labels)) < 2:
            share = marks.mean() if len(marks) else 0.5
            return cls(b"", b"", 0.0, float(np.log((share + 0.01) / (1.01 - share))))
        kinds = lambda picked: [_dictionary([texts[i] for i in picked if labels[i] == kind]) for kind in (1, 0)]
        order = sorted(range(len(texts)), key=lambda i: (labels[i], texts[i]))
        halves, differences = (order[::2], order[1::2]), np.zeros(len(texts))
        for own, other in (halves, halves[::-1]):
            measure = SizeDifference(*kinds(other))
            differences[own] = [measure(texts[i]) for i in own]
        return cls(*kinds(order), *_calibrate(differences, marks))


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on about ``sample_rows`` of the ``labelled`` rows (doc_id, text,
    label 0 or 1). Without both labels, all texts score alike."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("label").isin(0, 1)).select("doc_id", "text", "label")
    sample = sorted((r.text, r.label) for r in bounded_sample(rows, sample_rows).collect())
    return QualityModel.fit([t for t, _ in sample], [k for _, k in sample])


def score(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that the whole text is good. Null counts as empty;
    an empty text has no size difference and gets the curve's middle."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = SizeDifference(model.good, model.bad)
        for texts in batches:
            differences = np.fromiter((measure(t.as_py() or "") for t in texts), float, len(texts))
            yield pa.array(1 / (1 + np.exp(-np.clip(model.slope * _stretched(differences) + model.offset, -30, 30))))

    return run(text)
