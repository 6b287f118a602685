"""What the text operators share: words, row keys, folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
"""The characters that separate words. ``bytes.split()`` splits at exactly these."""


def row_key(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """Two columns, never null, that tell documents apart even when ids are
    missing or used twice. Only rows equal in id and text share them."""
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("_id"),
        F.xxhash64(F.col(doc_id).isNull(), F.col(text).isNull(), F.col(text)).alias("_text"),
    ]


def lower_ascii(value: Column) -> Column:
    """A-Z in lower case. ``lower`` does just this for pure ASCII, and faster."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(value) == F.length(value), F.lower(value)).otherwise(F.translate(value, upper, upper.lower()))


def fold(column: str, folds: int) -> Column:
    """Fold number of an id: the CRC-32 of its decimal text, modulo ``folds``;
    null for a missing id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, most: int, label: str | None = None) -> DataFrame:
    """About ``most`` rows, or about ``most`` of each label; all where there
    are fewer.

    Rows are picked by a hash of their id, so a rerun picks the same ones. A
    label has few values; one count for each comes to the driver.
    """
    share = F.lit(0.0)
    for *value, size in (rows.groupBy(label) if label else rows.groupBy()).count().collect():
        share = F.when(F.col(label) == F.lit(*value), most / size).otherwise(share) if label else F.lit(most / max(size, 1))
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < share)
