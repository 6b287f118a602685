"""Removing lines that several documents share.

Lines travel as 128-bit hashes. They are range-partitioned by hash and sorted
by document and position within it, so each task streams over its lines and
sees where a line occurs first. What comes back is a bitmap per document of
the lines to keep, and only then are texts touched.

A line that very many documents share would fill one task. Lines so frequent
are found first and judged from combined counts instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.text import SPACES, lower_ascii, row_key
from fxledger.session import cut_lineage

WORD_BITS = 64
KEY = ["_id", "_text"]
LINE = ["h1", "h2"]


def _split(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _line_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """A row for each line long enough to count, with the document's row key."""
    lines = docs.where("doc_id is not null").select(*row_key(), "doc_id", F.posexplode(_split("text")).alias("pos", "line"))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(SPACES))).where(F.length("line") >= least_chars)
    key = trimmed.withColumn("line", lower_ascii(F.col("line")))
    return key.select(*KEY, "doc_id", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))


def _frequent(lines: DataFrame) -> DataFrame:
    """Lines that alone would make a task larger than the average one. There
    are no more of them than tasks, so they fit a broadcast."""
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(2, -(-lines.count() // tasks))
    return lines.groupBy("h1").count().where(F.col("count") >= most).select("h1")


def _repeats_of_frequent(lines: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Lines to drop among the frequent ones, and the remaining lines."""
    frequent = F.broadcast(cut_lineage(_frequent(lines)))
    spread = lines.join(frequent, "h1", "left_semi").groupBy(LINE).agg(F.max("doc_id").alias("keeper"), F.countDistinct("doc_id").alias("docs"))
    shared = F.broadcast(spread.where(F.col("docs") >= least_docs))
    return lines.join(shared, LINE).where("doc_id != keeper").select(*KEY, "pos"), lines.join(frequent, "h1", "left_anti")


def shared_line_bitmaps(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """Which lines each document keeps, for documents that lose any.

    Lines are compared without outer white space and ASCII case. A line of at
    least ``least_chars`` characters found under at least ``least_docs``
    different doc_ids stays only in the largest of them. Rows without a doc_id
    take no part.

    Returns the row key and ``keep``, a map from block number to 64 bits, the
    lowest for the block's first line. Blocks that keep every line are absent.
    """
    lines = cut_lineage(_line_hashes(docs, least_chars))
    repeats, rest = _repeats_of_frequent(lines, least_docs)
    last_first = Window.partitionBy(LINE).orderBy(F.desc("doc_id"), "pos")
    seen = rest.repartitionByRange(*LINE).withColumn("first", ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(last_first)))
    so_far = last_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = seen.withColumn("nth_doc", F.sum(F.col("first").cast("int")).over(so_far))
    seen = seen.withColumn("docs", F.max("nth_doc").over(Window.partitionBy(LINE)))
    dropped = repeats.union(seen.where((F.col("nth_doc") > 1) & (F.col("docs") >= least_docs)).select(*KEY, "pos"))
    bit = F.expr(f"shiftleft(1L, pos % {WORD_BITS})")
    blocks = dropped.groupBy(*KEY, F.floor(F.col("pos") / WORD_BITS).cast("int").alias("block")).agg(F.bit_or(bit).alias("gone"))
    return blocks.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("block", F.bitwise_not("gone")))).alias("keep"))


def drop_shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """``row`` (the document as it came), ``n_lines``, ``n_dropped`` and
    ``kept``, the text without the lines that ``shared_line_bitmaps`` drops.

    A null or empty text has one empty line, which stays.
    """
    bitmaps = shared_line_bitmaps(docs, least_docs, least_chars)
    rows = docs.select(F.struct("*").alias("row"), *row_key()).join(bitmaps, KEY, "left")

    def stays(_, pos: Column) -> Column:
        block = F.col("keep")[F.floor(pos / WORD_BITS).cast("int")]
        return block.isNull() | (F.getbit(block, pos % WORD_BITS) == 1)

    lines = _split("row.text")
    kept = F.when(F.col("keep").isNull(), lines).otherwise(F.filter(lines, stays))
    return rows.select("row", F.size(lines).cast("long").alias("n_lines"), kept.alias("lines")).select(
        "row", "n_lines", (F.col("n_lines") - F.size("lines")).alias("n_dropped"), F.array_join("lines", "\n").alias("kept")
    )


def without_shared_lines(docs: DataFrame, least_docs: int = 3, least_chars: int = 20) -> DataFrame:
    """The documents with shared lines taken out of ``text``. A column
    ``n_chars`` follows the text; a null text stays null."""
    cleaned = drop_shared_lines(docs, least_docs, least_chars)
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("kept"))}
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_dropped") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType))
        new["n_chars"] = F.coalesce(changed, F.col("row.n_chars"))
    return cleaned.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
