"""Mixing sources to target weights, without repeating any source too often."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.llm.text import SPACES
from fxledger.session import cut_lineage

BINS = 4_096
"""Each source's documents fall into this many bins by a seeded hash; a part
of an epoch takes the first bins."""


def word_count(text: str) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    trimmed = F.btrim(F.col(text), F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[ \\t-\\r]+"))).otherwise(0).cast("long")


def water_fill(sources: DataFrame, budget: float, most_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (weight, source_size): shares of
    ``budget`` in proportion to weight, none above ``most_epochs`` sizes.

    Sources whose share is too large are clamped, and what they leave is shared
    among the others by weight, until no share is too large. If the budget
    exceeds what all sources may give, all are clamped. One number per round
    comes to the driver.
    """
    sources = cut_lineage(sources.withColumn("most", F.col("source_size") * F.lit(float(most_epochs))))
    level, open_before = 0.0, -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        left, weight, still_open = sources.agg(
            F.lit(float(budget)) - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight"))),
            F.count(F.when(~full, F.lit(1))),
        ).first()
        if still_open in (0, open_before) or not weight:
            break
        level, open_before = max(left, 0.0) / weight, still_open
    return sources.withColumn("target", F.least("most", F.col("weight") * F.lit(level))).drop("most")


@F.arrow_udf(T.ArrayType(T.BooleanType()))
def _fill(sizes: pa.Array, parts: pa.Array) -> pa.Array:
    """For each bin of a source, whether it is among those taken to reach ``part``.

    Bins are taken in order wherever they still fit. The smallest one left is
    added if that comes closer.
    """
    plans = []
    for bins, part in zip(sizes.to_pylist(), parts.to_pylist()):
        again, missing = [False] * BINS, part
        for b in bins:
            if 0 < b["size"] <= missing:
                again[b["bin"]] = True
                missing -= b["size"]
        size, number = min(((b["size"], b["bin"]) for b in bins if b["size"] and not again[b["bin"]]), default=(0, 0))
        if size and size - missing < missing:
            again[number] = True
        plans.append(again)
    return pa.array(plans, pa.list_(pa.bool_()))


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """How often each source is taken: source, source_size, target, ``whole``
    epochs for all of its documents, and ``again``, which says for each bin
    whether its documents are taken once more.

    ``sizes`` has source, size and bin; ``weights`` has source and weight.
    """
    binned = sizes.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    sources = cut_lineage(binned.groupBy("source").agg(F.sum("size").alias("source_size"), F.array_sort(F.collect_list(F.struct("bin", "size"))).alias("sizes")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    weights = weights.withColumnRenamed("source", "_source")
    weighted = sources.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = water_fill(weighted, share * total, most_epochs).withColumn("whole", F.floor(epochs))
    part = F.col("target") - F.col("whole") * F.col("source_size")
    return plan.select("source", "source_size", "target", "whole", _fill(F.col("sizes"), part.cast("double")).alias("again"))


def mix(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5, most_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Each document as ``row``, with ``size`` in words, its source's
    ``source_size`` and ``target``, and ``repeats``: how often the mix takes it.

    Within a source each document is taken equally often or once more. So a source
    may miss its target where one document holds most of its words.

    The mix holds ``share`` times all words. ``weights`` (source, weight) says
    how sources share it; without it, sources in code point order, null last,
    weigh 3, 1, 2, repeating. Reruns with the same ``seed`` agree. Documents
    equal in id and text are taken equally often.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(BINS)).cast("int")
    sizes = docs.select("source", word_count("text").alias("size"), draw.alias("bin"))
    if weights is None:
        place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))  # one row per source
        weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (place - 1) % 3 + 1).alias("weight"))
    plan = cut_lineage(plan_mix(sizes, weights, share, most_epochs)).withColumnRenamed("source", "_source")
    rows = docs.select(F.struct("*").alias("row"), word_count("text").alias("size"), draw.alias("bin"))
    once_more = F.element_at("again", F.col("bin") + 1)
    return rows.join(plan, F.col("row.source").eqNullSafe(F.col("_source"))).select(
        "row", "size", "source_size", "target", (F.col("whole") + once_more.cast("int")).alias("repeats")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document once for every time it is taken. The
    settings are those of ``mix``."""
    taken = mix(docs, **settings)
    return taken.select("row", F.explode(F.expr("array_repeat(1, cast(repeats as int))"))).select("row.*")
