"""Turns raw documents into a training mix, one stage after the other.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
stored before the next stage reads it. ``root`` is the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.llm import decontaminate, language, lines, mixing, nearcopies
from fxledger.session import fresh_folder
from fxledger.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in one of the languages that the corpus labels."""
    return language.keep_known(docs, language.learn(docs))


def unshared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that at least three of them share."""
    return lines.without_shared_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies."""
    return nearcopies.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.without_leaks(docs, read_table(spark, root, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("known languages", known_languages),
    ("shared lines", unshared_lines),
    ("near-copies", one_of_each),
    ("benchmark passages", without_benchmark),
    ("mix of sources", training_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        folder = fresh_folder(spark, f"corpus-{number}")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
