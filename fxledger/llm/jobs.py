"""Jobs over the tables of one folder; each takes ``(spark, root)``.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import decontaminate, language, lines, mixing, nearcopies, passages, pseudonyms, quality, rules, toxicity, urls
from fxledger.llm.text import bounded_sample, fold
from fxledger.operators.joins import bounded_broadcast
from fxledger.sources.tables import read_table

PSEUDONYM_KEY = "change this key"
"""Used where the caller gives no secret. Stand-ins made with it can be undone
by anyone who reads this; pass your own key for real data."""
SITE_RULES = [
    urls.site_rule("allow", "org"),
    urls.site_rule("block", "example.org", "/es/"),
    urls.site_rule("block", "example.org", "/en/1"),
    urls.site_rule("allow", "com", "/fr/"),
    urls.site_rule("block", "com", "/de/"),
]
LANGUAGE_FOLDS = 3
LABEL_FOLDS = 5


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix of all sources."""
    mixed = mixing.mix(read_table(spark, root, "documents"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and group of near-copies."""
    groups = nearcopies.near_copy_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pseudonymised(spark: SparkSession, root: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """All documents with stand-ins for the personal data in them."""
    return pseudonyms.pseudonymise(read_table(spark, root, "documents"), key).select("row.doc_id", "text", "n_replaced")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = read_table(spark, root, "documents").select("doc_id", rules.judge(F.col("text")).alias("judged"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        judged.select("doc_id", *(f"judged.{s}" for s in rules.STATS[:-1]), rules.loses_too_much(F.col("judged")).alias("lost"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("lost"))
        .drop("lost")
    )


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses as shared, and a digest of the rest."""
    cleaned = lines.drop_shared_lines(read_table(spark, root, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    cut = passages.drop_repeats(read_table(spark, root, "documents"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule.

    Site rules come first; ``rule`` names the one that decides. Other pages are
    blocked if their host or path looks like spam.
    """
    judged = urls.judge_urls(read_table(spark, root, "pages"), SITE_RULES + urls.SPAM_HOSTS + urls.SPAM_PATHS)
    named = F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule"))
    return judged.select("row.page_id", "host", "path", named.alias("rule"), F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document; a third of them is held out of learning."""
    docs = read_table(spark, root, "documents")
    held_out = fold("doc_id", LANGUAGE_FOLDS) == 1
    model = language.learn(docs.where(~held_out))
    judged = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language.predict(F.col("text"), model).alias("guess"))
    return judged.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def _labelled(spark: SparkSession, root: str, label: str, each: int | None = None) -> DataFrame:
    """Texts with a label, without the fold that is held out. With ``each``,
    about so many of each label, picked by id first: only their texts leave the
    scan of the documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marks = read_table(spark, root, "labels").where(fold("doc_id", LABEL_FOLDS) != 0).select("doc_id", F.col(label).alias("label")).distinct()
    if each:
        marks = bounded_broadcast(bounded_sample(marks.join(docs.select("doc_id"), "doc_id", "left_semi"), each, "label"))
    return docs.join(marks, "doc_id")


def _scored(spark: SparkSession, root: str, score, least: float) -> DataFrame:
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold("doc_id", LABEL_FOLDS) == 0, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality."""
    model = quality.learn(_labelled(spark, root, "quality"))
    return _scored(spark, root, lambda text: quality.score(text, model), 0.3)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, a row for each passage."""
    return decontaminate.leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic."""
    model = toxicity.learn(_labelled(spark, root, "toxic", toxicity.SAMPLE_ROWS))
    return _scored(spark, root, lambda text: toxicity.score(text, model), 0.5)
