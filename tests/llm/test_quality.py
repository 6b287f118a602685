import random

import pytest
from pyspark.sql import functions as F

from fxledger.llm import quality
from fxledger.llm.text import fold
from fxledger.sources.tables import read_table

GOOD = ["ferry", "harbour", "council", "agreed", "winter", "because", "carried", "letter", "northern", "although"]
BAD = ["buy", "cheap", "click", "deal", "now", "free", "$$$", "win", "offer", "!!!"]


def text(words, n, seed):
    """Invented good or bad text."""
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def model():
    texts = [text(GOOD, 80, i) for i in range(60)] + [text(BAD, 80, i) for i in range(60)]
    return quality.QualityModel.fit(texts, [1] * 60 + [0] * 60)


def scores(spark, model, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [r.s for r in rows.select("doc_id", quality.score(F.col("text"), model).alias("s")).orderBy("doc_id").collect()]


def test_unseen_texts_are_told_apart(spark, model):
    assert min(scores(spark, model, [text(GOOD, n, 900 + n) for n in (20, 80, 900)])) > 0.8
    assert max(scores(spark, model, [text(BAD, n, 900 + n) for n in (20, 80, 900)])) < 0.2


def test_the_end_of_a_long_text_counts(spark, model):
    half, whole = scores(spark, model, [text(GOOD, 400, 1) + text(BAD, 4_000, 2), text(GOOD, 4_400, 1)])
    assert half < 0.2 < 0.8 < whole


def test_odd_texts_have_a_score(spark, model):
    assert all(0 <= s <= 1 for s in scores(spark, model, [None, "", " ", "é", "\n" * 10, "x" * 500_000]))


@pytest.mark.parametrize("labels", [[], [1, 1], [0]])
def test_without_both_labels_all_texts_score_alike(spark, labels):
    model = quality.QualityModel.fit(["some text"] * len(labels), labels)
    assert len(set(scores(spark, model, ["a text", "", None]))) == 1


def test_held_out_documents_are_told_apart(spark, mid_root):
    labels = read_table(spark, mid_root, "labels").select("doc_id", F.col("quality").alias("label"))
    docs = read_table(spark, mid_root, "documents").join(labels, "doc_id")
    model = quality.learn(docs.where(fold("doc_id", 5) != 0))
    held = docs.where(fold("doc_id", 5) == 0).select("label", (quality.score(F.col("text"), model) >= 0.3).cast("int").alias("guess"))
    assert held.agg(F.avg((F.col("label") == F.col("guess")).cast("int"))).first()[0] > 0.9
