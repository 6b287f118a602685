import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxledger.llm import language
from fxledger.llm.text import fold
from fxledger.sources.tables import read_table

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ber", "eit"], "cc": ["oux", "eau", "ille", "que"]}


def sentence(lang: str, words: int, seed: int) -> str:
    """Invented words of one invented language."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, sentence(lang, 60, i), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    rows += [(100, None, "aa"), (101, "kalo", None), (102, "", "bb"), (103, "123 ...", "cc")]
    return language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def guess(spark, model, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [tuple(r.g) for r in rows.select("doc_id", language.predict(F.col("text"), model).alias("g")).orderBy("doc_id").collect()]


def test_unseen_texts_get_their_language(spark, model):
    texts = [sentence(lang, 12, 1000 + i) for i, lang in enumerate(["aa", "bb", "cc"] * 5)]
    assert [lang for lang, _ in guess(spark, model, texts)] == ["aa", "bb", "cc"] * 5


def test_texts_without_letters_are_undetermined(spark, model):
    assert guess(spark, model, [None, "", "12 !? \n 7"]) == [("und", 0.0)] * 3


def test_odd_texts_have_a_language_and_a_score(spark, model):
    long = sentence("bb", 40_000, 5)
    (lang, score), (_, single), (_, foreign) = guess(spark, model, [long, "k", "зждшщ зждшщ зждшщ"])
    assert lang == "bb" and score > 0.9
    assert 0 <= single <= 1 and foreign < 0.1


def test_pieces_of_a_text_give_the_grams_of_the_whole(monkeypatch):
    text = sentence("cc", 200, 1)
    whole = np.concatenate(list(language._grams(text)))
    monkeypatch.setattr(language, "PIECE", 37)
    assert (np.concatenate(list(language._grams(text))) == whole).all()


def test_false_positives_are_the_chance_that_all_slots_are_set():
    grams = np.random.default_rng(0).integers(0, 2**64, 4000, dtype=np.uint64)
    filled = language.LanguageFilter.of({"aa": grams, "bb": grams[:10]})
    fresh = np.random.default_rng(1).integers(0, 2**64, 200_000, dtype=np.uint64)
    first, second = language._slots(fresh)
    measured = ((filled.planes[0][first] & filled.planes[0][second]) & 1).mean()
    assert filled.false_positives()[0] == pytest.approx(measured, abs=0.002)


def test_more_than_eight_languages_share_one_filter():
    grams = np.random.default_rng(0).integers(0, 2**64, (20, 50), dtype=np.uint64)
    filled = language.LanguageFilter.of({f"l{i:02}": grams[i] for i in range(20)})
    assert filled.planes.shape[0] == 3
    for i in range(20):
        first, second = language._slots(grams[i])
        plane = filled.planes[i // 8]
        assert ((plane[first] & plane[second]) >> np.uint8(i % 8) & 1).all()


def test_nothing_to_learn_from_gives_undetermined(spark):
    empty = language.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert guess(spark, empty, ["kalo"]) == [("und", 0.0)]


def test_keeping_known_languages_keeps_columns_and_clean_texts(spark, model):
    rows = [(1, sentence("aa", 9, 3), "x"), (2, None, "y"), (3, "...", "z"), (4, "зждшщ зждшщ зждшщ", "u"), (5, sentence("bb", 9, 4), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, guess string")
    kept = language.keep_known(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]


def test_held_out_documents_get_their_language(spark, mid_root):
    docs = read_table(spark, mid_root, "documents")
    model = language.learn(docs.where(fold("doc_id", 3) != 1))
    held = docs.where((fold("doc_id", 3) == 1) & F.col("lang").isNotNull())
    right = held.select((language.predict(F.col("text"), model)["lang"] == F.col("lang")).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.97
