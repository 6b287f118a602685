import random
from collections import Counter

import pytest

from fxledger.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(vocab: dict[str, int]):
    forms, near_count = {}, {}
    for word, n in vocab.items():
        near = [w for w in vocab if one_edit_apart(word, w)]
        near_count[word] = len(near)
        best = min(near, key=lambda w: (-vocab[w], w), default=None)
        forms[word] = best if best and vocab[best] >= 2 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((w, f or "", root(w), vocab[w], near_count[w], vocab[f] if f else 0) for w, f in forms.items())


def actual(spark, vocab: dict[str, int]):
    rows = spelling.variants(spark.createDataFrame(list(vocab.items()), "word string, n long")).collect()
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows)


def made_up(seed: int, count: int) -> dict[str, int]:
    """Random words of few letters, so that many are near each other."""
    draw = random.Random(seed)
    found = {"".join(draw.choices("abcéÿ", k=draw.randint(1, 7))) for _ in range(count)}
    return {w: draw.choice([1, 2, 3, 5, 12, 30, 70, 200]) for w in sorted(found)}


@pytest.mark.parametrize("vocab", [made_up(1, 700), {"letters": 9, "leters": 4, "lettters": 4}, {"a" * 5_000: 3, "a" * 4_999: 9}, {}], ids=len)
def test_matches_brute_force(spark, vocab):
    assert actual(spark, vocab) == expected(vocab)


def test_full_filters_only_cost_time(spark, monkeypatch):
    """With filters far too small, the exact join still finds just the near words."""
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 8)
    vocab = made_up(2, 300)
    assert actual(spark, vocab) == expected(vocab)


def test_forms_are_followed_to_the_last(spark):
    chain = {"stone" + "s" * k: 3 * 2**k for k in range(12)}
    assert {r[2] for r in actual(spark, chain)} == {"stone" + "s" * 11}


def test_words_of_texts(spark):
    texts = [("Über-große STRASSE, naïve×2 x_y",), ("",), (None,), ("123 ő",), ("word " * 50_000,)]
    docs = spark.createDataFrame(texts, "text string")
    found = spelling.words(docs)
    counts = Counter(r.word for r in found.collect())
    assert counts == {"Über": 1, "große": 1, "strasse": 1, "naïve×": 1, "x": 1, "y": 1, "word": 50_000}
    vocab = spelling.vocabulary(found.union(found.where("word = 'große'")), least_chars=5, least_count=2)
    assert [tuple(r) for r in vocab.collect()] == [("große", 2)]
