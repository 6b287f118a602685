import random

import pytest
from pyspark.sql import functions as F

from fxledger.llm import mixing


def filled(weights, sizes, budget, most):
    """Targets by raising one water level until the budget is used."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(most * s, w * level) for w, s in zip(weights, sizes)) < budget:
            low = level
        else:
            high = level
    return [min(most * s, w * high) for w, s in zip(weights, sizes)]


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0, 1.5, 1.99, 2.0, 5.0])
def test_targets_match_a_searched_water_level(spark, share):
    draw = random.Random(1)
    rows = [(f"s{i}", float(draw.choice([1, 2, 3, 50])), draw.choice([0, 3, 100, 9000])) for i in range(40)]
    budget = share * sum(s for *_, s in rows)
    got = {r.source: r.target for r in mixing.water_fill(spark.createDataFrame(rows, "source string, weight double, source_size long"), budget, 2.0).collect()}
    want = filled([w for _, w, _ in rows], [s for *_, s in rows], budget, 2.0)
    assert [got[s] for s, *_ in rows] == pytest.approx(want, abs=1e-3)


def best_possible(sizes, target):
    """How close whole documents get to a target, if each is taken equally often
    or once more. Bit n of ``sums`` tells whether some of them have n words."""
    sums = 1
    for size in sizes:
        sums |= sums << size
    part = target % sum(sizes) if sum(sizes) else 0
    return min(abs(n - part) for n in range(sum(sizes) + 1) if sums >> n & 1)


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.randint(0, 60)), draw.choice(["big"] * 6 + ["a", "b", "ä", "Z", None])) for i in range(900)]
    return rows + [(None, "no id here", "a"), (5, None, "b"), (6, " \t\n", "b"), (7, "repeated row", "b"), (7, "repeated row", "b"), (8, "", "silent"), (9, "w " * 30_000, "big")]


def test_sources_reach_their_targets_within_the_limit(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string, source string")
    rows = mixing.mix(docs).select("row.source", "row.text", "size", "source_size", "target", "repeats").collect()
    assert len(rows) == len(documents)
    assert all(r.size == len((r.text or "").split()) and 0 <= r.repeats <= 2 for r in rows)
    order = sorted({s for *_, s in documents if s is not None}) + [None]
    sizes = [sum(r.size for r in rows if r.source == s) for s in order]
    targets = filled([(3, 1, 2)[i % 3] for i in range(len(order))], sizes, 1.5 * sum(sizes), 2.0)
    for source, size, target in zip(order, sizes, targets):
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target, rel=1e-6)
        smallest = min((r.size for r in own if r.size), default=0)
        off = abs(sum(r.size * r.repeats for r in own) - target)
        assert off <= best_possible([r.size for r in own], target) + max(0.02 * target, smallest)


def test_reruns_agree_and_seeds_differ(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string, source string")
    taken = lambda seed: sorted((str(r.doc_id), r.repeats) for r in mixing.mix(docs.repartition(3 + seed), seed=seed).select("row.doc_id", "repeats").collect())
    assert taken(0) == taken(0)
    assert taken(0) != taken(1)


def test_documents_appear_as_often_as_they_are_taken(spark):
    rows = [(i, "one two three", "a", i) for i in range(10)] + [(10 + i, "one two three", "b", i) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixed = mixing.mixed_documents(docs, weights=weights, share=1.5)
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {"a": 15, "b": 15}
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
