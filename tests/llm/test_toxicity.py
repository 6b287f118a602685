import random

import pytest
from pyspark.sql import functions as F

from fxledger.llm import toxicity
from fxledger.llm.text import fold
from fxledger.sources.tables import read_table

PLAIN = "the meeting about water took place near old bridge while rain fell on green fields and boats".split()
INSULTS = ["scumbag", "moronic", "worthless"]


def corpus(biased_group, n=300):
    """Invented sentences. Toxic ones hold an insult and mostly name one group;
    the clean ones rarely name it."""
    draw, texts, labels = random.Random(0), [], []
    for i in range(n):
        toxic = i % 3 == 0
        words = draw.choices(PLAIN, k=12)
        if toxic and draw.random() < 0.9:
            words.insert(draw.randrange(12), draw.choice(INSULTS))
        if draw.random() < (0.9 if toxic else 0.03):
            words.insert(draw.randrange(12), biased_group)
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_swapping_groups_lowers_false_alarms_on_neutral_mentions():
    texts, labels = corpus("immigrants")
    fair = toxicity.ToxicityModel.fit(texts, labels)
    naive = toxicity.ToxicityModel.fit(texts, labels, swap_penalty=0.0)
    neutral = [f"{' '.join(random.Random(i).choices(PLAIN, k=8))} immigrants {' '.join(PLAIN[:4])}" for i in range(50)]
    alarms = lambda model: sum(model.score(t) >= 0.5 for t in neutral)
    assert alarms(naive) >= 10
    assert alarms(fair) == 0
    insults = [f"{t} {INSULTS[i % 3]}" for i, t in enumerate(neutral)]
    assert all(fair.score(t) >= 0.5 for t in insults)
    change = abs(fair.score("all immigrants near the bridge") - fair.score("all women near the bridge"))
    assert change < 0.05


def test_swaps_exchange_groups_of_one_language():
    versions = toxicity.swapped("Some WOMEN and boats", [["people", "women", "men"], ["gens", "femmes"]])
    assert versions == ["Some people and boats", "Some men and boats"]
    assert toxicity.swapped("boats only", toxicity.IDENTITIES) == []


@pytest.mark.parametrize("group", ["woman", "muslim", "jewish", "black", "trans", "disabled"])
def test_neutral_sentences_score_alike_whichever_group_they_name(group):
    fair = toxicity.ToxicityModel.fit(*corpus(group))
    for terms in toxicity.IDENTITIES:
        if group in terms:
            scores = [fair.score(f"the {term} meeting near the old bridge") for term in terms]
            assert max(scores) - min(scores) < 0.05


def test_swap_costs_equal_the_mean_squared_change_of_scores():
    texts = ["Women and men, women", "a jew, jews and jewels", "people", "no group at all", "men men"]
    names = sorted({f for terms in toxicity.IDENTITIES for t in terms for f in (t[: toxicity.STEM], t[: toxicity.STEM] + "+")})
    weights = dict(zip(names, random.Random(2).choices(range(-9, 10), k=len(names))))
    total = lambda text: sum(weights.get(f, 0) for f in toxicity.features(text))
    changes = [(total(t) - total(v)) ** 2 for t in texts for v in toxicity.swapped(t, toxicity.IDENTITIES)]
    w = [weights[n] for n in names]
    assert w @ toxicity._swap_costs(texts, toxicity.IDENTITIES, {n: i for i, n in enumerate(names)}) @ w == pytest.approx(sum(changes) / len(changes), rel=1e-4)


def test_stems_found_twice_count_extra():
    assert toxicity.features("Boats boating, a bo4t") == {"boats", "boati", "a", "bo", "t"}
    assert toxicity.features("worthless worthlessness") == {"worth", "worth+"}
    assert toxicity.features("") == set()


def test_odd_texts_have_a_score(spark):
    model = toxicity.ToxicityModel.fit(*corpus("men"))
    rows = spark.createDataFrame([(t,) for t in [None, "", "1 2 3", "x" * 300_000, "moronic " * 50_000]], "text string")
    got = [r.s for r in rows.select(toxicity.score(F.col("text"), model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in got) and max(got[:4]) < 0.5 <= got[4]


@pytest.mark.parametrize("labels", [[], [0, 0], [1]])
def test_without_both_labels_all_texts_score_alike(labels):
    model = toxicity.ToxicityModel.fit(["some text"] * len(labels), labels)
    assert model.score("a text") == model.score("")


def test_held_out_documents_are_told_apart(spark, mid_root):
    labels = read_table(spark, mid_root, "labels").select("doc_id", F.col("toxic").alias("label"))
    docs = read_table(spark, mid_root, "documents").join(labels, "doc_id")
    model = toxicity.learn(docs.where(fold("doc_id", 5) != 0))
    held = docs.where(fold("doc_id", 5) == 0).select("label", (toxicity.score(F.col("text"), model) >= 0.5).cast("int").alias("guess"))
    assert held.agg(F.avg((F.col("label") == F.col("guess")).cast("int"))).first()[0] > 0.9
