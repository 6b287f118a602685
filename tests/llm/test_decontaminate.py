import random
import re
from collections import Counter

import numpy as np
import pytest

from fxledger.llm import decontaminate


def words(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


ITEMS = [(i, " ".join(words(15 + 3 * i, i))) for i in range(15)] + [(90, "too short"), (91, None), (92, ""), (None, "no id at all")]


def windows(text, items, least=0.8):
    """Items whose best window shares ``least`` of the shingles, by trying all windows."""
    found = {}
    plain = lambda t: re.findall(r"\w+", (t or "").lower())
    shingles = lambda w: Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
    here = plain(text)
    for item, passage in items:
        there = plain(passage)
        if item is None or not there or not here:
            continue
        for start in range(max(1, len(here) - len(there) + 1)):
            a, b = shingles(here[start : start + len(there)]), shingles(there)
            alike = (a & b).total() / (a | b).total()
            if alike >= least and alike > found.get(item, 0):
                found[item] = alike
    return found


@pytest.fixture(scope="module")
def documents():
    rows = [(i, " ".join(words(200, 100 + i))) for i in range(10)]
    for i in range(15):
        passage = ITEMS[i][1].split()
        around = words(120, 200 + i)
        rows.append((20 + i, " ".join(around[:60] + passage + around[60:])))
        rows.append((40 + i, " ".join(passage[1:] + ["edge"] + around)))
        rows.append((60 + i, " ".join(around + passage[: len(passage) // 2])))
        rows.append((80 + i, ", ".join(passage).upper() + "!"))
        middle = len(passage) // 2
        rows.append((100 + i, " ".join(around[:9] + passage[:middle] + ["other"] + passage[middle + 1 :] + around[9:])))
    rows += [(200, None), (201, ""), (202, "it is too short, isn't it"), (203, "too"), (None, ITEMS[3][1]), (21, ITEMS[2][1])]
    return rows + [(204, " ".join(words(60_000, 1007) + ITEMS[4][1].split() + words(60_000, 1008) + ITEMS[4][1].split()))]


def test_finds_what_trying_all_windows_finds(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = sorted((str(r.doc_id), r.item_id, round(r.similarity, 9)) for r in decontaminate.leaks(docs, items).collect())
    small = [d for d in documents if d[0] != 204]
    want = [(str(i), item, round(alike, 9)) for i, text in small for item, alike in windows(text, ITEMS).items()]
    assert got == sorted([*want, ("204", 4, 1.0)])


def test_many_items_are_searched_in_passes(spark, documents, monkeypatch):
    docs = spark.createDataFrame(documents[:60], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    once = sorted(map(tuple, decontaminate.leaks(docs, items).collect()))
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 5)
    assert sorted(map(tuple, decontaminate.leaks(docs, items).collect())) == once


def test_index_finds_all_fingerprints_within_the_radius():
    draw = np.random.default_rng(0)
    stored = draw.integers(0, 2**64, 300, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, n % 25, replace=False)) for n in range(300)], np.uint64)
    queries = stored ^ flips
    query, item = decontaminate.HammingIndex(stored, 16).within(queries)
    near = np.bitwise_count(queries[:, None] ^ stored) <= 16
    assert sorted(zip(query, item)) == sorted(zip(*np.nonzero(near)))


def test_clean_documents_stay_with_their_columns(spark, documents):
    rows = [(i, text, "e") for i, text in documents]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    kept = decontaminate.without_leaks(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert kept.columns == docs.columns
    clean = sorted(str(i) for i, text, _ in rows if i != 204 and not windows(text, ITEMS))
    assert sorted(str(r.doc_id) for r in kept.collect()) == clean


def test_passages_that_share_an_id_or_have_none_are_all_found(spark):
    texts = [" ".join(words(20 + n % 2, 300 + n)) for n in range(6)]
    items = spark.createDataFrame(list(zip([0, 0, 0, 1, None, None], texts)), "item_id long, text string")
    rows = [(n, " ".join(words(30, 400 + n)) + " " + text) for n, text in enumerate(texts)] + [(6, " ".join(texts)), (7, " ".join(words(60, 500)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.item_id, r.first_word) for r in decontaminate.leaks(docs, items).collect()]
    want = [(n, item, 30) for n, item in enumerate([0, 0, 0, 1, None, None])]
    want += [(6, item, first) for item, first in zip([0, 0, 0, 1, None, None], [0, 20, 41, 61, 82, 102])]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert [r.doc_id for r in decontaminate.without_leaks(docs, items).collect()] == [7]


def test_empty_tables(spark, documents):
    docs = spark.createDataFrame(documents[:5], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.leaks(docs.limit(0), items).count() == 0
    assert decontaminate.without_leaks(docs, items.limit(0)).count() == 5
