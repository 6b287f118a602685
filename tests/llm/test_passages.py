import random
from collections import Counter

import pytest

from fxledger.llm import passages


def expected(rows, window):
    """(doc_id, bytes, removed, runs, kept) by counting every passage."""
    texts = [(t or "").encode() for _, t in rows]
    counts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), text in zip(rows, texts):
        gone = [False] * len(text)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = sum(g and not before for before, g in zip([False, *gone], gone))
        out.append((doc_id, len(text), sum(gone), runs, kept))
    return sorted(out, key=repr)


def actual(spark, rows, window):
    docs = spark.createDataFrame([(*r, "e") for r in rows], "doc_id long, text string, head string")
    got = passages.drop_repeats(docs, window).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    return sorted(((*r[:4], bytes(r.kept)) for r in got), key=repr)


def made_up(seed: int, count: int) -> list[tuple]:
    """Random texts that copy stretches of each other, some one character off."""
    draw = random.Random(seed)
    texts: list[str] = []
    for _ in range(count):
        text = ""
        while len(text) < draw.choice([0, 30, 300, 900]):
            if texts and draw.random() < 0.5:
                source = draw.choice(texts)
                start = draw.randrange(len(source) + 1)
                text += source[start : start + draw.randint(1, 150)]
            else:
                text += "".join(draw.choices("abcé \n", k=draw.randint(1, 120)))
        texts.append(text)
    return list(enumerate(texts))


PASSAGE = "".join(random.Random(9).choices("abcdefgh ", k=500))
ODD = [
    (1, None), (2, ""), (3, "short"), (None, PASSAGE), (None, None),
    (4, "x" * 3_000), (5, "ab" * 700 + "c"), (6, PASSAGE[:400]), (7, PASSAGE[1:400] + "!"),
    (8, f"before {PASSAGE[50:480]} after"), (8, "an id used twice"), (9, PASSAGE + PASSAGE), (10, PASSAGE[:399]),
    (11, "a row given twice " + PASSAGE[::-1]), (11, "a row given twice " + PASSAGE[::-1]),
]


@pytest.mark.parametrize(("rows", "window"), [(made_up(1, 120), 40), (made_up(2, 60), 101), (ODD, 400), ([(1, PASSAGE)], 400), ([], 400)], ids=["many", "odd length", "odd rows", "one", "none"])
def test_matches_counting_every_passage(spark, rows, window):
    assert actual(spark, rows, window) == expected(rows, window)


def test_passages_across_blocks_of_a_long_text(spark, monkeypatch):
    """Blocks cut stretches short; no repeated passage gets lost by that."""
    monkeypatch.setattr(passages, "BLOCK", 64)
    rows = made_up(3, 60)
    found = passages._Extracts(40)
    for _, text in rows:
        data = text.encode()
        starts = [s for a, b, p in found.stretches(data) for s in range(a, b + 1)]
        assert starts == list(range(max(0, len(data) - 39)))
        assert all(b <= p <= a + 20 for a, b, p in found.stretches(data))
