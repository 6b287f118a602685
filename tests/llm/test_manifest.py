import hashlib

import pytest
from pyspark.sql import functions as F

from fxledger.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes: list[str], k: int) -> tuple[str, list[str]]:
    """Root of a tree and the digests beside the path from leaf ``k``."""
    beside = []
    while len(nodes) > 1:
        start = k - k % 16
        beside += [x for i, x in enumerate(nodes[start : start + 16], start) if i != k]
        nodes, k = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], k // 16
    return nodes[0], beside


def expected(rows):
    """(doc_id, leaf, subroot, root, proof) of each row, one tree at a time."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(((r[0] is not None, r[0] or 0, leaf(*r)) for r in rows if r[1] == s)) for s in sources}
    roots = [climb([x[2] for x in trees[s]], 0)[0] for s in sources]
    out = []
    for k, s in enumerate(sources):
        for i, (known, doc_id, own) in enumerate(trees[s]):
            subroot, low = climb([x[2] for x in trees[s]], i)
            root, high = climb(roots, k)
            out.append((doc_id if known else None, own, subroot, root, digest("".join(low + high))))
    return sorted(out, key=repr)


def prove(spark, rows, damaged=()):
    docs = spark.createDataFrame([(*r, r[0] in damaged, "e") for r in rows], "doc_id long, source string, text string, damaged boolean, tree string")
    proven = manifest.prove(docs.withColumns({
        "leaf": manifest.leaf_digest(*(docs[c] for c in FIELDS)),
        "claimed": manifest.leaf_digest(docs["doc_id"], docs["source"], F.when(~docs["damaged"], docs["text"])),
    }))
    return proven.collect()


ROWS = (
    [(i * 7 % 300, "large", f"text {i}") for i in range(300)]
    + [(1000 + i, "é" * (i % 18) + "/1/0", "x" * i) for i in range(60)]
    + [(2000, "alone", "a"), (2001, "", ""), (2002, None, None), (2003, None, "a long text " * 20_000)]
    + [(None, "large", "no id"), (None, "large", None), (5, "large", "an id used twice"), (2000, "alone too", "a"), (2000, "alone too", "a")]
)


@pytest.mark.parametrize("rows", [ROWS, ROWS[:17], ROWS[:16], ROWS[:1], [(1, None, None)], []], ids=len)
def test_matches_a_tree_built_in_memory(spark, rows):
    got = prove(spark, rows)
    assert sorted((tuple(r)[:5] for r in got), key=repr) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_damaged_documents_do_not_lead_to_the_root(spark):
    damaged = {0, 5, 1000, 1059, 2001, 2003}
    got = prove(spark, ROWS, damaged)
    assert {r.doc_id for r in got if not r.verified} == damaged
    assert sorted((tuple(r)[:5] for r in got), key=repr) == expected(ROWS)


def test_a_damaged_document_folds_as_if_it_were_part_of_the_tree(spark):
    rows = [(i, "s", f"{i}") for i in range(40)]
    damaged = [(3, "s", None) if r[0] == 3 else r for r in rows]
    got = {r.doc_id: r for r in prove(spark, rows, {3})}
    assert got[3].folded_root == expected(damaged)[0][3] != got[3].root


def test_a_document_without_a_digest_leads_nowhere(spark):
    docs = [(i, "s" if i else "alone", digest(str(i)), digest(str(i)) if i % 7 else None) for i in range(20)]
    got = {r.doc_id: r for r in manifest.prove(spark.createDataFrame(docs, "doc_id long, source string, leaf string, claimed string")).collect()}
    assert {i for i, r in got.items() if r.verified is None and r.folded_root is None} == {0, 7, 14}
    assert sum(bool(r.verified) for r in got.values()) == 17


def test_a_leaf_without_a_digest_leaves_no_root(spark):
    docs = [(i, "s" if i else "alone", digest(str(i)) if i != 9 else None, digest(str(i))) for i in range(20)]
    got = {r.doc_id: r for r in manifest.prove(spark.createDataFrame(docs, "doc_id long, source string, leaf string, claimed string")).collect()}
    assert all(r.root is None and r.verified is None for r in got.values())
    assert {i for i, r in got.items() if r.subroot} == {0}


def test_documents_stay_out_of_the_recursive_query(spark, monkeypatch):
    climbed = []
    monkeypatch.setattr(manifest, "_climb", lambda nodes, climb=manifest._climb: climbed.append(climb(nodes)) or climbed[0])
    prove(spark, ROWS)
    (paths,) = climbed
    assert 0 < 5 * paths.count() < len(ROWS)
    assert not {"documents", "folded"} & set(paths.columns)
