from collections import defaultdict

import pytest

from fxledger.llm import lines

SPACES = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least_docs=3, least_chars=20):
    """(doc_id, lines, dropped, kept text) of each row, by dictionary."""
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACES).translate(LOWER)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= least_chars:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        given = (text or "").split("\n")
        kept = [x for x in given if doc_id is None or len(holders[key(x)]) < least_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, len(given), len(given) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def actual(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lines.drop_shared_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept").collect()
    return sorted((tuple(r) for r in got), key=repr)


SHARED = "This line is shared by many documents."
OTHER = "ÉCOLE and Another line, shared as WELL."
ROWS = [
    (1, f"first\n{SHARED}\nlast"),
    (2, f"  {SHARED.upper()}\t\n{OTHER}"),
    (3, f"{SHARED}\n{SHARED}\n\n{OTHER}\r"),
    (4, OTHER.replace("WELL", "well")),
    (5, OTHER.replace("É", "é")),  # only ASCII case is ignored
    (6, None),
    (7, ""),
    (8, "short\nshort"),
    (9, "short"),
    (10, "short"),
    (None, SHARED),
    (3, f"{SHARED}\nanother text under an id used twice"),
    (4, OTHER.replace("WELL", "well")),  # a repeated row
    (11, "\n".join(["only here, but many times over"] * 200)),
    (12, "\n".join(f"line number {i} of a long document" for i in range(300)) + f"\n{OTHER}"),
    (13, "x" * 300_000 + "\n" + SHARED),
]


def test_matches_brute_force(spark):
    assert actual(spark, ROWS) == expected(ROWS)


@pytest.mark.parametrize("frequent", ["1 = 1", "1 = 0", "h1 > 0"])
def test_frequent_lines_are_judged_alike(spark, monkeypatch, frequent):
    """Whether all lines count as frequent, none or some, results agree."""
    monkeypatch.setattr(lines, "_frequent", lambda rows: rows.select("h1").distinct().where(frequent))
    assert actual(spark, ROWS) == expected(ROWS)


def test_late_lines_of_a_long_document(spark):
    """Lines beyond the first 64 lie in later blocks of the bitmap."""
    rows = [(i, "\n".join(f"document {i}, line {k}, its own" for k in range(130)) + f"\n{SHARED}\nend") for i in range(5)]
    assert actual(spark, rows) == expected(rows)


def test_no_documents(spark):
    assert actual(spark, []) == []


@pytest.mark.parametrize("extra", ["keep", "row", "pos"])
def test_cleaned_documents_keep_their_columns(spark, extra):
    docs = spark.createDataFrame([(i, SHARED + "\nmine", 43, "e") for i in range(3)] + [(9, None, None, "e")], f"doc_id long, text string, n_chars long, {extra} string")
    cleaned = lines.without_shared_lines(docs)
    assert cleaned.schema == docs.schema
    got = {r.doc_id: (r.text, r.n_chars, r[extra]) for r in cleaned.collect()}
    assert got == {0: ("mine", 4, "e"), 1: ("mine", 4, "e"), 2: (SHARED + "\nmine", 43, "e"), 9: (None, None, "e")}
