import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fxledger.llm import nearcopies


def simhash(text):
    """The fingerprint by its definition, bit by bit."""
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, radius):
    """The smallest value that each value is connected to."""
    values = sorted(set(values))
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {v: find(v) for v in values}


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def words(n, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def documents():
    base = words(400, 1)
    rows = [(i + 10, " ".join(words(30 + i, i + 5))) for i in range(40)]
    rows += [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(0, 60, 3)]  # near-copies
    rows += [(200 + i, "Exactly  the same\ntext here") for i in range(5)] + [(3, "exactly the SAME text here")]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "one"), (304, "one two"), (305, "ÀB c d"), (306, "àb c d")]
    rows += [(None, "Exactly the same text here"), (None, "alone and without an id"), (10, "an id used twice")]
    return rows + [(400, " ".join(words(150_000, 9)))]


def test_fingerprints_and_groups_match_brute_force(spark, documents):
    got = nearcopies.near_copy_groups(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    prints = [(doc_id, signed(simhash(text))) for doc_id, text in documents]
    assert sorted((str(r.doc_id), r.fingerprint) for r in got) == sorted((str(i), f) for i, f in prints)
    root = groups([f for _, f in prints], 3)
    smallest = {}
    for doc_id, f in prints:
        if doc_id is not None:
            smallest[root[f]] = min(doc_id, smallest.get(root[f], doc_id))
    assert all(r.component_id == smallest.get(root[r.fingerprint]) for r in got)
    assert len({r.component_id for r in got if r.doc_id and 100 <= r.doc_id < 160}) < 20


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
@pytest.mark.parametrize("tile", [1, 8, 4096])
def test_links_connect_what_the_radius_connects(spark, monkeypatch, radius, tile):
    monkeypatch.setattr(nearcopies, "TILE", tile)
    draw = random.Random(radius)
    values = {0, -1, 1, (1 << 63) - 1, -(1 << 63)}
    for _ in range(60):
        value = draw.getrandbits(64)
        for _ in range(4):
            values.add(signed(value))
            for bit in draw.sample(range(64), draw.randint(1, 4)):
                value ^= 1 << bit
    links = nearcopies.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius).collect()
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    assert {v: find(v) for v in values} == groups(values, radius)


def test_a_dense_group_gives_few_links():
    values = np.arange(500)
    left, right = (x.ravel() for x in np.meshgrid(values, values))
    kept = nearcopies._forest(left[left != right], right[left != right])
    assert len(kept[0]) == 499 and set(kept[1]) == {0}


def test_only_values_that_share_a_part_are_compared(spark, monkeypatch):
    def record(radius):
        def rows(batches):
            for batch in batches:
                sizes = batch.column(0).value_lengths().cast("int64")
                yield pa.RecordBatch.from_pydict({"a": sizes, "b": sizes})

        return rows

    monkeypatch.setattr(nearcopies, "_links", record)
    draw = random.Random(3)
    values = [signed(draw.getrandbits(64)) for _ in range(2_000)]
    sizes = [r.a for r in nearcopies.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3).collect()]
    assert sum(n * n for n in sizes) < len(values)


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_tiles_of_all_sizes_are_compared_as_one_by_one(radius):
    draw = random.Random(radius)
    tiles = []
    for size in (0, 1, 2, 300, 3, 40, 2, 0, 120):
        base = draw.getrandbits(64)
        tiles.append(list({signed(base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5)))) for _ in range(size)}))
    left, right = nearcopies._near(pa.array([*tiles, tiles[3]], pa.list_(pa.int64())), radius)
    wanted = {v: low for tile in tiles for v, low in groups(tile, radius).items()}
    parent = {v: v for v in wanted} | dict(zip(left.tolist(), right.tolist()))
    assert {v: parent[v] for v in wanted} == wanted


def test_radius_beyond_the_method_is_refused(spark):
    with pytest.raises(ValueError):
        nearcopies.link_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), 5)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "p"), (2, "A b c  d", "q"), (2, "A b c  d", "q"), (2, "something else entirely", "r"), (None, "a b c d", "s"), (None, "only without id", "t"), (None, "ONLY without id", "u"), (7, None, "v"), (8, "", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = nearcopies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    left = [r.fingerprint for r in kept.collect()]
    assert len(left) == 4 and {"q", "r", "v"} < set(left)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nearcopies.near_copy_groups(docs).count() == 0
    assert nearcopies.keep_one_of_each(docs).count() == 0
