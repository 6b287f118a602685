"""Offset ranges, and landing batches by them. The records are made up."""

import glob
import random
from datetime import datetime, timedelta

import pytest

from fxledger.operators import positions
from fxledger.plans import rawlog
from fxledger.session import fresh_folder
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import RECORD_SCHEMA

START = datetime(2022, 11, 1)


def records(spark, found):
    rows = [(None, b"{}", t, p, o, START + timedelta(hours=o % 60), 0) for t, p, o in found]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def covered(ranges):
    rows = ranges.collect()
    offsets = [(r.topic, r.partition, o) for r in rows for o in range(r.first, r.last + 1)]
    assert len(offsets) == len(set(offsets))
    return set(offsets), len(rows)


def test_ranges_cover_exactly_the_positions(spark):
    draw = random.Random(4)
    every = [{(t, p, draw.randrange(60)) for _ in range(70) for t in "ab" for p in range(3)} for _ in range(2)]
    first, second = (positions.offset_ranges(records(spark, x)) for x in every)
    assert covered(first)[0] == every[0]
    union = every[0] | every[1]
    found, count = covered(positions.merged(first.unionByName(second)))
    assert found == union
    assert count == sum((t, p, o - 1) not in union for t, p, o in union)
    rest = positions.outside(records(spark, every[1]), first).collect()
    assert {(r.topic, r.partition, r.offset) for r in rest} == every[1] - every[0]
    assert covered(positions.offset_ranges(records(spark, [])))[0] == set()


def landed(store):
    rows = store.read("raw_log").select("topic", "partition", "offset", "id").collect()
    assert len({r.id for r in rows}) == len(rows)
    return sorted((r.topic, r.partition, r.offset) for r in rows)


def test_gaps_are_filled_once_and_state_does_not_grow(spark):
    store = LedgerStore(spark, fresh_folder(spark, "test-landing"))
    batches = [range(0, 10), range(20, 30), range(5, 25), range(12, 14), range(30, 40), range(0, 40)]
    files = []
    for batch in batches:
        rawlog.land_batch(store, records(spark, [("t", 0, o) for o in batch] + [("u", 0, 7)]))
        files.append(len(glob.glob(f"{store.path('landed')}/*/*.parquet")))
    assert landed(store) == [("t", 0, o) for o in range(40)] + [("u", 0, 7)]
    assert max(files) == 2
    assert store.landing()[2].count() == 2


@pytest.mark.parametrize("written", [False, True])
def test_a_batch_that_broke_off_is_completed(spark, monkeypatch, written):
    store = LedgerStore(spark, fresh_folder(spark, "test-broken"))
    rawlog.land_batch(store, records(spark, [("t", 0, o) for o in range(5)]))
    write = LedgerStore.append

    def broken(self, name, df, *args):
        if written:
            write(self, name, df.where("offset < 8"), *args)
        raise RuntimeError("crash made by the test")

    batch = records(spark, [("t", 0, o) for o in range(3, 12)])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(LedgerStore, "append", broken)
        rawlog.land_batch(store, batch)
    rawlog.land_batch(store, batch)
    assert landed(store) == [("t", 0, o) for o in range(12)]
