"""The operations' history, loaded at once, in parts, again and out of order."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fxledger.plans import history
from fxledger.session import fresh_folder
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import TXN_SCHEMA

START = dt.datetime(2022, 10, 1)


@pytest.fixture(scope="module")
def txn(spark):
    """Made-up versions of a few operations; some arrive before an earlier one."""
    draw = random.Random(3)
    rows = []
    for i in range(60):
        arrived = START + dt.timedelta(hours=3 * i - draw.choice([0, 0, 30]))
        rows.append((i, f"x{i}", arrived, START, f"op{draw.randrange(9)}", draw.choice([-1, 5]), 6, 420, draw.choice(["a", " A"]), draw.choice(["queued", "done"]), "sale", None, None))
    return spark.createDataFrame(rows + rows[:9], TXN_SCHEMA).checkpoint()


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0], r[1]))


def loaded(spark, parts):
    store = LedgerStore(spark, fresh_folder(spark, "test-history"))
    for part in parts:
        history.add_references(store, part)
        history.add_versions(store, part)
    return store


def test_loads_in_parts_equal_one_load(spark, txn):
    first, second = txn.where("id < 25"), txn.where("id >= 25")
    whole = rows_of(history.history(loaded(spark, [txn])))
    assert len(whole) == 60
    assert rows_of(history.history(loaded(spark, [first, second, first, txn]))) == whole
    assert rows_of(history.history(loaded(spark, [second, first]))) == whole


def test_any_past_state_can_be_read(spark, txn):
    store = loaded(spark, [txn])
    versions = sorted(set(map(tuple, txn.select("id", "operation_id", "msg_dttm").collect())))
    for hours in (-40, 0, 50, 500):
        time, expected, newest = START + dt.timedelta(hours=hours), {}, {}
        for i, operation, arrived in versions:
            newest[operation] = max(arrived, newest.get(operation, arrived))
            if newest[operation] <= time:
                expected[operation] = i
        assert {r.operation_id: r.id for r in history.state_at(store, time).collect()} == expected


def test_reference_tables_hold_each_value_once(spark, txn):
    store = loaded(spark, [txn.where("id < 25"), txn, txn])
    tables = {name: sorted(r[0] for r in store.rows(name, schema).collect()) for name, (schema, _) in history.REFERENCES.items()}
    assert tables == {"accounts": [-1, 5, 6], "currencies": [420], "countries": [" A", "a"], "transaction_types": ["sale"]}


def test_only_days_with_changes_are_written(spark, txn):
    store = loaded(spark, [txn.where("id < 59")])
    files = lambda: {r[0] for r in store.rows("history", f"{history.HISTORY}, arrival_date date").select(F.input_file_name()).distinct().collect()}
    before = files()
    history.add_versions(store, txn)
    assert before & files() and len(before - files()) <= 2
    same = files()
    history.add_versions(store, txn)
    assert files() == same
