"""The mart kept current by new versions against the mart computed anew."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, data_root
from fxledger.operators import increments, mart
from fxledger.plans import current, staging
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import MART_COLUMNS


def rows(df):
    return [tuple(r) for r in df.collect()]


def anew(store):
    return mart.global_metrics(store.read("pay_txn"), store.read("pay_rate")).select(*MART_COLUMNS).checkpoint()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_lead_from_the_mart_before_to_the_mart_after(spark, scale):
    store = staging.open_store(spark, data_root(scale), "test-current", staging.STAGING_TABLES)
    before = anew(store)
    changes = current.update_mart(store)
    after = anew(store)
    assert changes.count() > 0
    assert_same_rows(rows(after), rows(current.current_mart(store)))
    assert_same_rows(rows(increments.changed_rows(before, after)), rows(changes))
    assert current.update_mart(store).count() == 0
    assert_same_rows(rows(after), rows(current.current_mart(store)))


class Crash(Exception):
    pass


@pytest.mark.parametrize("step", ["append", "write_cursors", "overwrite_partitions", "write_snapshot"])
def test_a_run_after_a_crash_applies_each_change_once(spark, monkeypatch, step):
    """Arrival days are staged one by one, and the second run breaks off before
    or after it stores something."""
    store = staging.open_store(spark, data_root("sf0.001"), "test-crash", staging.STAGING_TABLES)
    current.start_mart(store)
    days = [r[0] for r in store.read("raw_log").select(F.to_date("msg_dttm").alias("d")).distinct().orderBy("d").limit(2).collect()]
    current.update_mart(store, days[0], days[0])
    write = getattr(LedgerStore, step)
    for after in (False, True):
        def broken(self, *args, **kwargs):
            if after:
                write(self, *args, **kwargs)
            raise Crash

        with monkeypatch.context() as patch, pytest.raises(Crash):
            patch.setattr(LedgerStore, step, broken)
            current.update_mart(store)
    current.update_mart(store)
    assert_same_rows(rows(anew(store)), rows(current.current_mart(store)))


def txn(spark, versions):
    """Made-up versions: id, operation, day, sender, currency, amount."""
    columns = "id long, operation_id string, day date, account_number_from long, currency_code long, amount decimal(14,2)"
    return spark.createDataFrame(versions, "id long, operation_id string, d string, account_number_from long, currency_code long, a string").selectExpr(
        "id", "operation_id", "date(d) AS day", "account_number_from", "currency_code", "cast(a AS decimal(14,2)) AS amount"
    ) if versions else spark.createDataFrame([], columns)


def test_moves_of_replaced_versions(spark):
    old = [(1, "a", "2022-10-01", 7, 420, "10.00"), (2, "b", "2022-10-01", 7, 420, "5.00"), (3, "c", "2022-10-01", 8, 430, "1.00")]
    new = [
        (9, "a", "2022-10-01", 7, 430, "11.00"),  # moves to another currency
        (8, "b", "2022-10-01", 9, 420, "5.00"),  # another sender
        (0, "c", "2022-10-01", 8, 430, "99.00"),  # an older version that came late
        (7, "a", "2022-10-02", 7, 420, "3.00"),  # the same operation on another day counts there
    ]
    everything, arrived = txn(spark, old + new), txn(spark, new).select("day", "operation_id", "id")
    moves = increments.version_moves(everything, arrived).selectExpr("string(day)", "currency_code", "account_number_from", "string(amount)", "operations")
    assert sorted(rows(moves)) == [
        ("2022-10-01", 420, 7, "-15.00", -2),
        ("2022-10-01", 420, 9, "5.00", 1),
        ("2022-10-01", 430, 7, "11.00", 1),
        ("2022-10-02", 420, 7, "3.00", 1),
    ]
    first = increments.first_moves(txn(spark, old))
    none = spark.createDataFrame([], "day date, currency_code long, amount decimal(20,2), operations long, senders long")
    before = increments.add_moves(none, first, first.limit(0))
    after = increments.add_moves(before, increments.version_moves(everything, arrived), first)
    anew_ = increments.add_moves(none, increments.first_moves(everything), first.limit(0))
    assert_same_rows(rows(anew_), rows(after))
    assert {(str(r.day), r.currency_code): r.senders for r in after.collect()} == {("2022-10-01", 420): 1, ("2022-10-01", 430): 2, ("2022-10-02", 420): 1}
