"""Offsets, replay-safe landing, ingest ids and workflow cursors.

Stream records and cursor settings here are made up for the test.
"""

import json

import pytest
from datetime import datetime

from pyspark.sql import functions as F

from compare import data_root
from fxledger.operators import cursors, ingest
from fxledger.operators.positions import no_ranges
from fxledger.plans import rawlog, staging
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import CURSOR_SCHEMA, RAW_SCHEMA, Tables
from fxledger.session import fresh_folder

TS = datetime(2022, 11, 1, 10, 0, 0)


def raw_positions(spark, positions):
    rows = [(i + 1, None, "TRANSACTION", "{}", t, p, o, TS) for i, (t, p, o) in enumerate(positions)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_resume_offsets(spark):
    raw = raw_positions(spark, [("t", 0, 0), ("t", 0, 4), ("t", 1, 7), ("u", 0, 99), ("t", 5, 3000000000)])
    got = {r.partition: r.next_offset for r in ingest.resume_offsets(spark, raw, "t", 3).collect()}
    assert got == {0: 5, 1: 8, 2: 0, 5: 3000000001}
    empty = raw.limit(0)
    assert {r.next_offset for r in ingest.resume_offsets(spark, empty, "t", 3).collect()} == {0}


def test_ids_are_contiguous_and_follow_offsets(spark):
    root = data_root("sf0.01")
    t = Tables(spark, root)
    new = ingest.drop_replayed(t.bus_records, t.raw_log)
    last = ingest.max_ingest_id(t.raw_log)
    rows = ingest.assign_ingest_ids(new, last).select("topic", "partition", "offset", "id").collect()
    ids = sorted(r.id for r in rows)
    assert ids == list(range(last + 1, last + 1 + len(rows)))
    ordered = sorted(rows, key=lambda r: (r.topic, r.partition, r.offset))
    assert [r.id for r in ordered] == ids


def test_append_raw_twice_adds_nothing(spark):
    root = data_root("sf0.01")
    store = LedgerStore(spark, fresh_folder(spark, "test-append-raw")).seed(root, ["raw_log"])
    records = Tables(spark, root).bus_records
    first = rawlog.land_batch(store, records).count()
    assert first > 0
    assert rawlog.land_batch(store, records).count() == 0
    log = store.read("raw_log")
    assert log.count() == log.select("topic", "partition", "offset").distinct().count()
    assert log.count() == log.select("id").distinct().count()


def test_read_cursor_forms(spark):
    rows = [
        ("a:2022-11-01", '{"last_loaded_id": 5}'),
        ("b:2022-11-01", '{"last_loaded_id": "7", "note": "x"}'),
        ("c:2022-11-01", '{"last_loaded_id": "x"}'),
        ("d:2022-11-01", "not json"),
    ]
    df = spark.createDataFrame(rows, CURSOR_SCHEMA)
    got = {r.workflow_key: r.last_loaded_id for r in cursors.read_cursor(df).collect()}
    assert got == {"a:2022-11-01": 5, "b:2022-11-01": 7, "c:2022-11-01": -1, "d:2022-11-01": -1}


def test_slice_is_strictly_after_the_days_cursor(spark):
    raw = raw_positions(spark, [("t", 0, i) for i in range(5)])
    c = spark.createDataFrame([("transaction_raw_to_stg_loader:2022-11-01", json.dumps({"last_loaded_id": 3}))], CURSOR_SCHEMA)
    assert sorted(r.id for r in cursors.incremental_slice(raw, c, "TRANSACTION").collect()) == [4, 5]


def test_cursor_upsert_replaces_by_key(spark):
    c = spark.createDataFrame([("transaction_raw_to_stg_loader:2022-11-01", '{"last_loaded_id": 5}')], CURSOR_SCHEMA)
    raw = raw_positions(spark, [("t", 0, i) for i in range(9)])
    out = cursors.upsert_cursors(c, cursors.cursor_advances(raw, c)).collect()
    assert [(r.workflow_key, r.last_loaded_id, r.workflow_settings) for r in out] == [
        ("transaction_raw_to_stg_loader:2022-11-01", 9, '{"last_loaded_id": 9}')
    ]


@pytest.mark.parametrize("copy", [True, False])
def test_staging_rerun_adds_nothing(spark, copy):
    root = data_root("sf0.01")
    store = LedgerStore(spark, fresh_folder(spark, "test-staging"))
    store = store.seed(root, staging.STAGING_TABLES) if copy else store.based_on(root, staging.STAGING_TABLES)
    before = store.read("pay_txn").count()
    first = staging.stage_transactions_into(store)
    staged, rejected = first.staged.count(), first.rejected.count()
    assert staged > 0 and rejected > 0
    assert store.read("pay_txn").count() == before + staged
    again = staging.stage_transactions_into(store)
    assert again.staged.count() == 0 and again.rejected.count() == 0
    assert store.read("pay_txn").count() == before + staged


def test_days_loaded_in_any_order_load_each_row_once(spark):
    folder = fresh_folder(spark, "test-out-of-order")
    store = LedgerStore(spark, folder)
    day1, day2 = datetime(2022, 11, 1, 8), datetime(2022, 11, 2, 8)
    msg = '{"object_id": "o%d", "object_type": "TRANSACTION", "sent_dttm": "2022-11-01T08:00:00", "payload": {"operation_id": "o%d", "account_number_from": 1, "account_number_to": 2, "currency_code": 420, "country": "x", "status": "done", "transaction_type": "t", "amount": 1.5, "transaction_dt": "2022-11-01 08:00:00"}}'
    rows = [(i, f"o{i}", "TRANSACTION", msg % (i, i), "transactions", 0, i, d) for i, d in [(1, day1), (3, day1), (2, day2), (4, day2)]]
    full = spark.createDataFrame(rows, RAW_SCHEMA)
    store.append("raw_log", full.where(F.col("msg_dttm") == day2))
    staging.stage_transactions_into(store)
    store.append("raw_log", full.where(F.col("msg_dttm") == day1))
    staging.stage_transactions_into(store)
    staging.stage_transactions_into(store)
    assert sorted(r.id for r in store.read("pay_txn").collect()) == [1, 2, 3, 4]


def test_half_visible_append_is_staged_once_complete(spark):
    store = LedgerStore(spark, fresh_folder(spark, "test-half-visible"))
    rows = [(i, None, "TRANSACTION", "not a message", "transactions", 0, i, TS) for i in (1, 2, 3)]
    part = [spark.createDataFrame([r], RAW_SCHEMA) for r in rows]
    store.append("raw_log", part[0])
    store.set_landing(1, [], no_ranges(spark))
    store.append("raw_log", part[2])  # visible before row 2, which belongs to the same append
    assert [r.id for r in staging.stage_transactions_into(store).rejected.collect()] == [1]
    store.append("raw_log", part[1])
    store.set_landing(3, [], no_ranges(spark))
    assert sorted(r.id for r in staging.stage_transactions_into(store).rejected.collect()) == [2, 3]


def test_rates_load_on_a_day_without_transactions(spark):
    store = LedgerStore(spark, fresh_folder(spark, "test-rates-only"))
    msg = '{"object_id": "fx", "object_type": "CURRENCY", "sent_dttm": "2022-11-01 00:00:00", "payload": {"date_update": "2022-11-01 00:00:00", "currency_code": 410, "currency_code_with": 420, "currency_with_div": 0.5}}'
    store.append("raw_log", spark.createDataFrame([(1, "fx", "CURRENCY", msg, "transactions", 0, 1, TS)], RAW_SCHEMA))
    assert staging.stage_transactions_into(store).staged.count() == 0
    assert staging.stage_rates_into(store).staged.count() == 1


def test_inclusive_slice_takes_the_cursor_row_again(spark):
    raw = raw_positions(spark, [("t", 0, i) for i in range(5)])
    c = spark.createDataFrame([("transaction_raw_to_stg_loader:2022-11-01", json.dumps({"last_loaded_id": 3}))], CURSOR_SCHEMA)
    got = cursors.incremental_slice(raw, c, "TRANSACTION", inclusive=True)
    assert sorted(r.id for r in got.collect()) == [3, 4, 5]


def test_backfill_equals_days_one_by_one(spark):

    root = data_root("sf0.001")
    whole = LedgerStore(spark, fresh_folder(spark, "test-backfill")).based_on(root, staging.STAGING_TABLES + ["mart_published"])
    staging.backfill_into(whole)
    daily = LedgerStore(spark, fresh_folder(spark, "test-daily")).based_on(root, staging.STAGING_TABLES + ["mart_published"])
    days = sorted({r.d for r in Tables(spark, root).raw_log.select(F.to_date("msg_dttm").alias("d")).distinct().collect()})
    for d in days:
        staging.stage_transactions_into(daily, d, d)
        staging.stage_rates_into(daily, d, d)
    business = sorted({r.d for r in daily.read("pay_txn").select(F.to_date("transaction_dt").alias("d")).distinct().collect() if r.d})
    for d in business:
        staging.load_metrics_into(daily, d, d)
    assert sorted(map(tuple, whole.read("mart").collect())) == sorted(map(tuple, daily.read("mart").collect()))
    assert sorted(map(tuple, whole.read("pay_txn").collect())) == sorted(map(tuple, daily.read("pay_txn").collect()))
