"""Damaged messages: their patterns, and the repair of some. All are made up."""

import datetime as dt
import json

from fxledger.operators import messages
from fxledger.operators.patterns import reject_patterns
from fxledger.plans import recovery, staging
from fxledger.session import fresh_folder
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import RAW_SCHEMA, read_table

TS = dt.datetime(2022, 11, 1, 8)
GOOD = {
    "operation_id": "o", "account_number_from": 5, "account_number_to": 6, "currency_code": 420, "country": "x",
    "status": "done", "transaction_type": "sale", "amount": 1, "transaction_dt": "2022-10-05 10:00:00",
}
MISSING = object()


def payment(sent="2022-10-05T10:00:00", **changes) -> str:
    payload = {k: v for k, v in (GOOD | changes).items() if v is not MISSING}
    return json.dumps({"object_id": "o", "sent_dttm": sent, "payload": payload})


def raw_log(spark, texts):
    return spark.createDataFrame([(i, None, kind, text, "t", 0, i, TS + dt.timedelta(hours=i)) for i, (kind, text) in enumerate(texts)], RAW_SCHEMA)


def test_patterns_name_every_fault(spark):
    rate = {"date_update": "soon", "currency_code": 410, "currency_code_with": 420, "currency_with_div": 12.5}
    texts = [
        ("TRANSACTION", payment()),
        ("TRANSACTION", payment("2022-10-05 10:00:00")),
        ("TRANSACTION", payment("1999-1-5 1:00:00")),
        ("TRANSACTION", payment(amount=MISSING, country=None, status=3, currency_code=True, account_number_to="Ωmega-17")),
        ("TRANSACTION", "[1]"),
        ("TRANSACTION", "{"),
        ("TRANSACTION", '{"object_id": "o", "sent_dttm": "", "payload": "n/a 12"}'),
        ("TRANSACTION", '{"object_id": "o", "sent_dttm": "2022-10-05T10:00:00"}'),
        ("CURRENCY", json.dumps({"object_id": ["o"], "sent_dttm": "2022-10-05T10:00:00", "payload": rate})),
        ("CURRENCY", None),
        ("OTHER", "{"),
    ]
    found = {(r.object_type, r.faults): (r.messages, r.first_dttm, r.last_dttm, r.example_id) for r in reject_patterns(messages.message_rejects(raw_log(spark, texts))).collect()}
    at = lambda i: TS + dt.timedelta(hours=i)
    one = lambda i: (1, at(i), at(i), i)
    assert found == {
        ("TRANSACTION", "sent_dttm=9-9-9 9:9:9"): (2, at(1), at(2), 1),
        ("TRANSACTION", "account_number_to=a-9; amount=missing; country=null; currency_code=other; status=number"): one(3),
        ("TRANSACTION", "not a JSON object"): (2, at(4), at(5), 4),
        ("TRANSACTION", "payload=a/a 9; sent_dttm="): one(6),
        ("TRANSACTION", "payload=missing"): one(7),
        ("CURRENCY", "currency_with_div=number; date_update=a; object_id=other"): one(8),
        ("CURRENCY", "not a JSON object"): one(9),
    }


def test_last_value_of_a_repeated_key_counts(spark):
    text = payment().replace('"amount": 1', '"amount": "?", "note": 1, "note": 2, "amount": 7')
    assert [int(r.amount) for r in messages.parse_transactions(raw_log(spark, [("TRANSACTION", text)])).collect()] == [7]


def test_repairs_are_limited_and_named(spark):
    texts = [
        ("TRANSACTION", payment()),  # needs none
        (" transaction ", payment()),
        ("TRANSACTION", payment("2022-10-05 10:00:00")),
        ("TRANSACTION", payment("2022-10-05T10:00:00.987654321012")),
        ("Transaction", payment("2022-10-05 10:00:00.9")),
        ("TRANSACTION", payment("2022-10-05  10:00:00")),
        ("TRANSACTION", payment("2022-10-05 10:00:00.")),
        ("TRANSACTION", payment("2022-13-05 10:00:00")),
        ("transaction", payment(amount="1.001")),
        ("transactıon", payment()),  # not an ASCII letter
        ("transaction\n", payment()),
        (None, payment()),
    ]
    rows = recovery.repaired(raw_log(spark, texts)).collect()
    assert {r.id: r.repair for r in rows if r._reason is None} == {0: None, 1: "type", 2: "sent_dttm", 3: "sent_dttm", 4: "both"}
    assert {r.sent_dttm for r in rows if r._reason is None} == {dt.datetime(2022, 10, 5, 10)}
    assert {r.id for r in rows if r._reason} == {5, 6, 7, 8}


def test_recovered_payments_leave_the_quarantine_for_good(spark, small_root):
    store = LedgerStore(spark, fresh_folder(spark, "test-recovery")).based_on(small_root, staging.STAGING_TABLES)
    staging.stage_transactions_into(store)
    refused = {r.id for r in store.read("quarantine").collect()}
    recovered = {r.id for r in recovery.recover_rejects_into(store).collect()}
    assert recovered & refused
    held = store.read("quarantine").collect()
    assert refused - recovered <= {r.id for r in held} and not recovered & {r.id for r in held}
    assert all(r.reason for r in held) and len(held) == len({r.id for r in held})
    staged = store.read("pay_txn").where("id is not null").select("id")
    assert recovered <= {r.id for r in staged.collect()}
    assert not recovered & {r.id for r in messages.parse_transactions(read_table(spark, small_root, "raw_log")).collect()}
    assert recovery.recover_rejects_into(store).isEmpty()
    assert len(store.read("quarantine").collect()) == len(held)
