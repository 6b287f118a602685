"""Messages traced to the mart, and the daily run from stream to mart."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fxledger.operators.lineage import message_lineage
from fxledger.plans import staging
from fxledger.session import fresh_folder
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import MART_SCHEMA, RAW_SCHEMA, TXN_SCHEMA, read_table

TS = dt.datetime(2022, 11, 1, 8)


def payment(operation: str, day: str = "2022-10-05", **changes) -> str:
    """A transaction message, made up for these tests."""
    payload = {
        "operation_id": operation, "account_number_from": 5, "account_number_to": 6, "currency_code": 420,
        "country": "x", "status": "done", "transaction_type": "sale", "amount": 1, "transaction_dt": day + " 10:00:00",
    }
    return json.dumps({"object_id": operation, "sent_dttm": "2022-10-05T10:00:00", "payload": payload | changes})


def test_every_message_gets_the_first_outcome_that_applies(spark):
    rate = {"date_update": "2022-10-05 00:00:00", "currency_code": 410, "currency_code_with": 420, "currency_with_div": 0.5}
    fx = json.dumps({"object_id": "r", "sent_dttm": "2022-10-05T10:00:00", "payload": rate})
    texts = [
        (1, None, "{}"),
        (2, "transaction", payment("a")),
        (3, "TRANSACTION", "{"),
        (4, "CURRENCY", "[]"),
        (5, "CURRENCY", fx),
        (6, "TRANSACTION", payment("a", status="queued")),
        (7, "TRANSACTION", payment("a", account_number_from=-1)),
        (8, "TRANSACTION", payment("a")),  # replaced by the next version
        (9, "TRANSACTION", payment("a")),  # that day and currency are stored
        (10, "TRANSACTION", payment("a", "2022-10-06")),  # another day, so no version of the former
        (11, "TRANSACTION", payment("b", "2022-10-06")),  # replaced by a staged row
        (12, "TRANSACTION", payment("c", currency_code=430)),
        (13, "TRANSACTION", payment("c", currency_code=430, status="failed")),  # replaces nothing
    ]
    raw = spark.createDataFrame([(i, None, kind, text, "t", 0, i, TS) for i, kind, text in texts], RAW_SCHEMA)
    staged_time = dt.datetime(2022, 10, 6, 1)
    txn = spark.createDataFrame([(99, "b", TS, TS, "b", 5, 6, 420, "x", "done", "sale", None, staged_time)] * 2, TXN_SCHEMA)
    published = spark.createDataFrame([(dt.date(2022, 10, 5), 420, None, 1, None, 1)] * 2, MART_SCHEMA)
    found = {r.id: (r.outcome, r.date_update and r.date_update.day, r.currency_from) for r in message_lineage(raw, txn, published).collect()}
    assert found == {
        1: ("ignored", None, None), 2: ("ignored", None, None), 3: ("rejected", None, None), 4: ("rejected", None, None),
        5: ("rate", None, None), 6: ("not_eligible", None, None), 7: ("not_eligible", None, None),
        8: ("replaced", 5, 420), 9: ("already_published", 5, 420), 10: ("current", 6, 420), 11: ("replaced", 6, 420),
        12: ("current", 5, 430), 13: ("not_eligible", None, None),
    }


def test_second_daily_run_adds_nothing_and_days_are_read_alone(spark, small_root):
    store = LedgerStore(spark, fresh_folder(spark, "test-daily-run"))
    store.based_on(small_root, staging.STAGING_TABLES + ["mart_published"])
    records = read_table(spark, small_root, "bus_records")
    first = staging.land_and_publish_into(store, records).inserted
    assert first.count() > 0
    assert first.join(read_table(spark, small_root, "mart_published"), ["date_update", "currency_from"], "left_semi").isEmpty()
    sizes = [store.read(name).count() for name in ("raw_log", "pay_txn", "pay_rate", "mart")]
    assert staging.land_and_publish_into(store, records.union(records)).inserted.isEmpty()
    assert sizes == [store.read(name).count() for name in ("raw_log", "pay_txn", "pay_rate", "mart")]

    own = LedgerStore(spark, store.root)
    day = own.read("pay_txn").where("transaction_dt is not null").agg(F.max(F.to_date("transaction_dt"))).first()[0]
    one_day = own.read("pay_txn", day, day)
    assert one_day.count() == own.read("pay_txn").where(F.to_date("transaction_dt") == F.lit(day)).count() > 0
    assert {f"business_date={day}"} == {path.split("/")[-2] for path in files_read(one_day)}


def files_read(df) -> set[str]:
    return {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
