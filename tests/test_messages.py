"""Parsing messages into typed rows and the quarantine.

Messages below are made up for the test; none is a real payment.
"""

import json
from datetime import datetime
from decimal import Decimal as D

import pytest

from fxledger.operators import messages
from fxledger.sources.tables import RAW_SCHEMA

TS = datetime(2022, 11, 1, 10, 0, 0)


def txn_message(**payload_changes):
    payload = {
        "operation_id": "op-1", "account_number_from": 1, "account_number_to": 9,
        "currency_code": 420, "country": "  Arvenia ", "status": "done",
        "transaction_type": "transfer", "amount": 100.0, "transaction_dt": "2022-10-01 10:00:00",
    }
    envelope = {"object_id": "op-1", "object_type": "TRANSACTION", "sent_dttm": "2022-10-01T10:00:05"}
    for k, v in payload_changes.items():
        if k in envelope:
            envelope[k] = v
        elif v is ...:
            payload.pop(k)
        else:
            payload[k] = v
    return json.dumps({**envelope, "payload": payload})


def rate_message(**changes):
    payload = {"date_update": "2022-10-01 00:00:00", "currency_code": 410, "currency_code_with": 420, "currency_with_div": 0.5}
    envelope = {"object_id": "fx-1", "object_type": "CURRENCY", "sent_dttm": "2022-10-01T00:00:00"}
    for k, v in changes.items():
        (envelope if k in envelope else payload)[k] = v
    return json.dumps({**envelope, "payload": payload})


def raw(spark, texts, object_type="TRANSACTION"):
    rows = [(i + 1, None, object_type, t, "transactions", 0, i, TS) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.mark.parametrize(
    "change, expected",
    [
        ({"account_number_from": "12"}, 12),
        ({"account_number_from": 12.0}, 12),
        ({"account_number_from": "12.0"}, 12),
        ({"account_number_from": 4000034190.0}, 4000034190),
    ],
)
def test_whole_numbers_in_several_forms(spark, change, expected):
    rows = messages.parse_transactions(raw(spark, [txn_message(**change)])).collect()
    assert [r.account_number_from for r in rows] == [expected]


def test_text_and_money_kept_exactly(spark):
    row = messages.parse_transactions(raw(spark, [txn_message(amount="12.50", country="Górvia ")])).first()
    assert row.amount == D("12.50")
    assert row.country == "Górvia "
    assert row.sent_dttm == datetime(2022, 10, 1, 10, 0, 5)


@pytest.mark.parametrize(
    "change",
    [
        {"sent_dttm": "2022-10-01 10:00:05"},
        {"sent_dttm": "2022-10-01T10:00:05.250"},
        {"sent_dttm": "2022-10-01T10:00:05\n"},
        {"account_number_from": "12.00000000001"},
        {"amount": ...},
        {"amount": 12.345},
        {"account_number_from": "ACC-4000010058"},
        {"account_number_from": 12.5},
        {"transaction_dt": None},
        {"status": 5},
    ],
)
def test_invalid_transactions_are_quarantined(spark, change):
    df = raw(spark, [txn_message(**change), txn_message()])
    assert messages.parse_transactions(df).count() == 1
    rejects = messages.message_rejects(df).collect()
    assert len(rejects) == 1 and rejects[0].reason


def test_unreadable_text_is_quarantined(spark):
    df = raw(spark, ['{"object_id": "x", "object_type": "TRANSACTION", "payl', "[1, 2]"])
    assert messages.parse_transactions(df).count() == 0
    assert messages.message_rejects(df).count() == 2


def test_rate_rules(spark):
    good = rate_message(sent_dttm="2022-10-01 00:00:00.5", currency_with_div="0.12345678901234")
    too_big = rate_message(currency_with_div=10)
    rows = raw(spark, [good, too_big], "CURRENCY")
    parsed = messages.parse_rates(rows).collect()
    assert len(parsed) == 1
    assert parsed[0].currency_with_div == D("0.1234567890123")
    assert messages.message_rejects(rows).count() == 1


def test_parsed_plus_rejected_is_every_message(spark):
    df = raw(spark, [txn_message(), txn_message(amount=...), "{oops"])
    lowercase = raw(spark, [txn_message()], "transaction")
    df = df.unionByName(lowercase)
    summary = {r.object_type: (r.messages, r.parsed, r.rejected) for r in messages.reject_summary(df).collect()}
    assert summary == {"TRANSACTION": (3, 1, 2)}


def test_envelope_keeps_everything(spark):
    records = spark.createDataFrame(
        [
            (None, bytearray(b"{oops"), "transactions", 0, 3000000000, TS),
            (None, None, "transactions", 1, 5, TS),
            (None, bytearray(b'{"object_id": "a", "object_type": "transaction"}'), "transactions", 1, 6, TS),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz",
    )
    rows = sorted(messages.extract_envelope(records).collect(), key=lambda r: r.offset)
    assert [(r.object_id, r.object_type, r.msg_value, r.offset) for r in rows] == [
        (None, None, "", 5),
        ("a", "transaction", '{"object_id": "a", "object_type": "transaction"}', 6),
        (None, None, "{oops", 3000000000),
    ]


@pytest.mark.parametrize("after", [" xyz", " {}", ", {}", "}", "], [{}"])
def test_text_after_the_object_is_quarantined(spark, after):
    df = raw(spark, [txn_message() + after, " " + txn_message() + "\n"])
    assert [r.id for r in messages.parse_transactions(df).collect()] == [2]
    assert [r.id for r in messages.message_rejects(df).collect()] == [1]


@pytest.mark.parametrize("rate, stored", [("9.99999999999996", None), ("9.9999999999999", D("9.9999999999999")), ("10", None), ("0", D(0))])
def test_a_rate_that_rounds_to_ten_is_quarantined(spark, rate, stored):
    payload = {"date_update": "2022-10-01T00:00:00", "currency_code": 430, "currency_code_with": 420, "currency_with_div": rate}
    message = {"object_id": "r", "object_type": "CURRENCY", "sent_dttm": "2022-10-01T10:00:05", "payload": payload}
    df = raw(spark, [json.dumps(message)], "CURRENCY")
    assert [r.currency_with_div for r in messages.parse_rates(df).collect()] == ([] if stored is None else [stored])
    assert messages.message_rejects(df).count() == (stored is None)
