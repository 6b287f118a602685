"""Jobs without a SQL statement, checked against plain-Python answers on
the small tables."""

import json
import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np

from compare import data_root
from fxledger.operators import mart, messages, rawlog, reports
from fxledger.plans import storage
from fxledger.sources.tables import Tables


def test_forecast_matches_least_squares(spark):
    t = Tables(spark, data_root("sf0.01"))
    metrics = mart.global_metrics(t.pay_txn, t.pay_rate)
    rows = [r for r in metrics.collect() if r.amount_total is not None]
    origin = date(2022, 10, 1)
    last = max(r.date_update for r in rows)
    by = defaultdict(list)
    for r in rows:
        by[r.currency_from].append(((r.date_update - origin).days, float(r.amount_total)))
    expected = {}
    for cur, pts in by.items():
        if len({x for x, _ in pts}) < 2:
            continue
        b, a = np.polyfit([x for x, _ in pts], [y for _, y in pts], 1)
        for k in range(1, 8):
            d = last + timedelta(days=k)
            expected[(cur, d)] = a + b * (d - origin).days
    got = {(r.currency_from, r.date_update): r.forecast for r in reports.turnover_forecast(metrics).collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-6, abs_tol=1e-6)


def test_arrival_lag_quantiles_rank_bound(spark):
    raw = Tables(spark, data_root("sf0.01")).raw_log
    lags = defaultdict(list)
    for r in raw.where("object_type = 'TRANSACTION'").collect():
        try:
            sent = json.loads(r.msg_value).get("sent_dttm")
        except (ValueError, AttributeError):
            continue
        if not isinstance(sent, str):
            continue
        try:
            ts = datetime.fromisoformat(sent)
        except ValueError:
            continue
        lags[r.msg_dttm.date()].append((r.msg_dttm - ts).total_seconds())
    got = {r.arrival_date: r for r in rawlog.arrival_lag_quantiles(raw).collect()}
    assert set(got) == set(lags)
    for day, values in lags.items():
        values.sort()
        n = len(values)
        assert got[day].rows == n
        for q, v in ((0.5, got[day].p50_s), (0.95, got[day].p95_s), (0.99, got[day].p99_s)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_payload_profile_matches_python(spark):
    raw = Tables(spark, data_root("odd")).raw_log
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in raw.collect():
        try:
            msg = json.loads(r.msg_value)
        except ValueError:
            continue
        if not isinstance(msg, dict) or not isinstance(msg.get("payload"), dict):
            continue
        for k, v in msg["payload"].items():
            e = expected[(r.object_type, k)]
            e[0] += 1
            e[1] += v is None
            e[2] += isinstance(v, str)
            e[3] += isinstance(v, (int, float)) and not isinstance(v, bool)
    got = {
        (r.object_type, r.field): [r.messages, r.nulls, r.strings, r.numbers]
        for r in rawlog.payload_field_profile(raw).collect()
    }
    assert got == {k: v for k, v in expected.items()}


def test_quarantine_is_exactly_the_unparsed_messages(spark):
    raw = Tables(spark, data_root("odd")).raw_log
    parsed = {r.id for r in messages.parse_transactions(raw).collect()} | {
        r.id for r in messages.parse_rates(raw).collect()
    }
    typed = {r.id for r in raw.where("object_type in ('TRANSACTION', 'CURRENCY')").collect()}
    rejected = messages.message_rejects(raw).collect()
    assert {r.id for r in rejected} == typed - parsed
    assert all(r.reason for r in rejected)


def test_operation_state_is_highest_id_version(spark):
    root = data_root("sf0.001")
    got = {r.operation_id: r.id for r in storage.operation_state_upsert(spark, root).collect()}
    t = Tables(spark, root)
    versions = [(r.operation_id, r.id) for r in t.pay_txn.select("operation_id", "id").collect()]
    versions += [(r.operation_id, r.id) for r in messages.parse_transactions(t.raw_log).collect()]
    expected = {}
    for op, i in versions:
        expected[op] = max(expected.get(op, i), i)
    assert got == expected


def test_offset_gaps_with_small_blocks(spark):
    """Tiny blocks force gaps across block edges and blocks without rows."""
    raw = Tables(spark, data_root("odd")).raw_log
    stored = defaultdict(set)
    for r in raw.select("topic", "partition", "offset").collect():
        stored[(r.topic, r.partition)].add(r.offset)
    expected = set()
    for (topic, part), offs in stored.items():
        ordered = sorted(offs)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                expected.add((topic, part, a + 1, b - 1, b - a - 1))
    for block in (1, 2, 3, 7, 1 << 20):
        got = {tuple(r) for r in rawlog.offset_gaps(raw, block=block).collect()}
        assert got == expected, block
