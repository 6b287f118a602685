"""Approximate reports within their bounds, and graph jobs against
brute-force answers computed in plain Python on small data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import data_root
from fxledger.operators import activity, estimates, graph, mart
from fxledger.sources.tables import TXN_SCHEMA, Tables


def latest(spark, scale="sf0.01"):
    return mart.latest_operation(mart.eligible_transactions(Tables(spark, data_root(scale)).pay_txn))


def test_approx_distinct_senders_within_bound(spark):
    rows = latest(spark).select("day", "currency_code", "account_number_from").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[(r.day, r.currency_code)].add(r.account_number_from)
    for r in estimates.approx_distinct_senders(latest(spark)).collect():
        e = len(exact[(r.day, r.currency_code)])
        assert abs(r.approx_senders - e) <= max(1, 0.05 * e)


def test_amount_quantiles_rank_error(spark):
    rows = latest(spark).select("currency_code", "amount").collect()
    by = defaultdict(list)
    for r in rows:
        by[r.currency_code].append(float(r.amount))
    for r in estimates.amount_quantiles(latest(spark)).collect():
        values = sorted(by[r.currency_code])
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.005 * n - 1 <= target <= hi + 0.005 * n + 1


def test_heavy_senders(spark):
    rows = latest(spark).select("account_number_from").collect()
    counts = Counter(r.account_number_from for r in rows)
    n = len(rows)
    got = {r.account_number_from: r.est_rows for r in estimates.heavy_senders(latest(spark)).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    for a, est in got.items():
        assert counts[a] >= 0.009 * n and abs(est - counts[a]) <= 0.001 * n


def test_stratified_sample_sizes(spark):
    txn = Tables(spark, data_root("sf0.1")).pay_txn
    sizes = Counter(r.currency_code for r in txn.select("currency_code").collect())
    sample = estimates.stratified_sample(txn)
    got = Counter(r.currency_code for r in sample.select("currency_code").collect())
    for c, n in sizes.items():
        assert abs(got.get(c, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sample.count() == sample.select("id", "operation_id", "amount", "status").count()


@pytest.mark.parametrize("hub_edges", [100_000, 2])
def test_components_match_union_find(spark, hub_edges):
    eligible = mart.eligible_transactions(Tables(spark, data_root("sf0.001")).pay_txn)
    edges = [(r.account_number_from, r.account_number_to) for r in eligible.collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.account: (r.component, r.size) for r in graph.transfer_components(eligible).collect()}
    assert got == expected


@pytest.mark.parametrize("hub_edges", [100_000, 2])
def test_rank_matches_power_iteration(spark, hub_edges):
    lat = latest(spark, "sf0.001")
    edges = Counter((r.account_number_from, r.account_number_to) for r in lat.collect())
    nodes = sorted({a for e in edges for a in e})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in edges.items():
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    got = {r.account: r.rank for r in graph.account_rank(lat, hub_edges=hub_edges).collect()}
    assert set(got) == set(nodes)
    for a in nodes:
        assert math.isclose(got[a], rank[idx[a]], rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_velocity_alerts_brute_force(spark):
    # Made-up operations: sender 7 starts 25 operations a minute apart,
    # sender 8 starts 19; sender -1 is the system account and never alerts.
    from datetime import datetime, timedelta
    from decimal import Decimal

    base = datetime(2022, 10, 1, 12, 0, 0)
    rows = []
    i = 0
    for sender, count in ((7, 25), (8, 19), (-1, 30)):
        for k in range(count):
            i += 1
            ts = base + timedelta(seconds=30 * k)
            rows.append((i, f"op{i}", ts, ts, f"op{i}", sender, 1, 420, "c", "done", "t", Decimal("1.00"), ts))
    i += 1
    rows.append((i, "op1", base, base, "op1", 7, 1, 420, "c", "done", "t", Decimal("1.00"), None))
    txn = spark.createDataFrame(rows, TXN_SCHEMA)
    got = {(r.account, r.window_start): r.ops for r in activity.velocity_alerts(txn).collect()}
    starts = defaultdict(list)
    for r in rows[:-1]:
        if r[5] != -1:
            starts[r[5]].append(r[12])
    expected = {}
    for acct, ts in starts.items():
        for t in set(ts):
            ops = sum(1 for s in ts if t <= s < t + timedelta(minutes=10))
            if ops >= 20:
                expected[(acct, t)] = ops
    assert got == expected and expected
