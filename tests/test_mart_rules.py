"""The mart's rules on a small hand-built ledger.

All rows here are made up for the test: operation ids, accounts and rates
exist only to exercise one rule each.
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from fxledger.operators import mart, publish
from fxledger.sources.tables import RATE_SCHEMA, TXN_SCHEMA


def txn_row(i, op, acct, cur, status, amount, dt):
    ts = datetime.fromisoformat(dt)
    return (i, op, ts, ts, op, acct, 9, cur, "c", status, "transfer", D(amount), ts)


TXN = [
    txn_row(1, "a", 1, 420, "queued", "100.00", "2022-10-01 09:00:00"),
    txn_row(2, "a", 1, 420, "done", "100.00", "2022-10-01 10:00:00"),
    txn_row(3, "a", 1, 420, "done", "120.00", "2022-10-01 09:30:00"),
    txn_row(4, "b", 1, 420, "done", "-20.00", "2022-10-01 11:00:00"),
    txn_row(5, "c", -1, 420, "done", "999.00", "2022-10-01 12:00:00"),
    txn_row(6, "d", -2, 420, "done", "50.00", "2022-10-01 13:00:00"),
    txn_row(7, "e", 2, 410, "done", "10.00", "2022-10-01 14:00:00"),
    txn_row(8, "e", 2, 410, "reversed", "10.00", "2022-10-01 15:00:00"),
    txn_row(9, "f", 3, 410, "done", "0.25", "2022-10-01 16:00:00"),
    txn_row(10, "g", 4, 430, "done", "8.00", "2022-10-01 23:59:59"),
    txn_row(11, "e", 2, 410, "done", "30.00", "2022-10-02 00:00:00"),
]


def rate_row(i, day, cur, quote, rate):
    ts = datetime.fromisoformat(day)
    return (i, f"fx-{i}", ts, ts, ts, cur, quote, D(rate))


RATES = [
    rate_row(21, "2022-10-01 00:00:00", 410, 420, "0.5"),
    rate_row(22, "2022-10-01 12:00:00", 410, 420, "0.5"),
    rate_row(23, "2022-10-01 00:00:00", 410, 430, "9.0"),
    rate_row(24, "2022-10-01 00:00:00", 430, 420, "1.25"),
    rate_row(25, "2022-10-02 00:00:00", 410, 420, "0.6"),
]


@pytest.fixture
def ledger(spark):
    return spark.createDataFrame(TXN, TXN_SCHEMA), spark.createDataFrame(RATES, RATE_SCHEMA)


def measures(df):
    return {
        (r.date_update, r.currency_from): (
            r.amount_total, r.cnt_transactions, r.avg_transactions_per_account, r.cnt_accounts_make_transactions,
        )
        for r in df.collect()
    }


def test_golden_mart(ledger):
    txn, rates = ledger
    got = measures(mart.global_metrics(txn, rates))
    assert got == {
        (date(2022, 10, 1), 410): (D("5.13"), 2, D("2.56"), 2),
        (date(2022, 10, 1), 420): (D("150.00"), 3, D("50.00"), 2),
        (date(2022, 10, 1), 430): (D("10.00"), 1, D("10.00"), 1),
        (date(2022, 10, 2), 410): (D("18.00"), 1, D("18.00"), 1),
    }


def test_conflicting_rates_multiply_rows_and_are_reported(spark, ledger):
    txn, rates = ledger
    extra = spark.createDataFrame([rate_row(26, "2022-10-01 08:00:00", 430, 420, "1.5")], RATE_SCHEMA)
    rates = rates.unionByName(extra)
    got = measures(mart.global_metrics(txn, rates))
    assert got[(date(2022, 10, 1), 430)] == (D("22.00"), 2, D("11.00"), 1)
    problems = {(r.date_update, r.currency_from): r.problem for r in mart.rate_coverage(txn, rates).collect()}
    assert problems == {(date(2022, 10, 1), 430): "conflict"}


def test_staged_twice_counts_twice(spark, ledger):
    txn, rates = ledger
    txn = txn.unionByName(txn.where("id = 10"))
    assert measures(mart.global_metrics(txn, rates))[(date(2022, 10, 1), 430)] == (D("20.00"), 2, D("10.00"), 1)


def test_missing_rate_gives_null_total_and_refuses_day(spark, ledger):
    txn, rates = ledger
    rates = rates.where("id <> 24")
    metrics = mart.global_metrics(txn, rates)
    assert measures(metrics)[(date(2022, 10, 1), 430)] == (None, 1, None, 1)
    empty = metrics.limit(0)
    refused = publish.refused_days(mart.new_metric_rows(metrics, empty), mart.rate_coverage(txn, rates))
    assert [r.date_update for r in refused.collect()] == [date(2022, 10, 1)]
    inserted = publish.publishable_rows(mart.new_metric_rows(metrics, empty), mart.rate_coverage(txn, rates))
    assert {r.date_update for r in inserted.collect()} == {date(2022, 10, 2)}


def test_first_write_wins(spark, ledger):
    txn, rates = ledger
    published = mart.global_metrics(txn, rates)
    later = txn.unionByName(spark.createDataFrame([txn_row(12, "h", 5, 430, "done", "4.00", "2022-10-01 20:00:00")], TXN_SCHEMA))
    recomputed = mart.global_metrics(later, rates)
    assert measures(recomputed)[(date(2022, 10, 1), 430)] == (D("15.00"), 2, D("7.50"), 2)
    assert mart.new_metric_rows(recomputed, published).count() == 0


def test_coverage_from_mart_equals_coverage(spark):
    from compare import data_root
    from fxledger.sources.tables import Tables

    for scale in ("sf0.01", "odd"):
        t = Tables(spark, data_root(scale))
        direct = sorted(map(tuple, mart.rate_coverage(t.pay_txn, t.pay_rate).collect()))
        derived = mart.coverage_from_metrics(mart.global_metrics(t.pay_txn, t.pay_rate), t.pay_rate)
        assert sorted(map(tuple, derived.collect())) == direct and direct


def test_day_range_equals_full_mart_restricted_and_reaches_the_scan(spark):
    from compare import data_root
    from fxledger.sources.tables import Tables

    t = Tables(spark, data_root("sf0.01"))
    full = mart.global_metrics(t.pay_txn, t.pay_rate)
    part = mart.global_metrics(t.pay_txn, t.pay_rate, start="2022-10-05", end="2022-10-09")
    want = sorted(map(tuple, full.where("date_update between '2022-10-05' and '2022-10-09'").collect()))
    assert sorted(map(tuple, part.collect())) == want and want
    jvm = spark.sparkContext._jvm
    plan = jvm.PythonSQLUtils.explainString(part._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "transaction_dt" in line]
    assert pushed and "GreaterThanOrEqual(transaction_dt" in pushed[0] and "LessThan(transaction_dt" in pushed[0]
