"""Estimated active senders against exact counts."""

from datetime import timedelta

from compare import data_root
from fxledger.operators import estimates, mart
from fxledger.plans import senders
from fxledger.session import fresh_folder
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import Tables


def exact(latest):
    rows = {(r.day, r.currency_code, r.account_number_from) for r in latest.collect()}
    days = {d for d, _, _ in rows}
    counts = {}
    for day in days:
        for span in (1, 7, 30):
            inside = [(c, s) for d, c, s in rows if day - timedelta(days=span) < d <= day]
            for currency in {c for c, _ in inside} | {None}:
                counts[day, span, currency] = len({s for c, s in inside if currency in (None, c)})
    return counts


def test_estimates_are_close_and_adding_again_changes_nothing(spark):
    latest = mart.latest_operation(mart.eligible_transactions(Tables(spark, data_root("sf0.01")).pay_txn)).checkpoint()
    store = LedgerStore(spark, fresh_folder(spark, "test-senders"))
    counts = exact(latest)
    results = []
    for part in (latest.where("id % 3 = 0"), latest, latest.where("id % 2 = 0")):
        senders.add_senders(store, part)
        got = estimates.active_senders(store.rows("sender_days", senders.SUMMARIES)).collect()
        results.append({(r.day, r.span_days, r.currency_code): r.approx_senders for r in got})
    assert results[1] == results[2]
    assert results[1].keys() == counts.keys()
    assert all(abs(results[1][k] - n) <= max(1, 0.02 * n) for k, n in counts.items())
