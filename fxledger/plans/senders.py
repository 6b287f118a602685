"""Active senders over any days, from one small summary per day and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import estimates, mart
from fxledger.session import cut_lineage, fresh_folder
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import Tables

SUMMARIES = "currency_code long, senders binary, day date"


def add_senders(store: LedgerStore, latest: DataFrame) -> None:
    """Add the senders of current transactions to the stored summaries.

    Only the days of ``latest`` are read and replaced. Adding rows again, after a
    crash or by mistake, changes nothing. A sender can't be taken out again."""
    new = cut_lineage(estimates.sender_summaries(latest))
    days = [r.day for r in new.select("day").distinct().collect()]
    stored = store.rows("sender_days", SUMMARIES).where(F.col("day").isin(days))
    store.overwrite_partitions("sender_days", cut_lineage(estimates.united(stored.unionByName(new), "day", "currency_code")), ["day"])


def active_senders(spark: SparkSession, root: str) -> DataFrame:
    """Active senders over the last day, week and 30 days, per currency and overall."""
    store = LedgerStore(spark, fresh_folder(spark, "active-senders"))
    add_senders(store, mart.latest_operation(mart.eligible_transactions(Tables(spark, root).pay_txn)))
    return estimates.active_senders(store.rows("sender_days", SUMMARIES))
