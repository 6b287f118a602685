"""A mart that is kept current while messages are staged.

The store holds three tables for it:

* ``current_mart``    - a snapshot of the sums and mart rows after each run.
* ``current_moves``   - what each run changed per sender, stored by business day.
* ``current_arrived`` - the rows that each run staged, noted before they are
  stored as staged rows.

A run that breaks off is finished by the next one: it finds in the notes which
staged rows the mart lacks, and replaces whatever else the broken run stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import increments, mart
from fxledger.plans import staging
from fxledger.session import cut_lineage
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import MART_COLUMNS

TOTALS = [*increments.KEY, "amount", "operations", "senders"]
MOVES = "currency_code long, account_number_from long, amount decimal(20,2), operations long, day date, run int"
ARRIVED = "day date, operation_id string, id long, run int"


def _save(store: LedgerStore, totals: DataFrame, run: int) -> None:
    rows = increments.mart_of_totals(totals, store.read("pay_rate"))
    keyed = rows.withColumnsRenamed({"date_update": "day", "currency_from": "currency_code"})
    store.write_snapshot("current_mart", totals.select(*TOTALS).join(keyed, increments.KEY), run)


def current_mart(store: LedgerStore, before: int | None = None) -> DataFrame:
    """The mart as the last run left it, or the last one below ``before``."""
    _, rows = store.read_snapshot("current_mart", before)
    return rows.withColumnsRenamed({"day": "date_update", "currency_code": "currency_from"}).select(*MART_COLUMNS)


def start_mart(store: LedgerStore) -> None:
    """Begin with everything staged so far."""
    moves = increments.first_moves(mart.eligible_transactions(store.read("pay_txn")))
    store.overwrite_partitions("current_moves", moves.withColumn("run", F.lit(0)), ["day", "run"])
    moves = store.rows("current_moves", MOVES)
    none = store.spark.createDataFrame([], "day date, currency_code long, amount decimal(20,2), operations long, senders long")
    _save(store, increments.add_moves(none, moves, moves.limit(0)), 0)


def update_mart(store: LedgerStore, start=None, end=None) -> DataFrame:
    """Stage new messages of the arrival days ``start..end`` (default all), keep
    the mart current and return the mart rows that changed.

    Only business days with new rows are read, and of these only operations with
    a new version are compared. The moves of a business day are one folder for
    each run that added rows to it.
    """
    if store.read_snapshot("current_mart") is None:
        start_mart(store)
    last, state = store.read_snapshot("current_mart")
    run = last + 1

    def note(new: DataFrame) -> None:
        rows = mart.eligible_transactions(new).select("day", "operation_id", "id", F.lit(run).alias("run"))
        rows.write.mode("append").partitionBy("run").parquet(store.path("current_arrived"))

    staging.stage_transactions_into(store, start, end, announce=note)
    staging.stage_rates_into(store, start, end)
    arrived = cut_lineage(store.rows("current_arrived", ARRIVED).where(F.col("run") == run).drop("run"))
    days = [r.day for r in arrived.select("day").distinct().collect()]
    totals = state.select(*TOTALS)
    if days:
        staged = store.read("pay_txn", min(days), max(days), days)
        eligible = mart.eligible_transactions(staged, min(days), max(days)).where(F.col("day").isin(days))
        moves = cut_lineage(increments.version_moves(eligible, arrived))
        store.overwrite_partitions("current_moves", moves.withColumn("run", F.lit(run)), ["day", "run"])
        stored = store.rows("current_moves", MOVES)
        totals = increments.add_moves(totals, moves, stored.where(F.col("day").isin(days) & (F.col("run") < run)))
    _save(store, cut_lineage(totals), run)
    return last_changes(store)


def last_changes(store: LedgerStore) -> DataFrame:
    """The mart rows that the last run changed, with their figures before and after."""
    run, _ = store.read_snapshot("current_mart")
    return cut_lineage(increments.changed_rows(current_mart(store, run), current_mart(store)))


def mart_changes(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows that change when all new messages are staged."""
    return update_mart(staging.open_store(spark, root, "mart-changes", staging.STAGING_TABLES))
