"""Staging and publishing jobs that write to a ledger store.

Library entry points take a ``LedgerStore``; the ``(spark, root)`` jobs at the
bottom start a fresh store under the session's checkpoint folder, seeded with
copies of the tables under ``root``, run the job and return its result.

Write order makes every job safe to rerun after a crash: data first, cursors
last. New rows are checkpointed before they are appended, so the returned
result does not re-read the table it was appended to.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import cursors as cur
from fxledger.operators import mart, messages, publish
from fxledger.operators.rates import cross_rates, with_cross_rates
from fxledger.plans.rawlog import land_batch
from fxledger.session import fresh_folder
from fxledger.sources.layout import clustered
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import MART_COLUMNS, RATE_COLUMNS, TXN_COLUMNS, read_table


def not_staged(rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows whose id the staged table does not hold.

    Ingest ids grow with landing order, so only staged ids at or above the
    lowest candidate id can match; that bound is pushed into the staged scan.
    """
    low = rows.agg(F.min("id")).first()[0]
    if low is None:
        return rows
    existing = staged.where(F.col("id") >= F.lit(low)).select("id")
    return rows.join(existing, "id", "left_anti")


@dataclass
class StageResult:
    staged: DataFrame
    rejected: DataFrame


def _stage(
    store: LedgerStore, object_type: str, start=None, end=None, announce: Callable[[DataFrame], None] | None = None
) -> StageResult:
    raw = store.read("raw_log", start, end)
    # Files of an append still running become visible one by one. Taking only
    # ids known to be landed keeps a cursor from passing rows not visible yet.
    landed = store.landing()
    if landed is not None:
        raw = raw.where(F.col("id") <= landed[0])
    cursors = store.read_cursors()
    sliced = cur.incremental_slice(raw, cursors, object_type, start, end).withColumn(
        "object_type", F.lit(object_type)
    )
    table, columns = ("pay_txn", TXN_COLUMNS) if object_type == messages.TRANSACTION else ("pay_rate", RATE_COLUMNS)
    # Parse the slice once: the staged rows, the quarantine and the new cursors
    # all read this materialized result. Message text is kept only on rows
    # bound for the quarantine.
    checked = messages.parse_checked(sliced, object_type)
    checked = checked.withColumn(
        "msg_value", F.when(F.col("_reason").isNotNull(), F.col("msg_value"))
    ).checkpoint()
    parsed = checked.where(F.col("_reason").isNull()).select(*columns)
    rejected = messages.rejects(checked)
    new = not_staged(parsed, store.read(table)).select(*columns).checkpoint()
    rejected = rejected.join(store.read("quarantine").select("id"), "id", "left_anti").checkpoint()
    if announce:
        announce(new)
    store.append(table, new)
    store.append("quarantine", rejected)
    advances = cur.cursor_advances(checked, cursors, start, end)
    store.write_cursors(cur.upsert_cursors(cursors, advances))
    return StageResult(new, rejected)


def stage_transactions_into(
    store: LedgerStore, start=None, end=None, announce: Callable[[DataFrame], None] | None = None
) -> StageResult:
    """Stage new transaction messages of each arrival day (all, or
    ``start..end``) after that day's cursor.

    ``announce`` is given the new rows before they are stored, so that a job
    that follows the table can note them first. After a crash in between, the
    next run announces again those that are not stored yet."""
    return _stage(store, messages.TRANSACTION, start, end, announce)


def stage_rates_into(store: LedgerStore, start=None, end=None) -> StageResult:
    """Stage new exchange-rate messages of each arrival day (all, or
    ``start..end``) after that day's cursor."""
    return _stage(store, messages.CURRENCY, start, end)


@dataclass
class PublishResult:
    inserted: DataFrame
    refused: DataFrame


def load_metrics_into(store: LedgerStore, start=None, end=None, derive_rates: bool = False) -> PublishResult:
    """Insert computed mart rows of business days (all, or ``start..end``)
    for keys not stored yet, refusing days with a missing or conflicting
    rate. Appends in one write; reports refused days.

    With ``derive_rates``, a missing rate is derived through the second quote
    currency where that day allows it; the inserted rows then also have
    ``derived_rate``, NULL where the rate is a direct one or not needed."""
    txn, rates, stored = store.read("pay_txn", start, end), store.read("pay_rate", start, end), store.read("mart")
    if derive_rates:
        derived = cross_rates(rates).checkpoint()
        rates = with_cross_rates(rates, derived)
    # The computed mart is small (days x currencies): materialize it once and
    # derive the rate check from it instead of reading the transactions again.
    metrics = mart.global_metrics(txn, rates, start=start, end=end).checkpoint()
    coverage = mart.coverage_from_metrics(metrics, rates).checkpoint()
    candidates = mart.new_metric_rows(metrics, stored)
    inserted = publish.publishable_rows(candidates, coverage)
    if derive_rates:
        used = derived.withColumnsRenamed({"rate_date": "date_update", "currency_code": "currency_from"})
        inserted = inserted.join(used, ["date_update", "currency_from"], "left")
    inserted = inserted.checkpoint()
    refused = publish.refused_days(candidates, coverage).checkpoint()
    store.append("mart", inserted.select(*MART_COLUMNS), ["date_update"], ["currency_from"])
    store.append("reports/refused_days", refused)
    return PublishResult(inserted, refused)


def rebuild_metrics_into(store: LedgerStore) -> DataFrame:
    """Recompute every day that passes the rate check and overwrite only
    those day partitions; report the days kept as stored."""
    txn, rates = store.read("pay_txn"), store.read("pay_rate")
    current = mart.global_metrics(txn, rates).checkpoint()
    coverage = mart.coverage_from_metrics(current, rates).checkpoint()
    days = publish.rebuilt_days(current, coverage)
    fresh = current.join(days, "date_update", "left_semi").select(*MART_COLUMNS).checkpoint()
    kept = (
        coverage.join(current.select("date_update").distinct(), "date_update", "left_semi")
        .groupBy("date_update")
        .agg(F.sort_array(F.collect_list(F.struct("currency_from", "problem", "rates"))).alias("offending_keys"))
        .checkpoint()
    )
    store.overwrite_partitions("mart", clustered(fresh, "date_update", ["currency_from"]), ["date_update"])
    store.append("reports/kept_days", kept)
    return store.read("mart")


def backfill_into(store: LedgerStore, arrival=(None, None), business=(None, None)) -> PublishResult:
    """Stage the arrival days ``arrival`` (default all) of both message types,
    then publish the business days ``business`` (default all): one pass per
    stage, staging before publishing."""
    stage_transactions_into(store, *arrival)
    stage_rates_into(store, *arrival)
    return load_metrics_into(store, *business)


def land_and_publish_into(store: LedgerStore, records: DataFrame) -> PublishResult:
    """The whole daily run: land new stream ``records``, stage both message
    types, then publish every business day that can be published. Each step
    can be run again after a crash and adds only what is missing."""
    land_batch(store, records)
    stage_transactions_into(store)
    stage_rates_into(store)
    return load_metrics_into(store, derive_rates=True)


STAGING_TABLES = ["raw_log", "load_cursors", "pay_txn", "pay_rate"]
MART_TABLES = ["pay_txn", "pay_rate", "mart_published"]


def open_store(spark: SparkSession, root: str, label: str, names: list[str]) -> LedgerStore:
    """A fresh store reading the input tables under ``root`` in place."""
    return LedgerStore(spark, fresh_folder(spark, label)).based_on(root, names)


def stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows staged by one daily transaction staging run over ``root``."""
    return stage_transactions_into(open_store(spark, root, "stage-transactions", STAGING_TABLES)).staged


def stage_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rows staged by one daily rate staging run over ``root``."""
    return stage_rates_into(open_store(spark, root, "stage-rates", STAGING_TABLES)).staged


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows inserted by one publishing run over ``root``."""
    return load_metrics_into(open_store(spark, root, "load-metrics", MART_TABLES)).inserted


def publish_with_cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows inserted by a run that derives missing rates through the
    second quote currency."""
    return load_metrics_into(open_store(spark, root, "publish-cross", MART_TABLES), derive_rates=True).inserted


def stream_to_mart(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows inserted by landing the stream records, staging and publishing."""
    store = open_store(spark, root, "stream-to-mart", STAGING_TABLES + ["mart_published"])
    return land_and_publish_into(store, read_table(spark, root, "bus_records")).inserted


def append_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The whole mart after one publishing run over ``root``."""
    store = open_store(spark, root, "append-metrics", MART_TABLES)
    load_metrics_into(store)
    return store.read("mart")


def rebuild_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The whole mart after rebuilding every day that passes the rate check."""
    store = LedgerStore(spark, fresh_folder(spark, "rebuild-metrics"))
    store.based_on(root, ["pay_txn", "pay_rate"]).seed(root, ["mart_published"])
    return rebuild_metrics_into(store)


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows inserted by staging every arrival day and then publishing."""
    names = STAGING_TABLES + ["mart_published"]
    return backfill_into(open_store(spark, root, "backfill", names)).inserted


def upsert_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Cursor table after staging every arrival day of both types."""
    store = open_store(spark, root, "upsert-cursors", STAGING_TABLES)
    stage_transactions_into(store)
    stage_rates_into(store)
    final = store.read_cursors()
    return final.select(
        "workflow_key", "workflow_settings", cur.cursor_value(F.col("workflow_settings")).alias("last_loaded_id")
    )
