"""Table upkeep jobs: layout, repair, bulk files and the operation state
table. Each ``(spark, root)`` job works in a fresh folder under the
session's checkpoint folder and returns what it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import mart, messages
from fxledger.operators.joins import bounded_broadcast
from fxledger.plans.staging import not_staged
from fxledger.session import fresh_folder
from fxledger.sources import csvfiles
from fxledger.sources.layout import write_clustered
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import TXN_COLUMNS, Tables

STATE_COLUMNS = [
    "operation_id", "id", "status", "account_number_from", "currency_code", "amount", "transaction_dt",
]


def write_partitioned(txn: DataFrame, path: str) -> None:
    """Store staged transactions partitioned by business date and clustered
    by (object_id, sent_dttm) inside each date."""
    write_clustered(
        txn.withColumn("business_date", F.to_date("transaction_dt")),
        path,
        "business_date",
        ["object_id", "sent_dttm"],
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TXN_COLUMNS, "business_date")


def write_partitioned_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Staged transactions stored by business date, read back."""
    path = fresh_folder(spark, "pay-txn-by-day")
    write_partitioned(Tables(spark, root).pay_txn, path)
    return read_partitioned(spark, path)


def dedupe(txn: DataFrame) -> DataFrame:
    """One row per staged id; rows sharing an id are identical copies."""
    return txn.dropDuplicates(["id"])


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The staged transactions rewritten without repeated copies."""
    path = fresh_folder(spark, "pay-txn-deduped")
    dedupe(Tables(spark, root).pay_txn).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*TXN_COLUMNS)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Staged transactions written as CSV files and loaded back."""
    path = fresh_folder(spark, "pay-txn-csv")
    csvfiles.export_csv(Tables(spark, root).pay_txn, path)
    return csvfiles.read_export(spark, path)


def load_lines_into(store: LedgerStore, lines: DataFrame, once: bool = False) -> DataFrame:
    """Append the valid bulk-load ``lines`` to the staged transactions and the
    others to ``bulk_quarantine``; returns the rows appended, with their file
    and line number.

    A file sent again is staged again, as ``dedupe`` can repair. With ``once``,
    an id that is staged already is left out, and an id on several lines comes
    from the first line of the first file.
    """
    loaded, rejected = csvfiles.csv_bulk_load(lines)
    loaded = loaded.checkpoint()
    if once:
        first = loaded.groupBy("id").agg(F.min_by(F.struct(*loaded.columns), F.struct("file_name", "line_no")).alias("_row"))
        loaded = not_staged(first.select("_row.*"), store.read("pay_txn")).select(*loaded.columns).checkpoint()
    store.append("bulk_quarantine", rejected)
    store.append("pay_txn", loaded.select(*TXN_COLUMNS))
    return loaded


def csv_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the bulk-load lines; malformed lines are quarantined."""
    store = LedgerStore(spark, fresh_folder(spark, "csv-bulk-load")).based_on(root, ["pay_txn"])
    return load_lines_into(store, Tables(spark, root).copy_lines).select("file_name", "line_no", *TXN_COLUMNS)


def metrics_after_file_load(spark: SparkSession, root: str) -> DataFrame:
    """The mart of every business day that the bulk-load files add rows to.

    Each id is staged once, so files sent again change nothing.
    """
    store = LedgerStore(spark, fresh_folder(spark, "file-load")).based_on(root, ["pay_txn", "pay_rate"])
    added = load_lines_into(store, Tables(spark, root).copy_lines, once=True)
    days = added.select(F.to_date("transaction_dt").alias("_day")).distinct()
    staged = store.read("pay_txn")
    touched = staged.join(bounded_broadcast(days), F.to_date("transaction_dt") == F.col("_day"), "left_semi")
    return mart.global_metrics(touched, store.read("pay_rate"))


def merge_operation_state(state: DataFrame, versions: DataFrame) -> DataFrame:
    """Each operation's current version after merging ``versions`` into the
    keyed ``state``: the highest id wins, so merging twice changes nothing."""
    both = state.select(*STATE_COLUMNS).unionByName(versions.select(*STATE_COLUMNS))
    latest = both.groupBy("operation_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS[1:]), F.col("id")).alias("_v")
    )
    return latest.select("operation_id", *[F.col("_v." + c).alias(c) for c in STATE_COLUMNS[1:]])


def operation_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Operation state table after merging staged and newly parsed versions.

    The state table is stored hash-partitioned by ``operation_id`` as a new
    snapshot per merge; the merge is a union and a grouped max, so a rerun of
    the same input leaves it unchanged.
    """
    t = Tables(spark, root)
    folder = fresh_folder(spark, "operation-state")
    empty = spark.createDataFrame([], t.pay_txn.select(*STATE_COLUMNS).schema)
    first = merge_operation_state(empty, t.pay_txn).unionByName(empty)
    first.repartition("operation_id").write.mode("overwrite").parquet(f"{folder}/v1")
    state = spark.read.parquet(f"{folder}/v1")
    merged = merge_operation_state(state, messages.parse_transactions(t.raw_log))
    merged.repartition("operation_id").write.mode("overwrite").parquet(f"{folder}/v2")
    return spark.read.parquet(f"{folder}/v2").select(*STATE_COLUMNS)
