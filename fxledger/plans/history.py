"""The detailed layer: every state that a payment operation ever had.

The store holds for it:

* ``history``  - one row per version of an operation, with the period in which
  it was the valid one, stored by arrival day.
* ``accounts``, ``currencies``, ``countries``, ``transaction_types`` - reference
  tables with one row per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.session import cut_lineage, fresh_folder
from fxledger.sources.layout import clustered
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import Tables

DETAILS = (
    "status string, account_number_from long, account_number_to long, currency_code long, country string,"
    " transaction_type string, amount decimal(14,2), transaction_dt timestamp_ntz"
)
HISTORY = f"operation_id string, version long, id long, valid_from timestamp_ntz, valid_to timestamp_ntz, {DETAILS}"
COLUMNS = [field.split()[0] for field in HISTORY.split(", ")]
PERIOD = ["version", "valid_from", "valid_to"]
REFERENCES = {
    "accounts": ("account long", ["account_number_from", "account_number_to"]),
    "currencies": ("currency_code long", ["currency_code"]),
    "countries": ("country string", ["country"]),
    "transaction_types": ("transaction_type string", ["transaction_type"]),
}
"""Reference tables: their column, and the columns whose values they hold."""


def with_periods(versions: DataFrame) -> DataFrame:
    """All versions of some operations with their place and validity.

    ``valid_from`` comes in as the time a version arrived, or as computed before,
    and never goes back: a version that arrived out of order is valid from when
    the one before it was. Every window runs in one sort by operation.
    """
    by_id = Window.partitionBy("operation_id").orderBy("id")
    so_far = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = versions.withColumn("version", F.row_number().over(by_id).cast("long")).withColumn("valid_from", F.max("valid_from").over(so_far))
    return started.withColumn("valid_to", F.lead("valid_from").over(by_id))


def add_references(store: LedgerStore, txn: DataFrame) -> None:
    """Add the values of ``txn`` that the reference tables lack."""
    for name, (schema, columns) in REFERENCES.items():
        column = schema.split()[0]
        values = txn.select(F.explode(F.array(*columns)).alias(column)).where(F.col(column).isNotNull()).distinct()
        new = cut_lineage(values.join(store.rows(name, schema), column, "left_anti"))
        new.write.mode("append").parquet(store.path(name))


def add_versions(store: LedgerStore, txn: DataFrame) -> None:
    """Add staged transactions to the history and end the periods they replace.

    Of the stored history, only operations that ``txn`` has too are compared, and
    only arrival days with a new or changed row are written again. Rows loaded
    again change nothing, rows loaded late find their place, and a load that broke
    off is completed by repeating it.
    """
    stored = store.rows("history", f"{HISTORY}, arrival_date date")
    given = txn.dropDuplicates(["id"]).withColumns({"valid_from": F.col("msg_dttm"), "arrival_date": F.to_date("msg_dttm")})
    details = [c for c in COLUMNS if c not in PERIOD or c == "valid_from"]
    known = stored.join(given.select("operation_id").distinct(), "operation_id", "left_semi")
    new = given.select(*details, "arrival_date").join(stored.select("id"), "id", "left_anti")
    before = F.struct(*PERIOD).alias("_before")
    versions = with_periods(known.select(*details, "arrival_date", before).unionByName(new, allowMissingColumns=True))
    changed = cut_lineage(versions.where(~F.struct(*PERIOD).eqNullSafe(F.col("_before"))).drop("_before"))
    days = [r.arrival_date for r in changed.select("arrival_date").distinct().collect()]
    if days:
        kept = stored.where(F.col("arrival_date").isin(days)).join(changed.select("id"), "id", "left_anti")
        rows = cut_lineage(kept.unionByName(changed))
        store.overwrite_partitions("history", clustered(rows, "arrival_date", ["operation_id", "id"]), ["arrival_date"])


def history(store: LedgerStore) -> DataFrame:
    """Every version of every operation."""
    return store.rows("history", f"{HISTORY}, arrival_date date").select(*COLUMNS)


def state_at(store: LedgerStore, time) -> DataFrame:
    """Each operation as it was at ``time``. Later arrival days are not read."""
    at = F.lit(time).cast("timestamp_ntz")
    rows = store.rows("history", f"{HISTORY}, arrival_date date").where(F.col("arrival_date") <= at.cast("date"))
    return rows.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))).select(*COLUMNS)


def detail_layer(spark: SparkSession, root: str) -> DataFrame:
    """The history of all staged operations, its reference tables stored too."""
    store = LedgerStore(spark, fresh_folder(spark, "detail-layer"))
    txn = Tables(spark, root).pay_txn
    add_references(store, txn)
    add_versions(store, txn)
    return history(store)
