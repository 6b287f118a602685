"""Bringing payments into the staged table that a misspelling kept out."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.functions.values import json_text, strict_t_timestamp
from fxledger.operators import messages
from fxledger.plans.staging import STAGING_TABLES, not_staged, open_store
from fxledger.session import cut_lineage
from fxledger.sources.store import LedgerStore
from fxledger.sources.tables import TXN_COLUMNS

SPELLINGS = rf"^ *(?i:{messages.TRANSACTION}) *\z"
"""Message types that are read as a transaction: any ASCII case, spaces around."""
REPAIRED_FIELDS = [
    (name, path, "cut_ts" if rule == "strict_ts" else rule) for name, path, rule in messages.TRANSACTION_FIELDS
]


def repaired(raw: DataFrame) -> DataFrame:
    """Messages that are meant as transactions, parsed with a tolerant message type
    and send time: typed columns, ``_reason`` if they are still refused, and
    ``repair``, which names what had to be repaired (NULL: nothing)."""
    meant = raw.where(F.col("object_type").rlike(SPELLINGS)).withColumn("_type", F.col("object_type"))
    parsed = messages.parse_checked(
        meant.withColumn("object_type", F.lit(messages.TRANSACTION)), messages.TRANSACTION, ["_type"], REPAIRED_FIELDS
    )
    # Only what parses is read again, to see how its send time was written.
    text = F.when(F.col("_reason").isNull(), F.col("msg_value"))
    read = messages.with_message(parsed, text)
    wrong_type = F.col("_type") != messages.TRANSACTION
    wrong_time = strict_t_timestamp(json_text(F.col("_v"), "$.sent_dttm")).isNull()
    repair = F.when(wrong_type & wrong_time, "both").when(wrong_type, "type").when(wrong_time, "sent_dttm")
    return read.withColumn("repair", F.when(F.col("_reason").isNull(), repair)).drop("_v")


def recover_rejects_into(store: LedgerStore, announce: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Stage the payments that repairs make valid and return them.

    They leave the quarantine; messages beyond repair are kept there with the
    reason. A run that broke off is completed by the next one. ``announce`` is
    given the new rows before they are stored, as in daily staging.
    """
    waiting = not_staged(store.read("raw_log"), store.read("pay_txn"))
    checked = repaired(waiting).where(F.col("_reason").isNotNull() | F.col("repair").isNotNull())
    checked = cut_lineage(checked.withColumn("msg_value", F.when(F.col("_reason").isNotNull(), F.col("msg_value"))))
    recovered = checked.where(F.col("_reason").isNull()).select(*TXN_COLUMNS, "repair")
    if announce:
        announce(recovered.drop("repair"))
    store.append("pay_txn", recovered.drop("repair"))
    held = store.read("quarantine")
    hopeless = messages.rejects(checked.withColumn("object_type", F.col("_type")))
    store.append("quarantine", cut_lineage(hopeless.join(held.select("id"), "id", "left_anti").select(*held.columns)))
    store.release(cut_lineage(held.select("id").join(store.read("pay_txn").select("id"), "id", "left_semi")))
    return recovered


def recover_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Payments staged after repairing their message type or send time."""
    return recover_rejects_into(open_store(spark, root, "recover-rejects", STAGING_TABLES))
