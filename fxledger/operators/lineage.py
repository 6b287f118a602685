"""What became of each landed message on its way to the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.joins import bounded_broadcast
from fxledger.operators.mart import can_count, eligible_transactions
from fxledger.operators.messages import CURRENCY, TRANSACTION, check_messages

FIELDS = ["operation_id", "account_number_from", "currency_code", "status", "transaction_dt"]


def message_lineage(raw: DataFrame, txn: DataFrame, published: DataFrame) -> DataFrame:
    """One row per message of ``raw`` with its ``outcome``, the first that applies:

    * ``ignored``: not a transaction or rate message.
    * ``rejected``: fails its parse.
    * ``rate``: a valid rate.
    * ``not_eligible``: a transaction that the mart does not count.
    * ``replaced``: a later version of the operation exists on that business day,
      staged or in the log.
    * ``already_published``: the mart has stored its day and currency.
    * ``current``: counts, or will count once its day is published.

    The log is parsed once. Messages that need no comparison with other versions
    get a group of their own, so they do not gather in one task.
    """
    checked = check_messages(raw, transaction_fields=FIELDS)
    early = (
        F.when(F.col("_reason").isNotNull(), "rejected")
        .when(F.col("object_type") == CURRENCY, "rate")
        .when(~F.coalesce(can_count(), F.lit(False)), "not_eligible")
    )
    landed = checked.select(
        "id", early.alias("_early"), F.to_date("transaction_dt").alias("day"), "operation_id", "currency_code", F.lit(True).alias("_landed")
    )
    staged = eligible_transactions(txn).select("id", "day", "operation_id")
    alone = F.when(F.col("_early").isNotNull(), F.col("id"))
    versions = landed.unionByName(staged, allowMissingColumns=True).withColumn("_alone", alone)
    shared = F.col("_alone").isNull()
    operation = Window.partitionBy(
        "_alone", F.when(shared, F.col("day")), F.when(shared, F.col("operation_id"))
    )
    judged = versions.withColumn("_newest", F.max("id").over(operation)).where("_landed")
    stored = bounded_broadcast(
        published.select(F.col("date_update").alias("day"), F.col("currency_from").alias("currency_code"), F.lit(True).alias("_stored")).distinct()
    )
    judged = judged.join(stored, ["day", "currency_code"], "left")
    outcome = F.coalesce(
        F.col("_early"),
        F.when(F.col("id") < F.col("_newest"), "replaced").when(F.col("_stored"), "already_published").otherwise("current"),
    )
    compared = F.col("_early").isNull()
    traced = judged.select(
        "id",
        outcome.alias("outcome"),
        F.when(compared, F.col("day")).alias("date_update"),
        F.when(compared, F.col("currency_code")).alias("currency_from"),
    )
    known = F.coalesce(F.col("object_type").isin(TRANSACTION, CURRENCY), F.lit(False))
    ignored = raw.where(~known).select("id", F.lit("ignored").alias("outcome"))
    return traced.unionByName(ignored, allowMissingColumns=True)
