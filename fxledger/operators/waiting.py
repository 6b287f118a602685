"""Payments that wait too long for an end.

What is known of an operation is its earliest open message and the time of its
earliest finishing one. Both are minima: what different messages tell can be
united in any order, and repeated messages change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_STATUSES = ["queued", "in_progress"]
LIMIT = "INTERVAL 1 HOUR"
WAITS = (
    "operation_id string, finished timestamp_ntz, latest timestamp_ntz, opened struct<waiting_since: timestamp_ntz,"
    " partition: int, offset: bigint, account_number_from: bigint, currency_code: bigint, amount: decimal(14,2)>"
)


def operation_waits(parsed: DataFrame) -> DataFrame:
    """Per operation of parsed transactions with their stream positions: its
    earliest open message (``opened``) and earliest end (``finished``)."""
    is_open = F.col("status").isin(OPEN_STATUSES)
    message = F.struct(
        F.col("msg_dttm").alias("waiting_since"), "partition", "offset", "account_number_from", "currency_code", "amount"
    )
    return parsed.groupBy("operation_id").agg(
        F.min(F.when(is_open, message)).alias("opened"), F.min(F.when(~is_open, F.col("msg_dttm"))).alias("finished")
    )


def latest_time(records: DataFrame) -> DataFrame:
    """One row with the newest record time, by which waiting is measured."""
    return records.agg(F.max("timestamp").cast("timestamp_ntz").alias("latest"))


def stuck_operations(waits: DataFrame) -> DataFrame:
    """Operations that had no end within the limit after their earliest open
    message, once the stream has passed that deadline."""
    now = F.lit(waits.agg(F.max("latest")).first()[0]).cast("timestamp_ntz")
    united = waits.where(F.col("operation_id").isNotNull()).groupBy("operation_id").agg(
        F.min("opened").alias("opened"), F.min("finished").alias("finished")
    )
    deadline = F.col("opened.waiting_since") + F.expr(LIMIT)
    late = united.where((deadline < now) & (F.col("finished").isNull() | (F.col("finished") > deadline)))
    return late.select("operation_id", *[f"opened.{c}" for c in ("waiting_since", "account_number_from", "currency_code", "amount")])
