"""Payments that were probably made twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAME = ["account_number_from", "account_number_to", "currency_code", "amount"]
DAY = 24 * 3600 * 1_000_000
MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', transaction_dt)"


def repeated_payments(latest: DataFrame) -> DataFrame:
    """Payments equal to an earlier one of the last 24 hours in sender, receiver,
    currency and amount, but made under another operation id.

    ``repeats`` counts these earlier payments, ``previous_id`` is the last of them.
    Copies of an id count once, amounts of zero or less not at all. Each payment is
    compared within its own day and passed on to the next, so a sender who pays
    the same amount all the time is spread over as many tasks as there are days.
    """
    paid = latest.where("amount > 0").dropDuplicates(["day", "operation_id", "id"])
    timed = paid.select("id", "operation_id", *SAME, "transaction_dt", F.expr(MICROS).alias("at"))
    own = F.floor(F.col("at") / DAY)
    rows = timed.withColumn("own", own).withColumn("bucket", F.explode(F.array("own", F.col("own") + 1)))
    together = [*SAME, "bucket"]

    def earlier(*by: str):
        """Payments of the 24 hours before, without those at the same moment
        whose id is not lower."""
        last_day = Window.partitionBy(*together, *by).orderBy("at").rangeBetween(-DAY, 0)
        not_lower = Window.partitionBy(*together, *by, "at").orderBy(F.desc("id"))
        return F.count(F.lit(1)).over(last_day) - F.row_number().over(not_lower)

    in_order = Window.partitionBy(*together).orderBy("at", "id")
    rows = rows.withColumns({
        "repeats": earlier() - earlier("operation_id"),
        "before": F.lag("id").over(in_order),
        "other": F.lag("operation_id").over(in_order) != F.col("operation_id"),
    })
    # among payments of one operation in a row, all follow the one before the first
    previous = F.last(F.when(F.col("other"), F.col("before")), ignorenulls=True).over(in_order)
    rows = rows.withColumn("previous_id", previous).where("bucket = own and repeats > 0")
    return rows.select("id", "operation_id", *SAME, "transaction_dt", "repeats", "previous_id")
