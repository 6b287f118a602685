"""Operation and account activity over the staged transactions.

Copies of one staged id are identical, so they are removed by (operation_id,
id) after hash-partitioning on ``operation_id``; the per-operation work that
follows reuses that partitioning instead of shuffling again. Operations have
a handful of versions, so no operation is a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger import DONE_STATUS, SYSTEM_ACCOUNT


def distinct_versions(txn: DataFrame) -> DataFrame:
    """One row per staged id, clustered by operation."""
    return txn.repartition("operation_id").dropDuplicates(["operation_id", "id"])


def operation_lifecycle(txn: DataFrame, status: str = DONE_STATUS) -> DataFrame:
    """Per operation: versions, first and last status, time span, done
    versions and currencies."""
    return distinct_versions(txn).groupBy("operation_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("status", "id").alias("first_status"),
        F.max_by("status", "id").alias("last_status"),
        F.min("transaction_dt").alias("first_dt"),
        F.max("transaction_dt").alias("last_dt"),
        F.count_if(F.col("status") == status).alias("done_versions"),
        F.count_distinct("currency_code").alias("currencies"),
    )


def status_transitions(txn: DataFrame) -> DataFrame:
    """Counts of consecutive (status, next status) pairs in ingest order."""
    w = Window.partitionBy("operation_id").orderBy("id")
    pairs = distinct_versions(txn).select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("id").over(w).alias("_prev_id"),
    )
    return (
        pairs.where(F.col("_prev_id").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def _first_dated(col: str):
    """Value of ``col`` at the lowest id among versions with a business time."""
    return F.min_by(F.col(col), F.when(F.col("transaction_dt").isNotNull(), F.col("id")))


def status_funnel(txn: DataFrame, status: str = DONE_STATUS) -> DataFrame:
    """Per start day of an operation: operations, and how many end done."""
    ops = distinct_versions(txn).groupBy("operation_id").agg(
        _first_dated("transaction_dt").alias("_start"),
        F.max_by("status", "id").alias("_final"),
    )
    g = (
        ops.where(F.col("_start").isNotNull())
        .groupBy(F.to_date("_start").alias("start_day"))
        .agg(
            F.count(F.lit(1)).alias("operations"),
            F.count_if(F.col("_final") == status).alias("done"),
        )
    )
    return g.withColumn("done_share", F.col("done").cast("double") / F.col("operations").cast("double"))


def _sender_days(eligible: DataFrame) -> DataFrame:
    """Distinct (sender, day) pairs with the sender's first day.

    The pairs are deduplicated before the window, so a sender's window holds at
    most one row per calendar day however busy the sender is.
    """
    pairs = eligible.select(F.col("account_number_from").alias("account"), "day").distinct()
    return pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("account")))


def new_accounts_daily(eligible: DataFrame) -> DataFrame:
    """Per day: active senders, first-time senders and returning senders."""
    g = _sender_days(eligible).groupBy("day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new"),
    )
    return g.withColumn("returning", F.col("active") - F.col("new"))


def weekly_retention(eligible: DataFrame) -> DataFrame:
    """Weekly cohorts of first-time senders and their activity in later weeks.

    Weeks start on Monday. ``cohort_size`` is the number of cohort members;
    every member is active in week 0.
    """
    weeks = eligible.select(
        F.col("account_number_from").alias("account"), F.trunc("day", "week").alias("week")
    ).distinct()
    weeks = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("account")))
    g = weeks.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
    ).agg(F.count(F.lit(1)).alias("senders"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("senders"))).over(
        Window.partitionBy("cohort_week")
    )
    return g.withColumn("cohort_size", size.cast("bigint"))


def velocity_alerts(
    txn: DataFrame,
    min_ops: int = 20,
    window_seconds: int = 600,
    system_account: int = SYSTEM_ACCOUNT,
) -> DataFrame:
    """Senders starting ``min_ops`` or more operations within
    ``window_seconds`` of a start time.

    An operation's sender and start come from its lowest-id version with a
    business time. For each sender and start ``t`` the job counts starts in
    ``[t, t + window)``. Time is cut into buckets one window long and every
    start is also copied into the previous bucket, so each count needs only its
    own (sender, bucket) group: a busy sender is split across buckets instead
    of landing in one task.
    """
    ops = txn.groupBy("operation_id").agg(
        _first_dated("account_number_from").alias("account"),
        _first_dated("transaction_dt").alias("start"),
    )
    ops = ops.where(F.col("start").isNotNull() & (F.col("account") != system_account))
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', start)")
    width = window_seconds * 1_000_000
    bucket = F.floor(micros / F.lit(width))
    copies = F.explode(
        F.array(
            F.struct(bucket.alias("_bucket"), F.lit(True).alias("_own")),
            F.struct((bucket - 1).alias("_bucket"), F.lit(False).alias("_own")),
        )
    )
    ops = ops.select("account", "start", micros.alias("_us"), copies.alias("_c")).select(
        "account", "start", "_us", "_c._bucket", "_c._own"
    )
    w = (
        Window.partitionBy("account", "_bucket")
        .orderBy("_us")
        .rangeBetween(0, width - 1)
    )
    counted = ops.withColumn("ops", F.count(F.lit(1)).over(w))
    return (
        counted.where(F.col("_own") & (F.col("ops") >= min_ops))
        .select("account", F.col("start").alias("window_start"), "ops")
        .distinct()
    )


def late_arrivals(txn: DataFrame, published: DataFrame, status: str = DONE_STATUS) -> DataFrame:
    """Rows that arrived after their business day, by business and arrival
    day, flagged when that business day is already published."""
    late = txn.where(
        F.col("transaction_dt").isNotNull()
        & (F.to_date("msg_dttm") > F.to_date("transaction_dt"))
    ).dropDuplicates(["id"])
    g = late.groupBy(
        F.to_date("transaction_dt").alias("business_day"), F.to_date("msg_dttm").alias("arrival_day")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("operation_id").alias("operations"),
        F.count_if(F.col("status") == status).alias("done_rows"),
    )
    days = published.select(F.col("date_update").alias("business_day")).distinct().withColumn(
        "_published", F.lit(True)
    )
    return g.join(days, ["business_day"], "left").select(
        "business_day",
        "arrival_day",
        "rows",
        "operations",
        "done_rows",
        F.coalesce(F.col("_published"), F.lit(False)).alias("published"),
    )
