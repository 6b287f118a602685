"""Keeping the mart current by what changed, instead of computing it anew.

The mart's sums are kept in source currency for each business day and currency.
A new version of an operation adds its own amount and takes away that of the
version it replaces. Rates apply to the kept sums, so a late rate changes the
mart without another look at transactions.

Distinct senders are kept as a log of how many current operations each sender
won or lost. A sender counts while the sum of these is above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger import BASE_CURRENCY
from fxledger.operators.joins import bounded_broadcast
from fxledger.operators.mart import attach_rate, daily_rates, latest_operation, mart_measures
from fxledger.sources.tables import MART_COLUMNS

KEY = ["day", "currency_code"]
SENDER = [*KEY, "account_number_from"]
MEASURES = MART_COLUMNS[2:]
SUM_TYPE = "decimal(20,2)"


def _moves(rows: DataFrame, sign: Column) -> DataFrame:
    """Per sender, day and currency: what ``rows`` add to or take from sums."""
    return rows.groupBy(*SENDER).agg(
        F.sum(F.col("amount") * sign).cast(SUM_TYPE).alias("amount"), F.sum(sign).cast("bigint").alias("operations")
    )


def first_moves(eligible: DataFrame) -> DataFrame:
    """The moves that lead from an empty mart to all current versions."""
    return _moves(latest_operation(eligible), F.lit(1))


def version_moves(eligible: DataFrame, arrived: DataFrame) -> DataFrame:
    """The moves that new versions cause.

    ``eligible`` holds the rows that can count, new ones included; ``arrived``
    names the new ones (day, operation_id, id). Only operations with a new
    version are shuffled.
    """
    touched = bounded_broadcast(arrived.select("day", "operation_id").distinct())
    versions = eligible.join(touched, ["day", "operation_id"], "left_semi")
    new_ids = bounded_broadcast(arrived.select("id", F.lit(True).alias("_new")).distinct())
    operation = Window.partitionBy("day", "operation_id")
    versions = versions.join(new_ids, "id", "left").withColumns({
        "_after": F.max("id").over(operation),
        "_before": F.max(F.when(F.col("_new").isNull(), F.col("id"))).over(operation),
    })
    sign = F.when(F.col("id") == F.col("_after"), 1).otherwise(-1)
    replaced = F.col("_before").isNull() | (F.col("_before") != F.col("_after"))
    return _moves(versions.where(replaced & ((F.col("id") == F.col("_after")) | (F.col("id") == F.col("_before")))), sign)


def add_moves(totals: DataFrame, moves: DataFrame, earlier: DataFrame) -> DataFrame:
    """``totals`` (day, currency_code, amount, operations, senders) with
    ``moves`` applied; ``earlier`` holds all moves before them of the same days."""
    of_these = earlier.join(bounded_broadcast(moves.select(*SENDER)), SENDER, "left_semi")
    before = of_these.groupBy(*SENDER).agg(F.sum("operations").alias("_before"))
    known = F.coalesce(F.col("_before"), F.lit(0))
    won = (known + F.col("operations") > 0).cast("bigint") - (known > 0).cast("bigint")
    changes = moves.join(before, SENDER, "left").select(*KEY, "amount", "operations", won.alias("senders"))
    sums = [F.sum("amount").cast(SUM_TYPE).alias("amount"), F.sum("operations").alias("operations"), F.sum("senders").alias("senders")]
    return totals.unionByName(changes.groupBy(*KEY).agg(*sums)).groupBy(*KEY).agg(*sums).where("operations > 0")


def mart_of_totals(totals: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Mart rows of kept sums; equal to the mart of all transactions."""
    converted = attach_rate(totals, daily_rates(rates, base), base)
    return mart_measures(
        converted.groupBy(*KEY).agg(
            F.sum("base_amount").alias("_sum"),
            F.sum("operations").alias("cnt_transactions"),
            F.max("senders").alias("cnt_accounts_make_transactions"),
        )
    )


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows that differ, with their measures on both sides. ``change`` is
    'new', 'removed' or 'changed'."""
    key = MART_COLUMNS[:2]
    old = before.select(*key, F.struct(*MEASURES).alias("_old"))
    new = after.select(*key, F.struct(*MEASURES).alias("_new"))
    kind = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, key, "full")
        .where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(*key, kind.alias("change"), *(F.col(f"_{side}")[m].alias(f"{side}_{m}") for side in ("old", "new") for m in MEASURES))
    )
