"""Publishing rules of the mart: first write wins, and a day with a missing
or conflicting rate is refused rather than published with wrong figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.sources.tables import MART_COLUMNS

KEY = ["date_update", "currency_from"]
MEASURES = MART_COLUMNS[2:]


def refused_days(candidates: DataFrame, coverage: DataFrame) -> DataFrame:
    """Days where a candidate key has no rate or several, with those keys."""
    bad = coverage.join(candidates.select(*KEY), KEY, "left_semi")
    return bad.groupBy("date_update").agg(
        F.sort_array(F.collect_list(F.struct("currency_from", "problem", "rates"))).alias("offending_keys")
    )


def publishable_rows(candidates: DataFrame, coverage: DataFrame) -> DataFrame:
    """Candidate rows of the days that are not refused."""
    refused = refused_days(candidates, coverage).select("date_update")
    return candidates.join(refused, "date_update", "left_anti").select(*MART_COLUMNS)


def mart_drift(published: DataFrame, current: DataFrame) -> DataFrame:
    """Published rows against a recomputation, over the published days.

    ``state`` is 'only_stored', 'only_current' or 'changed' (any measure
    differs, NULL equal only to NULL). Equal keys give no row.
    """
    span = published.agg(F.min("date_update").alias("_lo"), F.max("date_update").alias("_hi")).first()
    lo, hi = span["_lo"], span["_hi"]
    s = published.select(*KEY, *[F.col(m).alias("s_" + m) for m in MEASURES], F.lit(True).alias("_s"))
    c = current.where(F.col("date_update").between(F.lit(lo), F.lit(hi))).select(
        *KEY, *[F.col(m).alias("c_" + m) for m in MEASURES], F.lit(True).alias("_c")
    )
    j = s.join(c, KEY, "full")
    same = None
    for m in MEASURES:
        eq = F.col("s_" + m).eqNullSafe(F.col("c_" + m))
        same = eq if same is None else same & eq
    state = (
        F.when(F.col("_c").isNull(), "only_stored")
        .when(F.col("_s").isNull(), "only_current")
        .when(~same, "changed")
    )
    return (
        j.withColumn("state", state)
        .where(F.col("state").isNotNull())
        .select(
            *KEY,
            "state",
            F.col("s_amount_total").alias("stored_amount_total"),
            F.col("c_amount_total").alias("current_amount_total"),
            F.col("s_cnt_transactions").alias("stored_cnt_transactions"),
            F.col("c_cnt_transactions").alias("current_cnt_transactions"),
        )
    )


def rebuilt_days(current: DataFrame, coverage: DataFrame) -> DataFrame:
    """Days with computed rows and no rate problem: they can be rebuilt."""
    failing = coverage.select("date_update").distinct()
    return current.select("date_update").distinct().join(failing, "date_update", "left_anti")
