"""Exchange-rate reports: day-over-day changes and cross-rate consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger import BASE_CURRENCY

SECOND_QUOTE = 430
"""The other quote currency rates are published against."""


def rate_changes(day_rates: DataFrame) -> DataFrame:
    """Per currency and rate day: how many distinct rates, the rate when there
    is exactly one, and its change since the previous day with a single rate."""
    per_day = day_rates.groupBy("currency_code", "rate_date").agg(
        F.count(F.lit(1)).alias("n_rates"), F.max("currency_with_div").alias("_r")
    )
    single = F.col("n_rates") == 1
    per_day = per_day.withColumn("rate", F.when(single, F.col("_r")))
    before = (
        Window.partitionBy("currency_code")
        .orderBy("rate_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_date = F.last(F.when(single, F.col("rate_date")), ignorenulls=True).over(before)
    prev_rate = F.last(F.when(single, F.col("rate")), ignorenulls=True).over(before)
    out = per_day.withColumn("prev_date", prev_date).withColumn("_prev_rate", prev_rate)
    pct = F.when(
        F.col("rate").isNotNull() & F.col("prev_date").isNotNull(),
        F.lit(100.0) * (F.try_divide(F.col("rate").cast("double"), F.col("_prev_rate").cast("double")) - F.lit(1.0)),
    )
    return out.select(
        "currency_code",
        "rate_date",
        F.col("n_rates").cast("bigint").alias("n_rates"),
        F.col("rate").cast("decimal(14,13)").alias("rate"),
        "prev_date",
        pct.alias("pct_change"),
    )


def single_daily_rates(rates: DataFrame) -> DataFrame:
    """(currency, quote, day) pairs that have exactly one distinct rate."""
    return (
        rates.select(
            "currency_code",
            "currency_code_with",
            F.to_date("date_update").alias("rate_date"),
            "currency_with_div",
        )
        .groupBy("currency_code", "currency_code_with", "rate_date")
        .agg(F.count_distinct("currency_with_div").alias("_n"), F.max("currency_with_div").alias("rate"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def rate_triangulation(
    rates: DataFrame, base: int = BASE_CURRENCY, via: int = SECOND_QUOTE
) -> DataFrame:
    """Compare a currency's direct rate to ``base`` with its rate through
    ``via`` on the same day."""
    single = single_daily_rates(rates)
    direct = single.where(F.col("currency_code_with") == base).select(
        "currency_code", "rate_date", F.col("rate").alias("direct")
    )
    through = single.where(F.col("currency_code_with") == via).select(
        "currency_code", "rate_date", F.col("rate").alias("_via")
    )
    cross = single.where(
        (F.col("currency_code") == via) & (F.col("currency_code_with") == base)
    ).select("rate_date", F.col("rate").alias("_cross"))
    j = (
        direct.where(~F.col("currency_code").isin(base, via))
        .join(through, ["currency_code", "rate_date"])
        .join(cross, ["rate_date"])
    )
    implied = F.col("_via").cast("double") * F.col("_cross").cast("double")
    return j.select(
        "rate_date",
        "currency_code",
        F.col("direct").cast("decimal(14,13)").alias("direct"),
        implied.alias("implied"),
        (F.try_divide(implied, F.col("direct").cast("double")) - F.lit(1.0)).alias("deviation"),
    )


def rate_gaps(day_rates: DataFrame) -> DataFrame:
    """Runs of calendar days without a rate against the base currency, per
    currency, between its first and last quoted day.

    Publishing refuses a day whose currency has no rate; this lists the
    holes in the quotes before that happens. One window per currency over
    its distinct quoted days (bounded by the calendar).
    """
    days = day_rates.select("currency_code", "rate_date").distinct()
    w = Window.partitionBy("currency_code").orderBy("rate_date")
    nxt = F.lead("rate_date").over(w)
    return (
        days.withColumn("_next", nxt)
        .where(F.datediff("_next", "rate_date") > 1)
        .select(
            "currency_code",
            F.date_add("rate_date", 1).alias("gap_start"),
            F.date_sub("_next", 1).alias("gap_end"),
            (F.datediff("_next", "rate_date") - 1).cast("bigint").alias("days"),
        )
    )


def cross_rates(rates: DataFrame, base: int = BASE_CURRENCY, via: int = SECOND_QUOTE) -> DataFrame:
    """Same-day rates to ``base`` through ``via``, for currencies and days that
    have no direct rate.

    Both legs need exactly one distinct rate that day. The product is rounded to
    13 decimals; 10 or more is no valid rate, so such a product is left out.
    """
    single = single_daily_rates(rates)
    first = single.where((F.col("currency_code_with") == via) & (F.col("currency_code") != base))
    second = single.where((F.col("currency_code") == via) & (F.col("currency_code_with") == base))
    direct = rates.where(F.col("currency_code_with") == base).select("currency_code", F.to_date("date_update").alias("rate_date"))
    product = F.round(F.col("rate") * F.col("_second"), 13)
    return (
        first.join(second.select("rate_date", F.col("rate").alias("_second")), "rate_date")
        .join(direct, ["currency_code", "rate_date"], "left_anti")
        .select("currency_code", "rate_date", product.try_cast("decimal(14,13)").alias("derived_rate"))
        .where("derived_rate is not null")
    )


def with_cross_rates(rates: DataFrame, derived: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """The quotes that daily rates are read from, with ``derived`` ones added."""
    quotes = ["currency_code", "currency_code_with", "currency_with_div", "date_update"]
    return rates.select(*quotes).unionByName(
        derived.select(
            "currency_code",
            F.lit(base).cast("bigint").alias("currency_code_with"),
            F.col("derived_rate").alias("currency_with_div"),
            F.col("rate_date").cast("timestamp_ntz").alias("date_update"),
        )
    )
