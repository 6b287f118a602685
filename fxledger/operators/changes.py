"""Why turnover moved: by count, size and rate, by sender, and by late arrivals.

All inputs are current versions with their rate (``mart.converted_rows``) or the
eligible rows they come from; copies of a row count, as in the mart.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.money import round_money, whole_cents
from fxledger.operators.mart import attach_rate

WHOLE = "decimal(38,0)"
RATE_UNITS = Decimal(10**13)
"""Rates have 13 decimals, so this many units make 1."""


def _units(col: Column, per_one: Decimal) -> Column:
    """An exact decimal as a whole number of units."""
    return (col * F.lit(per_one)).cast(WHOLE)


def turnover_change_effects(converted: DataFrame) -> DataFrame:
    """Each currency's turnover change since its previous day, split into more
    transactions, larger transactions and the exchange rate.

    Days without a single rate are passed over. Amounts are whole cents and rates
    whole units, so the effects are exact until they are rounded.
    """
    days = (
        converted.groupBy("day", "currency_code")
        .agg(
            F.count(F.lit(1)).cast(WHOLE).alias("n"),
            _units(F.sum("amount"), Decimal(100)).alias("a"),
            F.min("multiplier").alias("_low"),
            F.max("multiplier").alias("_high"),
        )
        .where("_low = _high")
        .withColumn("r", _units(F.col("_low"), RATE_UNITS))
    )
    before = Window.partitionBy("currency_code").orderBy("day")
    pairs = days.select(
        "day", "currency_code", "n", "a", "r",
        F.lag("day").over(before).alias("prev_date"),
        *[F.lag(c).over(before).alias(c + "0") for c in ("n", "a", "r")],
    ).where("prev_date is not null")
    n, a, r, n0, a0, r0 = (F.col(c) for c in ("n", "a", "r", "n0", "a0", "r0"))
    one = F.lit(RATE_UNITS).cast(WHOLE)
    return pairs.select(
        F.col("day").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        "prev_date",
        whole_cents(a * r - a0 * r0, one).alias("change"),
        whole_cents((n - n0) * a0 * r0, n0 * one).alias("count_effect"),
        whole_cents((a * n0 - n * a0) * r0, n0 * one).alias("size_effect"),
        whole_cents(a * (r - r0), one).alias("rate_effect"),
    )


def weekly_turnover_bridge(converted: DataFrame) -> DataFrame:
    """Each week's change in turnover by senders: new, returned, lost, grown and
    shrunk since the previous week that has transactions.

    Senders are summed per week first. What remains is one row for each
    combination of a week with a sender's last and next one, which is small enough
    to be ordered in one task.
    """
    monday = F.to_date(F.date_trunc("week", F.col("day")))
    sender = (
        converted.where("base_amount is not null")
        .groupBy(monday.alias("week"), "account_number_from")
        .agg(F.sum("base_amount").alias("t"))
    )
    own = Window.partitionBy("account_number_from").orderBy("week")
    change = F.col("t") - F.lag("t").over(own)
    moves = (
        sender.select(
            "week", "t", change.alias("_change"), F.lag("week").over(own).alias("_last"), F.lead("week").over(own).alias("_next")
        )
        .groupBy("week", "_last", "_next")
        .agg(
            F.sum("t").alias("t"),
            F.sum(F.when(F.col("_change") > 0, F.col("_change"))).alias("_up"),
            F.sum(F.when(F.col("_change") < 0, F.col("_change"))).alias("_down"),
        )
    )
    in_order = Window.orderBy(F.unix_date("week"))
    previous = F.max("week").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    following = F.min("week").over(in_order.rangeBetween(1, Window.unboundedFollowing))
    moves = moves.withColumn("_previous", previous).withColumn("_following", following)
    stayed = F.col("_last") == F.col("_previous")
    weeks = moves.groupBy("week").agg(
        F.sum("t").alias("turnover"),
        F.sum(F.when(F.col("_last").isNull(), F.col("t"))).alias("from_new"),
        F.sum(F.when(~stayed, F.col("t"))).alias("from_returned"),
        F.sum(F.when(stayed, F.col("_up"))).alias("from_grown"),
        F.sum(F.when(stayed, F.col("_down"))).alias("from_shrunk"),
        F.sum(F.when(~F.col("_next").eqNullSafe(F.col("_following")), F.col("t"))).alias("_leaving"),
    )
    by_week = Window.orderBy("week")
    weeks = weeks.withColumn("prev_turnover", F.lag("turnover").over(by_week)).withColumn(
        "from_lost", -F.lag("_leaving").over(by_week)
    )
    parts = ["turnover", "prev_turnover", "from_new", "from_returned", "from_lost", "from_grown", "from_shrunk"]
    return weeks.select("week", *[F.coalesce(round_money(F.col(p), "decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias(p) for p in parts])


def turnover_maturity(eligible: DataFrame, day_rates: DataFrame) -> DataFrame:
    """How each business day's turnover grew with every date on which rows of it
    arrived.

    A version adds its amount on its arrival and takes it away on the first
    arrival of a later version, so one running sum gives the turnover as it was
    known on each date.
    """
    arrival = F.to_date("msg_dttm")
    later = (
        Window.partitionBy("day", "operation_id").orderBy(F.col("id").desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    versions = eligible.select("day", "operation_id", "id", "currency_code", "amount", arrival.alias("_from"))
    versions = versions.withColumn("_until", F.min("_from").over(later))
    valued = attach_rate(versions, day_rates)
    counts = F.col("base_amount").isNotNull() & (F.col("_until").isNull() | (F.col("_until") > F.col("_from")))
    amount = F.when(counts, F.col("base_amount"))
    one = F.when(counts, F.lit(1))
    steps = F.array(
        F.struct(F.col("_from").alias("arrival_date"), amount.alias("amount"), one.alias("n")),
        F.struct(F.col("_until").alias("arrival_date"), (-amount).alias("amount"), (-one).alias("n")),
    )
    daily = (
        valued.select("day", F.inline(steps))
        .where("arrival_date is not null")
        .groupBy("day", "arrival_date")
        .agg(F.sum("amount").alias("_amount"), F.sum("n").alias("_n"))
    )
    whole = Window.partitionBy("day").orderBy("arrival_date")
    so_far = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("decimal(18,2)")
    known = daily.select(
        F.col("day").alias("business_day"),
        "arrival_date",
        F.coalesce(round_money(F.sum("_amount").over(so_far), "decimal(18,2)"), zero).alias("amount_total"),
        F.coalesce(F.sum("_n").over(so_far), F.lit(0)).cast("bigint").alias("cnt_transactions"),
    )
    final = F.last("amount_total").over(
        Window.partitionBy("business_day").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return known.withColumn("share", F.try_divide(F.col("amount_total").cast("double"), final.cast("double")))
