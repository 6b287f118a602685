"""The daily mart: which transactions count, at which rate, and how they sum.

Semantics kept on purpose:

* Only status exactly ``'done'`` counts, only the system sender ``-1`` is left
  out, and every transaction type and sign of amount counts.
* The current version of an operation is chosen *after* filtering, per
  (business day, operation), by highest ingest id. A later version that is
  not done cancels nothing, and an operation done on two days counts on both.
* Rates join on currency and the same calendar day; no earlier rate is carried
  forward. Equal rates on a day collapse; different ones multiply rows.
* Products are summed unrounded; the total and the average are rounded to
  cents, halves away from zero, only at the end.
* ``avg_transactions_per_account`` is the average amount per *transaction*:
  its divisor is the row count, as the mart has always published it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger import BASE_CURRENCY, DONE_STATUS, SYSTEM_ACCOUNT
from fxledger.functions.money import round_money
from fxledger.functions.values import day_range
from fxledger.operators.joins import bounded_broadcast
from fxledger.sources.tables import MART_COLUMNS, TXN_COLUMNS

RATE_TYPE = "decimal(14,13)"


def can_count(status: str = DONE_STATUS, system_account: int = SYSTEM_ACCOUNT) -> Column:
    """Whether a transaction counts in the mart: done, not from the system
    account and with a business time."""
    return (
        (F.col("status") == status)
        & (F.col("account_number_from") != system_account)
        & F.col("transaction_dt").isNotNull()
    )


def eligible_transactions(
    txn: DataFrame,
    start=None,
    end=None,
    status: str = DONE_STATUS,
    system_account: int = SYSTEM_ACCOUNT,
) -> DataFrame:
    """Staged rows that can count: done, not from the system account, with a
    business time, optionally on business days ``start..end``. Adds ``day``,
    the business date. Repeats are kept."""
    return (
        txn.where(can_count(status, system_account) & day_range(F.col("transaction_dt"), start, end))
        .select(*TXN_COLUMNS, F.to_date("transaction_dt").alias("day"))
    )


def latest_operation(eligible: DataFrame) -> DataFrame:
    """Per (day, operation_id), the rows carrying the highest ingest id.

    Copies of that id all stay (``rank``, not ``row_number``). The rank filter
    lets Spark cut each group to its top rows before the shuffle.
    """
    w = Window.partitionBy("day", "operation_id").orderBy(F.col("id").desc())
    return eligible.withColumn("_rank", F.rank().over(w)).where("_rank = 1").drop("_rank")


def daily_rates(rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Distinct (currency, rate, day) among quotes into the base currency."""
    return (
        rates.where(F.col("currency_code_with") == base)
        .select(
            "currency_code",
            F.col("currency_with_div").cast(RATE_TYPE).alias("currency_with_div"),
            F.to_date("date_update").alias("rate_date"),
        )
        .distinct()
    )


def attach_rate(latest: DataFrame, day_rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Left-join every same-day rate of the row's currency and convert.

    Adds ``rate``, ``multiplier`` (1 for the base currency) and the exact,
    unrounded ``base_amount``. The daily-rate table is bounded by days x
    currencies, so it is broadcast after a size check.
    """
    r = bounded_broadcast(
        day_rates.select(
            F.col("currency_code").alias("_rate_currency"),
            F.col("rate_date").alias("_rate_date"),
            F.col("currency_with_div").alias("rate"),
        )
    )
    joined = latest.join(
        r,
        (latest["currency_code"] == r["_rate_currency"]) & (latest["day"] == r["_rate_date"]),
        "left",
    ).drop("_rate_currency", "_rate_date")
    one = F.lit(1).cast(RATE_TYPE)
    multiplier = F.when(F.col("currency_code") == base, one).otherwise(F.col("rate"))
    return joined.withColumn("multiplier", multiplier.cast(RATE_TYPE)).withColumn(
        "base_amount", F.col("amount") * F.col("multiplier")
    )


def converted_rows(
    txn: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY, start=None, end=None
) -> DataFrame:
    """Current versions with their rate and base amount; all staged columns kept."""
    return attach_rate(
        latest_operation(eligible_transactions(txn, start, end)), daily_rates(rates, base), base
    )


CONVERTED_COLUMNS = [
    "id", "operation_id", "day", "account_number_from", "account_number_to",
    "currency_code", "amount", "rate", "multiplier", "base_amount",
]


def converted_transactions(txn: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """Current versions with same-day rate and base-currency amount, before grouping."""
    return converted_rows(txn, rates, base).select(*CONVERTED_COLUMNS)


def aggregate_metrics(converted: DataFrame) -> DataFrame:
    """One mart row per (day, source currency).

    Partial aggregation runs before the shuffle, so a currency holding half of
    all rows still reaches the final stage as one partial row per task.
    """
    return mart_measures(
        converted.groupBy("day", "currency_code").agg(
            F.sum("base_amount").alias("_sum"),
            F.count(F.lit(1)).alias("cnt_transactions"),
            F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
        )
    )


def mart_measures(sums: DataFrame) -> DataFrame:
    """Mart rows from exact sums: amounts are rounded only here."""
    return sums.select(
        F.col("day").alias("date_update"),
        F.col("currency_code").alias("currency_from"),
        round_money(F.col("_sum")).alias("amount_total"),
        F.col("cnt_transactions"),
        round_money(F.col("_sum") / F.col("cnt_transactions")).alias("avg_transactions_per_account"),
        F.col("cnt_accounts_make_transactions"),
    )


def global_metrics(
    txn: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY, start=None, end=None
) -> DataFrame:
    """The daily mart, optionally for business days ``start..end``: computes
    the rows and writes nothing. Days are independent, so a range gives the
    same rows as the full mart restricted to it."""
    return aggregate_metrics(converted_rows(txn, rates, base, start, end)).select(*MART_COLUMNS)


def rate_coverage(txn: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """(day, currency) keys of current versions with no rate or several rates.

    The base currency needs no rate. ``problem`` is 'missing' or 'conflict'.
    """
    keys = (
        latest_operation(eligible_transactions(txn))
        .where(F.col("currency_code") != base)
        .select("day", "currency_code")
        .distinct()
    )
    counts = daily_rates(rates, base).groupBy("currency_code", "rate_date").agg(
        F.count(F.lit(1)).alias("rates")
    )
    counts = bounded_broadcast(counts)
    joined = keys.join(
        counts,
        (keys["currency_code"] == counts["currency_code"]) & (keys["day"] == counts["rate_date"]),
        "left",
    )
    n = F.coalesce(counts["rates"], F.lit(0)).cast("bigint")
    return (
        joined.select(
            keys["day"].alias("date_update"),
            keys["currency_code"].alias("currency_from"),
            n.alias("rates"),
        )
        .where("rates <> 1")
        .withColumn("problem", F.when(F.col("rates") == 0, "missing").otherwise("conflict"))
    )


def coverage_from_metrics(metrics: DataFrame, rates: DataFrame, base: int = BASE_CURRENCY) -> DataFrame:
    """``rate_coverage`` from already computed mart rows.

    Every mart key is a (day, currency) of current versions, so checking the
    mart's keys against the daily rates gives the same report without a
    second pass over the transactions.
    """
    keys = metrics.where(F.col("currency_from") != base).select("date_update", "currency_from")
    counts = bounded_broadcast(
        daily_rates(rates, base).groupBy("currency_code", "rate_date").agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = keys.join(
        counts,
        (keys["currency_from"] == counts["currency_code"]) & (keys["date_update"] == counts["rate_date"]),
        "left",
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (
        joined.select("date_update", "currency_from", n.alias("rates"))
        .where("rates <> 1")
        .withColumn("problem", F.when(F.col("rates") == 0, "missing").otherwise("conflict"))
    )


def new_metric_rows(metrics: DataFrame, published: DataFrame) -> DataFrame:
    """Computed rows whose (day, currency) the published mart lacks.

    First write wins: a stored key drops the computed row even if it differs.
    """
    return metrics.join(
        published.select("date_update", "currency_from").distinct(),
        ["date_update", "currency_from"],
        "left_anti",
    )
