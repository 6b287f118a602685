"""Turnover reports: how turnover moves and which currencies, countries,
types and accounts move it.

Inputs are the converted current versions (``mart.converted_rows``) or mart
rows. Every report aggregates with built-in functions; where a window has no
partition key it runs over per-day rows, whose number is bounded by the
calendar, never over transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.money import round_money, sum_money
from fxledger.session import cut_lineage

MONEY = "decimal(18,2)"


def monthly_currency_metrics(converted: DataFrame) -> DataFrame:
    """The mart's measures per calendar month and currency; senders are
    counted distinct over the whole month, not summed from days."""
    g = converted.groupBy(
        F.trunc("day", "month").alias("month"), F.col("currency_code").alias("currency_from")
    ).agg(
        F.sum("base_amount").alias("_sum"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count_distinct("account_number_from").alias("cnt_accounts_make_transactions"),
    )
    return g.select(
        "month",
        "currency_from",
        round_money(F.col("_sum"), MONEY).alias("amount_total"),
        "cnt_transactions",
        round_money(F.col("_sum") / F.col("cnt_transactions"), MONEY).alias(
            "avg_transactions_per_account"
        ),
        "cnt_accounts_make_transactions",
    )


def country_key(col: str = "country"):
    """Country compared without case or surrounding white space."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def turnover_by_country(converted: DataFrame) -> DataFrame:
    """Daily base-currency turnover per sender country."""
    return converted.groupBy("day", country_key().alias("country_key")).agg(
        sum_money(F.col("base_amount"), MONEY).alias("amount_total"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count_if(F.col("base_amount").isNull()).alias("rows_without_rate"),
    )


def turnover_by_type(converted: DataFrame) -> DataFrame:
    """Daily base-currency turnover and counts per transaction type."""
    return converted.groupBy("day", "transaction_type").agg(
        sum_money(F.col("base_amount"), MONEY).alias("amount_total"),
        F.count(F.lit(1)).alias("cnt_transactions"),
        F.count_if(F.col("amount") < 0).alias("negative_rows"),
        F.count_if(F.col("base_amount").isNull()).alias("rows_without_rate"),
    )


def turnover_rollup(converted: DataFrame) -> DataFrame:
    """Turnover at (day, currency), (day), (currency) and grand-total levels.

    Transactions are first summed, unrounded, per day and currency; the levels
    are built from that small result.
    """
    finest = converted.groupBy("day", "currency_code").agg(
        F.sum("base_amount").alias("_sum"), F.count(F.lit(1)).alias("_count")
    )
    g = finest.cube("day", "currency_code").agg(
        F.grouping_id("day", "currency_code").alias("_gid"),
        sum_money(F.col("_sum"), MONEY).alias("amount_total"),
        F.sum("_count").alias("cnt_transactions"),
    )
    level = (
        F.when(F.col("_gid") == 0, "day_currency")
        .when(F.col("_gid") == 1, "day")
        .when(F.col("_gid") == 2, "currency")
        .otherwise("all")
    )
    return g.select(level.alias("level"), "day", "currency_code", "amount_total", "cnt_transactions")


def _day_number(col: str):
    return F.datediff(F.col(col), F.lit("1970-01-01").cast("date"))


def cumulative_turnover(metrics: DataFrame) -> DataFrame:
    """Month-to-date turnover and transactions per currency and day."""
    w = (
        Window.partitionBy("currency_from", F.trunc("date_update", "month"))
        .orderBy("date_update")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return metrics.select(
        "date_update",
        "currency_from",
        "amount_total",
        F.sum("amount_total").over(w).cast("decimal(24,2)").alias("mtd_amount"),
        F.sum("cnt_transactions").over(w).cast("bigint").alias("mtd_transactions"),
    )


def moving_average_turnover(metrics: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average of turnover per currency; absent days
    and NULL totals are left out, not counted as zero."""
    w = Window.partitionBy("currency_from").orderBy(_day_number("date_update")).rangeBetween(-6, 0)
    n = F.count("amount_total").over(w)
    return metrics.select(
        "date_update",
        "currency_from",
        (F.sum(F.col("amount_total").cast("double")).over(w) / n).alias("avg7"),
        n.cast("bigint").alias("days7"),
    )


def anomaly_days(metrics: DataFrame, history_days: int = 14, min_history: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Days whose turnover departs more than ``z_limit`` sample standard
    deviations from the same currency's previous ``history_days`` days."""
    known = metrics.where(F.col("amount_total").isNotNull())
    w = (
        Window.partitionBy("currency_from")
        .orderBy(_day_number("date_update"))
        .rangeBetween(-history_days, -1)
    )
    x = F.col("amount_total").cast("double")
    scored = known.select(
        "date_update",
        "currency_from",
        "amount_total",
        F.count(x).over(w).alias("_n"),
        F.avg(x).over(w).alias("mean"),
        F.stddev_samp(x).over(w).alias("stddev"),
    )
    return (
        scored.where((F.col("_n") >= min_history) & (F.col("stddev") > 0))
        .withColumn("z", (F.col("amount_total").cast("double") - F.col("mean")) / F.col("stddev"))
        .where(F.abs("z") > z_limit)
        .select("date_update", "currency_from", "amount_total", "mean", "stddev", "z")
    )


def top_senders(converted: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` senders with the largest base-currency turnover each month.

    Sums are pre-aggregated per (month, account) first; the rank filter lets
    Spark keep only each task's top ``k`` per month before the final shuffle.
    """
    g = (
        converted.where(F.col("base_amount").isNotNull())
        .groupBy(F.trunc("day", "month").alias("month"), "account_number_from")
        .agg(F.sum("base_amount").alias("_sum"), F.count(F.lit(1)).alias("cnt_transactions"))
    )
    w = Window.partitionBy("month").orderBy(F.col("_sum").desc(), F.col("account_number_from").asc())
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "month",
            F.col("rank").cast("int").alias("rank"),
            "account_number_from",
            round_money(F.col("_sum"), MONEY).alias("amount_total"),
            "cnt_transactions",
        )
    )


def large_transactions(converted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest transactions of each day by absolute base amount."""
    rows = (
        converted.where(F.col("base_amount").isNotNull())
        .select("id", "day", "operation_id", "currency_code", "amount", "base_amount")
        .distinct()
    )
    w = Window.partitionBy("day").orderBy(
        F.abs("base_amount").desc(), F.col("id").asc(), F.col("base_amount").desc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "day", F.col("rank").cast("int").alias("rank"), "id", "operation_id",
            "currency_code", "amount", "base_amount",
        )
    )


def net_account_flows(converted: DataFrame) -> DataFrame:
    """Per account and day: money received, money sent and the net flow.

    Each row is split into a sending and a receiving side and both are summed
    in one aggregation, so a busy account is combined map-side.
    """
    sides = converted.where(F.col("base_amount").isNotNull()).select(
        "day",
        F.explode(
            F.array(
                F.struct(F.col("account_number_from").alias("account"), F.lit(False).alias("inbound")),
                F.struct(F.col("account_number_to").alias("account"), F.lit(True).alias("inbound")),
            )
        ).alias("side"),
        "base_amount",
    )
    g = sides.groupBy("day", F.col("side.account").alias("account")).agg(
        F.sum(F.when(F.col("side.inbound"), F.col("base_amount"))).alias("_in"),
        F.sum(F.when(~F.col("side.inbound"), F.col("base_amount"))).alias("_out"),
    )
    zero = F.lit(0).cast("decimal(38,15)")
    inflow = F.coalesce(F.col("_in"), zero)
    outflow = F.coalesce(F.col("_out"), zero)
    return g.select(
        "day",
        "account",
        round_money(inflow, MONEY).alias("inflow"),
        round_money(outflow, MONEY).alias("outflow"),
        round_money(inflow - outflow, MONEY).alias("net"),
    )


def counterparty_pairs(converted: DataFrame, min_rows: int = 5) -> DataFrame:
    """Sender and receiver pairs with at least ``min_rows`` rows."""
    g = converted.groupBy("account_number_from", "account_number_to").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("base_amount").alias("_sum"),
        F.count_distinct("day").alias("days"),
    )
    return g.where(F.col("cnt") >= min_rows).select(
        "account_number_from",
        "account_number_to",
        "cnt",
        F.coalesce(round_money(F.col("_sum"), MONEY), F.lit(0).cast(MONEY)).alias("amount_total"),
        "days",
    )


def turnover_forecast(metrics: DataFrame, origin: str = "2022-10-01", horizon: int = 7) -> DataFrame:
    """Least-squares linear trend of daily turnover per currency, projected
    ``horizon`` days past the latest mart day.

    ``x`` counts days since ``origin``. The fit uses the built-in regression
    aggregates, one row per currency. The mart is computed once, for both the
    fit and its latest day.
    """
    metrics = cut_lineage(metrics)
    known = metrics.where(F.col("amount_total").isNotNull()).withColumn(
        "_x", F.datediff("date_update", F.lit(origin).cast("date")).cast("double")
    )
    y = F.col("amount_total").cast("double")
    fits = (
        known.groupBy("currency_from")
        .agg(
            F.count_distinct("_x").alias("_nx"),
            F.regr_slope(y, F.col("_x")).alias("_b"),
            F.regr_intercept(y, F.col("_x")).alias("_a"),
        )
        .where(F.col("_nx") >= 2)
    )
    last = known.agg(F.max("date_update")).first()[0]
    if last is None:
        return fits.select(
            "currency_from", F.lit(None).cast("date").alias("date_update"), F.lit(None).cast("double").alias("forecast")
        ).limit(0)
    days = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k")
    out = fits.select("currency_from", "_a", "_b", days).withColumn(
        "date_update", F.date_add(F.lit(last), F.col("_k"))
    )
    x = F.datediff("date_update", F.lit(origin).cast("date")).cast("double")
    return out.select("currency_from", "date_update", (F.col("_a") + F.col("_b") * x).alias("forecast"))


def turnover_trend(published: DataFrame) -> DataFrame:
    """Company turnover per published day and its change from the previous
    published day. Only amounts and counts are summed across currencies."""
    daily = published.groupBy("date_update").agg(
        F.sum("amount_total").cast("decimal(24,2)").alias("amount_total"),
        F.sum("cnt_transactions").cast("bigint").alias("cnt_transactions"),
    )
    w = Window.orderBy("date_update")
    return daily.select(
        "date_update",
        "amount_total",
        "cnt_transactions",
        F.lag("date_update").over(w).alias("prev_date"),
        (F.col("amount_total") - F.lag("amount_total").over(w)).cast("decimal(25,2)").alias("change"),
    )


def turnover_drivers(published: DataFrame) -> DataFrame:
    """Each currency's share of a published day and its part in the change
    from the previous published day, over a zero-filled day x currency grid.

    The grid's currency axis is the set of published currencies. Their codes
    have three digits, so the list is short and spread as a literal.
    """
    codes = [r[0] for r in published.select("currency_from").distinct().where("currency_from is not null").collect()]
    days = published.select("date_update").distinct()
    grid = days.select(
        "date_update",
        F.explode(F.array(*[F.lit(c).cast("bigint") for c in sorted(codes)] or [F.lit(None).cast("bigint")])).alias("currency_from"),
    ).where(F.col("currency_from").isNotNull())
    stored = published.select("date_update", "currency_from", "amount_total")
    g = grid.join(stored, ["date_update", "currency_from"], "left").withColumn(
        "amount_total", F.coalesce(F.col("amount_total"), F.lit(0).cast("decimal(14,2)"))
    )
    day_w = Window.partitionBy("date_update")
    cur_w = Window.partitionBy("currency_from").orderBy("date_update")
    day_total = F.sum("amount_total").over(day_w)
    return g.select(
        "date_update",
        "currency_from",
        "amount_total",
        F.when(day_total != 0, F.col("amount_total").cast("double") / day_total.cast("double")).alias("share"),
        (F.col("amount_total") - F.lag("amount_total").over(cur_w)).cast("decimal(15,2)").alias("change"),
    )


def published_vs_staged_accounts(published: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct senders stored in the mart against those in today's staged
    data, per published day and currency: how far late arrivals moved them."""
    staged = latest.groupBy(F.col("day").alias("date_update"), F.col("currency_code").alias("currency_from")).agg(
        F.count_distinct("account_number_from").alias("_staged")
    )
    both = published.join(staged, ["date_update", "currency_from"], "left").select(
        "date_update",
        "currency_from",
        F.col("cnt_accounts_make_transactions").alias("stored_accounts"),
        F.coalesce("_staged", F.lit(0)).cast("bigint").alias("staged_accounts"),
    )
    return both.withColumn("difference", F.col("staged_accounts") - F.col("stored_accounts"))
