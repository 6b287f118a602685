"""Approximate and sampled views of the current versions, for scale beyond
exact counting. All use Spark's built-in sketches and samplers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.session import cut_lineage

QUANTILE_ACCURACY = 10_000
"""percentile_approx accuracy: rank error at most rows / accuracy."""


def approx_distinct_senders(latest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per day and currency."""
    return latest.groupBy("day", "currency_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("account_number_from", rsd).alias("approx_senders"),
    )


SKETCH_BITS = 16
"""Sketches of 2**16 cells miss the true count by 0.4% on average."""


def sender_summaries(latest: DataFrame) -> DataFrame:
    """A sketch of the senders of each day and currency, at most 64 KB each."""
    return latest.groupBy("day", "currency_code").agg(F.hll_sketch_agg("account_number_from", SKETCH_BITS).alias("senders"))


def united(summaries: DataFrame, *by: str) -> DataFrame:
    """Summaries that belong together as one. A sender in several counts once."""
    return summaries.groupBy(*by).agg(F.hll_union_agg("senders").alias("senders"))


def active_senders(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct senders in the ``span_days`` calendar days that end with
    each day that has a summary, per currency and, with a null currency, overall."""
    summaries = cut_lineage(summaries)
    spread = summaries.withColumn("span_days", F.explode(F.array(*map(F.lit, spans))))
    spread = spread.withColumn("day", F.explode(F.sequence("day", F.date_add("day", F.col("span_days") - 1))))
    windows = united(spread.join(summaries.select("day").distinct(), "day"), "day", "span_days", "currency_code")
    windows = cut_lineage(windows)
    overall = united(windows, "day", "span_days").withColumn("currency_code", F.lit(None).cast("long"))
    return windows.unionByName(overall).select(
        "day", "span_days", "currency_code", F.hll_sketch_estimate("senders").alias("approx_senders")
    )


def amount_quantiles(latest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per currency,
    in the source currency."""
    q = F.percentile_approx(
        F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    g = latest.groupBy("currency_code").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select(
        "currency_code",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_senders(latest: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Senders holding at least ``min_share`` of all current rows.

    Counting per sender is a combinable aggregate, so the busiest sender is
    reduced map-side and the result is exact; only the accounts above the
    threshold (at most ``1 / min_share`` of them) are returned.
    """
    per_sender = cut_lineage(latest.groupBy("account_number_from").agg(F.count(F.lit(1)).alias("est_rows")))
    total = per_sender.agg(F.coalesce(F.sum("est_rows"), F.lit(0))).first()[0]
    return per_sender.where(F.col("est_rows") >= F.lit(min_share * total))


def stratified_sample(txn: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A Bernoulli sample taken independently within every currency: each row
    is kept at most once, with probability ``fraction``.

    With the same fraction in every currency, sampling within each stratum is
    one uniform draw per row, so no list of currencies is gathered on the
    driver and every task samples its own rows.
    """
    sampled = txn.where(F.rand(seed) < F.lit(fraction))
    return sampled.select("id", "operation_id", "currency_code", "amount", "status", "transaction_dt")
