"""Mart jobs over a folder of staged tables: each takes ``(spark, root)``.

``root`` holds ``pay_txn``, ``pay_rate`` and ``mart_published`` as Parquet.
These jobs compute and return DataFrames; publishing jobs that write live in
``fxledger.plans.staging``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators import mart
from fxledger.sources.tables import Tables


def eligible_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Staged transactions that can count in the mart."""
    return mart.eligible_transactions(Tables(spark, root).pay_txn)


def latest_operation(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each operation on each business day."""
    return mart.latest_operation(mart.eligible_transactions(Tables(spark, root).pay_txn))


def daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct daily rates against the base currency."""
    return mart.daily_rates(Tables(spark, root).pay_rate)


def converted_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Current versions with rate and base-currency amount."""
    t = Tables(spark, root)
    return mart.converted_transactions(t.pay_txn, t.pay_rate)


def global_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart per business day and source currency."""
    t = Tables(spark, root)
    return mart.global_metrics(t.pay_txn, t.pay_rate)


def rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Mart keys without a rate or with conflicting rates."""
    t = Tables(spark, root)
    return mart.rate_coverage(t.pay_txn, t.pay_rate)


def new_metric_rows(spark: SparkSession, root: str) -> DataFrame:
    """Computed mart rows whose key is not published yet."""
    t = Tables(spark, root)
    return mart.new_metric_rows(mart.global_metrics(t.pay_txn, t.pay_rate), t.mart_published)
