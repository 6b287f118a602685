"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
"""Largest dimension we ship to every executor. Dimensions here (daily rates,
cursors, per-partition counts) are bounded by days x currencies or by the
number of stream partitions, far below this."""


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count runs one small job on the dimension; beyond ``max_rows`` the
    frame is returned unmarked and the planner falls back to a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


DEFAULT_SALTS = 32


def hot_keys(big: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keys holding at least ``min_rows`` rows of ``big``, one row each,
    materialized once. They are broadcast if few, and shuffled otherwise.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") >= min_rows).select(key, F.lit(True).alias("_hot")).checkpoint()
    return bounded_broadcast(hot)


def salt_big_side(big: DataFrame, key: str, hot: DataFrame, spread_by: str, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Tag rows of ``big`` with a salt: rows of a hot key are spread over
    ``salts`` buckets by a hash of ``spread_by``; other rows get salt 0."""
    tagged = big.join(hot, key, "left")
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(spread_by), F.lit(salts))).otherwise(F.lit(0))
    return tagged.withColumn("_salt", salt.cast("int")).drop("_hot")


def salt_small_side(small: DataFrame, key: str, hot: DataFrame, salts: int = DEFAULT_SALTS) -> DataFrame:
    """Repeat each row of a hot key once per salt bucket; other rows get
    salt 0. Only hot keys are repeated, so the small side grows by at most
    ``hot keys x salts`` rows."""
    tagged = small.join(hot, key, "left")
    buckets = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return tagged.withColumn("_salt", F.explode(buckets)).drop("_hot")
