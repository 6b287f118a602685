"""Constraints that Parquet does not enforce, checked as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def constraint_violations(df: DataFrame, table_name: str, key: str, required: list[str]) -> DataFrame:
    """Duplicate keys and NULLs in required columns of one table.

    One row per duplicated key value (with its row count) and one per
    required column holding NULLs (with the NULL count). The NULL counts come
    from a single pass of ``count_if`` aggregates.
    """
    dupes = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit("duplicate_key").alias("kind"),
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("key_value"),
            "rows",
        )
    )
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in required])
        ).alias("_s")
    ).select("_s.*")
    nulls = stacked.where(F.col("rows") > 0).select(
        F.lit(table_name).alias("table_name"),
        F.lit("null").alias("kind"),
        "column_name",
        F.lit(None).cast("string").alias("key_value"),
        F.col("rows").cast("bigint").alias("rows"),
    )
    return dupes.unionByName(nulls)
