"""Table layout: date partitions with rows clustered by key inside them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def clustered(df: DataFrame, day: str, keys: list[str]) -> DataFrame:
    """Rows range-partitioned on (day, first key) and sorted by (day, keys).

    Range partitioning splits a large day over several tasks and keeps each
    task to few day folders, which limits small files; the sort clusters each
    file by key so key filters skip row groups.
    """
    return df.repartitionByRange(day, keys[0]).sortWithinPartitions(day, *keys)


def write_clustered(df: DataFrame, path: str, day: str, keys: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``day`` and clustered by ``keys``; a filter
    on one day then reads only that day's folder. NULL days get their own."""
    clustered(df, day, keys).write.mode(mode).partitionBy(day).parquet(path)
