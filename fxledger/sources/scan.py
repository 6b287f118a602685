"""Parallel reads of the raw log from files or a database table.

A database table is split into id ranges: Spark's JDBC reader issues one
query per range, the first range also taking ids below the lower bound and
the last ids above the upper bound, so no row is lost or repeated at range
edges. Connection options, passwords included, are passed to the reader
only and never logged or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.sources.tables import RAW_SCHEMA

ROWS_PER_RANGE = 1_000_000
"""Rows that one task reads from a database table, about."""


def _typed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA])


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC in ``ranges`` parallel id ranges, by default
    as many as its number of rows asks for."""
    opts = dict(options or {})
    # The id bounds and the count are one aggregate pushed down to the database.
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("pushDownAggregate", "true")
        .options(**opts)
        .load()
        .agg(F.min("id"), F.max("id"), F.count("id"))
        .first()
    )
    if bounds is None or bounds[0] is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    lo, hi = int(bounds[0]), int(bounds[1])
    ranges = ranges or -(-bounds[2] // ROWS_PER_RANGE)
    df = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "id")
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, min(ranges, hi - lo + 1))))
        .options(**opts)
        .load()
    )
    return _typed(df)


def scan_table(spark: SparkSession, location: str, options: dict[str, str] | None = None, table: str = "raw_log") -> DataFrame:
    """Read the raw log from Parquet files, or from ``table`` when
    ``location`` is a ``jdbc:`` URL."""
    if location.startswith("jdbc:"):
        return scan_jdbc(spark, location, table, options)
    return _typed(spark.read.parquet(location))


def write_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Append ``df`` to a database table in parallel batches."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", "10000")
        .options(**dict(options or {}))
        .mode("append")
        .save()
    )
