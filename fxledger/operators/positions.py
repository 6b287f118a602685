"""Stream positions as ranges of offsets.

A topic partition that was read without gaps is one range however many records
it had. What was read before can thus be kept in a small table, and a batch is
compared with that table instead of the records themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.operators.joins import bounded_broadcast
from fxledger.operators.rawlog import offset_gaps

PARTITION = ["topic", "partition"]
RANGES = "topic string, partition int, first long, last long"


def no_ranges(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RANGES)


def offset_ranges(rows: DataFrame) -> DataFrame:
    """The ranges (topic, partition, ``first``, ``last``) that the positions of
    ``rows`` form: all offsets of each partition but its gaps."""
    ends = rows.groupBy(*PARTITION).agg(F.min("offset").alias("first"), F.max("offset").alias("end"))
    after_gaps = offset_gaps(rows).select(*PARTITION, (F.col("gap_end") + 1).alias("first"), (F.col("gap_start") - 1).alias("before"))
    partition = Window.partitionBy(*PARTITION)
    last = F.coalesce(F.lead("before").over(partition.orderBy("first")), F.max("end").over(partition))
    return ends.unionByName(after_gaps, allowMissingColumns=True).select(*PARTITION, "first", last.alias("last"))


def merged(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    ordered = Window.partitionBy(*PARTITION).orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def outside(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records at positions that no range covers. Each is compared with the
    ranges of its partition, which are few unless its offsets have many gaps."""
    r = bounded_broadcast(ranges.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), "first", "last"))
    covered = (F.col("topic") == r["_t"]) & (F.col("partition") == r["_p"]) & F.col("offset").between(r["first"], r["last"])
    return records.join(r, covered, "left_anti")
