"""Landing stream records in the raw log exactly once per stream position.

* ``resume_offsets``   - where a stream without a checkpoint starts.
* ``drop_replayed``    - one record per position, none the log already has.
* ``assign_ingest_ids``- the serial ids that cursors and version order use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.operators.joins import DEFAULT_BROADCAST_ROWS
from fxledger.session import cut_lineage

POSITION = ["topic", "partition", "offset"]


def resume_offsets(spark: SparkSession, raw: DataFrame, topic: str, partition_count: int) -> DataFrame:
    """Next offset per partition of ``topic``: highest stored offset + 1, or 0.

    Every partition below ``partition_count`` gets a row; stored partitions
    beyond it are kept. Other topics never count.
    """
    stored = (
        raw.where(F.col("topic") == topic)
        .groupBy(F.col("partition").cast("int").alias("partition"))
        .agg((F.max("offset") + 1).alias("_next"))
    )
    every = spark.range(partition_count).select(F.col("id").cast("int").alias("partition"))
    return every.join(stored, "partition", "full").select(
        "partition", F.coalesce(F.col("_next"), F.lit(0)).cast("bigint").alias("next_offset")
    )


def offsets_json(offsets: DataFrame, topic: str) -> str:
    """Per-partition starting offsets in the stream source's JSON form."""
    import json

    rows = offsets.collect()
    return json.dumps({topic: {str(r["partition"]): int(r["next_offset"]) for r in rows}})


def landed_positions(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw-log positions that may collide with ``records``.

    Offsets grow within a partition, so only log rows at or after the batch's
    lowest offset of their (topic, partition) can collide. The lowest of these
    also reaches the Parquet scan, which skips row groups of lower offsets. The
    lows are broadcast if they are few enough and shuffled otherwise.
    """
    lows = records.groupBy("topic", "partition").agg(F.min("offset").alias("_low"))
    known = lows.agg(F.min("_low").alias("lowest"), F.count(F.lit(1)).alias("partitions")).first()
    if known["lowest"] is None:
        return raw.select(*POSITION).limit(0)
    if known["partitions"] <= DEFAULT_BROADCAST_ROWS:
        lows = F.broadcast(lows)
    later = raw.where(F.col("offset") >= F.lit(known["lowest"])).select(*POSITION)
    return later.join(lows, ["topic", "partition"]).where("offset >= _low").select(*POSITION)


def drop_replayed(records: DataFrame, raw: DataFrame) -> DataFrame:
    """One record per position of ``records`` that the raw log does not hold.

    Records at one position are identical, so any copy is kept.
    """
    unique = records.dropDuplicates(POSITION)
    return unique.join(landed_positions(unique, raw), POSITION, "left_anti")


def max_ingest_id(raw: DataFrame, at_least: int = 0) -> int:
    """Highest id in the raw log, 0 when it is empty.

    ``at_least`` is a known lower bound of that id (a high-water mark kept
    beside the log). It becomes a pushed filter, so only the newest row groups
    are read; a stale bound costs reading more, never a wrong answer.
    """
    value = raw.where(F.col("id") >= F.lit(at_least)).agg(F.max("id")).first()[0]
    return int(value) if value is not None else int(at_least)


ONE_TASK_ROWS = 100_000
"""Up to this many new rows, one task numbers them all."""


def assign_ingest_ids(new: DataFrame, last_id: int, one_task_rows: int = ONE_TASK_ROWS) -> DataFrame:
    """Give ``new`` ids ``last_id + 1 ...`` in (topic, partition, offset) order.

    The rows are stored and counted first. A small batch, such as a stream's
    micro-batch, is numbered by one ordered window.
    Otherwise the rows are range-partitioned on the position (a busy stream
    partition is split across tasks) and sorted within each task; each row's
    id is ``last_id`` + the rows of all earlier tasks + its place in its task.
    Only the per-task counts are combined, and they are broadcast: there is
    one per task. The numbered rows are checkpointed so both passes see the
    same order.
    """
    new = cut_lineage(new)
    if new.count() <= one_task_rows:
        w = Window.orderBy(*POSITION)
        return new.withColumn("id", F.lit(last_id) + F.row_number().over(w))
    ordered = new.repartitionByRange(*POSITION).sortWithinPartitions(*POSITION)
    numbered = ordered.withColumn("_task", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_task").cast("bigint"), 33)
    )
    numbered = numbered.checkpoint()
    counts = numbered.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    counts = F.broadcast(counts.select("_task", F.coalesce(before, F.lit(0)).alias("_before")))
    return numbered.join(counts, "_task").withColumn(
        "id", F.lit(last_id) + F.col("_before") + F.col("_pos") + F.lit(1)
    ).drop("_task", "_pos", "_before")
