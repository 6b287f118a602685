"""Checks and profiles of the landed raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.values import json_kind, json_text, lenient_timestamp
from fxledger.operators.messages import is_json_object, with_message

GAP_BLOCK = 1 << 20
"""Offsets per block when looking for gaps: a block is one task's work."""

QUANTILE_ACCURACY = 10_000


def offset_gaps(raw: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal runs of offsets missing inside each (topic, partition).

    One pass: offsets are cut into fixed blocks and each block is ordered on
    its own (one task's work), which finds gaps inside blocks and marks each
    block's first and last offset. A second window runs over only those
    marks per stream partition, where the next mark after a block's last
    offset is the next non-empty block's first. A busy stream partition is
    therefore spread over many tasks. Repeated offsets differ by zero and
    never form a gap.
    """
    rows = raw.select("topic", "partition", "offset").withColumn("_block", F.floor(F.col("offset") / F.lit(block)))
    in_block = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    marked = rows.select(
        "topic",
        "partition",
        "offset",
        F.lead("offset").over(in_block).alias("_next"),
        F.lag("offset").over(in_block).isNull().alias("_first"),
    )
    last = F.col("_next").isNull()
    marks = marked.where((F.col("_next") - F.col("offset") > 1) | last | F.col("_first"))
    across = Window.partitionBy("topic", "partition").orderBy("offset", last)
    marks = marks.withColumn("_next_mark", F.lead("offset").over(across))
    gap_end = (
        F.when(F.col("_next") - F.col("offset") > 1, F.col("_next") - 1)
        .when(last & (F.col("_next_mark") - F.col("offset") > 1), F.col("_next_mark") - 1)
    )
    return (
        marks.withColumn("gap_end", gap_end)
        .where(F.col("gap_end").isNotNull())
        .select(
            "topic",
            "partition",
            (F.col("offset") + 1).alias("gap_start"),
            "gap_end",
            (F.col("gap_end") - F.col("offset")).alias("missing"),
        )
    )


def ingest_volume(raw: DataFrame) -> DataFrame:
    """Per arrival day, topic and type as stored: messages, distinct objects
    and UTF-8 bytes landed."""
    return raw.groupBy(F.to_date("msg_dttm").alias("arrival_date"), "topic", "object_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("object_id").alias("objects"),
        F.sum(F.octet_length("msg_value")).cast("bigint").alias("bytes"),
    )


def producer_resends(raw: DataFrame) -> DataFrame:
    """Message texts landed at two or more positions.

    Candidates are found on a 64-bit hash and length first, so only rows whose
    text may repeat are shuffled with their full text; the exact text then
    decides.
    """
    keyed = raw.select("id", "object_id", "object_type", "msg_value").withColumn(
        "_h", F.xxhash64("msg_value")
    ).withColumn("_len", F.length("msg_value"))
    repeated = keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_h", "_len")
    candidates = keyed.join(repeated, ["_h", "_len"], "left_semi")
    g = candidates.groupBy("msg_value").agg(
        F.min("id").alias("first_id"),
        F.first("object_id", ignorenulls=True).alias("object_id"),
        F.first("object_type", ignorenulls=True).alias("object_type"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("id")).alias("ids"),
    )
    return g.where(F.col("copies") >= 2).select("first_id", "object_id", "object_type", "copies", "ids")


NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def payload_field_profile(raw: DataFrame) -> DataFrame:
    """Per message type and payload key: how often the key appears and how
    often its value is null, text or a number."""
    rows = with_message(raw.select("object_type", "msg_value"), F.col("msg_value"))
    rows = rows.where(is_json_object(F.col("msg_value"), F.col("_v"))).select(
        "object_type", F.try_variant_get(F.col("_v"), "$.payload", "map<string,variant>").alias("_payload")
    )
    fields = rows.select("object_type", F.explode("_payload").alias("field", "_value"))
    kind = F.schema_of_variant(F.col("_value"))
    return fields.groupBy("object_type", "field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(kind == "VOID").alias("nulls"),
        F.count_if(kind == "STRING").alias("strings"),
        F.count_if(kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL")).alias("numbers"),
    )


def arrival_lag_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of send-to-arrival delay of transaction messages
    per arrival day, in seconds."""
    rows = with_message(
        raw.where(F.col("object_type") == "TRANSACTION").select("msg_dttm", "msg_value"), F.col("msg_value")
    )
    sent_text = F.when(json_kind(F.col("_v"), "$.sent_dttm") == "STRING", json_text(F.col("_v"), "$.sent_dttm"))
    rows = rows.withColumn("_sent", lenient_timestamp(sent_text)).where(F.col("_sent").isNotNull())
    lag = F.expr("timestampdiff(MICROSECOND, _sent, msg_dttm)") / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    g = rows.groupBy(F.to_date("msg_dttm").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return g.select(
        "arrival_date", "rows", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s")
    )

