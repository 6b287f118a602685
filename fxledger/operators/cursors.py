"""Workflow cursors: the last raw-log id each staging workflow has taken.

Cursors are keyed by workflow *and* arrival date (``<workflow>:<yyyy-MM-dd>``),
so loading one day never moves another day's cursor past rows it has not
taken. Candidates are strictly after the cursor, so a rerun takes nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.values import day_range, json_kind, json_text, to_whole_number
from fxledger.operators.joins import bounded_broadcast

TRANSACTION_WORKFLOW = "transaction_raw_to_stg_loader"
CURRENCY_WORKFLOW = "currency_raw_to_stg_loader"
WORKFLOWS = {"TRANSACTION": TRANSACTION_WORKFLOW, "CURRENCY": CURRENCY_WORKFLOW}


def cursor_value(settings: Column) -> Column:
    """``last_loaded_id`` of a settings JSON text, when it is an integer or an
    integer written as text; -1 otherwise."""
    v = F.try_parse_json(settings)
    kind = json_kind(v, "$.last_loaded_id")
    text = json_text(v, "$.last_loaded_id")
    whole = F.when(
        kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.startswith("DECIMAL")
        | ((kind == "STRING") & text.rlike(r"^\s*-?\d+\s*$")),
        to_whole_number(text),
    )
    return F.coalesce(whole, F.lit(-1)).cast("bigint")


def read_cursor(cursors: DataFrame) -> DataFrame:
    """Each workflow key with its last loaded id (-1 when unreadable)."""
    return cursors.select("workflow_key", cursor_value(F.col("workflow_settings")).alias("last_loaded_id"))


def day_key(workflow: str, arrival: Column) -> Column:
    return F.concat(F.lit(workflow + ":"), F.date_format(arrival, "yyyy-MM-dd"))


def incremental_slice(
    raw: DataFrame,
    cursors: DataFrame,
    object_type: str,
    start=None,
    end=None,
    inclusive: bool = False,
) -> DataFrame:
    """Raw messages of exactly ``object_type`` after their arrival day's cursor,
    optionally only for arrival days ``start..end``.

    NULL, unknown and lower-case types are never taken. ``inclusive=True``
    also takes the cursor's own id again (``>=``), which restages a day's
    last row; the default ``>`` takes each row once. The cursor table is
    small (workflows x days) and is broadcast after a size check.
    """
    workflow = WORKFLOWS[object_type]
    c = bounded_broadcast(read_cursor(cursors))
    rows = raw.where((F.col("object_type") == object_type) & day_range(F.col("msg_dttm"), start, end))
    rows = rows.withColumn("_key", day_key(workflow, F.to_date("msg_dttm")))
    joined = rows.join(c, rows["_key"] == c["workflow_key"], "left")
    cursor = F.coalesce(F.col("last_loaded_id"), F.lit(-1))
    after = F.col("id") >= cursor if inclusive else F.col("id") > cursor
    return joined.where(after).select("id", "msg_value", "msg_dttm")


def ordered_slice(raw: DataFrame, cursors: DataFrame, object_type: str = "CURRENCY") -> DataFrame:
    """``incremental_slice`` in ascending id order, for ordered export."""
    return incremental_slice(raw, cursors, object_type).orderBy("id")


def cursor_advances(raw: DataFrame, cursors: DataFrame, start=None, end=None) -> DataFrame:
    """New cursor rows: for each workflow and arrival day (optionally within
    ``start..end``) with candidates, the highest candidate id. One aggregate
    over the raw log for both types."""
    c = bounded_broadcast(read_cursor(cursors))
    highest = (
        raw.where(F.col("object_type").isin(*WORKFLOWS) & day_range(F.col("msg_dttm"), start, end))
        .groupBy("object_type", F.to_date("msg_dttm").alias("_day"))
        .agg(F.max("id").alias("_max"))
    )
    workflow = F.when(F.col("object_type") == "TRANSACTION", F.lit(TRANSACTION_WORKFLOW)).otherwise(
        F.lit(CURRENCY_WORKFLOW)
    )
    keyed = highest.withColumn(
        "_key", F.concat(workflow, F.lit(":"), F.date_format("_day", "yyyy-MM-dd"))
    )
    joined = keyed.join(c, keyed["_key"] == c["workflow_key"], "left")
    advanced = joined.where(F.col("_max") > F.coalesce(F.col("last_loaded_id"), F.lit(-1)))
    return advanced.select(
        F.col("_key").alias("workflow_key"),
        F.concat(F.lit('{"last_loaded_id": '), F.col("_max").cast("string"), F.lit("}")).alias(
            "workflow_settings"
        ),
        F.col("_max").alias("last_loaded_id"),
    )


def upsert_cursors(cursors: DataFrame, advances: DataFrame) -> DataFrame:
    """Cursor table with ``advances`` inserted or replacing rows by key."""
    kept = cursors.join(advances.select("workflow_key"), "workflow_key", "left_anti").select(
        "workflow_key",
        "workflow_settings",
        cursor_value(F.col("workflow_settings")).alias("last_loaded_id"),
    )
    return kept.unionByName(advances.select("workflow_key", "workflow_settings", "last_loaded_id"))
