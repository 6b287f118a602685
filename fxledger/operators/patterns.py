"""Kinds of damage among messages that could not be staged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.values import json_kind, json_text
from fxledger.operators import messages

NOT_AN_OBJECT = "not a JSON object"
PAYLOAD = "$.payload"


def look(v: Column, path: str) -> Column:
    """What kind of value is at ``path``. Of a text its shape: every run of digits
    is ``9`` and every run of letters ``a``; all other characters stay."""
    kind = json_kind(v, path)
    shape = F.regexp_replace(F.regexp_replace(json_text(v, path), "[0-9]+", "9"), r"\p{L}+", "a")
    return (
        F.when(kind.isNull(), "missing")
        .when(kind == "VOID", "null")
        .when(kind == "STRING", shape)
        .when(kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"), "number")
        .otherwise("other")
    )


def message_faults(rejected: DataFrame) -> DataFrame:
    """Rejected messages with ``faults``: each field that breaks its rule, with
    the look of its value, in order of the fields' names.

    A payload that is no object is one fault in place of all its fields.
    """
    paths = sorted({PAYLOAD} | {path for fields in messages.TYPE_FIELDS.values() for _, path, _ in fields})
    rows = messages.with_message(rejected, F.col("msg_value"))
    v = F.col("_v")
    looks = F.struct(*[look(v, path).alias(path.split(".")[-1]) for path in paths]).alias("_looks")
    has_payload = F.coalesce(json_kind(v, PAYLOAD).startswith("OBJECT"), F.lit(False)).alias("_has_payload")
    base = ["id", "object_type", "msg_dttm", "_looks", "_has_payload"]
    checked, rules, _ = messages.staged_checks(rows.select("*", looks, has_payload), base, messages.TYPE_FIELDS)

    def faults(object_type: str) -> Column:
        inside = {name for name, path, _ in messages.TYPE_FIELDS[object_type] if path.startswith(PAYLOAD + ".")}
        broken: dict[str, Column] = {"payload": ~F.col("_has_payload")}
        for name, ok, _ in rules[object_type]:
            if name:
                fault = ~F.coalesce(ok, F.lit(False))
                fault = F.col("_has_payload") & fault if name in inside else fault
                broken[name] = broken[name] | fault if name in broken else fault
        found = [F.when(broken[name], F.concat(F.lit(f"{name}="), f"_looks.{name}")) for name in sorted(broken)]
        return F.when(F.col("_object"), F.concat_ws("; ", *found)).otherwise(NOT_AN_OBJECT)

    of_type = F.when(F.col("object_type") == messages.TRANSACTION, faults(messages.TRANSACTION))
    return checked.select("id", "object_type", "msg_dttm", of_type.otherwise(faults(messages.CURRENCY)).alias("faults"))


def reject_patterns(rejected: DataFrame) -> DataFrame:
    """Rejected messages (id, object_type, msg_value, msg_dttm) grouped by their
    faults, with their number, first and last arrival and one example."""
    return message_faults(rejected).groupBy("object_type", "faults").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_dttm").alias("first_dttm"),
        F.max("msg_dttm").alias("last_dttm"),
        F.min("id").alias("example_id"),
    )
