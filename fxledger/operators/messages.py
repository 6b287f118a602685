"""From stream records to raw-log rows, and from raw-log rows to typed
staged rows with a quarantine for what does not parse.

A message is parsed once into a VARIANT; fields are then read by JSON path.
Validation is a single ``when`` chain whose first failing rule becomes the
reject ``reason``, so every row lands in exactly one of parsed or rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxledger.functions.values import (
    cut_timestamp,
    decimal_text,
    is_json_string,
    json_kind,
    json_text,
    lenient_timestamp,
    strict_t_timestamp,
    exact_decimal_from,
    whole_from_decimal,
)
from fxledger.sources.tables import RATE_COLUMNS, TXN_COLUMNS

TRANSACTION = "TRANSACTION"
CURRENCY = "CURRENCY"
MAX_ABS_RATE = 10
END = "end of message"


def with_message(df: DataFrame, text: Column, name: str = "_v") -> DataFrame:
    """``df`` with the message parsed once into column ``name``.

    The parse is produced by a generator (one element per row, so no row is
    added or lost). Filters on what is read from the message then stay above
    it and read the parsed value, instead of being pushed beneath the parse
    and parsing the text again for every rule.

    Of a repeated key the last value counts, as in most JSON parsers. Spark's own
    parser refuses such a text unless the session allows it, so this sets
    ``spark.sql.variant.allowDuplicateKeys`` on the session.

    The parser stops after the first value and ignores what follows. So the
    text is read as the first of two array elements: only if the second is
    found in its place was the message all there is. Otherwise it is NULL.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    closed = F.concat(F.lit("["), text, F.lit(f',"{END}"]'))
    whole = df.withColumn("_whole", F.explode(F.array(F.try_parse_json(closed))))
    ended = F.try_variant_get("_whole", "$[1]", "string") == END
    message = F.when(ended, F.try_variant_get("_whole", "$[0]", "variant"))
    return whole.withColumn(name, F.explode(F.array(message))).drop("_whole")


def is_json_object(text: Column, v: Column) -> Column:
    """Whether the message parsed and is a JSON object. Reading the first
    non-blank character avoids walking a large message to learn its kind."""
    return F.coalesce(v.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def envelope_string(v: Column, field: str) -> Column:
    """A top-level string field of the message; NULL when the message is not
    an object or the field is absent, null or not a string. A path into
    anything but an object does not resolve."""
    path = f"$.{field}"
    return F.when(is_json_string(v, path), json_text(v, path))


def extract_envelope(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stream records as raw-log rows: the text kept verbatim (empty when the
    record has no value), envelope id and type, position and arrival time.
    Drops nothing. Columns named in ``keep`` are carried along."""
    text = F.coalesce(F.col("value").cast("string"), F.lit(""))
    with_text = with_message(records.withColumn("msg_value", text), F.col("msg_value"))
    v = F.col("_v")
    return with_text.select(
        envelope_string(v, "object_id").alias("object_id"),
        envelope_string(v, "object_type").alias("object_type"),
        "msg_value",
        "topic",
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_dttm"),
        *(keep or []),
    )


# Fields of each message type, in validation order: (column, JSON path, rule).
# Rules: 'string' a JSON string kept verbatim; 'whole' an integer, also as
# 12.0 or "12"; 'money' a number or numeric text with at most two decimals
# fitting decimal(14,2); 'rate' a number or numeric text below 10 in absolute
# value, rounded to 13 decimals; 'strict_ts' text in exactly
# yyyy-MM-ddTHH:mm:ss; 'cut_ts' the same, but also with a space for the T and a
# fraction that is cut off; 'lenient_ts' date-and-time text.
TRANSACTION_FIELDS = [
    ("object_id", "$.object_id", "string"),
    ("sent_dttm", "$.sent_dttm", "strict_ts"),
    ("operation_id", "$.payload.operation_id", "string"),
    ("account_number_from", "$.payload.account_number_from", "whole"),
    ("account_number_to", "$.payload.account_number_to", "whole"),
    ("currency_code", "$.payload.currency_code", "whole"),
    ("country", "$.payload.country", "string"),
    ("status", "$.payload.status", "string"),
    ("transaction_type", "$.payload.transaction_type", "string"),
    ("amount", "$.payload.amount", "money"),
    ("transaction_dt", "$.payload.transaction_dt", "lenient_ts"),
]
RATE_FIELDS = [
    ("object_id", "$.object_id", "string"),
    ("sent_dttm", "$.sent_dttm", "lenient_ts"),
    ("date_update", "$.payload.date_update", "lenient_ts"),
    ("currency_code", "$.payload.currency_code", "whole"),
    ("currency_code_with", "$.payload.currency_code_with", "whole"),
    ("currency_with_div", "$.payload.currency_with_div", "rate"),
]

_NUMERIC_SCALE = {"whole": 10, "money": 18, "rate": 24}
_REASONS = {
    "string": "{} is missing or not a string",
    "whole": "{} is missing or not an integer",
    "money": "{} is missing or not a decimal(14,2)",
    "rate": "{} is missing or not a number",
    "strict_ts": "{} is not yyyy-MM-ddTHH:mm:ss",
    "cut_ts": "{} is not a date and time to the second",
    "lenient_ts": "{} is missing or not a timestamp",
}


def _present(kind: Column) -> Column:
    return kind.isNotNull() & (kind != F.lit("VOID"))


Fields = list[tuple[str, str, str]]
Rule = tuple[str, Column, str]
"""A field (empty for the message itself), whether it holds, and the reason if not."""


def _first_failure(rules: list[Rule]) -> Column:
    """Reason of the first rule that fails, or NULL when all hold."""
    expr = None
    for _, ok, reason in rules:
        bad = ~F.coalesce(ok, F.lit(False))
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


TYPE_FIELDS = {TRANSACTION: TRANSACTION_FIELDS, CURRENCY: RATE_FIELDS}
_TYPE_TAGS = {TRANSACTION: "t", CURRENCY: "r"}
_TIMESTAMPS = {"strict_ts": strict_t_timestamp, "cut_ts": cut_timestamp, "lenient_ts": lenient_timestamp}


def staged_checks(
    rows: DataFrame, base: list[str], types: dict[str, Fields]
) -> tuple[DataFrame, dict[str, list[Rule]], dict[str, dict[str, str]]]:
    """Typed values and rule flags of every field of each message type in ``types``.

    Staged so that every JSON lookup, cast and check runs once per row:
    (1) kind and text of each JSON path, (2) numbers and timestamps from the
    text, (3) typed values and flags. Returns the stage-3 frame, the rules of
    each type in validation order and each type's value column per field.
    """
    v = F.col("_v")
    paths: dict[str, int] = {}
    for fields in types.values():
        for _, path, _ in fields:
            paths.setdefault(path, len(paths))
    stage1 = rows.select(
        *base,
        is_json_object(F.col("msg_value"), v).alias("_object"),
        *[json_kind(v, p).alias(f"_k{i}") for p, i in paths.items()],
        *[json_text(v, p).alias(f"_t{i}") for p, i in paths.items()],
    )
    second, third = [], []
    rules: dict[str, list[Rule]] = {}
    values: dict[str, dict[str, str]] = {}
    for t, fields in types.items():
        tag = _TYPE_TAGS[t]
        rules[t] = [("", F.col("_object"), "message is not a JSON object")]
        values[t] = {}
        for name, path, rule in fields:
            i = paths[path]
            k, text = F.col(f"_k{i}"), F.col(f"_t{i}")
            col = f"{tag}_{name}"
            values[t][name] = col
            reason = _REASONS[rule].format(name)
            if rule == "string":
                second.append(F.when(k == "STRING", text).alias(f"_s_{col}"))
                second.append((k == "STRING").alias(f"_ok_{col}"))
                third += [F.col(f"_s_{col}").alias(col), F.col(f"_ok_{col}")]
                rules[t].append((name, F.col(f"_ok_{col}"), reason))
            elif rule in _NUMERIC_SCALE:
                scale = _NUMERIC_SCALE[rule]
                given = text if rule == "rate" else decimal_text(text, scale)
                second.append(F.when(_present(k), given).try_cast(f"decimal(38,{scale})").alias(f"_d_{col}"))
                d = F.col(f"_d_{col}")
                if rule == "whole":
                    third.append(whole_from_decimal(d).alias(col))
                    rules[t].append((name, F.col(col).isNotNull(), reason))
                elif rule == "money":
                    third.append(exact_decimal_from(d, 14, 2).alias(col))
                    rules[t].append((name, F.col(col).isNotNull(), reason))
                else:
                    small = F.abs(F.round(d, 13)) < MAX_ABS_RATE
                    third += [
                        d.isNotNull().alias(f"_ok_{col}"),
                        small.alias(f"_small_{col}"),
                        F.when(small, F.round(d, 13).cast("decimal(14,13)")).alias(col),
                    ]
                    rules[t].append((name, F.col(f"_ok_{col}"), reason))
                    rules[t].append((name, F.col(f"_small_{col}"), f"{name} is 10 or more"))
            else:
                second.append(_TIMESTAMPS[rule](F.when(k == "STRING", text)).alias(f"_s_{col}"))
                third.append(F.col(f"_s_{col}").alias(col))
                rules[t].append((name, F.col(col).isNotNull(), reason))
    stage2 = stage1.select(*base, "_object", *second)
    stage3 = stage2.select(*base, "_object", *third)
    return stage3, rules, values


def parse_checked(
    raw: DataFrame, object_type: str, keep: list[str] | None = None, fields: Fields | None = None
) -> DataFrame:
    """Raw rows of one exact type with their typed columns and ``_reason``;
    columns named in ``keep`` are carried along. ``fields`` replaces the rules
    of the type.

    A one-element generator at the end keeps a filter on ``_reason`` from
    being pushed back into the staged checks, where it would repeat them.
    """
    base = ["id", "object_type", "msg_value", "msg_dttm", *(keep or [])]
    rows = with_message(raw.where(F.col("object_type") == object_type), F.col("msg_value"))
    fields = fields or TYPE_FIELDS[object_type]
    stage3, rules, values = staged_checks(rows, base, {object_type: fields})
    names = [name for name, _, _ in fields]
    checked = F.struct(
        *[F.col(values[object_type][n]).alias(n) for n in names],
        _first_failure(rules[object_type]).alias("_reason"),
    )
    out = stage3.select(*base, F.explode(F.array(checked)).alias("_p"))
    return out.select(
        "id", "object_type", "msg_value", "msg_dttm", *[f"_p.{n}" for n in names], "_p._reason", *(keep or [])
    )


def check_messages(
    raw: DataFrame, keep: list[str] | None = None, transaction_fields: list[str] | None = None
) -> DataFrame:
    """Every transaction and rate message with the first rule it fails
    (``_reason``, NULL when it parses), both types in one scan.
    ``transaction_fields`` names typed columns of transactions to add."""
    base = ["id", "object_type", "msg_value", "msg_dttm", *(keep or [])]
    rows = with_message(raw.where(F.col("object_type").isin(*TYPE_FIELDS)), F.col("msg_value"))
    stage3, rules, values = staged_checks(rows, base, TYPE_FIELDS)
    reason = F.when(F.col("object_type") == TRANSACTION, _first_failure(rules[TRANSACTION])).otherwise(
        _first_failure(rules[CURRENCY])
    )
    fields = [F.col(values[TRANSACTION][name]).alias(name) for name in transaction_fields or []]
    return stage3.select(*base, F.inline(F.array(F.struct(reason.alias("_reason"), *fields))))


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Every valid transaction message as the 13 typed staged columns."""
    return parse_checked(raw, TRANSACTION).where(F.col("_reason").isNull()).select(*TXN_COLUMNS)


def parse_rates(raw: DataFrame) -> DataFrame:
    """Every valid exchange-rate message as the 8 typed staged columns."""
    return parse_checked(raw, CURRENCY).where(F.col("_reason").isNull()).select(*RATE_COLUMNS)


REJECT_COLUMNS = ["id", "object_type", "msg_value", "msg_dttm", "reason"]


def rejects(parsed: DataFrame) -> DataFrame:
    """Rows of a ``parse_checked`` result that failed, verbatim, with the reason."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        "id", "object_type", "msg_value", "msg_dttm", F.col("_reason").alias("reason")
    )


def split_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, rejected) transaction messages of ``raw``."""
    parsed = parse_checked(raw, TRANSACTION)
    return parsed.where(F.col("_reason").isNull()).select(*TXN_COLUMNS), rejects(parsed)


def split_rates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, rejected) rate messages of ``raw``."""
    parsed = parse_checked(raw, CURRENCY)
    return parsed.where(F.col("_reason").isNull()).select(*RATE_COLUMNS), rejects(parsed)


def message_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine of every transaction or rate message that fails its parse."""
    return rejects(check_messages(raw))


def reject_summary(raw: DataFrame) -> DataFrame:
    """Per arrival day and message type: messages, parsed and quarantined."""
    return check_messages(raw).groupBy(F.to_date("msg_dttm").alias("arrival_date"), "object_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_reason").isNull()).alias("parsed"),
        F.count_if(F.col("_reason").isNotNull()).alias("rejected"),
    )


def rejects_by_reason(raw: DataFrame) -> DataFrame:
    """Quarantined messages per arrival day, message type and first failed
    rule, to spot a producer that starts sending a new kind of bad message."""
    return message_rejects(raw).groupBy(
        F.to_date("msg_dttm").alias("arrival_date"), "object_type", "reason"
    ).agg(F.count(F.lit(1)).alias("messages"))
