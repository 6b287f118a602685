"""Reading typed values out of JSON message text.

Messages are parsed once into a VARIANT (``try_parse_json``), which keeps
numbers exact (``4000034190.0`` stays a decimal, not a double) and knows the
JSON kind of every field. The helpers below read one field by JSON path and
apply the staging rules:

* whole numbers may be written as ``12``, ``12.0`` or ``"12"``;
* money may be a number or numeric text, with at most two decimals;
* timestamps are text, either strictly ``yyyy-MM-ddTHH:mm:ss`` or leniently
  with a ``T`` or a space and an optional fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1

# yyyy-MM-ddTHH:mm:ss exactly: the form a transaction's send time must have.
STRICT_T_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
# Date and time with a 'T' or a space, optional seconds and fraction.
LENIENT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"


def json_kind(v: Column, path: str) -> Column:
    """JSON kind of the value at ``path``: 'STRING', 'BIGINT', 'DECIMAL(p,s)',
    'DOUBLE', 'BOOLEAN', 'VOID' for a JSON null, 'OBJECT<...>', 'ARRAY<...>';
    NULL when the path is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def json_text(v: Column, path: str) -> Column:
    """The value at ``path`` as text: strings unquoted, numbers exact."""
    return F.try_variant_get(v, path, "string")


def is_json_string(v: Column, path: str) -> Column:
    return F.coalesce(json_kind(v, path) == F.lit("STRING"), F.lit(False))


def whole_from_decimal(d: Column) -> Column:
    """A 64-bit integer from a decimal with no fraction; NULL otherwise."""
    ok = (d == F.floor(d)) & (d >= F.lit(_LONG_MIN)) & (d <= F.lit(_LONG_MAX))
    return F.when(ok, d.cast("bigint"))


def to_whole_number(text: Column) -> Column:
    """A 64-bit integer from numeric text with no fraction (``12``, ``12.0``);
    NULL for anything else."""
    return whole_from_decimal(decimal_text(text, 10).try_cast("decimal(38,10)"))


def decimal_text(text: Column, scale: int) -> Column:
    """``text`` unless it has a digit other than 0 after ``scale`` decimals,
    which a cast to that scale would round away."""
    return F.when(~text.rlike(rf"\.\d{{{scale}}}\d*[1-9]"), text)


def exact_decimal_from(d: Column, precision: int, scale: int) -> Column:
    """``d`` as decimal(precision, scale) only when no digit is lost and it
    fits; NULL otherwise."""
    limit = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    ok = (d == F.round(d, scale)) & (F.abs(d) < limit)
    return F.when(ok, d.cast(f"decimal({precision},{scale})"))


def strict_t_timestamp(text: Column) -> Column:
    """Timestamp from text in exactly the ``yyyy-MM-ddTHH:mm:ss`` form."""
    return F.when(text.rlike(STRICT_T_PATTERN), text.try_cast("timestamp_ntz"))


def cut_timestamp(text: Column) -> Column:
    """Timestamp from text that has the strict form once one space is read as the
    'T' and a fraction of a second is cut off."""
    return strict_t_timestamp(F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?\z", "$1T$2"))


def lenient_timestamp(text: Column) -> Column:
    """Timestamp from date-and-time text, 'T' or space, optional fraction."""
    return F.when(text.rlike(LENIENT_PATTERN), text.try_cast("timestamp_ntz"))


def day_range(ts: Column, start=None, end=None) -> Column:
    """``ts`` falls on a calendar day in ``[start, end]`` (either bound may be
    None). Written as a timestamp range so the bounds reach the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(str(start)).cast("date").cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts < F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz"))
    return cond
