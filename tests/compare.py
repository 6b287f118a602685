"""Comparing a Spark result with rows from DuckDB or a brute-force check."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

LEDGER_TABLES = [
    "pay_txn", "pay_rate", "raw_log", "bus_records", "load_cursors",
    "mart_published", "copy_lines",
]


def data_root(scale: str) -> str:
    """Folder of one scale of the ledger tables; TEST_DATA_DIR must be set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the ledger tables of ``root`` as views."""
    con = duckdb.connect()
    for name in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__ if x is not None else ""), str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (bytes, bytearray)) and isinstance(b, (bytes, bytearray)):
        return bytes(a) == bytes(b)
    return a == b


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 4)
        out.append((x is None, str(x)))
    return tuple(out)


def assert_same_rows(expected: list[tuple], actual: list[tuple], ordered: bool = False) -> None:
    assert len(expected) == len(actual), f"row counts differ: {len(expected)} != {len(actual)}"
    if not ordered:
        expected = sorted(expected, key=_sort_key)
        actual = sorted(actual, key=_sort_key)
    for i, (e, a) in enumerate(zip(expected, actual)):
        assert len(e) == len(a), f"row {i}: widths differ"
        for j, (x, y) in enumerate(zip(e, a)):
            assert _close(x, y), f"row {i} col {j}: {x!r} != {y!r}\nexpected {e}\nactual   {a}"


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> None:
    names, expected = duck_rows(root, sql)
    cols, actual = spark_rows(df)
    assert [c.lower() for c in cols] == [n.lower() for n in names], f"{cols} != {names}"
    assert_same_rows(expected, actual, ordered)
