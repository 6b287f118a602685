"""Repeated payments against a comparison of all pairs. The payments are made up."""

import random
from datetime import datetime, timedelta

import pytest

from fxledger.operators.repeats import repeated_payments

START = datetime(2022, 10, 1)
HOUR = timedelta(hours=1)


def expected(rows):
    rows = sorted(set(rows), key=lambda r: (r[6], r[0]))
    out = []
    for k, b in enumerate(rows):
        found = [a for a in rows[:k] if a[2:6] == b[2:6] and a[1] != b[1] and b[6] - a[6] <= 24 * HOUR and b[5] > 0]
        if found:
            out.append((*b, len(found), found[-1][0]))
    return sorted(out)


def made_up(seed, count, hours):
    draw = random.Random(seed)
    return [
        (i, f"op{draw.randrange(count // 2 + 1)}", draw.choice([1, 1, 2]), 5, 420, draw.choice([10, 10, 20, 0, -5]), START + draw.randrange(hours) * HOUR)
        for i in range(count)
    ]


@pytest.mark.parametrize("rows", [made_up(1, 300, 200), made_up(2, 200, 30), [(1, "a", 1, 2, 3, 4, START), (2, "b", 1, 2, 3, 4, START + 24 * HOUR)], []], ids=["spread", "dense", "exactly a day", "none"])
def test_matches_all_pairs(spark, rows):
    columns = "id long, operation_id string, account_number_from long, account_number_to long, currency_code long, amount long, transaction_dt timestamp_ntz"
    latest = spark.createDataFrame(rows + rows[:7], columns).selectExpr("*", "date(transaction_dt) AS day")
    assert sorted(tuple(r) for r in repeated_payments(latest).collect()) == expected(rows)
