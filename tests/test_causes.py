"""Causes of turnover changes against a plain search. The payments are made up."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from fxledger.operators.causes import turnover_change_causes

FIRST = date(2022, 10, 1)
CENT = Decimal("0.01")


def expected(rows):
    days = sorted({r[0] for r in rows})
    out = []
    for before, day in zip(days, days[1:]):
        old, new = ([r for r in rows if r[0] == d] for d in (before, day))
        left = [(r[1], r[2].strip().lower(), r[3], sign * r[4], abs(r[4])) for sign, part in ((1, new), (-1, old)) for r in part]
        least, number = Decimal("0.05") * abs(sum(r[4] for r in old)), 0
        while True:
            segments = defaultdict(lambda: [Decimal(0), Decimal(0)])
            for *fields, change, volume in left:
                for kept in product([True, False], repeat=3):
                    if any(kept):
                        sums = segments[tuple(f if k else None for f, k in zip(fields, kept))]
                        sums[0] += change
                        sums[1] += volume
            ranked = [
                (-float(c) * float(c) / float(v), sum(x is not None for x in s), *[(x is None, x or "") for x in s[:1]], *[(x is None, x or "") for x in s[1:]], s, c)
                for s, (c, v) in segments.items() if c and abs(c) >= least
            ]
            if not ranked:
                break
            *_, segment, change = min(ranked, key=lambda x: (x[0], x[1], str(x[2]), str(x[3]), str(x[4])))
            number += 1
            out.append((day, number, *segment, change.quantize(CENT, ROUND_HALF_UP)))
            left = [r for r in left if not all(s is None or s == f for s, f in zip(segment, r))]
        out.append((day, 0, None, None, None, sum((r[3] for r in left), Decimal(0)).quantize(CENT, ROUND_HALF_UP)))
    return sorted(out, key=str)


def causes(spark, rows):
    columns = "day date, currency_code long, country string, transaction_type string, base_amount decimal(29,15)"
    return sorted((tuple(r) for r in turnover_change_causes(spark.createDataFrame(rows, columns)).collect()), key=str)


def made_up(seed, count, days=4):
    draw = random.Random(seed)
    return [
        (FIRST + timedelta(days=draw.randrange(days) * 2), draw.choice([410, 420, 430]), draw.choice(["Chile", " CHILE", "Peru", "Ünion", ""]),
         draw.choice(["sale", "refund", "Sale"]), Decimal(draw.randint(-20_000, 90_000)) / 1000)
        for _ in range(count)
    ]


@pytest.mark.parametrize("rows", [made_up(1, 400), made_up(2, 40), made_up(3, 5, 1), []], ids=["many", "few", "one day", "none"])
def test_matches_a_plain_search(spark, rows):
    assert causes(spark, rows) == expected(rows)


def test_planted_causes_are_found(spark):
    """One country doubles its sales in one currency; another type disappears."""
    fields = list(product([410, 420], ["chile", "peru", "cuba"], ["sale", "fee"]))
    rows = [(FIRST, *f, Decimal(100)) for f in fields]
    rows += [(FIRST + timedelta(days=1), *f, Decimal(300 if f == (420, "peru", "sale") else 100)) for f in fields if f[2] != "fee"]
    got = [r[1:] for r in causes(spark, rows)]
    assert got == [(0, None, None, None, 0), (1, None, None, "fee", -600), (2, 420, "peru", None, 200)]  # no fees are left, so the type adds nothing
