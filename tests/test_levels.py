"""Turnover levels against every possible cutting of a series."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from statistics import median

import pytest

from fxledger.operators.levels import level_starts, turnover_levels


def best_cutting(values):
    n = len(values)
    if n < 6:
        return [0] if n else []
    price = 6 * median([Fraction(abs(b - a)) for a, b in zip(values, values[1:])])
    found = []
    for shifts in range(n // 3):
        for starts in combinations(range(3, n - 2), shifts):
            edges = [0, *starts, n]
            runs = [values[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, runs)) >= 3:
                cost = sum(abs(v - median(map(Fraction, run))) for run in runs for v in run) + shifts * price
                found.append((cost, shifts, edges[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("highest", [1, 3, 40])
def test_cheapest_cutting_is_found(highest):
    draw = random.Random(highest)
    for _ in range(150):
        base = [draw.choice([0, 0, 5 * highest]) for _ in range(4)]
        values = [base[4 * i // 14] + draw.randint(0, highest) for i in range(draw.randint(0, 14))]
        assert level_starts(values) == best_cutting(values), values


def test_lasting_shifts_are_found_and_single_days_are_not():
    draw = random.Random(5)
    values = [(1000 if i < 40 else 1500 if i < 90 else 700) + draw.randint(-20, 20) for i in range(130)]
    values[20] = 90_000
    values[110] = -5_000
    assert level_starts(values) == [0, 40, 90]


def test_levels_per_currency(spark):
    start = dt.date(2022, 10, 1)
    totals = {410: ["1.10", "1.20", "1.10", "9.10", "9.20", "9.10"], 420: ["5.00", None, "6.01"], 430: [None]}
    rows = [
        (start + dt.timedelta(2 * i), currency, None if v is None else Decimal(v))
        for currency, values in totals.items() for i, v in enumerate(values)
    ]
    metrics = spark.createDataFrame(rows[::-1], "date_update date, currency_from long, amount_total decimal(14,2)")
    day = lambda i: start + dt.timedelta(2 * i)
    assert sorted(tuple(r) for r in turnover_levels(metrics).collect()) == [
        (410, day(0), day(2), 3, 1.1), (410, day(3), day(5), 3, 9.1), (420, day(0), day(2), 2, 5.505)
    ]
