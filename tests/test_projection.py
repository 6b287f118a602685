"""Projected turnover against its definition, worked out day by day."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from fxledger.operators.projection import projection_errors, turnover_projection

DAY = timedelta(days=1)
FIRST = date(2022, 10, 1)


def expected(rows):
    by_day = defaultdict(dict)
    for day, arrival, amount in rows:
        by_day[day][arrival] = amount

    def known(day, when):
        seen = [a for a in by_day[day] if a <= when]
        return by_day[day][max(seen)] if seen else Decimal(0)

    def growth(k, as_of):
        days = [d for d in by_day if d + (k + 1) * DAY <= as_of]
        below = sum(known(d, d + k * DAY) for d in days)
        return float(sum(known(d, d + (k + 1) * DAY) for d in days)) / float(below) if below else 1.0

    out = {}
    for as_of in {a for _, a, _ in rows}:
        for day in by_day:
            if day <= as_of and min(by_day[day]) <= as_of:
                waited, total = (as_of - day).days, known(day, as_of)
                projected = float(total)
                for k in range(waited, 60):
                    projected *= growth(k, as_of)
                out[day, as_of] = (waited, total, pytest.approx(projected, rel=1e-9), by_day[day][max(by_day[day])])
    return out


def made_up(seed):
    """Totals that grow by chance after each business day; some days start late,
    early or with nothing."""
    draw = random.Random(seed)
    rows = []
    for n in range(0, 25, draw.choice([1, 2])):
        total, arrival = Decimal(0), draw.choice([-2, 0, 0, 0, 3])
        while arrival < 12 and draw.random() < 0.8:
            total += Decimal(draw.randint(-300, 9000)) / 100
            rows.append((FIRST + n * DAY, FIRST + (n + arrival) * DAY, total))
            arrival += draw.randint(1, 4)
    return rows


def project(spark, rows):
    return turnover_projection(spark.createDataFrame(rows, "business_day date, arrival_date date, amount_total decimal(18,2)"))


@pytest.mark.parametrize("rows", [made_up(1), made_up(2), [(FIRST, FIRST, Decimal("5.00"))], []], ids=len)
def test_matches_the_definition(spark, rows):
    got = {(r.business_day, r.as_of): (r.days_waited, r.known_total, r.projected_total, r.final_total) for r in project(spark, rows).collect()}
    assert got == expected(rows)


def test_steady_growth_is_foreseen(spark):
    """Each day gets half of its turnover at once and the rest a day later."""
    rows = [(FIRST + n * DAY, FIRST + (n + k) * DAY, Decimal(100 + n) * (k + 1)) for n in range(20) for k in range(2)]
    errors = {r.days_waited: r for r in projection_errors(project(spark, rows).where("as_of > '2022-10-01'")).collect()}
    assert errors[0].known_error == pytest.approx(0.5)
    assert errors[0].projected_error < 0.001
    assert errors[1].projected_error == errors[5].projected_error == 0
