"""Lasting levels of a daily series, told apart from single unusual days."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 3
"""Days that a level lasts at least."""
SHIFT_COST = 6
"""What one more level costs, in median changes from one day to the next."""


def twice_median(ordered: list[int]) -> int:
    """Two times the median of sorted numbers, so that it is whole."""
    return ordered[(len(ordered) - 1) // 2] + ordered[len(ordered) // 2]


class _Run:
    """A run that grows by a day at a time, with its distance from its median."""

    def __init__(self, start: int):
        self.start, self.values, self.cost = start, [], 0

    def add(self, value: int) -> None:
        if n := len(self.values):
            # every number between the middle two is as near to all values
            low, high = self.values[(n - 1) // 2], self.values[n // 2]
            self.cost += max(low - value, value - high, 0)
        insort(self.values, value)


def level_starts(values: list[int]) -> list[int]:
    """Where the levels of a series begin.

    The cheapest cutting counts: the distance of all values from the median of
    their run, plus a fixed cost for each further run. Of equally cheap ones it is
    the one with the fewest runs, then with the earliest starts. A start that
    can't lead to the cheapest cutting any more is given up, so long series with
    shifts take little more than linear time.
    """
    n = len(values)
    if n < 2 * SHORTEST:
        return [0] if n else []
    price = SHIFT_COST * twice_median(sorted(abs(b - a) for a, b in zip(values, values[1:])))  # twice, as all costs here
    best: dict[int, tuple[int, list[int]]] = {0: (0, [])}
    runs: list[_Run] = []
    given_up: dict[int, set[int]] = {}
    for end in range(1, n + 1):
        if end - 1 in best:
            runs.append(_Run(end - 1))
        dropped = given_up.pop(end, set())
        runs = [run for run in runs if run.start not in dropped]
        for run in runs:
            run.add(values[end - 1])
        found = [(best[r.start][0] + 2 * r.cost + (price if r.start else 0), r.start) for r in runs if end - r.start >= SHORTEST]
        if found:
            cost = min(found)[0]
            cuttings = [best[start][1] + [start] for c, start in found if c == cost]
            best[end] = cost, min(cuttings, key=lambda starts: (len(starts), starts))
            given_up[end + SHORTEST] = {start for c, start in found if c > cost + price}
    return best[n][1]


def turnover_levels(metrics: DataFrame) -> DataFrame:
    """Per currency, the runs of days on which its turnover stayed on one level.

    ``metrics`` has one row per day and currency, so a task holds one number for
    each day of a currency, however many transactions there were.
    """
    scale = metrics.schema["amount_total"].dataType.scale

    def cut(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date_update")
        days, values = list(rows["date_update"]), [int(a.scaleb(scale)) for a in rows["amount_total"]]
        return pd.DataFrame(_levels(key[0], days, values), columns=["currency_from", "first_day", "last_day", "days", "level"])

    def _levels(currency: int, days: list, values: list[int]) -> Iterator[tuple]:
        starts = level_starts(values)
        for start, end in zip(starts, [*starts[1:], len(values)]):
            level = Decimal(twice_median(sorted(values[start:end]))).scaleb(-scale) / 2
            yield currency, days[start], days[end - 1], end - start, float(level)

    known = metrics.where(F.col("amount_total").isNotNull()).select("currency_from", "date_update", "amount_total")
    return known.groupBy("currency_from").applyInPandas(cut, "currency_from long, first_day date, last_day date, days long, level double")
