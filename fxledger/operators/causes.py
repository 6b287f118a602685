"""Finding which payments caused a change in daily turnover.

A cause is a segment: one currency, country or type, or a combination of them.
The strongest segment of a day is found first, its payments are set aside, and
the search goes on in the rest, so causes never overlap and add up to the change.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.money import round_money
from fxledger.operators.joins import bounded_broadcast
from fxledger.operators.reports import country_key
from fxledger.session import cut_lineage

FIELDS = ["currency_from", "country_key", "transaction_type"]
EXACT = "decimal(38,15)"


def _cells(converted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``change`` and ``volume`` of each day and combination of all three
    fields, and each day with its whole change and the turnover before."""
    fields = [F.col("currency_code").alias(FIELDS[0]), country_key().alias(FIELDS[1]), F.col(FIELDS[2])]
    sums = cut_lineage(
        converted.where("base_amount is not null")
        .groupBy("day", *fields)
        .agg(F.sum("base_amount").cast(EXACT).alias("amount"), F.sum(F.abs("base_amount")).cast(EXACT).alias("volume"))
    )
    in_order = Window.orderBy("day")  # one row a day
    days = sums.groupBy("day").agg(F.sum("amount").cast(EXACT).alias("total"))
    days = days.select("day", F.lead("day").over(in_order).alias("next_day"), F.lag("total").over(in_order).alias("before"), "total")
    days = cut_lineage(days)
    sides = F.array(
        F.struct(F.col("day").alias("date_update"), F.col("amount").alias("change")),
        F.struct(F.col("next_day").alias("date_update"), (-F.col("amount")).alias("change")),
    )
    each = sums.join(bounded_broadcast(days.select("day", "next_day")), "day").select(*FIELDS, "volume", F.inline(sides))
    compared = days.where("before is not null").select(
        F.col("day").alias("date_update"), (F.col("total") - F.col("before")).cast(EXACT).alias("whole"), F.abs("before").alias("before")
    )
    cells = each.join(bounded_broadcast(compared.select("date_update", "before")), "date_update")
    return cells.groupBy("date_update", "before", *FIELDS).agg(F.sum("change").cast(EXACT).alias("change"), F.sum("volume").cast(EXACT).alias("volume")), compared


def _strongest(cells: DataFrame, least_share: float) -> DataFrame:
    """The segment of each day that explains most for its size, if any changed
    by enough. Ties go to fewer fields, then to lower values with nulls last."""
    day = ["date_update", "before"]
    sets = [[*day, *some] for n in range(1, len(FIELDS) + 1) for some in combinations(FIELDS, n)]
    segments = cells.groupingSets(sets, *day, *FIELDS).agg(
        F.sum("change").cast(EXACT).alias("change"), F.sum("volume").cast(EXACT).alias("volume"), *[F.grouping(f).alias(f"any_{f}") for f in FIELDS]
    )
    fixed = reduce(lambda a, b: a + b, [1 - F.col(f"any_{f}") for f in FIELDS])
    enough = (F.col("change") != 0) & (F.abs("change") >= F.lit(least_share).cast("decimal(4,3)") * F.col("before"))
    change = F.col("change").cast("double")
    rank = F.struct(
        (-change * change / F.col("volume").cast("double")).alias("score"), fixed.alias("fixed"),
        *[x for f in FIELDS for x in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))],
        *[F.col(f"any_{f}") for f in FIELDS], "change",
    )
    return segments.where(enough).groupBy("date_update").agg(F.min(rank).alias("cause")).select("date_update", "cause.*")


def turnover_change_causes(converted: DataFrame, least_share: float = 0.05) -> DataFrame:
    """The segments that caused each day's change in turnover since the day
    before it, strongest first, and as cause 0 what is left.

    ``converted`` holds current transactions with their base amount. A cause
    changed by at least ``least_share`` of the earlier day's turnover. Transactions
    are summed once; every round then works on these sums for all days together,
    and days without a further cause drop out.
    """
    cells, days = _cells(converted)
    cells, found, number = cut_lineage(cells), [], 0
    while True:
        causes = cut_lineage(_strongest(cells, least_share))
        if causes.isEmpty():
            break
        number += 1
        found.append(causes.select("date_update", F.lit(number).alias("cause_no"), *FIELDS, "change"))
        named = bounded_broadcast(causes.select(F.col("date_update").alias("its_day"), *[F.col(f).alias(f"its_{f}") for f in FIELDS], *[f"any_{f}" for f in FIELDS]))
        same_day = F.col("date_update") == F.col("its_day")
        inside = reduce(lambda a, b: a & b, [(F.col(f"any_{f}") == 1) | F.col(f).eqNullSafe(F.col(f"its_{f}")) for f in FIELDS])
        # semi and anti joins keep Spark's size estimate from growing with each round
        cells = cut_lineage(cells.join(named, same_day, "left_semi").join(named, same_day & inside, "left_anti"))
    nothing = [F.lit(None).cast(cells.schema[f].dataType).alias(f) for f in FIELDS]
    rest = days.select("date_update", F.lit(0).alias("cause_no"), *nothing, F.col("whole").alias("change"))
    if found:
        every = reduce(DataFrame.unionByName, found)
        explained = every.groupBy("date_update").agg(F.sum("change").alias("explained"))
        left = (F.col("change") - F.coalesce("explained", F.lit(0))).cast(EXACT)
        rest = every.unionByName(rest.join(explained, "date_update", "left").withColumn("change", left).drop("explained"))
    return rest.withColumn("change", round_money(F.col("change"), "decimal(18,2)"))
