"""Projecting a business day's turnover while late rows still arrive.

Earlier days show how turnover grows from one day of waiting to the next. What
is known of a day is multiplied by the growth of all steps that lie ahead of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.joins import bounded_broadcast
from fxledger.session import cut_lineage

MONEY = "decimal(18,2)"


def _known_by_date(maturity: DataFrame, last) -> DataFrame:
    """``known`` of each business day on each date from the day itself to
    ``last``; 0 before its first row arrives."""
    by_arrival = Window.partitionBy("business_day").orderBy("arrival_date")
    following = F.lead("arrival_date").over(by_arrival)
    steps = maturity.select(
        "business_day",
        F.greatest("arrival_date", "business_day").alias("since"),
        F.coalesce(F.date_sub(following, 1), F.lit(last)).alias("until"),
        F.col("amount_total").alias("known"),
    )
    first = maturity.groupBy("business_day").agg(F.min("arrival_date").alias("first"))
    empty = first.where("first > business_day").select(
        "business_day", F.col("business_day").alias("since"), F.date_sub("first", 1).alias("until"), F.lit(0).cast(MONEY).alias("known")
    )
    rows = steps.unionByName(empty).where("since <= until")
    return rows.select("business_day", F.explode(F.sequence("since", "until")).alias("date"), "known")


def _growth(known: DataFrame, last) -> DataFrame:
    """The steps of waiting on which turnover had grown by each date, as a list
    of (``waited``, ``growth``). A step's growth takes in all days that had
    completed it by then."""
    by_date = Window.partitionBy("business_day").orderBy("date")
    pairs = known.select(
        F.date_diff("date", "business_day").alias("waited"), F.date_add("date", 1).alias("as_of"),
        "known", F.lead("known").over(by_date).alias("later"),
    )
    sums = pairs.where("later is not null").groupBy("waited", "as_of").agg(F.sum("known").alias("known"), F.sum("later").alias("later"))
    step = Window.partitionBy("waited").orderBy("as_of")
    growth = F.coalesce(F.try_divide(F.sum("later").over(step).cast("double"), F.sum("known").over(step).cast("double")), F.lit(1.0))
    until = F.coalesce(F.date_sub(F.lead("as_of").over(step), 1), F.lit(last))
    rates = sums.select("waited", "as_of", growth.alias("growth"), until.alias("until")).where("growth <> 1")
    daily = rates.select("waited", "growth", F.explode(F.sequence("as_of", "until")).alias("as_of"))
    return daily.groupBy("as_of").agg(F.collect_list(F.struct("waited", "growth")).alias("steps"))


def turnover_projection(maturity: DataFrame) -> DataFrame:
    """What each business day's turnover was expected to become on each date on
    which rows arrived, beside what it became.

    ``maturity`` tells how turnover grew with each date of arrival
    (business_day, arrival_date, amount_total). An expectation uses only what had
    arrived by its date. The tables here have a row for each pair of dates, so
    they grow with the time covered, not with the number of transactions.
    """
    maturity = cut_lineage(maturity.select("business_day", "arrival_date", "amount_total"))
    last = maturity.agg(F.max("arrival_date")).first()[0]
    known = cut_lineage(_known_by_date(maturity, last))
    started = maturity.groupBy("business_day").agg(F.min("arrival_date").alias("started"), F.max_by("amount_total", "arrival_date").alias("final_total"))
    dates = bounded_broadcast(maturity.select(F.col("arrival_date").alias("as_of")).distinct())
    rows = known.withColumnRenamed("date", "as_of").join(dates, "as_of").join(bounded_broadcast(started), "business_day").where("as_of >= started")
    waited = F.date_diff("as_of", "business_day")
    ahead = F.filter("steps", lambda step: step["waited"] >= F.col("days_waited"))
    growth = F.aggregate(F.coalesce(ahead, F.array()), F.lit(1.0), lambda product, step: product * step["growth"])
    return rows.withColumn("days_waited", waited).join(_growth(known, last), "as_of", "left").select(
        "business_day", "as_of", "days_waited", F.col("known").alias("known_total"),
        (F.col("known").cast("double") * growth).alias("projected_total"), "final_total",
    )


def projection_errors(projection: DataFrame) -> DataFrame:
    """How far projections were off per day of waiting, beside how far the known
    turnover was: mean error as a share of the final turnover. Days without final
    turnover are left out."""
    final = F.col("final_total").cast("double")
    off = lambda value: F.avg(F.abs(F.col(value).cast("double") - final) / F.abs(final))
    return projection.where("final_total <> 0").groupBy("days_waited").agg(
        F.count(F.lit(1)).alias("projections"), off("projected_total").alias("projected_error"), off("known_total").alias("known_error")
    )
