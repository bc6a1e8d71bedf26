"""How far the profiles of each month lie from the portfolio, feature by feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.columns import CATEGORICAL, NUMERIC_FEATURES
from riskframe.functions.expressions import valid
from riskframe.operators.ranking import running_totals


def _present(feature: str) -> Column:
    return F.col(feature).isNotNull() if feature == CATEGORICAL else valid(F.col(feature).cast("double"))


def _gap(counts: str, totals: str, i: int) -> Column:
    """Difference between a month's share and the portfolio's, which is counted last; null without values."""
    share = lambda c, t: F.try_divide(c.cast("double"), t.cast("double"))
    return F.abs(share(F.col(f"{counts}{i}"), F.col(f"{totals}{i}")) - share(F.col(f"{counts}_all"), F.col(f"{totals}_all")))


def feature_drift(requests: DataFrame, portfolio: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                  category: str = CATEGORICAL) -> DataFrame:
    """``month, feature, requests, missing_pct, distance`` for each month of ``requests``.

    For a number the distance is the largest gap between the two cumulative distributions, for the
    category half the summed gaps between the shares of its values. Both sides are counted by value
    in one aggregate with a column per month, so the distributions are summed up over distinct
    values and not over rows, however many months there are.
    """
    months = [r.month for r in requests.select("month").distinct().orderBy("month").collect()]
    names = [*range(len(months)), "_all"]
    sides = requests.select("month", *numeric, category).unionByName(portfolio.withColumn("month", F.lit(None).cast("date")).select("month", *numeric, category))
    of_side = [F.count_if(F.col("month") == F.lit(m)).alias(f"n{i}") for i, m in enumerate(months)] + [
        F.count_if(F.col("month").isNull()).alias("n_all")]
    totals = [F.sum(f"n{i}").alias(f"t{i}") for i in names]
    by_month = lambda gaps: F.inline(F.array(*(F.struct(F.lit(m).alias("month"), g.alias("distance")) for m, g in zip(months, gaps))))
    if not months:
        return requests.sparkSession.createDataFrame([], "month date, feature string, requests bigint, missing_pct double, distance double")

    values = sides.select("month", F.inline(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in numeric))))
    counts = values.where(valid("value")).groupBy("feature", "value").agg(*of_side).checkpoint()
    cumulated = running_totals(counts, F.col("value"), {f"c{i}": F.col(f"n{i}") for i in names}, partition_by=["feature"])
    largest = cumulated.join(counts.groupBy("feature").agg(*totals), "feature").groupBy("feature").agg(
        *(F.max(_gap("c", "t", i)).alias(f"d{i}") for i in range(len(months))))
    distances = largest.select("feature", by_month([F.col(f"d{i}") for i in range(len(months))]))

    levels = sides.where(F.col(category).isNotNull()).groupBy(category).agg(*of_side).checkpoint()
    shares = levels.crossJoin(F.broadcast(levels.agg(*totals)))  # one row of totals
    halves = shares.agg(*(F.sum(_gap("n", "t", i) / 2).alias(f"d{i}") for i in range(len(months))))
    distances = distances.unionByName(halves.select(F.lit(category).alias("feature"), by_month([F.col(f"d{i}") for i in range(len(months))])))

    present = requests.groupBy("month").agg(F.count(F.lit(1)).alias("requests"), *(F.count_if(_present(f)).alias(f) for f in [*numeric, category]))
    missing = present.select("month", "requests", F.inline(F.array(*(
        F.struct(F.lit(f).alias("feature"), ((F.col("requests") - F.col(f)) * 100.0 / F.col("requests")).alias("missing_pct"))
        for f in [*numeric, category]))))
    return missing.join(distances, ["month", "feature"], "left").select("month", "feature", "requests", "missing_pct", "distance")
