"""How decisions came about and what would change them, from a linear model's terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import CATEGORICAL, KEY, PROFILE_FEATURES, WIDGET_STEPS
from riskframe.operators.linear import LinearRiskModel, classify

COMPARED = (*PROFILE_FEATURES, "threshold")


def decision_history(scored: DataFrame) -> DataFrame:
    """Each customer's scored requests in order of sending, with what changed since the one before.

    ``scored`` has one row per request: the completed profile, ``threshold``, ``score``, ``verdict`` and
    ``requested_at``. Requests without a customer have no history and are left out. One customer may be
    named by a large share of all requests, so requests are put in order hour by hour, and only the
    count and last request of each hour are lined up per customer.
    """
    request = F.struct("request_id", "score", "verdict", *COMPARED)
    never = F.lit("0001-01-01").cast("timestamp")
    sent = F.struct(F.coalesce("requested_at", never), "request_id")
    rows = scored.where(F.col(KEY).isNotNull()).select(
        KEY, "requested_at", F.coalesce(F.date_trunc("hour", "requested_at"), never).alias("hour"), sent.alias("sent"), request.alias("now"))
    hours = rows.groupBy(KEY, "hour").agg(F.count(F.lit(1)).alias("n"), F.max_by("now", "sent").alias("last"))
    by_hour = Window.partitionBy(KEY).orderBy("hour")
    earlier = hours.select(
        KEY, "hour", F.lag("last").over(by_hour).alias("carried"),
        F.coalesce(F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = Window.partitionBy(KEY, "hour").orderBy("sent")
    ordered = (
        rows.withColumns({"place": F.row_number().over(within), "previous": F.lag("now").over(within)})
        .join(earlier, [KEY, "hour"])
        .withColumn("previous", F.coalesce("previous", "carried"))
    )
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in COMPARED]))
    return ordered.select(
        KEY, (F.col("before") + F.col("place")).alias("seq"), "now.request_id", "requested_at", "now.score", "now.verdict",
        F.col("previous.request_id").alias("previous_request_id"),
        F.when(F.col("previous").isNotNull(), changed).alias("changed_fields"),
        (F.col("now.score") - F.col("previous.score")).alias("score_change"),
        (F.col("now.verdict") != F.col("previous.verdict")).alias("flipped"),
    )


def flip_values(profiles: DataFrame, model: LinearRiskModel, levels: list[str], age_range: tuple[int | None, int | None]) -> DataFrame:
    """Per form-ready profile, the nearest value of each field that alone reverses the verdict at 0.5.

    The log-odds are a straight line in every numeric field, so the first form value beyond its zero is
    computed, not searched for. A field is null when no form value reverses the verdict, and when the
    profile has no value to start from. Of several policy types the first in sorted order is given.
    """
    rows = profiles.withColumn("has_chronic_disease", F.col("has_chronic_disease").cast("int")).withColumn("logit", model.logit())
    logit, high = F.col("logit"), F.col("logit") >= 0

    def reverses(changed: Column) -> Column:
        return (changed >= 0) != high

    slope: dict[str, float] = {}
    for t in model.terms:
        if not t.is_dummy:
            slope[t.name] = slope.get(t.name, 0.0) + t.weight / t.scale
    flips = {}
    for field, (step, low, top) in WIDGET_STEPS.items():
        if field == "age":
            low, top = age_range
        rise = slope.get(field, 0.0) * step
        if rise == 0 or low is None:
            flips[field] = F.lit(None).cast("double")
            continue
        steps = F.greatest(F.ceil(F.abs(logit / rise)), F.lit(1)).cast("double")
        value = F.col(field) + F.when(high == F.lit(rise > 0), -steps).otherwise(steps) * step
        flips[field] = F.when(value.between(low, top), value)
    other = 1 - F.col("has_chronic_disease")
    chronic = F.when(reverses(logit + slope.get("has_chronic_disease", 0.0) * (other - F.col("has_chronic_disease"))), other == 1)

    dummies = [t for t in model.terms if t.is_dummy]
    unlike = logit - sum((model.contribution(t) for t in dummies), F.lit(0.0))
    effects = {v: sum(t.weight * ((t.level == v) - t.centre) / t.scale for t in dummies) for v in sorted(levels)}
    policy = F.coalesce(*[F.when(reverses(unlike + effect), F.lit(v)) for v, effect in effects.items()], F.lit(None).cast("string"))
    return rows.select(
        KEY, classify(F.when(high, 1.0).otherwise(0.0))[1], flips["age"].cast("int").alias("age"),
        flips["annual_income"].alias("annual_income"), flips["health_score"].alias("health_score"),
        chronic.alias("has_chronic_disease"), flips["past_claims_amount"].alias("past_claims_amount"),
        flips["bmi"].alias("bmi"), policy.alias(CATEGORICAL))
