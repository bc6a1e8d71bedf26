"""A given linear risk model: scoring, per-term contributions and explanations.

The model is a table of terms (``term``, ``position``, ``centre``, ``scale``,
``weight``, ``fill_value``): an intercept, numeric features and dummies named
``<categorical>_<level>``. A profile's logit is the intercept weight plus
``weight * (x - centre) / scale`` over the other terms, where x is the
feature's value (age capped, a missing value replaced by ``fill_value``) or,
for a dummy, 1 when the category equals the level exactly and 0 otherwise.
The terms are fitted constants, so they are read once and compiled into
column expressions that run in generated code on every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.columns import AGE_CAP, CATEGORICAL, DEFAULT_THRESHOLD, HIGH_RISK, KEY, LABEL, LOW_RISK, NUMERIC_FEATURES
from riskframe.functions.expressions import valid
from riskframe.sources.tables import require_small

MAX_TERMS = 10_000
INTERCEPT = "intercept"


@dataclass(frozen=True)
class Term:
    name: str
    position: int
    centre: float
    scale: float
    weight: float
    fill_value: float | None

    @property
    def is_dummy(self) -> bool:
        return self.name.startswith(CATEGORICAL + "_") and self.name not in NUMERIC_FEATURES

    @property
    def level(self) -> str:
        return self.name[len(CATEGORICAL) + 1 :]


@dataclass(frozen=True)
class LinearRiskModel:
    intercept: float
    terms: tuple[Term, ...]
    age_cap: int = AGE_CAP

    @classmethod
    def from_terms(cls, terms: DataFrame) -> "LinearRiskModel":
        require_small(terms, MAX_TERMS, "model terms")
        rows = terms.orderBy("position").collect()
        intercept = 0.0
        out = []
        for r in rows:
            if r["term"] == INTERCEPT:
                intercept = float(r["weight"])
                continue
            fill = r["fill_value"] if "fill_value" in r else None
            t = Term(r["term"], int(r["position"]), float(r["centre"]), float(r["scale"]), float(r["weight"]),
                     None if fill is None else float(fill))
            if not t.is_dummy and t.name not in NUMERIC_FEATURES:
                raise ValueError(f"unknown model term {t.name!r}")
            out.append(t)
        return cls(intercept, tuple(out))

    def term_names(self) -> list[str]:
        return [t.name for t in self.terms]

    def value(self, t: Term) -> Column:
        """The model input x of a term for the current row."""
        if t.is_dummy:
            return F.when(F.col(CATEGORICAL) == F.lit(t.level), F.lit(1.0)).otherwise(F.lit(0.0))
        c = F.col(t.name).cast("double")
        if t.name == "age":
            c = F.when(c > F.lit(float(self.age_cap)), F.lit(float(self.age_cap))).otherwise(c)
        fill = F.lit(t.fill_value).cast("double") if t.fill_value is not None else F.lit(None).cast("double")
        return F.when(valid(c), c).otherwise(fill)

    def contribution(self, t: Term, value: Column | None = None) -> Column:
        x = self.value(t) if value is None else value
        return F.lit(t.weight) * (x - F.lit(t.centre)) / F.lit(t.scale)

    def logit(self) -> Column:
        out = F.lit(self.intercept)
        for t in self.terms:
            out = out + self.contribution(t)
        return out

    def score(self) -> Column:
        """The high-risk probability, the logistic function of the logit."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))

    def contributions_array(self) -> Column:
        """Array of (term, position, value, contribution) sorted by |contribution|
        descending, ties by position; a per-row sort, no shuffle."""
        items = []
        for t in self.terms:
            v = self.value(t)
            c = self.contribution(t, v)
            items.append(
                F.struct(
                    (-F.abs(c)).alias("neg_abs"),
                    F.lit(t.position).alias("position"),
                    F.lit(t.name).alias("term"),
                    v.alias("value"),
                    c.alias("contribution"),
                )
            )
        return F.array_sort(F.array(*items))


def classify(score: Column, threshold: Column | float = DEFAULT_THRESHOLD) -> tuple[Column, Column]:
    """(flag, verdict) for ``score >= threshold``."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    flagged = score >= t
    return (F.when(flagged, 1).otherwise(0).alias("flag"),
            F.when(flagged, F.lit(HIGH_RISK)).otherwise(F.lit(LOW_RISK)).alias("verdict"))


def score_portfolio(df: DataFrame, model: LinearRiskModel, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """customer_id, is_high_risk, score, flag and verdict of every row."""
    scored = df.select(KEY, LABEL, model.score().alias("score"))
    flag, verdict = classify(F.col("score"), threshold)
    return scored.select(KEY, LABEL, "score", flag, verdict)


def contributions(df: DataFrame, model: LinearRiskModel) -> DataFrame:
    """One row per (customer, term): rank by |contribution|, value and contribution."""
    return df.select(KEY, F.posexplode(model.contributions_array()).alias("pos", "c")).select(
        KEY,
        F.col("c.term").alias("term"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.value").alias("value"),
        F.col("c.contribution").alias("contribution"),
    )


def top_drivers(df: DataFrame, model: LinearRiskModel, k: int = 6) -> DataFrame:
    """The leading ``k`` contributions per customer, marked UP or DOWN."""
    return df.select(KEY, F.posexplode(F.slice(model.contributions_array(), 1, int(k))).alias("pos", "c")).select(
        KEY,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("c.term").alias("term"),
        F.col("c.contribution").alias("contribution"),
        F.when(F.col("c.contribution") > 0, "UP").otherwise("DOWN").alias("direction"),
    )


def waterfall(df: DataFrame, model: LinearRiskModel, shown: int = 5) -> DataFrame:
    """Per customer: base, the ``shown`` largest contributions, the rest, final logit."""
    arr = model.contributions_array()

    def step(label, kind, value):
        return F.struct(
            (F.lit(label) if isinstance(label, str) else label).alias("label"),
            F.lit(kind).alias("kind"),
            value.cast("double").alias("value"),
        )

    head = F.transform(F.slice(arr, 1, shown), lambda c: step(c["term"], "relative", c["contribution"]))
    n_terms = len(model.terms)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, c: acc + c["contribution"])
    parts = [F.array(step("base", "absolute", F.lit(model.intercept))), head]
    if n_terms > shown:
        rest = F.aggregate(F.slice(arr, shown + 1, n_terms), F.lit(0.0), lambda acc, c: acc + c["contribution"])
        parts.append(F.array(step("other features", "relative", rest)))
    parts.append(F.array(step("final", "total", F.lit(model.intercept) + total)))
    return df.select(KEY, F.posexplode(F.concat(*parts)).alias("pos", "s")).select(
        KEY,
        (F.col("pos") + 1).cast("int").alias("step"),
        F.col("s.label").alias("label"),
        F.col("s.kind").alias("kind"),
        F.col("s.value").alias("value"),
    )
