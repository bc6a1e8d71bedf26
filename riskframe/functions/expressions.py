"""Reusable column expressions: missing values, capping, rounding, tail probabilities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.columns import AGE_CAP


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def valid_or_null(c: str | Column) -> Column:
    """The value as a double, with NaN turned into null."""
    c = col_(c).cast("double")
    return F.when(~F.isnan(c), c)


def capped_age(c: str | Column = "age", cap: int = AGE_CAP) -> Column:
    """Age with the impossible sentinel values capped; keeps its integer type."""
    c = col_(c)
    return F.when(c > F.lit(cap), F.lit(cap)).otherwise(c).cast("int")


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def safe_ratio(numerator: Column, denominator: Column, default: float | None = None) -> Column:
    """numerator / denominator; ``default`` (or null) when the denominator is 0."""
    r = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return r if default is None else F.coalesce(r, F.lit(float(default)))


def whole_percent(c: Column) -> Column:
    """A probability as a whole percentage, halves to even (0.125 -> 12)."""
    return F.bround(c * F.lit(100.0), 0).cast("long")


def chi2_upper_tail(statistic: Column, dof: Column) -> Column:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom.

    The regularised upper incomplete gamma function Q(dof/2, x/2) from Apache
    Commons Math, which ships with Spark, evaluated inside the JVM.
    """
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof.cast("double") / F.lit(2.0)),
        (statistic.cast("double") / F.lit(2.0)),
    ).cast("double")


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / F.lit(2.0)).cast("double"),
        F.lit(0.5),
    ).cast("double")


SQRT_2PI = math.sqrt(2.0 * math.pi)
