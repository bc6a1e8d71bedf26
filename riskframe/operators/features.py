"""Feature preparation: category levels, median imputation, scaling, dummies.

Each step is fitted by one distributed aggregate and applied as plain column
arithmetic, so a fitted step is a handful of constants.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import CATEGORICAL, KEY, NUMERIC_FEATURES
from riskframe.functions.expressions import valid
from riskframe.operators.ranking import quantiles_from_counts, value_counts
from riskframe.session import work_dir


def category_levels(df: DataFrame, column: str = CATEGORICAL) -> DataFrame:
    """Distinct non-null values numbered from 1 in ascending byte order."""
    levels = df.where(F.col(column).isNotNull()).select(column).distinct()
    # The distinct levels of a category are few; numbering them is a tiny window.
    return levels.select(F.row_number().over(Window.orderBy(F.col(column))).cast("int").alias("position"), column)


def level_list(df: DataFrame, column: str = CATEGORICAL) -> list[str]:
    """The sorted levels as a Python list (bounded: a category, not a key)."""
    rows = df.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column).collect()
    return [r[0] for r in rows]


def fit_medians(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES) -> dict[str, float | None]:
    """Exact median of each feature's valid values.

    An approximate pass finds a narrow range around each median. Values outside it only count as lower or
    higher ones, so few distinct values are ranked, however large the table. Where a median turns out to lie
    outside its range, all values are ranked.
    """
    values = df.select([F.col(f).cast("double").alias(f) for f in features])
    ranges = dict(zip(features, values.approxQuantile(list(features), [0.49, 0.51], 0.005), strict=True))
    found = _ranked_medians({f: _within(f, *ends) if ends else F.col(f) for f, ends in ranges.items()}, values)
    outside = [f for f, median in found.items() if not math.isfinite(median)]
    if outside:
        found |= _ranked_medians({f: F.col(f) for f in outside}, values)
    return {f: found.get(f) for f in features}


def _within(column: str, low: float, high: float) -> Column:
    """The value between ``low`` and ``high``, infinite beyond them; null and NaN stay."""
    v = F.col(column)
    return F.when(F.isnan(v), v).when(v < low, F.lit(-math.inf)).when(v > high, F.lit(math.inf)).otherwise(v)


def _ranked_medians(columns: dict[str, Column], df: DataFrame) -> dict[str, float]:
    long = df.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), c.alias("v")) for f, c in columns.items()])))
    work_dir(df.sparkSession)
    counts = value_counts(long, "v", ["feature"]).checkpoint()  # read several times
    q = quantiles_from_counts(counts, {"median": 0.5}, ["feature"]).collect()
    return {r["feature"]: r["median"] for r in q if r["median"] is not None}


def impute(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Each feature as a double; null or NaN replaced by its fill value."""
    return df.withColumns(
        {f: F.when(valid(F.col(f).cast("double")), F.col(f).cast("double")).otherwise(F.lit(v).cast("double"))
         for f, v in fills.items()}
    )


@dataclass(frozen=True)
class Scaling:
    means: dict[str, float]
    scales: dict[str, float]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f: (F.col(f) - F.lit(self.means[f])) / F.lit(self.scales[f]) for f in self.means}
        )


def fit_scaling(df: DataFrame, features: Sequence[str]) -> Scaling:
    """Mean and population standard deviation; a zero deviation scales by 1."""
    row = df.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]
    ).first()
    means = {f: float(row[f"m_{f}"]) if row[f"m_{f}"] is not None else 0.0 for f in features}
    scales = {}
    for f in features:
        s = row[f"s_{f}"]
        scales[f] = float(s) if s not in (None, 0.0) else 1.0
    return Scaling(means, scales)


def dummy_columns(levels: Sequence[str], column: str = CATEGORICAL) -> dict[str, Column]:
    """One 0/1 column per level but the first; an unseen or null value is all zeros."""
    return {
        f"{column}_{lv}": F.when(F.col(column) == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)) for lv in levels[1:]
    }


def one_hot_long(df: DataFrame, levels: Sequence[str], id_col: str, column: str = CATEGORICAL) -> DataFrame:
    """Long-form dummies: one row per (id, non-baseline level column)."""
    items = [F.struct(F.lit(name).alias("column"), expr.alias("value")) for name, expr in dummy_columns(levels, column).items()]
    return df.select(id_col, F.inline(F.array(*items)))


@dataclass(frozen=True)
class FeaturePrep:
    """Fitted preparation: medians, optional scaling and category levels."""

    medians: dict[str, float | None]
    levels: tuple[str, ...]
    scaling: Scaling | None = None
    features: tuple[str, ...] = field(default=NUMERIC_FEATURES)

    @property
    def encoded_names(self) -> list[str]:
        return list(self.features) + [f"{CATEGORICAL}_{lv}" for lv in self.levels[1:]]

    def transform(self, df: DataFrame) -> DataFrame:
        out = impute(df, self.medians)
        if self.scaling is not None:
            out = self.scaling.apply(out)
        return out.withColumns(dummy_columns(self.levels))

    def sql(self, prefix: str = "x_", table: str = "__THIS__") -> str:
        """The same preparation as one SQL statement, for a persistable pipeline.

        The encoded columns are added as ``<prefix><name>``, raw columns kept.
        """

        def lit(v):
            return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({float(v)!r} AS DOUBLE)"

        cols = []
        for f in self.features:
            x = f"CAST(`{f}` AS DOUBLE)"
            filled = f"CASE WHEN {x} IS NULL OR isnan({x}) THEN {lit(self.medians[f])} ELSE {x} END"
            if self.scaling is not None:
                filled = f"(({filled}) - {lit(self.scaling.means[f])}) / {lit(self.scaling.scales[f])}"
            cols.append(f"{filled} AS `{prefix}{f}`")
        for lv in self.levels[1:]:
            esc = lv.replace("\\", "\\\\").replace("'", "\\'")
            cols.append(f"CASE WHEN `{CATEGORICAL}` = '{esc}' THEN 1.0D ELSE 0.0D END AS `{prefix}{CATEGORICAL}_{lv}`")
        return f"SELECT *, {', '.join(cols)} FROM {table}"


def fit_prep(df: DataFrame, scale: bool, features: Sequence[str] = NUMERIC_FEATURES,
             levels: Sequence[str] | None = None) -> FeaturePrep:
    medians = fit_medians(df, features)
    lv = tuple(levels) if levels is not None else tuple(level_list(df))
    scaling = fit_scaling(impute(df, medians), features) if scale else None
    return FeaturePrep(medians, lv, scaling, tuple(features))


def imputed_features(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    return impute(df, medians).select(KEY, *medians.keys())
