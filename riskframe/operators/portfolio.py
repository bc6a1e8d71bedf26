"""Building the portfolio: one row per customer, capped ages, bands, cohorts,
lookups, form-ready profiles, seeded samples and the stratified split."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import (
    AGE_BANDS,
    AGE_CAP,
    CATEGORICAL,
    DEFAULT_SEED,
    DOUBLE_COLUMNS,
    KEY,
    LABEL,
    PORTFOLIO_COLUMNS,
    PROFILE_DEFAULTS,
    PROFILE_FEATURES,
    WIDGET_STEPS,
)
from riskframe.functions.expressions import capped_age, valid
from riskframe.operators.ranking import exact_quantiles, running_totals, uniform_hash_bounds
from riskframe.session import default_buckets
from riskframe.sources.tables import require_small

MAX_COHORTS = 10_000


def portfolio(policyholders: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per customer. Repeated rows of a customer are exact copies.

    Because copies are identical, a hash ``distinct`` over the customer id and
    the ``columns`` a job needs (all nine by default) gives one row per
    customer; it removes copies inside each task before the shuffle, needs no
    sort, and lets the scan read only those columns.
    """
    wanted = PORTFOLIO_COLUMNS if columns is None else [KEY] + [c for c in columns if c != KEY]
    return policyholders.select(*wanted).distinct()


def select_features(df: DataFrame, features: Sequence[str] = PROFILE_FEATURES, label: str | None = LABEL) -> DataFrame:
    """The key, the features in model order and, when present, the label."""
    cols = [KEY, *features] + ([label] if label and label in df.columns else [])
    return df.select(*cols)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of ``columns`` is null (or NaN, for floating columns)."""
    cond = F.lit(True)
    for c in columns:
        typ = df.schema[c].dataType.typeName()
        cond = cond & F.col(c).isNotNull() & (~F.isnan(c) if typ in ("double", "float") else F.lit(True))
    return df.where(cond)


def filter_class(df: DataFrame, column: str = LABEL, value: int = 1) -> DataFrame:
    """Rows whose label (or flag) equals ``value``."""
    return df.where(F.col(column) == F.lit(value))


def cap_age(df: DataFrame, cap: int = AGE_CAP) -> DataFrame:
    """Replace ages above ``cap`` with ``cap``; rows and nulls are kept."""
    return df.withColumn("age", capped_age("age", cap))


def clean_portfolio(policyholders: DataFrame, cap: int = AGE_CAP, columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned portfolio: one row per customer, sentinel ages capped."""
    df = portfolio(policyholders, columns)
    return cap_age(df, cap) if "age" in df.columns else df


def capped_count(policyholders: DataFrame, cap: int = AGE_CAP) -> DataFrame:
    """Customers whose age was above the cap before cleaning (one row)."""
    return portfolio(policyholders).agg(F.count_if(F.col("age") > F.lit(cap)).alias("capped"))


def write_clean_portfolio(policyholders: DataFrame, path: str, cap: int = AGE_CAP) -> int:
    """Write the cleaned portfolio table to ``path``; return the capped-age count."""
    clean_portfolio(policyholders, cap).write.mode("overwrite").parquet(path)
    return capped_count(policyholders, cap).first()["capped"]


def merge_customers(current: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per customer of either table, the fresh row where there is one, with ``change``.

    A customer is ``added``, ``updated`` when any column differs, or ``unchanged``; two missing
    numbers, null or NaN, are equal. Merging the same fresh rows again changes nothing.
    """

    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(KEY, F.struct(*PORTFOLIO_COLUMNS).alias(name))

    def comparable(name: str) -> Column:
        return F.struct(*[F.nullif(F.col(f"{name}.{c}"), F.lit(float("nan"))) if c in DOUBLE_COLUMNS else F.col(f"{name}.{c}")
                          for c in PORTFOLIO_COLUMNS])

    both = rows(current, "old").join(rows(fresh, "new"), KEY, "full")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNotNull() & ~comparable("old").eqNullSafe(comparable("new")), "updated")
        .otherwise("unchanged")
    )
    return both.select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")


def age_band(age: str | Column = "age", bands=AGE_BANDS) -> Column:
    """Name of the half-open band [lo, hi) holding ``age``, or null."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for name, lo, hi in bands:
        cond = (a >= F.lit(lo)) & (a < F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def band_bounds(bands=AGE_BANDS) -> Column:
    """A map from band name to its (lo, hi) ends."""
    return F.create_map(
        *[x for name, lo, hi in bands for x in (F.lit(name), F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi")))]
    )


def in_ranges(age_min, age_max, health_min, health_max, age: str = "age", health: str = "health_score") -> Column:
    """Both ranges inclusive; an inverted range matches nothing."""
    a, h = F.col(age), F.col(health)
    return (a >= age_min) & (a <= age_max) & (h >= health_min) & (h <= health_max)


def filter_cohort(df: DataFrame, age_min, age_max, health_min, health_max) -> DataFrame:
    return df.where(in_ranges(F.lit(age_min), F.lit(age_max), F.lit(health_min), F.lit(health_max)))


def with_cohorts(df: DataFrame, cohort_filters: DataFrame, age: str = "age", health: str = "health_score") -> DataFrame:
    """One row per (row, cohort it belongs to), with column ``cohort_id``.

    The cohort definitions form a small parameter table; they are attached to
    every row as one array, so membership needs no join and no shuffle.
    """
    require_small(cohort_filters, MAX_COHORTS, "cohort_filters")
    defs = cohort_filters.select(
        F.collect_list(F.struct("cohort_id", "age_min", "age_max", "health_min", "health_max"))
    ).scalar()
    a, h = F.col(age), F.col(health)
    matching = F.filter(
        F.col("_cohort_defs"),
        lambda c: (a >= c["age_min"]) & (a <= c["age_max"]) & (h >= c["health_min"]) & (h <= c["health_max"]),
    )
    return (
        df.withColumn("_cohort_defs", defs)
        .withColumn("cohort_id", F.explode(F.transform(matching, lambda c: c["cohort_id"])))
        .drop("_cohort_defs")
    )


def lookup_customers(ids: DataFrame, portfolio_df: DataFrame) -> DataFrame:
    """Left-join requested ids to stored rows with a ``found`` flag."""
    stored = portfolio_df.withColumn("_found", F.lit(True))
    return ids.join(stored, on=KEY, how="left").withColumn("found", F.coalesce("_found", F.lit(False))).drop("_found")


def _clamp(c: Column, lo: Column | float | None, hi: Column | float | None) -> Column:
    """Null-preserving clamp (``least``/``greatest`` would turn null into a bound)."""
    out = c
    if lo is not None:
        lo = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(out < lo, lo).otherwise(out)
    if hi is not None:
        hi = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(out > hi, hi).otherwise(out)
    return out


def _snap(c: Column, step: float) -> Column:
    """Round to a multiple of ``step``, halves to even (IEEE ``rint``)."""
    return F.rint(c / F.lit(step)) * F.lit(step)


def median_of(df: DataFrame, column: str) -> Column:
    """Exact median of the column's valid values, as a scalar column."""
    return exact_quantiles(df, column, {"median": 0.5}).select("median").scalar()


def snap_profiles(clean: DataFrame, income_fill: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Form-ready profiles: income filled, values snapped to widget steps and ranges.

    ``clean`` is the cleaned portfolio (ages capped). A missing income takes
    the portfolio's exact median income unless ``income_fill`` is given.
    Columns named in ``keep`` are passed through unchanged.
    """
    fill = income_fill if income_fill is not None else median_of(clean, "annual_income")
    age_range = clean.agg(F.min("age").alias("lo"), F.max("age").alias("hi"))
    age_lo = age_range.select("lo").scalar()
    age_hi = age_range.select("hi").scalar()
    income = F.when(valid("annual_income"), F.col("annual_income")).otherwise(fill)
    values = {
        "age": F.col("age").cast("double"),
        "annual_income": income,
        "health_score": F.col("health_score"),
        "bmi": F.col("bmi"),
        "past_claims_amount": F.col("past_claims_amount"),
    }
    snapped = {}
    for name, (step, lo, hi) in WIDGET_STEPS.items():
        if name == "age":
            lo, hi = age_lo, age_hi
        snapped[name] = _clamp(_snap(values[name], step), lo, hi)
    return clean.select(
        KEY,
        snapped["age"].cast("int").alias("age"),
        snapped["annual_income"].alias("annual_income"),
        snapped["health_score"].alias("health_score"),
        (F.col("has_chronic_disease") != F.lit(0)).alias("has_chronic_disease"),
        snapped["past_claims_amount"].alias("past_claims_amount"),
        snapped["bmi"].alias("bmi"),
        CATEGORICAL,
        *keep,
    )


def default_income(clean: DataFrame) -> Column:
    """The default income of a new profile: the median income, truncated."""
    return F.floor(median_of(clean, "annual_income")).cast("double")


def default_policy_type(df: DataFrame) -> Column:
    """The first policy type level in byte order, the encoding's baseline."""
    return df.where(F.col(CATEGORICAL).isNotNull()).agg(F.min(CATEGORICAL)).scalar()


def default_profiles(profiles: DataFrame, income: Column, policy_type: Column) -> DataFrame:
    """Fill unspecified (null, or NaN income) fields of submitted profiles."""
    inc = F.col("annual_income")
    return profiles.withColumns(
        {
            "age": F.coalesce(F.col("age"), F.lit(PROFILE_DEFAULTS["age"])).cast("int"),
            "annual_income": F.when(valid(inc), inc).otherwise(income),
            "health_score": F.coalesce(F.col("health_score"), F.lit(PROFILE_DEFAULTS["health_score"])),
            "bmi": F.coalesce(F.col("bmi"), F.lit(PROFILE_DEFAULTS["bmi"])),
            "past_claims_amount": F.coalesce(
                F.col("past_claims_amount"), F.lit(PROFILE_DEFAULTS["past_claims_amount"])
            ),
            "has_chronic_disease": F.coalesce(
                F.col("has_chronic_disease"), F.lit(PROFILE_DEFAULTS["has_chronic_disease"])
            ).cast("int"),
            CATEGORICAL: F.coalesce(F.col(CATEGORICAL), policy_type),
        }
    )


def seeded_draw(seed: int, key: str = KEY) -> Column:
    """A pseudo-random 64-bit draw that depends only on the seed and the key."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def sample_customers(df: DataFrame, n: int = 1, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` customers drawn uniformly without replacement; a top-n by draw."""
    return df.orderBy(seeded_draw(seed), F.col(KEY)).limit(int(n))


def stratified_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED, label: str = LABEL,
    keep_columns: bool = False,
) -> DataFrame:
    """Seeded train/test split that keeps each class's share.

    The test split has ceil(f * n) rows; a class of size c gets
    floor(T * c / n) places and the remaining ones go to the largest
    remainders. Within a class, the customers with the smallest seeded draws
    are tested, so the split depends only on the seed and the customer ids.
    With ``keep_columns`` every input column is carried through the ranking,
    so no join back to the input is needed.
    """
    frac = Fraction(test_fraction).limit_denominator(1_000_000)
    keyed = (df if keep_columns else df.select(KEY, label)).withColumn("_draw", seeded_draw(seed))
    classes = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    total = Window.partitionBy()
    num, den = frac.numerator, frac.denominator
    quotas = (
        classes.withColumn("_n", F.sum("_size").over(total))
        # integer arithmetic throughout: ceil(n * num / den), then floor shares
        .withColumn("_test", F.expr(f"(_n * {num} + {den - 1}) div {den}"))
        .withColumn("_base", F.expr("(_test * _size) div _n"))
        .withColumn("_rem", F.col("_test") * F.col("_size") - F.col("_base") * F.col("_n"))
        .withColumn("_left", F.col("_test") - F.sum("_base").over(total))
        .withColumn("_order", F.row_number().over(Window.partitionBy().orderBy(F.desc("_rem"), F.col(label))))
        .select(label, (F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0)).alias("_quota"))
    )
    n_buckets = default_buckets(df.sparkSession)
    ranked = running_totals(
        keyed, F.col("_draw"), {"_rank": F.lit(1)}, partition_by=[label], tie_breakers=[F.col(KEY)],
        buckets=n_buckets, bounds=uniform_hash_bounds(n_buckets),
    )
    # One quota per label value: the label is binary, so this side is tiny.
    tagged = ranked.join(F.broadcast(quotas), on=label, how="inner").withColumn(
        "split", F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train")
    )
    if keep_columns:
        return tagged.select(*df.columns, "split")
    return tagged.select(KEY, label, "split")
