"""Exact running totals, ranks and quantiles without a single-task window.

A window ordered over a whole table runs in one task. Here the rows are first
range-partitioned on the ordering, each range is summed by a window of its own,
and the totals of earlier ranges are added as offsets. The result is exact and
every step is spread over the cluster; only a table of range totals (buckets x
groups rows) is small enough to be joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import valid
from riskframe.session import default_buckets, work_dir

_BUCKET = "_range_bucket"
MAX_BUCKETS = 1 << 17
# up to this many cut points the range index is a nested condition compiled
# into generated code; beyond it, MLlib's Bucketizer does a binary search
INLINE_BOUNDS = 255


def _bucket_of(key: Column, bounds: list[float]) -> Column:
    """Index of the range of ``key`` among sorted ``bounds``: a balanced binary
    search written as nested conditions, so each row makes log2(len) tests."""

    def build(lo: int, hi: int) -> Column:
        # ranges lo..hi (inclusive); range i holds bounds[i-1] <= key < bounds[i]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key < F.lit(bounds[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(bounds))


def _with_bucket(keyed: DataFrame, bounds: list[float]) -> DataFrame:
    """Add the range index of ``_key`` among ``bounds`` as ``_range_bucket``."""
    if len(bounds) <= INLINE_BOUNDS:
        return keyed.withColumn(_BUCKET, _bucket_of(F.col("_key").cast("double"), bounds))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *bounds, float("inf")]
    with_key = keyed.withColumn("_key_d", F.col("_key").cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_key_d", outputCol=_BUCKET).transform(with_key)
    return bucketed.withColumn(_BUCKET, F.col(_BUCKET).cast("int")).drop("_key_d")


def range_bounds(df: DataFrame, key: Column, buckets: int) -> list[float]:
    """Sorted distinct cut points splitting ``key`` into about ``buckets`` equal ranges.

    Computed once, by a distributed approximate-quantile pass, so that every
    later evaluation of the plan assigns the same rows to the same range.
    """
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(key.cast("double").alias("_k")).where(F.col("_k").isNotNull()).stat.approxQuantile(
        "_k", probs, 1.0 / (4 * buckets)
    )
    return sorted(set(c for c in cuts if c == c))


def uniform_hash_bounds(buckets: int) -> list[float]:
    """Equal-width cut points over the 64-bit range, for keys that are hashes."""
    lo, width = -(2.0**63), 2.0**64 / buckets
    return [lo + i * width for i in range(1, buckets)]


def running_totals(
    df: DataFrame,
    key: Column,
    sums: Mapping[str, Column],
    partition_by: Sequence[str] = (),
    tie_breakers: Sequence[Column] = (),
    descending: bool = False,
    buckets: int | None = None,
    bounds: list[float] | None = None,
    leads: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive running totals of each ``sums`` expression.

    Rows are ordered by the numeric ``key`` (then ``tie_breakers``) within each
    ``partition_by`` group; output column ``name`` holds the sum of
    ``sums[name]`` over the group's rows up to and including the row. The
    ordering must be unique within a group (aggregate ties first), so that the
    totals do not depend on the physical order of tied rows. ``key`` must not
    be null. ``bounds`` may give the range cut points when the key's
    distribution is known (see ``uniform_hash_bounds``); otherwise they are
    sampled.

    ``leads`` adds, per output name, the expression's value on the next row
    of the group in the same order (null on the last row). Inside a range it
    is a window ``lead``; the last row of a range takes the first row of the
    next non-empty range from the small per-range table, so no row is joined
    to its successor through a shuffle. It requires ``key`` to be unique
    within a group.
    """
    spark = df.sparkSession
    n_buckets = min(MAX_BUCKETS, buckets or default_buckets(spark))
    parts = [F.col(c) for c in partition_by]
    weights = {f"_w_{name}": expr for name, expr in sums.items()}
    leads = dict(leads or {})
    keyed = df.withColumn("_key", key).withColumns(weights).withColumns({f"_v_{n}": e for n, e in leads.items()})
    if bounds is None:
        # Sampling the cut points is a job of its own; writing the (already
        # reduced) input to the shared checkpoint folder first lets that job
        # and the main pass read it instead of re-running everything upstream.
        work_dir(spark)
        keyed = keyed.checkpoint()
        bounds = range_bounds(keyed, F.col("_key"), n_buckets)
    ranged = _with_bucket(keyed, bounds)
    if descending:
        ranged = ranged.withColumn(_BUCKET, F.lit(len(bounds)) - F.col(_BUCKET))
    first_key = [(F.max if descending else F.min)("_key").alias("_fk")] if leads else []
    totals = ranged.groupBy(*partition_by, _BUCKET).agg(*[F.sum(w).alias(f"_t_{w}") for w in weights], *first_key)
    order = [F.col("_key").desc() if descending else F.col("_key").asc(), *tie_breakers]
    within = Window.partitionBy(*parts, F.col(_BUCKET)).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordered = Window.partitionBy(*parts, F.col(_BUCKET)).orderBy(*order)
    local = ranged.withColumns({f"_l_{w}": F.sum(w).over(within) for w in weights})
    if leads:
        local = local.withColumns({f"_n_{n}": F.lead(f"_v_{n}").over(ordered) for n in leads}).withColumns(
            {"_last": F.lead(F.lit(1)).over(ordered).isNull()}
        )
        # each range's first row: its key comes with the range totals (ranges x
        # groups rows, broadcast), and the rows holding those keys are picked
        # out by a map-side lookup, without another sort
        heads = totals.select(*partition_by, _BUCKET, "_fk")
        firsts = ranged.join(F.broadcast(heads), [*partition_by, _BUCKET]).where(F.col("_key") == F.col("_fk")).select(
            *partition_by, _BUCKET, F.struct(*[F.col(f"_v_{n}").alias(n) for n in leads]).alias("_first")
        )
        totals = totals.drop("_fk").join(firsts, [*partition_by, _BUCKET], "left")
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    next_range = Window.partitionBy(*parts).orderBy(_BUCKET)
    offsets = totals.select(
        *partition_by,
        _BUCKET,
        *[F.coalesce(F.sum(f"_t_{w}").over(before), F.lit(0)).alias(f"_o_{w}") for w in weights],
        *([F.lead("_first").over(next_range).alias("_next_first")] if leads else []),
    )
    joined = local.join(offsets, on=[*partition_by, _BUCKET], how="inner")
    out = joined.withColumns({name: F.col(f"_o__w_{name}") + F.col(f"_l__w_{name}") for name in sums})
    out = out.withColumns(
        {n: F.when(F.col("_last"), F.col(f"_next_first.{n}")).otherwise(F.col(f"_n_{n}")) for n in leads}
    )
    helpers = ["_key", _BUCKET, *weights, *[f"_l_{w}" for w in weights], *[f"_o_{w}" for w in weights],
               *[f"_v_{n}" for n in leads], *[f"_n_{n}" for n in leads]]
    if leads:
        helpers += ["_last", "_next_first"]
    return out.drop(*helpers)


def value_counts(
    df: DataFrame, value: str | Column, group_by: Sequence[str] = (), extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count rows per (group, value) over values that are neither null nor NaN."""
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.count(F.lit(1)).alias("_count")]
    if extra:
        aggs += [e.alias(k) for k, e in extra.items()]
    return df.where(valid(v)).groupBy(*group_by, v.cast("double").alias("_value")).agg(*aggs)


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
    median_as_mean: bool = True,
    summary: bool = False,
) -> DataFrame:
    """Exact quantiles by linear interpolation at position (n - 1) * p.

    One row per group with ``n`` and one column per entry of
    ``probabilities`` (one row in all when there are no groups). Values that
    are null or NaN are ignored; a group's quantiles are null when it has no
    values. With ``median_as_mean`` the 0.5 quantile is the mean of the two
    middle values, as medians are usually defined. Rows are first reduced to
    distinct values with counts, so heavy ties cost nothing, and no task
    ever holds a whole group. With ``summary`` the same (value, count) table
    also gives ``minimum``, ``maximum`` and ``mean``, without another scan.
    """
    return quantiles_from_counts(value_counts(df, value, group_by), probabilities, group_by, median_as_mean, summary)


def quantiles_from_counts(
    counts: DataFrame,
    probabilities: Mapping[str, float],
    group_by: Sequence[str] = (),
    median_as_mean: bool = True,
    summary: bool = False,
) -> DataFrame:
    """``exact_quantiles`` from a table of (group, ``_value``, ``_count``) as made
    by ``value_counts``, for callers that use the counts for more."""
    group_by = list(group_by)
    cum = running_totals(counts, F.col("_value"), {"_cum": F.col("_count")}, group_by)
    extra = [
        F.min("_value").alias("minimum"),
        F.max("_value").alias("maximum"),
        (F.sum(F.col("_value") * F.col("_count")) / F.sum("_count")).alias("mean"),
    ] if summary else []
    # group sizes: a table of groups, or one number attached as a scalar
    if group_by:
        sizes = counts.groupBy(*group_by).agg(F.sum("_count").alias("n"), *extra)
        cum = cum.join(sizes.select(*group_by, "n"), group_by, "inner")
    else:
        cum = cum.withColumn("n", counts.agg(F.coalesce(F.sum("_count"), F.lit(0))).scalar())
    targets = []
    for name, p in probabilities.items():
        pos = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        targets.append(
            F.struct(
                F.lit(name).alias("name"),
                F.floor(pos).cast("long").alias("lo"),
                F.ceil(pos).cast("long").alias("hi"),
                (pos - F.floor(pos)).alias("frac"),
            )
        )
    # A distinct value covers the 0-based ranks [cum - count, cum).
    start = F.col("_cum") - F.col("_count")
    hits = (
        cum.withColumn("_t", F.explode(F.array(*targets)))
        .select(
            *group_by,
            F.col("_t.name").alias("_name"),
            F.col("_t.frac").alias("_frac"),
            F.when((start <= F.col("_t.lo")) & (F.col("_t.lo") < F.col("_cum")), F.col("_value")).alias("_lo_v"),
            F.when((start <= F.col("_t.hi")) & (F.col("_t.hi") < F.col("_cum")), F.col("_value")).alias("_hi_v"),
        )
        .where(F.col("_lo_v").isNotNull() | F.col("_hi_v").isNotNull())
        .groupBy(*group_by, "_name")
        .agg(F.max("_lo_v").alias("lo_v"), F.max("_hi_v").alias("hi_v"), F.max("_frac").alias("frac"))
    )
    interpolated = F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v"))
    exprs = []
    for name, p in probabilities.items():
        q = (F.col("lo_v") + F.col("hi_v")) / F.lit(2.0) if (median_as_mean and p == 0.5) else interpolated
        exprs.append(F.max(F.when(F.col("_name") == F.lit(name), q)).alias(name))
    # without groups both aggregates are global: exactly one row, even when empty
    found = hits.groupBy(*group_by).agg(*exprs)
    if group_by:
        return sizes.join(found, on=group_by, how="left")
    n = counts.agg(F.coalesce(F.sum("_count"), F.lit(0)).alias("n"), *extra)
    keep = ["minimum", "maximum", "mean"] if summary else []
    return n.select(F.col("n").cast("long").alias("n"), *keep,
                    *[found.select(name).scalar().alias(name) for name in probabilities])


def strictly_below_share(
    scores: DataFrame, score: str, probes: DataFrame | None = None, probe_score: str | None = None
) -> DataFrame:
    """Per distinct score: rows of ``scores`` with a strictly lower score, and n.

    Returns (``_value``, ``below``, ``n``) over the distinct values of the
    population's scores and of the optional probe scores; probes add no weight.
    """
    pop = scores.select(F.col(score).cast("double").alias("_value"), F.lit(1).alias("_w"))
    if probes is not None:
        pop = pop.unionByName(
            probes.select(F.col(probe_score or score).cast("double").alias("_value"), F.lit(0).alias("_w"))
        )
    distinct = pop.where(F.col("_value").isNotNull()).groupBy("_value").agg(F.sum("_w").alias("_count"))
    cum = running_totals(distinct, F.col("_value"), {"_cum": F.col("_count")})
    n = scores.select(F.count(F.lit(1))).scalar()
    return cum.select("_value", (F.col("_cum") - F.col("_count")).alias("below"), n.alias("n"))
