"""Portfolio and cohort breakdowns: sizes and high-risk rates by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.columns import AGE_BANDS, CATEGORICAL, DEFAULT_THRESHOLD, KEY, LABEL
from riskframe.functions.expressions import pct, safe_ratio
from riskframe.operators.portfolio import age_band, filter_cohort, with_cohorts


def portfolio_overview(df: DataFrame) -> DataFrame:
    """Portfolio size and high-risk percentage (null when empty)."""
    return df.agg(
        F.count(F.lit(1)).alias("customers"),
        (F.avg(F.col(LABEL).cast("double")) * F.lit(100.0)).alias("high_risk_pct"),
    )


def rate_by_category(df: DataFrame, column: str = CATEGORICAL) -> DataFrame:
    """Count, high-risk count and percentage per exact category value; null dropped."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.col(LABEL)).cast("long").alias("high_risk"),
            (F.avg(F.col(LABEL).cast("double")) * F.lit(100.0)).alias("rate_pct"),
        )
    )


def rate_by_policy_type(df: DataFrame) -> DataFrame:
    return rate_by_category(df, CATEGORICAL).select(CATEGORICAL, "customers", "rate_pct")


def cohort_policy_rates(df: DataFrame, age_min=40, age_max=80, health_min=0.0, health_max=60.0) -> DataFrame:
    """High-risk rate per policy type inside one inclusive age and health range."""
    cohort = filter_cohort(df, age_min, age_max, health_min, health_max)
    rates = rate_by_category(cohort, CATEGORICAL)
    return rates.select(
        CATEGORICAL, "customers", "high_risk", pct(F.col("high_risk"), F.col("customers")).alias("rate_pct")
    )


def band_table(spark: SparkSession, bands=AGE_BANDS) -> DataFrame:
    return spark.createDataFrame([(n, lo, hi) for n, lo, hi in bands], "band string, band_lo int, band_hi int")


def rate_by_age_band(df: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Count and high-risk percentage per half-open age band; empty bands omitted."""
    rates = (
        df.withColumn("band", age_band("age", bands))
        .where(F.col("band").isNotNull())
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            (F.avg(F.col(LABEL).cast("double")) * F.lit(100.0)).alias("rate_pct"),
        )
    )
    # The band list is a fixed parameter of three rows.
    return rates.join(F.broadcast(band_table(df.sparkSession, bands)), on="band").select(
        "band", "band_lo", "band_hi", "customers", "rate_pct"
    )


def rate_by_chronic_flag(df: DataFrame) -> DataFrame:
    """Exactly two rows, with (1) and without (0) chronic disease; empty groups kept."""
    flag = F.col("has_chronic_disease")
    agg = df.agg(
        F.count_if(flag == 1).alias("n1"),
        F.avg(F.when(flag == 1, F.col(LABEL).cast("double"))).alias("r1"),
        F.count_if(flag == 0).alias("n0"),
        F.avg(F.when(flag == 0, F.col(LABEL).cast("double"))).alias("r0"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("has_chronic_disease"), F.lit("with").alias("label"),
                         F.col("n1").alias("customers"), (F.col("r1") * 100.0).alias("rate_pct")),
                F.struct(F.lit(0).alias("has_chronic_disease"), F.lit("without").alias("label"),
                         F.col("n0").alias("customers"), (F.col("r0") * 100.0).alias("rate_pct")),
            )
        )
    )


def mean_by_class(df: DataFrame, column: str = "health_score") -> DataFrame:
    """Per label value present: count of non-null values and their mean."""
    return df.groupBy(LABEL).agg(F.count(column).alias("n"), F.avg(column).alias("mean_health"))


def _cohort_members(scored: DataFrame, cohort_filters: DataFrame) -> DataFrame:
    return with_cohorts(scored, cohort_filters)


def cohort_kpis(scored: DataFrame, cohort_filters: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per cohort: size, actual and flagged high-risk %, mean score; every cohort appears."""
    members = _cohort_members(scored, cohort_filters)
    kpis = members.groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("customers"),
        (F.avg(F.col(LABEL).cast("double")) * 100.0).alias("actual_pct"),
        (F.avg(F.when(F.col("score") >= F.lit(threshold), 1.0).otherwise(0.0)) * 100.0).alias("flagged_pct"),
        F.avg("score").alias("mean_score"),
    )
    return cohort_filters.select("cohort_id", "cohort_name").join(kpis, on="cohort_id", how="left").select(
        "cohort_id", "cohort_name", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "actual_pct", "flagged_pct", "mean_score",
    )


def cohort_policy_breakdown(df: DataFrame, cohort_filters: DataFrame) -> DataFrame:
    """Per cohort and exact policy type among its members: count and high-risk %."""
    members = _cohort_members(df, cohort_filters).where(F.col(CATEGORICAL).isNotNull())
    return members.groupBy("cohort_id", CATEGORICAL).agg(
        F.count(F.lit(1)).alias("customers"),
        (F.avg(F.col(LABEL).cast("double")) * 100.0).alias("rate_pct"),
    )


def score_bins(scored: DataFrame, bins: int, group_by: list[str] | None = None) -> DataFrame:
    """Counts of scores in ``bins`` equal bins on [0, 1]; a score of 1 is in the last.

    All bins of every group present in ``scored`` appear, empty ones with 0.
    """
    group_by = group_by or []
    s = F.col("score")
    b = F.floor(s * F.lit(float(bins))).cast("int") + 1
    # guard against the product rounding across an edge: compare with the edges
    lower = (b - 1).cast("double") / F.lit(float(bins))
    b = F.when(s < lower, b - 1).otherwise(b)
    b = F.when(s >= b.cast("double") / F.lit(float(bins)), b + 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = scored.where(s.isNotNull()).groupBy(*group_by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    if group_by:
        frame = scored.select(*group_by).distinct().select(*group_by, all_bins)
    else:
        frame = scored.sparkSession.range(1).select(all_bins)
    return frame.join(counts, on=[*group_by, "bin"], how="left").select(
        *group_by,
        F.col("bin").cast("int").alias("bin"),
        ((F.col("bin") - 1).cast("double") / F.lit(float(bins))).alias("lower"),
        (F.col("bin").cast("double") / F.lit(float(bins))).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def portfolio_score_histogram(scored: DataFrame, bins: int = 50) -> DataFrame:
    hist = score_bins(scored, bins)
    n = scored.select(F.count(F.lit(1))).scalar()
    return hist.withColumn("pct", pct(F.col("count"), n))


def cohort_score_histogram(scored: DataFrame, cohort_filters: DataFrame, bins: int = 40) -> DataFrame:
    members = _cohort_members(scored, cohort_filters)
    return score_bins(members, bins, ["cohort_id"])


def cohort_top_risk(scored: DataFrame, cohort_filters: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` highest scores of each cohort, ties by customer id.

    A rank filter over a window lets Spark keep only ``n`` rows per cohort in
    each task before the shuffle, so a cohort holding most customers is cheap.
    """
    members = _cohort_members(scored, cohort_filters)
    w = Window.partitionBy("cohort_id").orderBy(F.desc("score"), F.asc(KEY))
    return (
        members.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(n))
        .select(
            "cohort_id", F.col("rank").cast("int").alias("rank"), KEY, "age", "health_score",
            "has_chronic_disease", CATEGORICAL,
            F.bround(F.col("score") * 100.0, 1).alias("risk_pct"), LABEL,
        )
    )


def fairness_audit(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Approval and error rates of the decisions per age band, chronic-disease group and policy type.

    A customer is approved below ``threshold``. ``approval_ratio`` compares a segment's approvals with
    the highest in its dimension. All dimensions are counted in one pass.
    """
    segment = lambda name, value: F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("segment"))
    segments = F.inline(F.array(segment("age_band", age_band()), segment("has_chronic_disease", F.col("has_chronic_disease")),
                                segment(CATEGORICAL, F.col(CATEGORICAL))))
    approved, high = F.col("score") < F.lit(float(threshold)), F.col(LABEL) == 1
    counts = scored.select(approved.alias("approved"), high.alias("high"), segments).where(F.col("segment").isNotNull()).groupBy(
        "dimension", "segment").agg(
            F.count(F.lit(1)).alias("customers"), pct(F.count_if("high"), F.count(F.lit(1))).alias("actual_pct"),
            pct(F.count_if("approved"), F.count(F.lit(1))).alias("approved_pct"),
            safe_ratio(F.count_if(F.col("approved") & F.col("high")), F.count_if("high")).alias("miss_rate"),
            safe_ratio(F.count_if(~F.col("approved") & ~F.col("high")), F.count_if(~F.col("high"))).alias("false_alarm_rate"))
    # a row per segment by now
    highest = F.max("approved_pct").over(Window.partitionBy("dimension"))
    return counts.withColumn("approval_ratio", safe_ratio(F.col("approved_pct"), highest))
