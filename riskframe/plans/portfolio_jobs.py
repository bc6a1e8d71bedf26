"""Jobs over the cleaned portfolio: shape, cleaning, segments and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import AGE_CAP, CATEGORICAL, KEY, LABEL, PORTFOLIO_COLUMNS, PROFILE_FEATURES
from riskframe.operators import segments
from riskframe.operators.portfolio import (
    age_band,
    cap_age,
    drop_missing,
    filter_class,
    merge_customers,
    select_features,
    write_clean_portfolio,
)
from riskframe.plans.inputs import cohort_filters, load_clean, load_model, load_portfolio, load_scored, policyholders
from riskframe.session import new_output_path
from riskframe.sources import intake
from riskframe.sources.tables import read_table


def clean_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned portfolio: one row per customer, sentinel ages capped at 100.

    The number of capped ages is written beside it, as the one-row table ``<path>-capped``.
    """
    path = new_output_path(spark, "clean-portfolio")
    capped = write_clean_portfolio(policyholders(spark, data_dir), path)
    spark.createDataFrame([(capped,)], "capped bigint").coalesce(1).write.parquet(f"{path}-capped")
    return spark.read.parquet(path)


def complete_class_profiles(spark: SparkSession, data_dir: str, risk_class: int = 1) -> DataFrame:
    """Features and label of the customers of one class who have no missing feature."""
    return drop_missing(filter_class(select_features(load_clean(spark, data_dir)), value=risk_class), PROFILE_FEATURES)


def refresh_scored_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the scored portfolio with the customers of all export lines merged in.

    Rejected lines go to the table ``<path>-quarantine`` beside it, with the reason.
    """
    path = new_output_path(spark, "refreshed-portfolio")
    lines = intake.parse_lines(read_table(spark, data_dir, "intake_lines")).persist()
    try:
        intake.quarantine(lines).dropDuplicates(intake.BAD_LINE).write.parquet(f"{path}-quarantine")
        merged = merge_customers(load_clean(spark, data_dir), cap_age(intake.latest_valid(lines)))
        score = load_model(spark, data_dir).score().alias("score")
        merged.select(*PORTFOLIO_COLUMNS, score, "change").write.parquet(path)
    finally:
        lines.unpersist()
    return spark.read.parquet(path)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct customers and column count of the policyholder table."""
    raw = policyholders(spark, data_dir)
    return raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_distinct(KEY).alias("customers"),
    ).withColumn("n_columns", F.lit(len(raw.columns)).cast("int"))


def outlier_count(spark: SparkSession, data_dir: str, cap: int = AGE_CAP) -> DataFrame:
    """Customers whose stored age lies above the cap, counted before capping."""
    return load_portfolio(spark, data_dir, ["age"]).agg(
        F.lit("age").alias("column_name"),
        F.lit(cap).cast("int").alias("cap"),
        F.count_if(F.col("age") > F.lit(cap)).alias("outliers"),
    )


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null, or NaN in a floating column) per column; only columns with some."""
    df = load_portfolio(spark, data_dir)
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    counts = df.agg(
        *[
            F.count_if(F.col(c).isNull() | (F.isnan(c) if c in floating else F.lit(False))).alias(c)
            for c in PORTFOLIO_COLUMNS
        ]
    )
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in PORTFOLIO_COLUMNS]))
    ).where(F.col("missing") > 0)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, share and percentage per label value present."""
    df = load_portfolio(spark, data_dir, [LABEL])
    n = df.select(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(LABEL)
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(LABEL, "customers", (F.col("customers") / n).alias("share"),
                (F.col("customers") * F.lit(100.0) / n).alias("pct"))
    )


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio size and overall high-risk percentage."""
    return segments.portfolio_overview(load_portfolio(spark, data_dir, [LABEL]))


def cohort_policy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk rate per policy type among customers aged 40-80 with health at most 60."""
    cols = ["age", "health_score", CATEGORICAL, LABEL]
    return segments.cohort_policy_rates(load_clean(spark, data_dir, cols), 40, 80, 0.0, 60.0)


def rate_by_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and high-risk percentage per exact policy type."""
    return segments.rate_by_policy_type(load_portfolio(spark, data_dir, [CATEGORICAL, LABEL]))


def rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and high-risk percentage per half-open age band; capped ages fall in none."""
    return segments.rate_by_age_band(load_clean(spark, data_dir, ["age", LABEL]))


def rate_by_chronic_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and high-risk percentage with and without chronic disease; both rows always."""
    return segments.rate_by_chronic_flag(load_portfolio(spark, data_dir, ["has_chronic_disease", LABEL]))


def mean_health_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of health scores per label value."""
    return segments.mean_by_class(load_portfolio(spark, data_dir, ["health_score", LABEL]), "health_score")


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's capped age and half-open age band (null outside all bands)."""
    return load_clean(spark, data_dir, ["age"]).select(KEY, "age", age_band("age").alias("band"))


def cohort_policy_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort filter and policy type among its members: customers and high-risk percentage."""
    cols = ["age", "health_score", CATEGORICAL, LABEL]
    return segments.cohort_policy_breakdown(load_clean(spark, data_dir, cols), cohort_filters(spark, data_dir))


def cohort_kpis(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per cohort filter: size, actual and flagged high-risk percentages and mean score."""
    return segments.cohort_kpis(load_scored(spark, data_dir), cohort_filters(spark, data_dir), threshold)


def portfolio_score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Scores of the portfolio in equal bins on [0, 1], with percentages."""
    return segments.portfolio_score_histogram(load_scored(spark, data_dir), bins)


def cohort_score_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Scores of each cohort's members in equal bins on [0, 1]."""
    return segments.cohort_score_histogram(load_scored(spark, data_dir), cohort_filters(spark, data_dir), bins)


def cohort_top_risk(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The highest-scoring members of each cohort filter, score as a percentage."""
    return segments.cohort_top_risk(load_scored(spark, data_dir), cohort_filters(spark, data_dir), n)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null policy types numbered from 1 in byte order; the first is the baseline."""
    from riskframe.operators.features import category_levels as levels

    return levels(policyholders(spark, data_dir), CATEGORICAL)


def policy_mix_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each policy type within every age band and chronic-disease group,
    with the group's high-risk percentage per policy type."""
    from pyspark.sql import Window

    df = load_clean(spark, data_dir, ["age", "has_chronic_disease", CATEGORICAL, LABEL])
    groups = (
        df.withColumn("band", age_band("age"))
        .where(F.col("band").isNotNull() & F.col(CATEGORICAL).isNotNull())
        .groupBy("band", "has_chronic_disease", CATEGORICAL)
        .agg(F.count(F.lit(1)).alias("customers"), (F.avg(F.col(LABEL).cast("double")) * 100.0).alias("rate_pct"))
    )
    # a few rows per (band, flag) group after the aggregate: the share is a small window
    total = Window.partitionBy("band", "has_chronic_disease")
    return groups.select(
        "band", "has_chronic_disease", CATEGORICAL, "customers",
        (F.col("customers") * F.lit(100.0) / F.sum("customers").over(total)).alias("share_pct"), "rate_pct",
    )


def fairness_audit(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Approval and error rates of the model's decisions per segment, to test underwriting for bias."""
    return segments.fairness_audit(load_scored(spark, data_dir), threshold)
