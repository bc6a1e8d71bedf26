"""Profiling jobs over the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import LABEL, NUMERIC_FEATURES
from riskframe.operators import profile
from riskframe.plans.inputs import load_clean, load_portfolio


def mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean against exact median of annual income, to choose an imputation value."""
    return profile.mean_median(load_portfolio(spark, data_dir, ["annual_income"]), "annual_income")


def sample_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-adjusted skewness of annual income and past claims."""
    cols = ["annual_income", "past_claims_amount"]
    return profile.sample_skewness(load_portfolio(spark, data_dir, cols), cols)


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and exact median of each numeric feature, ages capped."""
    return profile.feature_ranges(load_clean(spark, data_dir, NUMERIC_FEATURES), NUMERIC_FEATURES)


def approx_feature_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians of the numeric features within a rank error of n / accuracy."""
    return profile.approx_medians(load_clean(spark, data_dir, NUMERIC_FEATURES), NUMERIC_FEATURES, accuracy)


def feature_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Sixty equal-width bins of annual income and of past claims, empty bins kept."""
    cols = ["annual_income", "past_claims_amount"]
    return profile.histogram(load_portfolio(spark, data_dir, cols), cols, bins)


def health_density_by_class(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Kernel density of health score per risk class (the violin outline)."""
    return profile.density_by_class(load_portfolio(spark, data_dir, ["health_score", LABEL]), "health_score", points)


def health_box_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and whiskers of health score per risk class (the violin's box)."""
    return profile.box_by_class(load_portfolio(spark, data_dir, ["health_score", LABEL]), "health_score")
