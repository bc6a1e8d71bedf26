"""Hypothesis-test and collinearity jobs over the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import CATEGORICAL, LABEL, NUMERIC_FEATURES
from riskframe.operators import stats
from riskframe.plans.inputs import load_clean, load_portfolio

TESTED_CATEGORIES = (CATEGORICAL, "has_chronic_disease")


def welch_ttest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of health score between low-risk and high-risk customers."""
    return stats.welch_ttest(load_portfolio(spark, data_dir, ["health_score", LABEL]), "health_score")


def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by policy type and label, and by chronic flag and label, zero cells kept."""
    cols = [*TESTED_CATEGORIES, LABEL]
    return stats.contingency_tables(load_portfolio(spark, data_dir, cols), TESTED_CATEGORIES)


def chi_square_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square independence tests of policy type and chronic flag against the label."""
    return stats.chi_square(contingency_tables(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the numeric features and the label."""
    cols = list(NUMERIC_FEATURES) + [LABEL]
    return stats.correlation_matrix(load_clean(spark, data_dir, cols), cols)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric feature with the label."""
    return stats.target_correlation(load_clean(spark, data_dir, [*NUMERIC_FEATURES, LABEL]), NUMERIC_FEATURES)


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the numeric features over complete rows (sample deviation)."""
    return stats.zscores(load_clean(spark, data_dir, NUMERIC_FEATURES), NUMERIC_FEATURES)


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of each numeric feature over complete rows."""
    return stats.vif(load_clean(spark, data_dir, NUMERIC_FEATURES), NUMERIC_FEATURES)
