"""Loading the inputs that most jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.linear import LinearRiskModel
from riskframe.operators.portfolio import clean_portfolio, portfolio
from riskframe.session import work_dir
from riskframe.sources.tables import read_table


def policyholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "policyholders")


def load_portfolio(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per customer, ages as stored; only ``columns`` (and the id) when given."""
    return portfolio(policyholders(spark, data_dir), columns)


def load_clean(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per customer, sentinel ages capped; only ``columns`` (and the id) when given."""
    return clean_portfolio(policyholders(spark, data_dir), columns=columns)


def read_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, for jobs that go through it several times."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def load_model(spark: SparkSession, data_dir: str) -> LinearRiskModel:
    return LinearRiskModel.from_terms(read_table(spark, data_dir, "risk_model_terms"))


def load_scored(spark: SparkSession, data_dir: str, model: LinearRiskModel | None = None) -> DataFrame:
    """The cleaned portfolio with the given model's ``score`` column."""
    model = model or load_model(spark, data_dir)
    return load_clean(spark, data_dir).withColumn("score", model.score())


def cohort_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort_filters")


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assistant_questions").select("question_id", "question")


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests, one row per request id (redelivered copies are identical,
    so a hash ``distinct`` over all columns removes them)."""
    return read_table(spark, data_dir, "score_requests").distinct()
