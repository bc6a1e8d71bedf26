"""Portfolio assistant jobs: topics, fact lines, supporting datasets, answers and prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import reports
from riskframe.plans.inputs import load_clean, load_model, load_scored, questions
from riskframe.session import new_output_path
from riskframe.sources.tables import read_table


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(spark, data_dir)
    return reports.portfolio_facts(load_scored(spark, data_dir, model), model)


def tag_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data topic whose keywords each question contains."""
    return reports.tag_questions(questions(spark, data_dir))


def requested_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of customers each question asks for: first digits, default 5, at most 20."""
    return reports.with_requested(questions(spark, data_dir), "requested").select("question_id", "requested")


def answer_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supporting table chosen for each question by the first matching route."""
    return reports.answer_dataset(questions(spark, data_dir), load_clean(spark, data_dir))


def grounded_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered fact lines that ground each question's answer."""
    return reports.grounded_fact_lines(questions(spark, data_dir), _facts(spark, data_dir))


def grounded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's facts as one text block."""
    return reports.grounded_facts(questions(spark, data_dir), _facts(spark, data_dir)).select("question_id", "facts")


def answer_assistant_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the answers table: the generated reply where usable, otherwise a notice and the computed facts."""
    path = new_output_path(spark, "answers")
    write_answers(spark, data_dir, path)
    return spark.read.parquet(path)


def write_answers(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the answers table for every question, null and empty ones included."""
    responses = read_table(spark, data_dir, "assistant_responses")
    answers = reports.answer_questions(questions(spark, data_dir), responses, _facts(spark, data_dir))
    answers.write.mode("overwrite").parquet(path)


def question_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generation request per question, confined to its computed facts."""
    return reports.question_prompts(questions(spark, data_dir), _facts(spark, data_dir))


def data_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four headline findings about the portfolio."""
    return reports.data_story(load_clean(spark, data_dir))


def answer_dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the supporting table chosen for each question."""
    model = load_model(spark, data_dir)
    return reports.answer_dataset_rows(questions(spark, data_dir), load_scored(spark, data_dir, model), model)


def customer_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The highest-scoring customers as display rows for the portfolio assistant."""
    return reports.customer_report(load_scored(spark, data_dir), n)


def assistant_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per matched topic (none included), sessions asking, and the share
    answered with generated text; one join of questions to their replies."""
    from pyspark.sql import functions as F

    q = read_table(spark, data_dir, "assistant_questions").select("question_id", "session_id", "question")
    replies = read_table(spark, data_dir, "assistant_responses").select("question_id", "response").distinct()
    joined = reports.with_lowered(q).join(replies, "question_id", "left")
    topics = reports.topics_of(F.col("_q"))
    per_topic = joined.select(
        F.explode(F.when(F.size(topics) > 0, topics).otherwise(F.array(F.lit("none")))).alias("topic"),
        "session_id",
        reports.usable_reply(F.col("response")).alias("_generated"),
    )
    return per_topic.groupBy("topic").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count_distinct("session_id").alias("sessions"),
        (F.avg(F.when(F.col("_generated"), 1.0).otherwise(0.0)) * 100.0).alias("generated_pct"),
    )
