"""Question routing, requested counts, the CSV intake rules and the request stream."""

from __future__ import annotations

import os
import shutil

import datetime as dt

import pyarrow.parquet as pq
import pytest
from riskframe.sources import intake

# Made-up questions for the test.
QUESTIONS = [
    (1, "Give me the top 5 high-risk customers"),
    (2, "Compare risk across policy types."),
    (3, "Which factors matter most and why?"),
    (4, "Show customers over 60"),
    (5, "What is the average health score?"),
    (6, "Are sick people riskier?"),
    (7, "Does chronic disease matter?"),
    (8, "Hello"),
    (9, None),
    (10, ""),
    (11, "Ｗho are the top ２０ riskiest ｃustomers?"),
    (12, "list the top 0007 customers"),
    (13, "show customers 000"),
    (14, "list customers " + "9" * 40),
]


def _questions(spark):
    return spark.createDataFrame(QUESTIONS, "question_id bigint, question string")


# Made-up export lines for the test, with the dirt the loader must handle.
LINES = [
    ("a.csv", 1, "﻿customer_id,age,annual_income,health_score,has_chronic_disease,past_claims_amount,bmi,policy_type,is_high_risk\r"),
    ("a.csv", 2, "1,40,5000.5,50.25,0,10,25.5,Basic,1\r"),
    ("a.csv", 3, ' 2 , 61 ,, 40 ,1, 0 ,30,"Premium",0'),
    ("a.csv", 4, ""),
    ("a.csv", 5, "  \r"),
    ("a.csv", 6, "CUSTOMER_ID,AGE,ANNUAL_INCOME,HEALTH_SCORE,HAS_CHRONIC_DISEASE,PAST_CLAIMS_AMOUNT,BMI,POLICY_TYPE,IS_HIGH_RISK"),
    ("a.csv", 7, "3,forty,5000,50,0,0,25,Basic,1"),
    ("a.csv", 8, "4,40,NaN,50,0,0,25,Basic,1"),
    ("a.csv", 9, "5,40,5000,50,2,0,25,Basic,1"),
    ("a.csv", 10, ",40,5000,50,0,0,25,Basic,1"),
    ("a.csv", 11, "6,40,5000,50,0,0,25,,1"),
    ("a.csv", 12, "7,40,5000,50,0,0,25,Basic"),
    ("a.csv", 13, "99999999999999999999999,40,5000,50,0,0,25,Basic,1"),
    ("a.csv", 14, "8,40,5000,inf,0,0,25,Basic,1"),
    ("b.csv", 1, "1,41,5100,51,0,10,25.5,Basic,0"),
]


def test_intake_rules(spark):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f, n, line, day + dt.timedelta(days=1 if f == "b.csv" else 0)) for i, (f, n, line) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string, loaded_at timestamp")
    valid = {r["customer_id"]: r for r in intake.ingest(lines).collect()}
    assert set(valid) == {1, 2}
    assert valid[1]["age"] == 41 and valid[1]["is_high_risk"] == 0  # the later load wins
    assert valid[2]["annual_income"] is None and valid[2]["policy_type"] == "Premium" and valid[2]["age"] == 61
    bad = intake.quarantine(intake.parse_lines(lines)).collect()
    assert sorted(r["line_no"] for r in bad if r["file_name"] == "a.csv") == [7, 8, 9, 10, 11, 12, 13, 14]
    assert all(r["reason"] for r in bad)


def test_intake_append_is_idempotent(spark, tmp_path):
    day = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f, n, line, day) for i, (f, n, line) in enumerate(LINES[:3])]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string, loaded_at timestamp")
    table, bad = str(tmp_path / "portfolio"), str(tmp_path / "quarantine")
    assert intake.load_into_table(lines, table, bad) == 2
    assert intake.load_into_table(lines, table, bad) == 0
    assert intake.stored_portfolio(spark, table).count() == 2


def test_intake_keeps_the_latest_row_of_a_customer_and_each_bad_line_once(spark, tmp_path):
    schema = "line_id bigint, file_name string, line_no int, line string, loaded_at timestamp"
    day = lambda d: dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc)
    table, bad = str(tmp_path / "portfolio"), str(tmp_path / "quarantine")
    first = [(1, "a.csv", 1, "7,40,100,50,0,0,25,Basic,0", day(1)), (2, "a.csv", 2, "broken", day(1))]
    again = [(3, "b.csv", 1, "7,41,100,50,0,0,25,Basic,0", day(2)), (4, "a.csv", 2, "broken", day(2))]
    older = [(5, "c.csv", 1, "7,39,100,50,0,0,25,Basic,0", day(1))]
    loaded = [intake.load_into_table(spark.createDataFrame(rows, schema), table, bad) for rows in (first, again, older)]
    assert loaded[:2] == [1, 1] and loaded[2] == 0
    assert [r["age"] for r in intake.stored_portfolio(spark, table).collect()] == [41]
    assert spark.read.parquet(bad).count() == 1


def test_write_steps(spark, sf001, tmp_path):
    from riskframe.operators.portfolio import write_clean_portfolio
    from riskframe.plans.assistant_jobs import write_answers
    from riskframe.plans.scoring_jobs import write_scored_portfolio
    from riskframe.sources.tables import read_table

    raw = read_table(spark, sf001, "policyholders")
    capped = write_clean_portfolio(raw, str(tmp_path / "clean"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert capped == raw.where("age > 100").select("customer_id").distinct().count()
    assert clean.count() == clean.select("customer_id").distinct().count() and clean.where("age > 100").count() == 0
    write_scored_portfolio(spark, sf001, str(tmp_path / "scored"))
    assert spark.read.parquet(str(tmp_path / "scored")).count() == clean.count()
    write_answers(spark, sf001, str(tmp_path / "answers"))
    answers = spark.read.parquet(str(tmp_path / "answers"))
    assert answers.count() == read_table(spark, sf001, "assistant_questions").count()
    assert answers.where("answer is null").count() == 0
