"""Operators on a ten-row table covering band edges, the age sentinel, missing
incomes, tied scores, scores on a threshold, rounding halves, values outside
the form ranges and an empty contingency cell. Expected values were worked out
by hand from the definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.operators import evaluate, segments, topk
from riskframe.operators.portfolio import cap_age, snap_profiles

# made-up customers for the test
ROWS = [
    (1, 18, 3000.0, 90.0, 0, 0.0, 22.25, "Basic", 0, 0.05),
    (2, 39, 4250.0, 80.5, 0, 15.0, 24.75, "Premium", 0, 0.20),
    (3, 40, None, 70.0, 1, 25.0, 27.0, "Platinum", 0, 0.30),
    (4, 59, 5000.0, 60.0, 0, 100.0, 30.1, "Basic", 1, 0.30),
    (5, 60, 5350.0, 50.5, 1, 150.0, 9.0, "Premium", 1, 0.50),
    (6, 75, 6000.0, 40.0, 0, 200.0, 26.0, "Platinum", 0, 0.50),
    (7, 89, 7000.0, 20.0, 1, 2500.0, 55.0, "Basic", 1, 0.90),
    (8, 200, 13000.0, 10.0, 1, 400.0, 25.0, "Premium", 1, 0.90),
    (9, 30, 4500.0, 65.0, 0, 50.0, 21.0, "Platinum", 0, 0.10),
    (10, 65, None, 35.0, 0, 80.0, 28.0, "Basic", 1, 0.70),
]
SCHEMA = (
    "customer_id bigint, age int, annual_income double, health_score double, has_chronic_disease int, "
    "past_claims_amount double, bmi double, policy_type string, is_high_risk int, score double"
)


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def capped(table):
    return cap_age(table)


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_outliers_and_missing(table):
    assert table.where("age > 100").count() == 1
    assert table.where("annual_income is null").count() == 2


def test_snap_profiles(capped):
    s = {r["customer_id"]: r for r in snap_profiles(capped).collect()}
    assert (s[2]["health_score"], s[2]["bmi"], s[2]["annual_income"], s[2]["past_claims_amount"]) == (80.0, 25.0, 4200.0, 20.0)
    assert (s[3]["annual_income"], s[3]["past_claims_amount"]) == (5200.0, 20.0)
    assert s[5]["bmi"] == 10.0
    assert (s[7]["bmi"], s[7]["past_claims_amount"]) == (50.0, 2000.0)
    assert s[8]["annual_income"] == 12000.0 and s[8]["age"] == 100


def test_cohort_kpis(spark, capped):
    cohorts = spark.createDataFrame([(1, "old", 60, 100, 0.0, 100.0), (2, "inverted", 60, 40, 0.0, 100.0)],
                                    "cohort_id bigint, cohort_name string, age_min int, age_max int, health_min double, health_max double")
    k = {r["cohort_id"]: r for r in segments.cohort_kpis(capped, cohorts).collect()}
    assert k[1]["customers"] == 5 and close(k[1]["actual_pct"], 80.0) and close(k[1]["flagged_pct"], 100.0)
    assert close(k[1]["mean_score"], 0.7)
    assert k[2]["customers"] == 0 and k[2]["actual_pct"] is None


def test_rate_by_age_band(capped):
    r = {x["band"]: x for x in segments.rate_by_age_band(capped).collect()}
    assert [r[b]["customers"] for b in ("18-40", "40-60", "60-100")] == [3, 2, 4]
    assert [r[b]["rate_pct"] for b in ("18-40", "40-60", "60-100")] == [0.0, 50.0, 75.0]


def test_confusion_and_metrics(table):
    c = evaluate.confusion(table, 0.5).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (4, 1, 1, 4)
    m = evaluate.classification_metrics(table, 0.5).first()
    assert close(m["accuracy"], 0.8) and close(m["f1"], 0.8)


def test_optimal_thresholds(spark, table):
    costs = spark.createDataFrame([(1, 10.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 10.0)], "setting_id bigint, cost_fn double, cost_fp double")
    r = {x["setting_id"]: x for x in evaluate.optimal_thresholds(evaluate.threshold_sweep(table), costs).collect()}
    assert r[1]["best_threshold"] == 0.21 and r[2]["best_threshold"] == 0.21 and r[3]["best_threshold"] == 0.51
    assert r[1]["min_cost"] == 2.0 and r[2]["min_cost"] == 2.0 and r[3]["min_cost"] == 2.0


def test_sweep_has_91_rows_and_monotone_fn(table):
    s = evaluate.threshold_sweep(table).orderBy("threshold").collect()
    assert len(s) == 91 and s[0]["threshold"] == 0.05 and s[-1]["threshold"] == 0.95
    assert all(a["fn"] <= b["fn"] for a, b in zip(s, s[1:]))
    assert all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == 10 for r in s)


def test_auroc_and_average_precision(table):
    assert close(evaluate.auroc(table).first()["auroc"], 0.92)
    assert close(evaluate.average_precision(table).first()["average_precision"], 0.902857)


def test_score_percentile(table):
    p = {r["customer_id"]: r["pct_below"] for r in evaluate.score_percentiles(table).collect()}
    assert p[5] == 50.0 and p[6] == 50.0 and p[1] == 0.0


def test_top_lists(table):
    assert [r["customer_id"] for r in topk.top_n_by_score(table, 4).orderBy("rank").collect()] == [7, 8, 10, 5]
    assert [r["customer_id"] for r in topk.top_n_by_health(table, 3).orderBy("rank").collect()] == [8, 7, 10]
    assert [r["customer_id"] for r in topk.first_n_flagged(table, 3).orderBy("rank").collect()] == [4, 5, 7]


def test_rate_by_chronic_flag_keeps_empty_group(spark, table):
    only_without = table.where("has_chronic_disease = 0")
    r = {x["has_chronic_disease"]: x for x in segments.rate_by_chronic_flag(only_without).collect()}
    assert r[1]["customers"] == 0 and r[1]["rate_pct"] is None and r[0]["customers"] == 6


def test_empty_and_one_class_inputs(table):
    empty = table.where(F.lit(False))
    assert evaluate.auroc(empty).first()["auroc"] is None
    one_class = table.where("is_high_risk = 1")
    r = evaluate.auroc(one_class).first()
    assert r["negatives"] == 0 and r["auroc"] is None
    assert evaluate.average_precision(table.where("is_high_risk = 0")).first()["average_precision"] is None
