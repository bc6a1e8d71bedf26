"""Calibration, cross-validation, model curves and the portfolio refresh against plain versions."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.columns import KEY, LABEL, PORTFOLIO_COLUMNS
from riskframe.operators import calibration, drift, evaluate, models, validation
from riskframe.operators.portfolio import merge_customers
from riskframe.plans import evaluation_jobs, model_jobs, portfolio_jobs
from riskframe.plans.inputs import load_clean, load_model
from riskframe.session import work_dir
from riskframe.sources.tables import read_table
from tests.conftest import data_dir

CUSTOMER = ("customer_id bigint, age int, annual_income double, health_score double, has_chronic_disease int, "
            "past_claims_amount double, bmi double, policy_type string, is_high_risk int")


def pooled(score: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Isotonic fit by pooling neighbours one after another."""
    values, at = np.unique(score, return_inverse=True)
    pools: list[list[float]] = []
    for i in range(len(values)):
        pools.append([label[at == i].sum(), (at == i).sum(), 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            pools[-2:] = [[a + b for a, b in zip(*pools[-2:])]]
    return np.concatenate([np.full(int(k), s / n) for s, n, k in pools])[at]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_calibrated_scores_are_the_isotonic_fit(spark, scale):
    rows = evaluation_jobs.calibrated_scores(spark, data_dir(scale)).join(load_clean(spark, data_dir(scale)).select(KEY, LABEL), KEY).toPandas()
    assert rows[KEY].is_unique and len(rows) == load_clean(spark, data_dir(scale)).count()
    np.testing.assert_allclose(rows["calibrated"], pooled(rows["score"].to_numpy(), rows[LABEL].to_numpy()), atol=1e-12)


def test_calibration_of_ties_and_missing_scores(spark):
    work_dir(spark)
    rows = [(1, 0.5, 1), (2, 0.5, 0), (3, 0.7, 0), (4, 0.1, 0), (5, None, 1), (6, 0.9, 1)]
    scored = spark.createDataFrame(rows, "customer_id long, score double, is_high_risk int")
    got = {r.customer_id: r.calibrated for r in calibration.calibrate(scored).collect()}
    assert got == {1: pytest.approx(1 / 3), 2: pytest.approx(1 / 3), 3: pytest.approx(1 / 3), 4: 0.0, 5: None, 6: 1.0}
    assert calibration.calibrate(scored.where("score is null")).first().calibrated is None


def test_drift_without_values_on_one_side(spark):
    work_dir(spark)
    schema = CUSTOMER + ", month date"
    march = datetime.date(2026, 3, 1)
    requests = spark.createDataFrame([(1, None, 1.0, 5.0, 1, float("nan"), 1.0, "A", 0, march), (2, None, 3.0, 5.0, 0, None, 1.0, None, 0, march)], schema)
    portfolio = spark.createDataFrame([(1, 5, 2.0, 9.0, 1, 1.0, 1.0, "a", 0, None)], schema).drop("month")
    got = {r.feature: (r.requests, r.missing_pct, r.distance) for r in drift.feature_drift(requests, portfolio).collect()}
    assert got == {"age": (2, 100, None), "annual_income": (2, 0, 0.5), "health_score": (2, 0, 1), "has_chronic_disease": (2, 0, 0.5),
                   "past_claims_amount": (2, 100, None), "bmi": (2, 0, 0), "policy_type": (2, 50, 1)}
    assert drift.feature_drift(requests.where("false"), portfolio).count() == 0


def test_folds_are_balanced_and_do_not_depend_on_partitions(spark, sf001):
    clean = load_clean(spark, sf001)
    folds = {r[KEY]: r.fold for r in validation.assign_folds(clean).collect()}
    assert folds == {r[KEY]: r.fold for r in validation.assign_folds(clean.repartition(7)).collect()}
    sizes = validation.assign_folds(clean).groupBy(LABEL).pivot("fold").count().drop(LABEL).collect()
    assert all(len(r) == 5 and max(r) - min(r) <= 1 for r in sizes)


def test_customers_are_scored_by_models_of_the_other_folds(spark, sf001):
    clean = load_clean(spark, sf001)
    scored = model_jobs.cross_validated_scores(spark, sf001)
    assert scored.select(KEY).distinct().count() == scored.count() == clean.count()
    tagged = clean.join(scored.select(KEY, "fold", "score"), KEY)
    fitted = models.train_logistic(tagged.where("fold != 2").select(*clean.columns))
    again = fitted.score(tagged.where("fold = 2").withColumnRenamed("score", "stored")).toPandas()
    np.testing.assert_allclose(again["score"], again["stored"], atol=1e-4)
    folds = validation.fold_aurocs(scored).toPandas()
    assert folds["customers"].sum() == clean.count() and np.allclose(folds["mean_auroc"], folds["auroc"].mean())
    linear = evaluate.auroc(clean.withColumn("score", load_model(spark, sf001).score())).first()["auroc"]
    assert evaluate.auroc(scored).first()["auroc"] > linear - 0.04


def test_curve_of_each_model_has_its_area(spark, sf001):
    clean = load_clean(spark, sf001)
    scored = clean.withColumn("score", load_model(spark, sf001).score()).select(KEY, LABEL, "score")
    both = scored.withColumn("model", F.lit("a")).unionByName(scored.withColumn("score", F.round("score", 1)).withColumn("model", F.lit("b")))
    areas = {r.model: r.auroc for r in evaluate.auroc(both, by=["model"]).collect()}
    points = evaluate.roc_curve(both, by=["model"]).toPandas().sort_values(["model", "point"])
    for model, own in points.groupby("model"):
        assert own["point"].tolist() == list(range(len(own))) and own["threshold"].is_monotonic_decreasing
        assert np.trapezoid(own["tpr"], own["fpr"]) == pytest.approx(areas[model], abs=1e-9)
        assert own.iloc[-1][["fpr", "tpr"]].tolist() == [1, 1]


def test_forest_has_the_stated_depth(spark, sf001):
    forest = models.train_random_forest(load_clean(spark, sf001), trees=3).estimator
    assert forest.getOrDefault("maxDepth") == models.FOREST_DEPTH == 10 and max(t.depth for t in forest.trees) > 8


def test_merge_tells_added_updated_and_unchanged_customers_apart(spark):
    row = (1, 30, 5.0, 50.0, 0, 1.0, 20.0, "Basic", 0)
    current = spark.createDataFrame([row, (2, *row[1:]), (3, 30, None, *row[3:]), (4, *row[1:])], CUSTOMER)
    fresh = spark.createDataFrame([(2, 30, None, *row[3:]), (3, 30, float("nan"), *row[3:]), (4, *row[1:7], "basic", 0), (5, *row[1:])], CUSTOMER)
    merged = merge_customers(current, fresh)
    assert {r.customer_id: r.change for r in merged.collect()} == {1: "unchanged", 2: "updated", 3: "unchanged", 4: "updated", 5: "added"}
    assert merged.where("customer_id = 2").first().annual_income is None
    again = merge_customers(merged.drop("change"), fresh)
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.withColumn("change", F.lit("unchanged")).collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_keeps_every_customer_once(spark, scale):
    folder = data_dir(scale)
    rows = portfolio_jobs.refresh_scored_portfolio(spark, folder)
    counts = {r.change: r["count"] for r in rows.groupBy("change").count().collect()}
    assert rows.select(KEY).distinct().count() == rows.count() == sum(counts.values())
    assert counts["unchanged"] + counts.get("updated", 0) == read_table(spark, folder, "policyholders").select(KEY).distinct().count()
    assert counts["added"] > 0 and rows.columns == [*PORTFOLIO_COLUMNS, "score", "change"] and rows.where("age > 100 or score is null").count() == 0
