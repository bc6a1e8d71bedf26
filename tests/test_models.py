"""Model pipelines: persistence round trip and quality on held-out rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.columns import KEY, LABEL, NUMERIC_FEATURES
from riskframe.operators import evaluate, models
from riskframe.plans.inputs import load_clean, load_model
from riskframe.plans.model_jobs import split_portfolio


def test_tree_models_reach_the_linear_score_on_held_out_rows(spark, sf001):
    train, test = split_portfolio(spark, sf001)
    model = load_model(spark, sf001)
    linear_auc = evaluate.auroc(test.withColumn("score", model.score())).first()["auroc"]
    plain = None
    for fit in (lambda: models.train_random_forest(train, trees=50), lambda: models.train_gradient_boosting(train, rounds=30)):
        fitted = fit()
        got = evaluate.auroc(fitted.score(test)).first()["auroc"]
        assert got >= linear_auc - 0.08, (fitted.name, got, linear_auc)
        plain = fitted
    assert plain is not None and math.isfinite(linear_auc)


def test_odds_ratios_are_those_of_the_penalised_fit(spark, sf001):
    clean = load_clean(spark, sf001).cache()
    got = {r.feature: r for r in models.odds_ratios(models.train_logistic(clean)).collect()}
    table = clean.toPandas()
    numbers = table[list(NUMERIC_FEATURES)].astype(float)
    numbers = numbers.fillna(numbers.median())
    x = ((numbers - numbers.mean()) / numbers.std(ddof=0)).to_numpy()
    tiers = [(table["policy_type"] == tier).to_numpy(float) for tier in ("Platinum", "Premium")]
    x = np.column_stack([x, *tiers, np.ones(len(x))])
    y, weights = table[LABEL].to_numpy(float), np.zeros(x.shape[1])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])  # the intercept is free
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ weights)
    want = dict(zip([*NUMERIC_FEATURES, "policy_type_Platinum", "policy_type_Premium"], weights))
    assert {f: r.coefficient for f, r in got.items()} == pytest.approx(want, abs=2e-3)
    assert all(r.odds_ratio == pytest.approx(math.exp(r.coefficient)) for r in got.values())
    assert [r.feature for r in sorted(got.values(), key=lambda r: r.rank)] == sorted(got, key=lambda f: -abs(got[f].coefficient))


def test_tree_importance_finds_the_feature_that_decides(spark, sf001):
    """The label is replaced by a rule made up for the test: only health decides."""
    clean = load_clean(spark, sf001).withColumn(LABEL, (F.col("health_score") < 50).cast("int"))
    rows = models.tree_importance(models.train_random_forest(clean, trees=20, max_depth=5)).collect()
    assert sum(r.importance for r in rows) == pytest.approx(1) and [r["rank"] for r in rows] == list(range(1, 9))
    assert rows[0].feature == "health_score" and rows[0].importance > 0.6
    assert all(a.importance >= b.importance >= 0 for a, b in zip(rows, rows[1:]))


def test_forest_is_saved_and_loaded(spark, sf001, tmp_path):
    clean = load_clean(spark, sf001)
    fitted = models.train_random_forest(clean, trees=5, max_depth=4)
    fitted.pipeline.save(str(tmp_path / "forest"))
    before = {r[KEY]: r.score for r in fitted.score(clean).collect()}
    restored = models.FittedModel("random_forest", fitted.prep, type(fitted.pipeline).load(str(tmp_path / "forest")))
    assert before == {r[KEY]: r.score for r in restored.score(clean).collect()} and len(set(before.values())) > 10


def test_trees_score_each_row_once(spark, sf001):
    clean = load_clean(spark, sf001).checkpoint()
    scored = models.train_random_forest(clean, trees=3, max_depth=2).score(clean)
    plan = scored.where(F.col("score").isNotNull()).groupBy(F.round("score", 2)).count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
