"""Decision histories, reversing values, comparable customers, interactions and retraining against plain versions."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.columns import CATEGORICAL, KEY, LABEL, NUMERIC_FEATURES, WIDGET_STEPS
from riskframe.operators import decisions, features, interactions
from riskframe.operators.portfolio import cap_age, snap_profiles
from riskframe.plans import model_jobs, scoring_jobs
from riskframe.plans.inputs import load_clean, load_model
from riskframe.session import work_dir
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


@SCALES
def test_history_follows_each_customer_in_order_of_sending(spark, scale):
    requests = scoring_jobs.completed_requests(spark, data_dir(scale)).where(F.col(KEY).isNotNull()).toPandas()
    got = scoring_jobs.customer_decision_history(spark, data_dir(scale)).toPandas().set_index("request_id")
    assert len(got) == len(requests) == requests["request_id"].nunique()
    for _, own in requests.sort_values(["requested_at", "request_id"]).groupby(KEY):
        before = None
        for seq, now in enumerate(own.itertuples(), 1):
            row = got.loc[now.request_id]
            assert row["seq"] == seq
            if before is None:
                assert row["changed_fields"] is None and row["flipped"] is None
            else:
                assert row["previous_request_id"] == before.request_id and row["flipped"] == (now.verdict != before.verdict)
                assert list(row["changed_fields"]) == [c for c in decisions.COMPARED if getattr(now, c) != getattr(before, c)]
                assert row["score_change"] == now.score - before.score
            before = now


def test_history_across_hours_and_without_a_time(spark):
    at = datetime.datetime(2026, 3, 1, 10, 59)
    profile = (40, 1.0, float("nan"), 0, 1.0, 20.0)
    rows = [(3, 7, at, *profile, "Basic"), (2, 7, at, *profile, "basic"), (1, 7, at + datetime.timedelta(hours=30), *profile, "Basic"),
            (9, 7, None, *profile, "basic"), (5, None, at, *profile, "Basic")]
    fields = "age int, annual_income double, health_score double, has_chronic_disease int, past_claims_amount double, bmi double"
    scored = spark.createDataFrame(rows, f"request_id long, customer_id long, requested_at timestamp, {fields}, policy_type string").withColumns(
        {"threshold": F.lit(0.5), "score": F.lit(0.4), "verdict": F.lit("LOW-RISK")})
    got = decisions.decision_history(scored).orderBy("seq").collect()
    assert [(r.seq, r.request_id, r.changed_fields) for r in got] == [(1, 9, None), (2, 2, []), (3, 3, [CATEGORICAL]), (4, 1, [])]


@SCALES
def test_flip_values_are_the_nearest_that_reverse(spark, scale):
    clean, model = load_clean(spark, data_dir(scale)), load_model(spark, data_dir(scale))
    start = snap_profiles(clean).withColumn("has_chronic_disease", F.col("has_chronic_disease").cast("int")).toPandas().set_index(KEY)
    got = scoring_jobs.decision_flip_values(spark, data_dir(scale)).toPandas().set_index(KEY).loc[start.index]

    def logit(profile):
        total = np.full(len(profile), model.intercept)
        for t in model.terms:
            x = (profile[CATEGORICAL] == t.level) if t.is_dummy else profile[t.name]
            total += t.weight * (x.astype(float) - t.centre) / t.scale
        return total.to_numpy() if hasattr(total, "to_numpy") else total

    high = logit(start) >= 0
    assert ((got["verdict"] == "HIGH-RISK") == high).all()
    ages = clean.agg(F.min("age"), F.max("age")).first()
    choices = {f: np.arange(lo if f != "age" else ages[0], (hi if f != "age" else ages[1]) + step, step) for f, (step, lo, hi) in WIDGET_STEPS.items()}
    for field, values in choices.items():
        best = np.full(len(start), np.nan)
        for v in values:
            reverses = (logit(start.assign(**{field: v})) >= 0) != high
            nearer = np.isnan(best) | (np.abs(v - start[field]) < np.abs(best - start[field]))
            best = np.where(reverses & nearer, v, best)
        given = got[field].astype(float)
        differ = ~((given == best) | (given.isna() & np.isnan(best)))
        # only a profile that lies on the boundary, up to rounding, may count either way
        for edge in (given, best):
            at = np.abs(logit(start.assign(**{field: edge}))) < 1e-9
            differ &= ~at
        assert not differ.any(), field
    for level in [*sorted(features.level_list(clean), reverse=True)]:
        reverses = (logit(start.assign(**{CATEGORICAL: level})) >= 0) != high
        assert (got[CATEGORICAL][reverses] <= level).all() and not (got[CATEGORICAL][~reverses] == level).any()
    reverses = (logit(start.assign(has_chronic_disease=1 - start["has_chronic_disease"])) >= 0) != high
    assert (got["has_chronic_disease"].notna() == reverses).all()
    assert (got["has_chronic_disease"][reverses].astype(int) == 1 - start["has_chronic_disease"][reverses]).all()


def plain_neighbours(queries, points, k):
    """Per query the ids and distances of the k nearest points, each with all compared."""
    ids = np.array(sorted(points))
    x = np.array([points[i] for i in ids])
    for number, at in queries.items():
        distance = np.sqrt(((x - np.array(at)) ** 2).sum(axis=1))
        order = np.lexsort((ids, distance))[:k]
        yield number, ids[order], distance[order]


@SCALES
def test_comparable_customers_are_the_nearest(spark, scale):
    clean = load_clean(spark, data_dir(scale))
    prep = features.fit_prep(clean, scale=True)
    stored = prep.transform(clean).select(KEY, LABEL, *prep.encoded_names).toPandas()
    new = prep.transform(cap_age(scoring_jobs.completed_requests(spark, data_dir(scale)).where(F.col(KEY).isNull()))).toPandas()
    got = scoring_jobs.comparable_customers(spark, data_dir(scale)).toPandas().sort_values(["request_id", "rank"])
    assert len(got) == 5 * len(new) and got["request_id"].nunique() == len(new)
    labels = stored.set_index(KEY)[LABEL]
    assert (labels.loc[got[KEY]].to_numpy() == got[LABEL].to_numpy()).all()
    by_request = got.groupby("request_id")["distance"]
    sample = new.sort_values("request_id").iloc[::max(1, len(new) // 200)]
    queries = dict(zip(sample["request_id"], sample[prep.encoded_names].to_numpy(), strict=True))
    points = dict(zip(stored[KEY], stored[prep.encoded_names].to_numpy(), strict=True))
    for number, _, distance in plain_neighbours(queries, points, 5):
        np.testing.assert_allclose(by_request.get_group(number), distance, atol=1e-9)


def test_interactions_are_the_optimum_of_their_objective(spark, sf001):
    got = model_jobs.feature_interactions(spark, sf001).toPandas()
    assert len(got) == 15 and (got["gain"] > -1e-6).all()
    clean = load_clean(spark, sf001)
    prep = features.fit_prep(clean, scale=True)
    rows = prep.transform(clean).select(*prep.encoded_names, LABEL).toPandas().astype(float)
    x, y = np.column_stack([np.ones(len(rows)), rows[prep.encoded_names]]), rows[LABEL].to_numpy()

    def least(x):
        """Plain gradient descent with a fixed step below the inverse of the largest curvature."""
        penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]
        w, ahead, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1.0
        step = 1 / (np.linalg.eigvalsh(x.T @ x).max() / 4 + 1)
        for _ in range(5000):
            moved = ahead - step * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) + penalty * ahead)
            faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
            ahead, w, speed = moved + (speed - 1) / faster * (moved - w), moved, faster
        return w, np.logaddexp(0, x @ w).sum() - y @ x @ w + penalty @ w**2 / 2

    base = least(x)[1]
    for r in got.itertuples():
        w, objective = least(np.column_stack([x, rows[r.feature_a] * rows[r.feature_b]]))
        assert r.coefficient == pytest.approx(w[-1], abs=1e-3) and r.gain == pytest.approx(base - objective, abs=0.05)


def test_interactions_of_constant_features_and_one_class(spark):
    work_dir(spark)
    rng = np.random.default_rng(1)
    rows = [(*map(float, rng.normal(size=5)), 0.0, int(rng.random() < 0.4)) for _ in range(200)]
    encoded = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in NUMERIC_FEATURES) + f", {LABEL} int")
    got = interactions.feature_interactions(encoded, list(NUMERIC_FEATURES)).where("feature_b = 'bmi'").toPandas()
    assert len(got) == 5 and (got["coefficient"] == 0).all() and np.allclose(got["gain"], 0, atol=1e-6)
    alone = interactions.feature_interactions(encoded.where(f"{LABEL} = 0"), list(NUMERIC_FEATURES)).toPandas()
    assert len(alone) == 15 and alone["gain"].isna().all()
