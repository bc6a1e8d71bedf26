"""Brute-force and property checks of the distributed building blocks."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.columns import KEY, LABEL, NUMERIC_FEATURES
from riskframe.operators import evaluate, features, linear, models
from riskframe.operators.portfolio import clean_portfolio, sample_customers, stratified_split
from riskframe.operators.ranking import exact_quantiles, quantiles_from_counts, running_totals
from riskframe.plans.inputs import load_clean, load_model, load_portfolio, load_scored
from riskframe.sources.tables import read_table


def test_running_totals_match_pandas(spark):
    rng = random.Random(7)
    rows = [(g, float(i), rng.randint(0, 5)) for g in ("a", "b", "c") for i in rng.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "g string, k double, w int")
    out = running_totals(df, F.col("k"), {"cum": F.col("w")}, partition_by=["g"], buckets=7).toPandas()
    ref = pd.DataFrame(rows, columns=["g", "k", "w"]).sort_values(["g", "k"])
    ref["cum"] = ref.groupby("g")["w"].cumsum()
    merged = out.merge(ref, on=["g", "k", "w"], suffixes=("", "_ref"))
    assert len(merged) == len(rows) and (merged["cum"] == merged["cum_ref"]).all()
    desc = running_totals(df, F.col("k"), {"cum": F.col("w")}, partition_by=["g"], descending=True, buckets=5).toPandas()
    ref2 = ref.sort_values(["g", "k"], ascending=[True, False])
    ref2["cum"] = ref2.groupby("g")["w"].cumsum()
    m2 = desc.merge(ref2, on=["g", "k", "w"], suffixes=("", "_ref"))
    assert (m2["cum"] == m2["cum_ref"]).all()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(50, 20, 2001), 1)
    vals[:40] = 12.5  # heavy ties
    df = spark.createDataFrame([(float(v), int(i % 2)) for i, v in enumerate(vals)] + [(float("nan"), 0), (None, 1)],
                               "v double, g int")
    q = {r["g"]: r for r in exact_quantiles(df, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["g"]).collect()}
    for g in (0, 1):
        x = vals[np.arange(len(vals)) % 2 == g]
        assert q[g]["n"] == len(x)
        assert math.isclose(q[g]["q1"], np.quantile(x, 0.25), rel_tol=1e-12)
        assert math.isclose(q[g]["median"], np.median(x), rel_tol=1e-12)
        assert math.isclose(q[g]["q3"], np.quantile(x, 0.75), rel_tol=1e-12)


def test_score_percentiles_and_roc_match_brute_force(spark, sf01):
    scored = load_scored(spark, sf01).select(KEY, LABEL, "score")
    pdf = scored.toPandas()
    got = evaluate.score_percentiles(scored).toPandas().set_index(KEY)["pct_below"]
    s = np.sort(pdf["score"].to_numpy())
    expected = pdf.set_index(KEY)["score"].map(lambda v: 100.0 * np.searchsorted(s, v, "left") / len(s))
    assert np.allclose(got.sort_index().to_numpy(), expected.sort_index().to_numpy())
    # ROC: distinct scores descending, interior collinear points dropped
    g = pdf.groupby("score")[LABEL].agg(["sum", "count"]).sort_index(ascending=False)
    pos, neg = g["sum"].to_numpy(), (g["count"] - g["sum"]).to_numpy()
    tp, fp = np.cumsum(pos), np.cumsum(neg)
    keep = np.r_[True, np.logical_or(np.diff(fp, 2) != 0, np.diff(tp, 2) != 0), True]
    roc = evaluate.roc_curve(scored).orderBy("point").toPandas()
    assert len(roc) == keep.sum() + 1
    assert np.allclose(roc["fpr"].to_numpy()[1:], fp[keep] / neg.sum())
    assert np.allclose(roc["tpr"].to_numpy()[1:], tp[keep] / pos.sum())


def test_contributions_add_up_to_the_logit(spark, sf001):
    model = load_model(spark, sf001)
    df = load_portfolio(spark, sf001)
    contrib = linear.contributions(df, model).groupBy(KEY).agg(F.sum("contribution").alias("s"))
    scores = df.select(KEY, model.score().alias("score"))
    rows = contrib.join(scores, KEY).collect()
    for r in rows:
        logit = math.log(r["score"] / (1 - r["score"]))
        assert math.isclose(model.intercept + r["s"], logit, abs_tol=1e-9)
    ranks = linear.contributions(df, model).groupBy(KEY).agg(F.collect_list("rank").alias("r")).collect()
    assert all(sorted(x["r"]) == list(range(1, 9)) for x in ranks)


def test_stratified_split_sizes_and_stability(spark, sf01):
    df = load_portfolio(spark, sf01)
    split = stratified_split(df, 0.2, 42).toPandas()
    n = len(split)
    test = split[split["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n) and split[KEY].is_unique
    for label, size in split.groupby(LABEL).size().items():
        share = len(test[test[LABEL] == label])
        assert abs(share - len(test) * size / n) < 1.0 + 1e-9
    again = stratified_split(df.repartition(5).orderBy(F.rand(1)), 0.2, 42).toPandas()
    assert set(again[again["split"] == "test"][KEY]) == set(test[KEY])
    other = stratified_split(df, 0.2, 7).toPandas()
    assert set(other[other["split"] == "test"][KEY]) != set(test[KEY])


def test_sample_depends_only_on_seed_and_key(spark, sf001):
    df = load_portfolio(spark, sf001)
    a = [r[KEY] for r in sample_customers(df, 10, 5).collect()]
    b = [r[KEY] for r in sample_customers(df.repartition(3).orderBy(F.rand(2)), 10, 5).collect()]
    assert len(set(a)) == 10 and sorted(a) == sorted(b)


def _newton_logistic(x: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Minimise 0.5 |w|^2 + C * sum of log loss with an unpenalised intercept."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = c * xb.T @ (p - y) + reg @ w
        hess = c * (xb.T * (p * (1 - p))) @ xb + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_matches_newton_solve(spark, sf001):
    clean = load_clean(spark, sf001)
    fitted = models.train_logistic(clean)
    coef = {r["term"]: r["coefficient"] for r in models.coefficients(fitted).collect()}
    enc = fitted.prep.transform(clean).select(*fitted.feature_names, LABEL).toPandas()
    w = _newton_logistic(enc[fitted.feature_names].to_numpy(), enc[LABEL].to_numpy().astype(float))
    assert math.isclose(coef["intercept"], w[0], abs_tol=1e-5)
    for name, value in zip(fitted.feature_names, w[1:]):
        assert math.isclose(coef[name], value, abs_tol=1e-5), name


def test_clean_portfolio_counts_each_customer_once(spark, sf001):
    raw = read_table(spark, sf001, "policyholders")
    clean = clean_portfolio(raw)
    assert clean.count() == raw.select(KEY).distinct().count()
    assert clean.where("age > 100").count() == 0
    assert set(clean.columns) == {KEY, LABEL, "policy_type", *NUMERIC_FEATURES}


@pytest.mark.parametrize("n", [0, 3, 25])
def test_top_n_is_capped(spark, sf001, n):
    from riskframe.operators.topk import top_n_by_score

    got = top_n_by_score(load_scored(spark, sf001), n).count()
    assert got == min(n, 20)


def test_split_with_all_columns_matches_plain_split(spark, sf001):
    df = load_portfolio(spark, sf001)
    plain = {r[KEY]: r["split"] for r in stratified_split(df, 0.2, 42).collect()}
    full = stratified_split(df, 0.2, 42, keep_columns=True)
    assert full.columns == df.columns + ["split"]
    assert {r[KEY]: r["split"] for r in full.collect()} == plain


def test_skew_safe_join_equals_plain_join(spark):
    from riskframe.operators.joins import hot_keys, skew_safe_join

    # made-up rows: key 7 holds most of the big side, key 9 has no partner
    big = spark.createDataFrame([(i, 7 if i % 3 else i % 11) for i in range(3000)] + [(5000, None), (5001, 9)],
                                "id long, k long")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(9)], "k long, v string")
    assert hot_keys(big, "k", min_rows=500, fraction=0.5) == [7]
    for how in ("left", "inner"):
        got = skew_safe_join(big, small, "k", how, keys=[7]).orderBy("id").collect()
        expected = big.join(small, "k", how).orderBy("id").collect()
        assert [tuple(r.asDict().items()) for r in got] == [tuple(r.asDict().items()) for r in expected]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False), st.just(float("nan")),
                          st.none()), min_size=0, max_size=60),
       st.sampled_from([0.0, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantile_property(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", {"q": p}, median_as_mean=False).first()
    clean = np.array([v for v in values if v is not None and v == v])
    assert got["n"] == len(clean)
    if len(clean) == 0:
        assert got["q"] is None
    else:
        assert math.isclose(got["q"], float(np.quantile(clean, p)), rel_tol=1e-9, abs_tol=1e-9)


def test_running_totals_leads_match_pandas(spark):
    rng = random.Random(5)
    rows = [(g, float(k), rng.randint(0, 9)) for g in ("a", "b") for k in rng.sample(range(5000), 400)]
    df = spark.createDataFrame(rows, "g string, k double, w int")
    for desc in (False, True):
        out = running_totals(df, F.col("k"), {"c": F.lit(1)}, partition_by=["g"], descending=desc, buckets=6,
                             leads={"w_next": F.col("w"), "k_next": F.col("k")}).toPandas()
        ref = pd.DataFrame(rows, columns=["g", "k", "w"]).sort_values(["g", "k"], ascending=[True, not desc])
        ref["w_next_ref"] = ref.groupby("g")["w"].shift(-1)
        ref["k_next_ref"] = ref.groupby("g")["k"].shift(-1)
        m = out.merge(ref, on=["g", "k", "w"])
        assert len(m) == len(rows)
        assert ((m["k_next"] == m["k_next_ref"]) | (m["k_next"].isna() & m["k_next_ref"].isna())).all()
        assert ((m["w_next"] == m["w_next_ref"]) | (m["w_next"].isna() & m["w_next_ref"].isna())).all()


def test_medians_are_exact_though_few_values_are_ranked(spark, monkeypatch):
    ranked = []

    def recorded(counts, *args):
        ranked.append(counts.count())
        return quantiles_from_counts(counts, *args)

    monkeypatch.setattr(features, "quantiles_from_counts", recorded)
    n = 20_000  # made-up values, all different in a and c
    df = spark.range(n).select(((F.col("id") * 7919) % n).cast("int").alias("a"), (F.col("id") % 2).alias("b"), F.sqrt("id").alias("c"))
    assert features.fit_medians(df, ["a", "b", "c"]) == {"a": (n - 1) / 2, "b": 0.5, "c": (math.sqrt(n / 2 - 1) + math.sqrt(n / 2)) / 2}
    assert ranked[0] < n / 10
    odd = spark.createDataFrame([(1, None, math.nan), (2, None, 3.0), (5, None, math.inf), (9, None, None)], "a int, b double, c double")
    assert features.fit_medians(odd, ["a", "b", "c"]) == {"a": 3.5, "b": None, "c": math.inf}
