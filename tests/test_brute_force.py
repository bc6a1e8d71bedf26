"""Queries without a SQL statement, checked against brute-force pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from riskframe.columns import KEY, LABEL, NUMERIC_FEATURES, PROFILE_FEATURES
from riskframe.plans import assistant_jobs, evaluation_jobs, model_jobs, profile_jobs, scoring_jobs, stats_jobs
from riskframe.plans.inputs import load_clean
from riskframe.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf01(request):
    """Each check runs on the regular tables and on the copy with nulls, repeats and repeated keys."""
    from tests.conftest import data_dir

    return data_dir(request.param)


@pytest.fixture(scope="module")
def clean_pdf(spark, sf01):
    return load_clean(spark, sf01).toPandas()


def _score(df: pd.DataFrame, terms: pd.DataFrame) -> np.ndarray:
    logit = np.full(len(df), float(terms.loc[terms.term == "intercept", "weight"].iloc[0]))
    for t in terms[terms.term != "intercept"].sort_values("position").itertuples():
        if t.term.startswith("policy_type_"):
            x = (df["policy_type"] == t.term[len("policy_type_"):]).astype(float).to_numpy()
        else:
            x = df[t.term].astype(float).to_numpy()
            if t.term == "age":
                x = np.minimum(x, 100.0)
            x = np.where(np.isnan(x), t.fill_value, x)
        logit = logit + t.weight * (x - t.centre) / t.scale
    return 1 / (1 + np.exp(-logit))


def test_vif_matches_least_squares(spark, sf01, clean_pdf):
    x = clean_pdf[list(NUMERIC_FEATURES)].astype(float).dropna()
    got = {r["feature"]: r for r in stats_jobs.vif(spark, sf01).collect()}
    for f in NUMERIC_FEATURES:
        others = np.column_stack([np.ones(len(x))] + [x[o] for o in NUMERIC_FEATURES if o != f])
        coef, *_ = np.linalg.lstsq(others, x[f], rcond=None)
        resid = x[f] - others @ coef
        r2 = 1 - (resid @ resid) / ((x[f] - x[f].mean()) @ (x[f] - x[f].mean()))
        assert got[f]["n"] == len(x) and math.isclose(got[f]["vif"], 1 / (1 - r2), rel_tol=1e-6)


def test_approx_medians_within_rank_error(spark, sf01, clean_pdf):
    for r in profile_jobs.approx_feature_medians(spark, sf01).collect():
        v = clean_pdf[r["feature"]].astype(float).dropna().to_numpy()
        n = len(v)
        assert r["n"] == n and r["approx_median"] in set(v)
        assert (v < r["approx_median"]).sum() <= n / 2 + 0.005 * n
        assert (v > r["approx_median"]).sum() <= n / 2 + 0.005 * n


def test_request_percentiles(spark, sf01, clean_pdf):
    terms = read_table(spark, sf01, "risk_model_terms").toPandas()
    portfolio = np.sort(_score(clean_pdf, terms))
    got = evaluation_jobs.request_score_percentiles(spark, sf01).toPandas()
    expected = 100.0 * np.searchsorted(portfolio, got["score"].to_numpy(), "left") / len(portfolio)
    close = np.isclose(got["pct_below"].to_numpy(), expected, atol=1e-9)
    # a request score equal to a portfolio score up to the last bit may rank either way
    assert close.mean() > 0.999
    assert got["request_id"].is_unique


def test_permutation_importance_near_expected_drop(spark, sf01, clean_pdf):
    terms = read_table(spark, sf01, "risk_model_terms").toPandas()
    y = clean_pdf[LABEL].to_numpy()

    def auc(s):
        order = pd.Series(s).rank(method="average").to_numpy()
        p = y.sum()
        return (order[y == 1].sum() - p * (p + 1) / 2) / (p * (len(y) - p))

    base = auc(_score(clean_pdf, terms))
    rng = np.random.default_rng(0)
    got = {r["feature"]: r for r in model_jobs.permutation_importance(spark, sf01).collect()}
    for f in PROFILE_FEATURES:
        drops = []
        for _ in range(30):
            shuffled = clean_pdf.copy()
            shuffled[f] = shuffled[f].to_numpy()[rng.permutation(len(shuffled))]
            drops.append(base - auc(_score(shuffled, terms)))
        assert abs(got[f]["importance"] - np.mean(drops)) < 0.01, f
    ranks = sorted(got.values(), key=lambda r: r["rank"])
    assert [r["top3"] for r in ranks] == [True] * 3 + [False] * 4


def test_data_story_numbers(spark, sf01, clean_pdf):
    rows = {r["finding_no"]: r for r in assistant_jobs.data_story(spark, sf01).collect()}
    corr = {f: clean_pdf[[f, LABEL]].astype(float).dropna().corr().iloc[0, 1] for f in NUMERIC_FEATURES}
    strongest = max(NUMERIC_FEATURES, key=lambda f: abs(corr[f]))
    assert rows[1]["subject"] == strongest and math.isclose(rows[1]["value"], corr[strongest], rel_tol=1e-9)
    weakest = sorted(NUMERIC_FEATURES, key=lambda f: abs(corr[f]))[:3]
    assert rows[3]["subject"] == ", ".join(weakest)
    assert math.isclose(rows[2]["value"], clean_pdf.loc[clean_pdf[LABEL] == 1, "health_score"].mean(), rel_tol=1e-9)
    assert math.isclose(rows[4]["value"], 100 * clean_pdf["annual_income"].isna().mean(), rel_tol=1e-9)
    assert math.isclose(rows[4]["value2"], 100 * clean_pdf[LABEL].mean(), rel_tol=1e-9)


def test_loaded_customer_scores(spark, sf01, clean_pdf):
    terms = read_table(spark, sf01, "risk_model_terms").toPandas()
    got = scoring_jobs.loaded_customer_scores(spark, sf01).toPandas().set_index("request_id")
    requests = read_table(spark, sf01, "score_requests").toPandas().drop_duplicates("request_id")
    requests = requests[requests[KEY].notna()]
    assert set(got.index) == set(requests["request_id"])
    snapped = clean_pdf.copy()
    income = snapped["annual_income"].median()
    snapped["annual_income"] = np.clip(np.rint(snapped["annual_income"].fillna(income) / 100) * 100, 0, 12000)
    snapped["health_score"] = np.clip(np.rint(snapped["health_score"]), 0, 100)
    snapped["bmi"] = np.clip(np.rint(snapped["bmi"] / 0.5) * 0.5, 10, 50)
    snapped["past_claims_amount"] = np.clip(np.rint(snapped["past_claims_amount"] / 10) * 10, 0, 2000)
    snapped["has_chronic_disease"] = (snapped["has_chronic_disease"] != 0).astype(int)
    by_id = pd.DataFrame({KEY: clean_pdf[KEY], "stored": _score(clean_pdf, terms), "snapped": _score(snapped, terms)})
    merged = got.reset_index().merge(by_id, on=KEY, how="left")
    found = merged["found"]
    assert (found == merged["stored"].notna()).all()
    assert np.allclose(merged.loc[found, "stored_score"], merged.loc[found, "stored"], atol=1e-12)
    assert np.allclose(merged.loc[found, "snapped_score"], merged.loc[found, "snapped"], atol=1e-12)
    assert merged.loc[~found, ["snapped_score", "stored_score", "changed"]].isna().all().all()


def test_answer_dataset_rows_and_fact_lines(spark, sf01, clean_pdf):
    datasets = assistant_jobs.answer_dataset(spark, sf01).toPandas()
    assert set(datasets["dataset"]) <= {"top_customers", "policy", "drivers", "age_bands", "chronic", "none"}
    assert (datasets.loc[datasets.dataset == "policy", "rows"] == clean_pdf["policy_type"].nunique()).all()
    assert (datasets.loc[datasets.dataset == "drivers", "rows"] == 7).all()
    assert (datasets.loc[datasets.dataset == "none", "rows"] == 0).all()
    lines = assistant_jobs.grounded_fact_lines(spark, sf01).toPandas()
    first = lines[lines.line_no == 1]
    assert (first["topic"] == "overview").all() and (first["customers"] == len(clean_pdf)).all()
    assert np.allclose(first["value"], 100 * clean_pdf[LABEL].mean())
    policy = lines[lines.topic == "policy"].groupby("subject")["value"].first()
    expected = clean_pdf.groupby("policy_type")[LABEL].mean() * 100
    assert np.allclose(policy.sort_index().to_numpy(), expected.sort_index().to_numpy())
    per_q = lines.groupby("question_id")["line_no"].agg(["min", "max", "count"])
    assert (per_q["min"] == 1).all() and (per_q["max"] == per_q["count"]).all()


def test_dataset_rows_agree_with_dataset_sizes(spark, sf01, clean_pdf):
    sizes = assistant_jobs.answer_dataset(spark, sf01).toPandas().set_index("question_id")
    rows = assistant_jobs.answer_dataset_rows(spark, sf01).toPandas()
    counts = rows.groupby("question_id").size()
    for qid, r in sizes.iterrows():
        assert counts.get(qid, 0) == r["rows"], (qid, r["dataset"])
    top = rows[rows.dataset == "top_customers"].groupby("question_id")["value"].apply(list)
    assert all(v == sorted(v, reverse=True) for v in top)
    report = assistant_jobs.customer_report(spark, sf01, 3).toPandas()
    assert list(report.columns) == ["customer", "age_years", "health_points", "chronic_flag", "tier", "score_pct"]
    assert len(report) == 3 and set(report["chronic_flag"]) <= {"Yes", "No"}


def test_read_portfolio_csv(spark, tmp_path):
    from riskframe.sources.tables import read_portfolio_csv

    # made-up export rows for the test: a blank income, a NaN health score
    path = tmp_path / "export.csv"
    path.write_text(
        "customer_id,age,annual_income,health_score,has_chronic_disease,past_claims_amount,bmi,policy_type,is_high_risk\n"
        "1,40,,50.5,0,10,25.5,Basic,1\n"
        "2,200,5000,NaN,1,0,30,Premium,0\n"
    )
    rows = {r["customer_id"]: r for r in read_portfolio_csv(spark, str(path)).collect()}
    assert rows[1]["annual_income"] is None and rows[1]["health_score"] == 50.5
    assert rows[2]["health_score"] is None and rows[2]["age"] == 200
    inferred = read_portfolio_csv(spark, str(path), schema=None)
    assert inferred.count() == 2


def test_cohort_costs_for_everyone_match_portfolio_costs(spark, sf01):
    from riskframe.plans import portfolio_jobs

    per_cohort = evaluation_jobs.cohort_threshold_costs(spark, sf01).toPandas()
    everyone = evaluation_jobs.cost_optimal_thresholds(spark, sf01).toPandas().set_index("setting_id")
    kpis = portfolio_jobs.cohort_kpis(spark, sf01).toPandas()
    full = kpis[kpis.customers == kpis.customers.max()].cohort_id.iloc[0]
    mine = per_cohort[per_cohort.cohort_id == full].set_index("setting_id")
    assert len(mine) == len(everyone)
    for col in ("best_threshold", "min_cost", "fn", "fp"):
        assert (mine[col].sort_index() == everyone[col].sort_index()).all(), col
    assert set(per_cohort.cohort_id) == set(kpis[kpis.customers > 0].cohort_id)


def test_calibration_and_drift(spark, sf01, clean_pdf):
    terms = read_table(spark, sf01, "risk_model_terms").toPandas()
    s = _score(clean_pdf, terms)
    got = evaluation_jobs.score_calibration(spark, sf01).toPandas().set_index("bin")
    b = np.minimum(np.floor(s * 10).astype(int) + 1, 10)
    for k, grp in pd.DataFrame({"b": b, "s": s, "y": clean_pdf[LABEL]}).groupby("b"):
        assert got.loc[k, "customers"] == len(grp)
        assert math.isclose(got.loc[k, "mean_score"], grp.s.mean(), rel_tol=1e-9)
        assert math.isclose(got.loc[k, "observed_rate"], grp.y.mean(), rel_tol=1e-12)
    drift = evaluation_jobs.request_score_drift(spark, sf01).toPandas()
    requests = read_table(spark, sf01, "score_requests").toPandas().drop_duplicates("request_id")
    per_day = requests.groupby(requests.requested_at.dt.date).size()
    assert drift.set_index("day")["requests"].sort_index().to_list() == per_day.sort_index().to_list()


def test_topic_volume_counts_every_question_topic(spark, sf01):
    vol = assistant_jobs.assistant_topic_volume(spark, sf01).toPandas().set_index("topic")
    tags = assistant_jobs.tag_questions(spark, sf01).toPandas()
    expected = sum(max(len(t), 1) for t in tags.topics)
    assert vol["questions"].sum() == expected
    assert ((vol["generated_pct"] >= 0) & (vol["generated_pct"] <= 100)).all()


def test_request_lateness(spark, sf01):
    got = evaluation_jobs.request_lateness(spark, sf01).toPandas().set_index("day").sort_index()
    r = read_table(spark, sf01, "score_requests").toPandas().drop_duplicates("request_id")
    r["delay"] = (r.received_at - r.requested_at).dt.total_seconds()
    r["day"] = r.received_at.dt.date
    for day, grp in r.groupby("day"):
        row = got.loc[day]
        d = grp.delay.to_numpy()
        assert row["requests"] == len(d)
        assert math.isclose(row["median_delay_s"], float(np.median(d)), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(row["p95_delay_s"], float(np.quantile(d, 0.95)), rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(row["late_pct"], 100 * (d > 3600).mean(), rel_tol=1e-9)


def test_policy_mix_by_band(spark, sf01, clean_pdf):
    from riskframe.plans import portfolio_jobs

    got = portfolio_jobs.policy_mix_by_band(spark, sf01).toPandas()
    df = clean_pdf.copy()
    df["band"] = pd.cut(df.age, [18, 40, 60, 100], right=False, labels=["18-40", "40-60", "60-100"])
    df = df[df.band.notna()]
    counts = df.groupby(["band", "has_chronic_disease", "policy_type"], observed=True).size()
    assert len(got) == len(counts)
    for r in got.itertuples():
        n = counts[(r.band, r.has_chronic_disease, r.policy_type)]
        group = counts.loc[(r.band, r.has_chronic_disease)].sum()
        assert r.customers == n and math.isclose(r.share_pct, 100 * n / group, rel_tol=1e-9)
    assert np.allclose(got.groupby(["band", "has_chronic_disease"]).share_pct.sum(), 100.0)


def test_snapped_score_gap(spark, sf01, clean_pdf):
    terms = read_table(spark, sf01, "risk_model_terms").toPandas()
    got = scoring_jobs.snapped_score_gap(spark, sf01).toPandas().set_index("widget")
    base = _score(clean_pdf, terms)
    income = clean_pdf["annual_income"].median()
    snaps = {
        "age": lambda d: np.clip(np.rint(d.age.astype(float)), d.age.min(), d.age.max()),
        "annual_income": lambda d: np.clip(np.rint(d.annual_income.fillna(income) / 100) * 100, 0, 12000),
        "health_score": lambda d: np.clip(np.rint(d.health_score), 0, 100),
        "past_claims_amount": lambda d: np.clip(np.rint(d.past_claims_amount / 10) * 10, 0, 2000),
        "bmi": lambda d: np.clip(np.rint(d.bmi / 0.5) * 0.5, 10, 50),
    }
    for widget, fn in snaps.items():
        edited = clean_pdf.copy()
        edited[widget] = fn(clean_pdf)
        gap = np.abs(_score(edited, terms) - base)
        row = got.loc[widget]
        assert row["customers_changed"] == int((gap > 1e-9).sum()), widget
        assert math.isclose(row["mean_abs_change"], gap.mean(), rel_tol=1e-6, abs_tol=1e-12), widget
        assert math.isclose(row["max_abs_change"], gap.max(), rel_tol=1e-6, abs_tol=1e-12), widget
