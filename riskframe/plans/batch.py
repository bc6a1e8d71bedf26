"""The batch risk analysis: clean, profile, test, split, fit and compare three
classifiers, explain the winner, choose a cost-optimal threshold, and persist
the model bundle and the run summary.

Every statistic is a distributed aggregate; only the aggregates (a few
numbers each) and the fitted models reach Spark's driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import CATEGORICAL, KEY, LABEL, NUMERIC_FEATURES, PORTFOLIO_COLUMNS, PROFILE_FEATURES
from riskframe.operators import evaluate, models, profile, stats
from riskframe.operators.explain import permutation_importance
from riskframe.operators.features import fit_medians, level_list
from riskframe.operators.portfolio import clean_portfolio, portfolio, stratified_split
from riskframe.session import work_dir
from riskframe.sources.bundle import load_bundle, save_bundle
from riskframe.sources.summary import SUMMARY_SCHEMA, read_summary, write_summary
from riskframe.sources.tables import read_if_exists, read_table


LATEST = "run_dir string, fingerprint string"


def _runs_folder(spark: SparkSession, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/riskframe-runs/{key}"


def run_batch(spark: SparkSession, data_dir: str, cost_fn: float = 10.0, cost_fp: float = 1.0,
              seed: int = 42, run_dir: str | None = None) -> str:
    """Run the whole analysis on the data folder's policyholders; return the run folder."""
    import uuid

    folder = _runs_folder(spark, data_dir)
    run_dir = run_dir or f"{folder}/run-{uuid.uuid4().hex}"
    work_dir(spark)
    raw = read_table(spark, data_dir, "policyholders")
    stored = portfolio(raw).persist()
    clean = clean_portfolio(raw).persist()

    shape = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("age") > 100).alias("capped")).first()
    missing = {
        r["column_name"]: r["missing"]
        for r in stored.agg(*[F.count_if(F.col(c).isNull() | (F.isnan(c) if c in ("annual_income", "health_score",
                                                                                   "past_claims_amount", "bmi") else F.lit(False))).alias(c)
                              for c in PORTFOLIO_COLUMNS])
        .select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in PORTFOLIO_COLUMNS])))
        .where("missing > 0").collect()
    }
    target_pct = stored.agg(F.avg(F.col(LABEL).cast("double")) * 100).first()[0]
    mm = profile.mean_median(stored, "annual_income").first()
    skews = {r["column_name"]: r["skewness"] for r in profile.sample_skewness(stored, ["annual_income", "past_claims_amount"]).collect()}
    tt = stats.welch_ttest(stored, "health_score").first()
    chi = {r["column_name"]: (r["statistic"], r["p"]) for r in stats.chi_square(stats.contingency_tables(stored, (CATEGORICAL, "has_chronic_disease"))).collect()}
    corr = {r["feature"]: r["corr"] for r in stats.target_correlation(clean, NUMERIC_FEATURES).collect()}
    vifs = {r["feature"]: r["vif"] for r in stats.vif(clean, NUMERIC_FEATURES).collect()}

    tagged = stratified_split(clean, 0.2, seed, keep_columns=True)
    # the split feeds three fits, their evaluation and the permutation runs:
    # write it to the shared checkpoint folder to cut its lineage
    train = tagged.where(F.col("split") == "train").drop("split").checkpoint()
    test = tagged.where(F.col("split") == "test").drop("split").checkpoint()
    fitted = models.train_all(train)
    scores = models.test_scores(fitted, test).persist()
    results = models.compare(scores).collect()
    scores.unpersist()
    best_name = next(r["model"] for r in results if r["is_best"])
    best = next(m for m in fitted if m.name == best_name)

    odds = None
    if best_name == "logistic":
        odds = {r["feature"]: r["odds_ratio"] for r in models.odds_ratios(best).collect()}

    def scorer(df: DataFrame) -> DataFrame:
        return best.score(df)

    perm = {r["feature"]: r["importance"] for r in permutation_importance(test, scorer, PROFILE_FEATURES, 8, seed).collect()}
    sweep = evaluate.threshold_sweep(best.score(test))
    costs = spark.createDataFrame([(1, float(cost_fn), float(cost_fp))], "setting_id bigint, cost_fn double, cost_fp double")
    optimal = evaluate.optimal_thresholds(sweep, costs).first()["best_threshold"]

    ranges = {r["feature"]: [r["minimum"], r["maximum"]] for r in profile.feature_ranges(clean, NUMERIC_FEATURES).collect()}
    metadata = {
        "model_name": best_name,
        "features": list(PROFILE_FEATURES),
        "num_features": list(NUMERIC_FEATURES),
        "cat_features": [CATEGORICAL],
        "policy_types": level_list(clean),
        "metrics": {k: v for r in results if r["model"] == best_name
                    for k, v in (("AUROC", r["auroc"]), ("PR_AUC", r["pr_auc"]), ("F1", r["f1"]), ("Accuracy", r["accuracy"]))},
        "permutation_importance": perm,
        "cost_optimal_threshold": optimal,
        "feature_medians": fit_medians(clean),
        "feature_ranges": ranges,
    }
    save_bundle(spark, f"{run_dir}/bundle", best.pipeline, metadata)

    summary = {
        "n_rows": shape["n"], "n_cols": len(raw.columns), "age_outliers_capped": shape["capped"],
        "missing": missing, "target_pct_high_risk": target_pct,
        "income_mean": mm["mean"], "income_median": mm["median"],
        "income_skew": skews.get("annual_income"), "claims_skew": skews.get("past_claims_amount"),
        "health_ttest": (tt["t"], tt["p"], tt["mean_low"], tt["mean_high"]),
        "chi_square": {k: v for k, v in chi.items()},
        "corr_with_target": corr, "vif": vifs,
        "model_results": {r["model"]: (r["auroc"], r["pr_auc"], r["f1"], r["accuracy"]) for r in results},
        "best_model": best_name, "odds_ratios": odds, "permutation_importance": perm,
        "cost_optimal_threshold": optimal, "cost_ratio_fn_fp": f"{cost_fn:g}:{cost_fp:g}",
    }
    write_summary(spark.createDataFrame([summary], SUMMARY_SCHEMA), f"{run_dir}/summary")
    spark.createDataFrame([(run_dir, fingerprint(spark, data_dir))], LATEST).coalesce(1).write.mode("overwrite").json(f"{folder}/latest")
    for df in (stored, clean):
        df.unpersist()
    return run_dir


def fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Row count and summed row hash of the policyholders, which tell whether a saved run fits them."""
    rows = read_table(spark, data_dir, "policyholders")
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{n}-{total}"


def saved_run(spark: SparkSession, data_dir: str) -> str | None:
    """The folder of the latest batch run over the data as they are now, or None."""
    latest = read_if_exists(spark, f"{_runs_folder(spark, data_dir)}/latest", LATEST, "json")
    row = latest.first() if latest is not None else None
    return row["run_dir"] if row and row["fingerprint"] == fingerprint(spark, data_dir) else None


def latest_run(spark: SparkSession, data_dir: str) -> str:
    """The folder of the latest batch run over these data, running one if there is none."""
    return saved_run(spark, data_dir) or run_batch(spark, data_dir)


def batch_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch analysis and return its summary row."""
    return read_summary(spark, f"{run_batch(spark, data_dir)}/summary")


def write_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary document of the latest batch run (written by the run)."""
    return read_summary(spark, f"{latest_run(spark, data_dir)}/summary")


def read_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest run's summary; a missing document gives an empty result."""
    run_dir = saved_run(spark, data_dir)
    if run_dir is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return read_summary(spark, f"{run_dir}/summary")


def save_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata of the bundle persisted by the latest batch run."""
    _, metadata = load_bundle(spark, f"{latest_run(spark, data_dir)}/bundle")
    return metadata


def load_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the saved bundle and score the portfolio with it, without retraining:
    score, flag and verdict at the bundle's cost-optimal threshold."""
    pipeline, metadata = load_bundle(spark, f"{latest_run(spark, data_dir)}/bundle")
    meta = metadata.first()
    threshold = float(meta["cost_optimal_threshold"])
    from pyspark.ml.functions import vector_to_array

    clean = clean_portfolio(read_table(spark, data_dir, "policyholders"))
    scored = pipeline.transform(clean).select(KEY, LABEL, vector_to_array("probability")[1].alias("score"))
    flagged = F.col("score") >= F.lit(threshold)
    return scored.select(
        KEY, LABEL, "score", F.lit(threshold).alias("threshold"), F.when(flagged, 1).otherwise(0).alias("flag"),
        F.when(flagged, "HIGH-RISK").otherwise("LOW-RISK").alias("verdict"), F.lit(meta["model_name"]).alias("model_name"),
    )


def importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's permutation importances, ranked, with the top three marked."""
    from riskframe.operators.explain import rank_importance

    summary = read_summary(spark, f"{latest_run(spark, data_dir)}/summary")
    entries = summary.select(F.explode("permutation_importance").alias("feature", "importance"))
    return rank_importance(entries)
