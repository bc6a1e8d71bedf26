"""Evaluation jobs over the portfolio scored by the given linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import KEY, LABEL
from riskframe.operators import evaluate
from riskframe.operators.calibration import calibrate
from riskframe.operators.drift import feature_drift
from riskframe.operators.portfolio import cap_age
from riskframe.plans.inputs import distinct_requests, load_clean, load_model, load_scored, read_once
from riskframe.session import work_dir
from riskframe.sources.tables import read_table, require_small

MAX_COST_PAIRS = 100_000


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """True and false negatives and positives at a threshold."""
    return evaluate.confusion(load_scored(spark, data_dir), threshold)


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 of the positive class at a threshold."""
    return evaluate.classification_metrics(load_scored(spark, data_dir), threshold)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, miss and false-alarm rates and F1 at 91 thresholds."""
    return evaluate.threshold_sweep(load_scored(spark, data_dir))


def _cost_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_small(read_table(spark, data_dir, "cost_grid"), MAX_COST_PAIRS, "cost_grid")


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error cost at each of 91 thresholds for every cost pair."""
    return evaluate.cost_curve(threshold_sweep(spark, data_dir), _cost_grid(spark, data_dir))


def cost_optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cost pair, the threshold of least error cost over the scored portfolio."""
    return evaluate.optimal_thresholds(threshold_sweep(spark, data_dir), _cost_grid(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per distinct score, collinear interior points removed."""
    return evaluate.roc_curve(load_scored(spark, data_dir))


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half."""
    return evaluate.auroc(load_scored(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision (PR-AUC) without interpolation."""
    return evaluate.average_precision(load_scored(spark, data_dir))


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's score and the percentage of customers scoring strictly lower."""
    return evaluate.score_percentiles(read_once(load_scored(spark, data_dir).select(KEY, "score")))


def request_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring request's score placed in the portfolio's score distribution."""
    from riskframe.streaming.requests import complete_and_score

    model = load_model(spark, data_dir)
    scored = load_scored(spark, data_dir, model)
    requests = complete_and_score(distinct_requests(spark, data_dir), read_table(spark, data_dir, "policyholders"), model)
    return evaluate.probe_percentiles(scored, requests.select("request_id", "score"), "request_id")


def cohort_threshold_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-optimal threshold of every cohort filter under every cost pair."""
    from riskframe.operators.portfolio import with_cohorts
    from riskframe.plans.inputs import cohort_filters

    members = with_cohorts(load_scored(spark, data_dir), cohort_filters(spark, data_dir))
    sweep = evaluate.threshold_sweep(members, by=["cohort_id"])
    return evaluate.optimal_thresholds_by(sweep, _cost_grid(spark, data_dir), ["cohort_id"])


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean model score against the observed high-risk rate per score decile."""
    return evaluate.calibration(load_scored(spark, data_dir), bins)


def request_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of request: requests, flagged share and mean score, against the portfolio.

    Requests are placed on the day they were made (``requested_at``), so late
    arrivals count on their own day.
    """
    from riskframe.streaming.requests import complete_and_score

    model = load_model(spark, data_dir)
    scored = complete_and_score(distinct_requests(spark, data_dir), read_table(spark, data_dir, "policyholders"),
                                model, keep=("requested_at",))
    portfolio = load_scored(spark, data_dir, model).agg(
        F.avg("score").alias("m"), F.avg(F.when(F.col("score") >= 0.5, 1.0).otherwise(0.0)).alias("f"))
    daily = scored.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        (F.avg(F.col("flag").cast("double")) * 100.0).alias("flagged_pct"),
        F.avg("score").alias("mean_score"),
    )
    return daily.select(
        "day", "requests", "flagged_pct", "mean_score",
        portfolio.select("m").scalar().alias("portfolio_mean_score"),
        (F.col("mean_score") - portfolio.select("m").scalar()).alias("score_gap"),
    )


def request_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival: requests, exact median and 95th-percentile delay between
    sending and arrival in seconds, the longest delay, and the share over an hour late."""
    from riskframe.operators.ranking import exact_quantiles

    requests = distinct_requests(spark, data_dir).select(
        F.to_date("received_at").alias("day"),
        (F.unix_micros("received_at") - F.unix_micros("requested_at")).cast("double").alias("_us"),
    ).withColumn("delay_s", F.col("_us") / F.lit(1e6))
    quantiles = exact_quantiles(requests, "delay_s", {"median_delay_s": 0.5, "p95_delay_s": 0.95}, group_by=["day"],
                                median_as_mean=True)
    per_day = requests.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("delay_s").alias("max_delay_s"),
        (F.avg(F.when(F.col("delay_s") > 3600.0, 1.0).otherwise(0.0)) * 100.0).alias("late_pct"),
    )
    return per_day.join(quantiles.select("day", "median_delay_s", "p95_delay_s"), "day", "left").select(
        "day", "requests", "median_delay_s", "p95_delay_s", "max_delay_s", "late_pct"
    )


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's score recalibrated against the observed risk, for use as a probability."""
    work_dir(spark)
    return calibrate(load_scored(spark, data_dir)).select(KEY, "score", "calibrated")


def applicant_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each month's submitted profiles and the portfolio, per feature."""
    work_dir(spark)
    requests = cap_age(distinct_requests(spark, data_dir)).withColumn("month", F.trunc(F.to_date("requested_at"), "month"))
    return feature_drift(requests, load_clean(spark, data_dir))


def threshold_stability(spark: SparkSession, data_dir: str, cost_fn: float = 10.0, cost_fp: float = 1.0) -> DataFrame:
    """Cost-optimal threshold over each month's requesting customers, against that of the whole portfolio."""
    scored = load_scored(spark, data_dir).select(KEY, LABEL, "score")
    costs = spark.createDataFrame([(1, cost_fn, cost_fp)], "setting_id bigint, cost_fn double, cost_fp double")
    months = read_table(spark, data_dir, "score_requests").select(
        F.trunc(F.to_date("requested_at"), "month").alias("month"), KEY).where(F.col(KEY).isNotNull()).distinct()
    sweep = evaluate.threshold_sweep(months.join(scored, KEY), by=["month"])
    customers = sweep.groupBy("month").agg(F.max(F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("customers"))
    usual = evaluate.optimal_thresholds(evaluate.threshold_sweep(scored), costs).select("best_threshold").scalar()
    return evaluate.optimal_thresholds_by(sweep, costs, ["month"]).join(customers, "month").select(
        "month", "customers", "best_threshold", "min_cost", "fn", "fp", (F.col("best_threshold") - usual).alias("drift"))
