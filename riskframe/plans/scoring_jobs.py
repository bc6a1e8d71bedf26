"""Scoring, explanation and customer-level jobs with the given linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import CATEGORICAL, DEFAULT_SEED, KEY, LABEL, NUMERIC_FEATURES, PORTFOLIO_COLUMNS
from riskframe.operators import decisions, features, linear, topk
from riskframe.operators.joins import skew_safe_join
from riskframe.operators.neighbours import nearest_neighbours
from riskframe.operators.portfolio import cap_age, lookup_customers, sample_customers as draw, snap_profiles as snap
from riskframe.operators.portfolio import stratified_split as split
from riskframe.plans.inputs import distinct_requests, load_clean, load_model, load_portfolio, load_scored, policyholders, read_once
from riskframe.session import new_output_path
from riskframe.sources.tables import read_table, require_small
from riskframe.streaming.requests import complete_and_score, narratives

MAX_SCENARIOS = 10_000


def score_portfolio(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Write and return the scored portfolio: high-risk probability, flag and verdict of every customer."""
    path = new_output_path(spark, "scored-portfolio")
    write_scored_portfolio(spark, data_dir, path, threshold)
    return spark.read.parquet(path)


def write_scored_portfolio(spark: SparkSession, data_dir: str, path: str, threshold: float = 0.5) -> None:
    """Write the scored portfolio table; scoring reads only the saved model terms."""
    scored = linear.score_portfolio(load_portfolio(spark, data_dir), load_model(spark, data_dir), threshold)
    scored.write.mode("overwrite").parquet(path)


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed log-odds contribution of each model term per customer, ranked by magnitude."""
    return linear.contributions(load_portfolio(spark, data_dir), load_model(spark, data_dir))


def top_drivers(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The ``k`` leading contributions per customer, pushing risk UP or DOWN."""
    return linear.top_drivers(load_portfolio(spark, data_dir), load_model(spark, data_dir), k)


def waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer log-odds waterfall: base, five largest terms, the rest, final."""
    return linear.waterfall(load_portfolio(spark, data_dir), load_model(spark, data_dir))


def score_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer under every named scenario: score before and after the change.

    The scenarios form a small parameter table attached to every customer as
    one array; the output has customers x scenarios rows by definition.
    """
    model = load_model(spark, data_dir)
    scenarios = require_small(read_table(spark, data_dir, "what_if_scenarios"), MAX_SCENARIOS, "what_if_scenarios")
    fields = [c for c in scenarios.columns if c != "scenario"]
    packed = scenarios.select(F.collect_list(F.struct("scenario", *fields))).scalar()
    base = load_portfolio(spark, data_dir).withColumn("base_score", model.score())
    edited = (
        base.withColumn("_s", packed)
        .withColumn("_s", F.explode("_s"))
        .withColumns({f: F.coalesce(F.col(f"_s.{f}").cast(base.schema[f].dataType), F.col(f)) for f in fields})
        .withColumn("scenario", F.col("_s.scenario"))
    )
    return edited.select(
        KEY, "scenario", "base_score", model.score().alias("what_if_score")
    ).withColumn("delta", F.col("what_if_score") - F.col("base_score"))


def snap_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored customer as a form-ready profile on the widget steps and ranges."""
    return snap(read_once(load_clean(spark, data_dir)))


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer named in scoring requests: found or not, request count, stored row.

    Counting distinct requests per customer aggregates partially before the
    shuffle, so a customer named by a large share of requests costs no more.
    """
    requests = read_table(spark, data_dir, "score_requests").where(F.col(KEY).isNotNull())
    named = requests.groupBy(KEY).agg(F.count_distinct("request_id").alias("requests"))
    found = lookup_customers(named, load_portfolio(spark, data_dir))
    return found.select(KEY, "found", "requests", *[c for c in PORTFOLIO_COLUMNS if c != KEY])


def loaded_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For requests that load a stored customer: score of the snapped profile vs stored row."""
    model = load_model(spark, data_dir)
    clean = load_clean(spark, data_dir).withColumn("stored_score", model.score())
    # both scores come from the same customer row: one projection, no join
    snapped = snap(clean, keep=["stored_score"]).withColumn(
        "has_chronic_disease", F.col("has_chronic_disease").cast("int"))
    per_customer = snapped.select(KEY, "stored_score", model.score().alias("snapped_score")).withColumn(
        "_found", F.lit(True))
    requests = distinct_requests(spark, data_dir).where(F.col(KEY).isNotNull()).select("request_id", KEY)
    # a demo customer can be named by a large share of requests: split it off
    joined = skew_safe_join(requests, per_customer, KEY, "left")
    return joined.select(
        "request_id", KEY, F.coalesce("_found", F.lit(False)).alias("found"), "snapped_score", "stored_score",
        F.when(F.col("_found"), F.abs(F.col("snapped_score") - F.col("stored_score")) > F.lit(1e-9)).alias("changed"),
    )


def one_hot_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy dummies of each distinct request with the portfolio's levels, first dropped."""
    levels = features.level_list(policyholders(spark, data_dir))
    return features.one_hot_long(distinct_requests(spark, data_dir), levels, "request_id")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features with missing values replaced by the exact medians."""
    clean = load_clean(spark, data_dir)
    return features.imputed_features(clean, features.fit_medians(clean))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed numeric features centred and divided by their population deviation."""
    imputed = impute_median(spark, data_dir)
    scaling = features.fit_scaling(imputed, NUMERIC_FEATURES)
    return scaling.apply(imputed).select(KEY, *NUMERIC_FEATURES)


def top_n_by_score(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n highest-scoring customers (at most 20)."""
    return topk.top_n_by_score(load_scored(spark, data_dir), n)


def top_n_by_health(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Labelled high-risk customers with the lowest health scores (at most 20)."""
    return topk.top_n_by_health(load_portfolio(spark, data_dir, ["health_score", LABEL]), n)


def first_n_flagged(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first labelled high-risk customers by customer number (at most 20)."""
    return topk.first_n_flagged(load_portfolio(spark, data_dir, [LABEL]), n)


def sample_customers(spark: SparkSession, data_dir: str, n: int = 1, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` customers drawn uniformly at random with a seed."""
    return draw(load_portfolio(spark, data_dir), n, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 80/20 split keeping each class's share."""
    return split(load_portfolio(spark, data_dir), 0.2, seed)


def decision_narratives(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Template explanation of every customer's decision at the threshold."""
    model = load_model(spark, data_dir)
    scored = load_portfolio(spark, data_dir).withColumn("score", model.score()).withColumn(
        "threshold", F.lit(float(threshold)))
    _, verdict = linear.classify(F.col("score"), F.col("threshold"))
    return narratives(scored.withColumn("verdict", verdict), model, KEY)


def decision_prompts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """A prompt record per customer for a text generator: score, threshold, verdict,
    profile and four drivers with direction and raw value."""
    from riskframe.operators.reports import decision_prompts as prompts

    model = load_model(spark, data_dir)
    return prompts(load_clean(spark, data_dir), model, threshold)


def snapped_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per form widget, how far snapping a stored customer moves the model score:
    customers changed, mean and largest absolute change, with only that widget snapped.

    Every customer is rescored once per widget in one projection (five rows per
    customer), then reduced by a partial aggregate.
    """
    widgets = ["age", "annual_income", "health_score", "past_claims_amount", "bmi"]
    model = load_model(spark, data_dir)
    clean = load_clean(spark, data_dir).withColumn("stored_score", model.score())
    both = snap(clean.withColumns({f"_raw_{w}": F.col(w) for w in widgets}),
                keep=["stored_score", *[f"_raw_{w}" for w in widgets]])
    per_widget = both.select(
        KEY, "stored_score", F.col("has_chronic_disease").cast("int").alias("has_chronic_disease"), CATEGORICAL,
        *[F.col(w).alias(f"_snap_{w}") for w in widgets], *[f"_raw_{w}" for w in widgets],
        F.explode(F.array(*[F.lit(w) for w in widgets])).alias("widget"),
    ).withColumns(
        {w: F.when(F.col("widget") == F.lit(w), F.col(f"_snap_{w}")).otherwise(F.col(f"_raw_{w}")) for w in widgets}
    )
    gap = F.abs(model.score() - F.col("stored_score"))
    return per_widget.groupBy("widget").agg(
        F.count_if(gap > F.lit(1e-9)).alias("customers_changed"),
        F.avg(gap).alias("mean_abs_change"),
        F.max(gap).alias("max_abs_change"),
    )


def completed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request with its profile completed and scored, and when it was sent."""
    return complete_and_score(distinct_requests(spark, data_dir), policyholders(spark, data_dir), load_model(spark, data_dir),
                              keep=("requested_at",))


def customer_decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of each customer's requests: what changed since the last one, and what that did to the verdict."""
    return decisions.decision_history(completed_requests(spark, data_dir))


def decision_flip_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every customer, the nearest value of each profile field that alone would reverse the decision."""
    clean = read_once(load_clean(spark, data_dir))
    ages = clean.agg(F.min("age"), F.max("age")).first()
    return decisions.flip_values(snap(clean), load_model(spark, data_dir), features.level_list(clean), tuple(ages))


def comparable_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every new applicant, the ``k`` most similar customers and whether they turned out high-risk.

    Similar means close in the inputs of the logistic model: scaled numbers and policy dummies.
    """
    clean = read_once(load_clean(spark, data_dir))
    prep = features.fit_prep(clean, scale=True)

    def encoded(df: DataFrame, number: str, name: str) -> DataFrame:
        return prep.transform(df).select(F.col(number).alias(name), F.array(*[F.coalesce(c, F.lit(0.0)) for c in prep.encoded_names]).alias("at"))

    applicants = cap_age(completed_requests(spark, data_dir).where(F.col(KEY).isNull()))
    near = nearest_neighbours(encoded(applicants, "request_id", "query"), encoded(clean, KEY, "id"), k)
    return near.withColumnsRenamed({"query": "request_id", "id": KEY}).join(clean.select(KEY, LABEL), KEY).select(
        "request_id", "rank", KEY, "distance", LABEL)
