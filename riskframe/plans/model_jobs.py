"""Training, comparison and explanation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.columns import CATEGORICAL, DEFAULT_SEED, KEY, LABEL, NUMERIC_FEATURES, PROFILE_FEATURES
from riskframe.operators import evaluate, interactions, models, validation
from riskframe.operators.explain import permutation_importance as permutation
from riskframe.operators.features import fit_prep
from riskframe.operators.portfolio import stratified_split
from riskframe.plans.inputs import load_clean, load_model, read_once
from riskframe.plans.portfolio_jobs import refresh_scored_portfolio
from riskframe.session import new_output_path, work_dir
from riskframe.sources.bundle import save_version


def split_portfolio(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) of the cleaned portfolio by the seeded stratified split."""
    # a fit reads its rows many times: the split is written once to the shared checkpoint folder
    tagged = read_once(stratified_split(load_clean(spark, data_dir), 0.2, seed, keep_columns=True))
    return tagged.where(F.col("split") == "train").drop("split"), tagged.where(F.col("split") == "test").drop("split")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the C = 1 L2 logistic regression fitted on the whole portfolio."""
    return models.coefficients(models.train_logistic(read_once(load_clean(spark, data_dir))))


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio per encoded feature of the fitted logistic model, largest effect first."""
    return models.odds_ratios(models.train_logistic(read_once(load_clean(spark, data_dir))))


def _test_scores(model: models.FittedModel, test: DataFrame) -> DataFrame:
    return model.score(test).select(KEY, LABEL, "score")


def train_random_forest(spark: SparkSession, data_dir: str, trees: int = 300, max_depth: int = models.FOREST_DEPTH) -> DataFrame:
    """A 300-tree forest fitted on the training split; scores of the test customers."""
    train, test = split_portfolio(spark, data_dir)
    return _test_scores(models.train_random_forest(train, trees, max_depth), test)


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 rounds of depth-3 boosted trees fitted on the training split; test scores."""
    train, test = split_portfolio(spark, data_dir)
    return _test_scores(models.train_gradient_boosting(train), test)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three classifiers fitted on one split and compared on its test rows."""
    table = models.compare(scored_test_customers(spark, data_dir))
    return spark.createDataFrame(table.collect(), table.schema)


def scored_test_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test customers with the score of each of the three classifiers, a row per ``model``."""
    train, test = split_portfolio(spark, data_dir)
    return models.test_scores(models.train_all(train), test).checkpoint()


def model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of each classifier on the test customers, to draw their comparison."""
    return evaluate.roc_curve(scored_test_customers(spark, data_dir), by=["model"])


def cross_validated_scores(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write and return every customer's score by a logistic model fitted on the other folds.

    Each fold's AUROC, their mean and deviation are written beside it, as the table ``<path>-folds``.
    """
    path = new_output_path(spark, "cross-validated-scores")
    validation.cross_validate(load_clean(spark, data_dir), models.train_logistic, folds, seed).write.parquet(path)
    scored = spark.read.parquet(path)
    validation.fold_aurocs(scored).coalesce(1).write.parquet(f"{path}-folds")
    return scored


def cross_validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC of the logistic model on each held-out fold, with mean and deviation over the folds."""
    scored = validation.cross_validate(load_clean(spark, data_dir), models.train_logistic)
    return validation.fold_aurocs(scored.checkpoint())


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the forest fitted on the training split."""
    train, _ = split_portfolio(spark, data_dir)
    return models.tree_importance(models.train_random_forest(train))


def fit_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the full preparation and a logistic classifier as one pipeline, then use the
    fitted unit on raw profiles: the test customers' scores."""
    train, test = split_portfolio(spark, data_dir)
    fitted = models.train_logistic(train)
    return fitted.score(test).select(KEY, LABEL, "score")


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 8,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean AUROC drop per raw feature under seeded permutations, with rank and top three."""
    model = load_model(spark, data_dir)
    clean = load_clean(spark, data_dir)

    def scorer(df: DataFrame) -> DataFrame:
        return df.withColumn("score", model.score())

    return permutation(clean, scorer, repeats=repeats, seed=seed)


def feature_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the product of each pair of numeric features improves the logistic model's fit."""
    clean = read_once(load_clean(spark, data_dir))
    prep = fit_prep(clean, scale=True)
    return interactions.feature_interactions(read_once(prep.transform(clean).select(*prep.encoded_names, LABEL)), prep.encoded_names)


def retrain_risk_model(spark: SparkSession, data_dir: str, registry: str | None = None) -> DataFrame:
    """Retrain on the portfolio with the new exports merged in, promote the better model, write everyone's score.

    The new model is judged against the current terms by AUROC, to four decimals, on customers that it did
    not see; on a tie, or when either side of the split lacks a class, the current one stays. Each new model
    is saved with its metrics as a further version in the ``registry`` folder, where earlier ones remain.
    """
    scored = refresh_scored_portfolio(spark, data_dir).withColumnRenamed("score", "current_score").drop("change")
    tagged = read_once(stratified_split(scored, keep_columns=True))
    classes = tagged.groupBy("split").agg(F.count_distinct(LABEL).alias("n")).where("n = 2").count()
    path = new_output_path(spark, "retrained-portfolio")
    if classes < 2:
        both, promoted = tagged.withColumn("new_score", F.lit(None).cast("double")), False
    else:
        fitted = models.train_logistic(tagged.where("split = 'train'").drop("split", "current_score"))
        both = read_once(fitted.score(tagged).withColumnRenamed("score", "new_score"))
        test = both.where("split = 'test'")
        new, current = (round(evaluate.auroc(test.withColumn("score", F.col(c))).first()["auroc"], 4) for c in ("new_score", "current_score"))
        promoted = new > current
        save_version(spark, registry or f"{work_dir(spark)}/risk-model-versions", fitted.pipeline, {
            "model_name": fitted.name, "features": list(PROFILE_FEATURES), "num_features": list(NUMERIC_FEATURES),
            "cat_features": [CATEGORICAL], "policy_types": list(fitted.prep.levels),
            "metrics": {"AUROC": new, "current_AUROC": current, "promoted": float(promoted)}, "permutation_importance": {},
            "cost_optimal_threshold": None, "feature_medians": fitted.prep.medians, "feature_ranges": {}})
    both.select(KEY, LABEL, "split", "current_score", "new_score", F.lit(promoted).alias("promoted"),
                F.col("new_score" if promoted else "current_score").alias("score")).write.parquet(path)
    return spark.read.parquet(path)
