"""Training and comparing classifiers with Spark MLlib.

A fitted model is a ``PipelineModel`` of three stages: a ``SQLTransformer``
holding the fitted preparation constants (medians, optional scaling, policy
dummies), a ``VectorAssembler`` and the classifier. It therefore scores raw
profiles and persists with MLlib's own writer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.columns import DEFAULT_SEED, KEY, LABEL
from riskframe.operators import evaluate
from riskframe.operators.boosting import BoostingClassifier
from riskframe.operators.features import FeaturePrep, fit_prep
from riskframe.operators.forest import ForestClassifier

PREFIX = "x_"
#: Levels of the forest's trees.
FOREST_DEPTH = 10
MODEL_ORDER = ("logistic", "random_forest", "gradient_boosting")


@dataclass
class FittedModel:
    name: str
    prep: FeaturePrep
    pipeline: PipelineModel

    @property
    def feature_names(self) -> list[str]:
        return self.prep.encoded_names

    @property
    def estimator(self):
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame) -> DataFrame:
        """``df`` with the high-risk probability appended as ``score``."""
        out = self.pipeline.transform(df)
        keep = [c for c in df.columns]
        return out.select(*keep, vector_to_array("probability")[1].alias("score"))


def spread(df: DataFrame) -> DataFrame:
    """Give training at least as many partitions as the cluster has cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def training_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def logistic_estimator(n_rows: int, c: float = 1.0, max_iter: int = 1000) -> LogisticRegression:
    """L2 logistic regression minimising 0.5 |w|^2 + C * (summed log loss).

    MLlib minimises the mean loss plus regParam / 2 |w|^2, so the same optimum
    has regParam = 1 / (C n). The features are standardised beforehand, so
    MLlib's own standardisation is off.
    """
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / (c * n_rows), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-10,
    )


def forest_estimator(trees: int = 300, max_depth: int = FOREST_DEPTH, seed: int = DEFAULT_SEED,
                     bins: int = 64) -> ForestClassifier:
    """Bagged Gini trees with square-root feature sampling.

    Depth is bounded (a forest grows level by level over the whole data, so each
    extra level costs a pass over the data).
    """
    return ForestClassifier(trees, max_depth, bins, seed)


def boosting_estimator(rounds: int = 100, max_depth: int = 3, step: float = 0.1, bins: int = 32) -> BoostingClassifier:
    """Gradient-boosted trees on the log loss."""
    return BoostingClassifier(rounds, max_depth, step, bins)


def fit_feature_model(train: DataFrame, estimator, name: str, scale: bool,
                      prep: FeaturePrep | None = None) -> FittedModel:
    """Fit preparation and classifier on ``train`` as one reusable pipeline.

    A preparation already fitted on the same rows may be passed in, so that
    several classifiers share one pass for medians and levels.
    """
    prep = prep or fit_prep(train, scale=scale)
    names = prep.encoded_names
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=prep.sql(PREFIX)),
        VectorAssembler(inputCols=[PREFIX + n for n in names], outputCol="features"),
        estimator,
    ])
    fitted = pipeline.fit(spread(training_rows(train)))
    return FittedModel(name, prep, fitted)


def train_logistic(train: DataFrame, c: float = 1.0, prep: FeaturePrep | None = None) -> FittedModel:
    n = train.count()
    return fit_feature_model(train, logistic_estimator(n, c), "logistic", scale=True, prep=prep)


def train_random_forest(train: DataFrame, trees: int = 300, max_depth: int = FOREST_DEPTH,
                        seed: int = DEFAULT_SEED, prep: FeaturePrep | None = None) -> FittedModel:
    return fit_feature_model(train, forest_estimator(trees, max_depth, seed), "random_forest", scale=False, prep=prep)


def train_gradient_boosting(train: DataFrame, rounds: int = 100, max_depth: int = 3, step: float = 0.1,
                            prep: FeaturePrep | None = None) -> FittedModel:
    return fit_feature_model(train, boosting_estimator(rounds, max_depth, step), "gradient_boosting",
                             scale=False, prep=prep)


def train_all(train: DataFrame) -> list[FittedModel]:
    """The three classifiers on the same rows, with one shared fit of medians and levels."""
    from dataclasses import replace

    from riskframe.operators.features import fit_scaling, impute

    plain = fit_prep(train, scale=False)
    scaled = replace(plain, scaling=fit_scaling(impute(train, plain.medians), plain.features))
    return [
        train_logistic(train, prep=scaled),
        train_random_forest(train, prep=plain),
        train_gradient_boosting(train, prep=plain),
    ]


def coefficients(model: FittedModel) -> DataFrame:
    """Intercept and coefficient per encoded feature of a fitted logistic model."""
    lr = model.estimator
    rows = [("intercept", float(lr.intercept))] + [
        (n, float(c)) for n, c in zip(model.feature_names, lr.coefficients.toArray())
    ]
    return _spark().createDataFrame(rows, "term string, coefficient double")


def _spark():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def odds_ratios(model: FittedModel) -> DataFrame:
    """exp(coefficient) per encoded feature, ranked by |coefficient| (ties in feature order)."""
    lr = model.estimator
    coefs = list(zip(model.feature_names, [float(c) for c in lr.coefficients.toArray()]))
    order = sorted(range(len(coefs)), key=lambda i: (-abs(coefs[i][1]), i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    import math

    rows = [(n, c, math.exp(c), rank[i]) for i, (n, c) in enumerate(coefs)]
    return _spark().createDataFrame(rows, "feature string, coefficient double, odds_ratio double, rank int")


def tree_importance(model: FittedModel) -> DataFrame:
    """Impurity-based importance per encoded feature of a tree ensemble, descending."""
    imp = model.estimator.featureImportances.toArray()
    pairs = sorted(enumerate(zip(model.feature_names, imp)), key=lambda t: (-t[1][1], t[0]))
    rows = [(model.name, n, float(v), r + 1) for r, (_, (n, v)) in enumerate(pairs)]
    return _spark().createDataFrame(rows, "model string, feature string, importance double, rank int")


def test_scores(models: list[FittedModel], test: DataFrame) -> DataFrame:
    """Union of each model's test scores, with a ``model`` column."""
    out = None
    for m in models:
        s = m.score(test).select(F.lit(m.name).alias("model"), KEY, LABEL, "score")
        out = s if out is None else out.unionByName(s)
    return out


def compare(scores: DataFrame, order=MODEL_ORDER) -> DataFrame:
    """Held-out AUROC, PR-AUC, F1 and accuracy per model (4 decimals) and the winner.

    The test scores feed three aggregates; callers that evaluate large test
    sets should persist ``scores`` first.
    """
    area = evaluate.auroc(scores, by=["model"]).select("model", "auroc")
    ap = evaluate.average_precision(scores, by=["model"])
    pos = F.col("score") >= F.lit(0.5)
    y = F.col(LABEL)
    counts = scores.groupBy("model").agg(
        F.count_if(pos & (y == 1)).alias("tp"), F.count_if(pos & (y == 0)).alias("fp"),
        F.count_if(~pos & (y == 1)).alias("fn"), F.count_if(~pos & (y == 0)).alias("tn"),
    )
    _, _, f1 = evaluate.f1_of(F.col("tp"), F.col("fp"), F.col("fn"))
    acc = (F.col("tp") + F.col("tn")) / (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
    metrics = counts.select("model", f1.alias("f1"), acc.alias("accuracy"))
    ranks = scores.sparkSession.createDataFrame([(m, i) for i, m in enumerate(order)], "model string, model_order int")
    table = ranks.join(area, "model").join(ap, "model").join(metrics, "model").select(
        "model", "model_order",
        F.round("auroc", 4).alias("auroc"), F.round("average_precision", 4).alias("pr_auc"),
        F.round("f1", 4).alias("f1"), F.round("accuracy", 4).alias("accuracy"),
    )
    from pyspark.sql import Window

    # three rows: ordering them is trivial
    best = F.row_number().over(Window.orderBy(F.desc_nulls_last("auroc"), F.asc("model_order"))) == 1
    return table.withColumn("is_best", best).orderBy("model_order").drop("model_order")


