"""Cross-validation: every customer scored by a model that never saw them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import DEFAULT_SEED, KEY, LABEL
from riskframe.operators import evaluate
from riskframe.operators.models import FittedModel
from riskframe.operators.portfolio import seeded_draw
from riskframe.operators.ranking import running_totals, uniform_hash_bounds
from riskframe.session import default_buckets


def assign_folds(df: DataFrame, folds: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """``df`` with ``fold`` from 1: the customers of each class are dealt in turn, in a seeded order."""
    buckets = default_buckets(df.sparkSession)
    dealt = running_totals(df, seeded_draw(seed), {"_turn": F.lit(1)}, partition_by=[LABEL], tie_breakers=[F.col(KEY)],
                           buckets=buckets, bounds=uniform_hash_bounds(buckets))
    return dealt.withColumn("fold", ((F.col("_turn") - 1) % folds + 1).cast("int")).drop("_turn")


def cross_validate(df: DataFrame, fit: Callable[[DataFrame], FittedModel], folds: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """``customer_id, is_high_risk, fold, score``; ``fit`` gets the customers of all other folds.

    Preparation (medians, means, levels) is part of ``fit``, so nothing of a fold leaks into its scores.
    """
    dealt = assign_folds(df, folds, seed).checkpoint()
    scored = dealt.where("false").select(KEY, LABEL, "fold", F.lit(0.0).alias("score"))
    for r in dealt.select("fold").distinct().orderBy("fold").collect():
        others, own = dealt.where(F.col("fold") != r.fold), dealt.where(F.col("fold") == r.fold)
        if not others.isEmpty():
            scored = scored.unionByName(fit(others.drop("fold")).score(own).select(*scored.columns))
    return scored


def fold_aurocs(scored: DataFrame) -> DataFrame:
    """AUROC of each fold, with the mean and sample deviation over the folds on every row."""
    all_folds = Window.partitionBy()  # a handful of rows
    areas = evaluate.auroc(scored, by=["fold"])
    return areas.select("fold", (F.col("positives") + F.col("negatives")).alias("customers"), "auroc",
                        F.avg("auroc").over(all_folds).alias("mean_auroc"), F.stddev("auroc").over(all_folds).alias("auroc_deviation"))
