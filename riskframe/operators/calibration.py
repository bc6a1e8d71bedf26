"""Turning model scores into observed probabilities without changing their order."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.columns import LABEL


def calibrate(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """``scored`` with ``calibrated``, the non-decreasing function of the score closest to the label.

    Rows are first counted by score. Neighbouring scores whose observed rates fall are then pooled,
    within score ranges on the executors and last across them. Only pools reach that last step; rates
    of 0/1 labels that rise from pool to pool need ever larger pools, so their number grows with the
    two-thirds power of the rows at most. Rows without a score get no calibrated value.
    """
    known = F.col("score").isNotNull()
    counts = scored.where(known).groupBy("score").agg(
        F.avg(F.col(label).cast("double")).alias("observed"), F.count(F.lit(1)).cast("double").alias("rows"))
    counts = counts.checkpoint()
    if counts.isEmpty():
        return scored.withColumn("calibrated", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="observed", weightCol="rows", predictionCol="calibrated").fit(counts)
    return model.transform(scored.where(known)).unionByName(scored.where(~known), allowMissingColumns=True)
