"""Whether products of two features would improve a logistic model.

One model per pair is fitted beside the plain one, all in the same passes: each Newton step
sums the loss, gradient and curvature of every model in one read of the rows. The driver sees
only these sums, whose size depends on the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.columns import LABEL, NUMERIC_FEATURES

Pair = tuple[int, int] | None


def model_inputs(x: np.ndarray, pair: Pair) -> np.ndarray:
    return x if pair is None else np.column_stack([x, x[:, pair[0]] * x[:, pair[1]]])


def loss_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Log loss, its gradient and its curvature at ``w``, summed over the rows, in one flat array."""
    z = x @ w
    p = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    loss = np.logaddexp(0, z).sum() - y @ z
    return np.concatenate([[loss], x.T @ (p - y), (x.T @ (x * (p * (1 - p))[:, None])).ravel()])


def all_sums(rows: DataFrame, pairs: list[Pair], weights: list[np.ndarray]) -> list[np.ndarray]:
    """``loss_sums`` of every model over ``rows`` (``x`` array<double>, ``y`` double)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(1 + len(w) + len(w) ** 2) for w in weights]
        for batch in batches:
            if batch.num_rows:
                x, y = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1), batch["y"].to_numpy()
                for total, pair, w in zip(sums, pairs, weights, strict=True):
                    total += loss_sums(model_inputs(x, pair), y, w)
        yield pa.RecordBatch.from_pydict({"model": pa.array(range(len(sums)), pa.int32()), "sums": pa.array(sums, pa.list_(pa.float64()))})

    parts = rows.mapInArrow(add, "model int, sums array<double>")
    totals = [np.zeros(1 + len(w) + len(w) ** 2) for w in weights]
    for r in parts.select("model", F.posexplode("sums")).groupBy("model", "pos").agg(F.sum("col").alias("total")).collect():
        totals[r["model"]][r["pos"]] = r["total"]
    return totals


def fit_all(rows: DataFrame, pairs: list[Pair], width: int, most_steps: int = 50) -> list[tuple[np.ndarray, float]]:
    """Weights and least objective of each model: half the squared feature weights plus the summed log loss.

    Input 0 is the constant one, whose weight is free. A step that does not lower the objective is halved.
    """
    sizes = [width + (pair is not None) for pair in pairs]
    best = [(np.zeros(n), np.inf) for n in sizes]
    steps = [np.zeros(n) for n in sizes]
    for _ in range(most_steps):
        tried = [w + step for (w, _), step in zip(best, steps, strict=True)]
        for i, sums in enumerate(all_sums(rows, pairs, tried)):
            w, n = tried[i], sizes[i]
            penalty = np.r_[0.0, np.ones(n - 1)]
            objective = sums[0] + penalty @ w**2 / 2
            if objective <= best[i][1] * (1 + 1e-12):
                best[i] = w, objective
                steps[i] = -np.linalg.solve(sums[1 + n:].reshape(n, n) + np.diag(penalty), sums[1:1 + n] + penalty * w)
            else:
                steps[i] = steps[i] / 2
        if max(np.abs(step).max() for step in steps) < 1e-7:
            break
    return best


def feature_interactions(encoded: DataFrame, inputs: list[str]) -> DataFrame:
    """``feature_a, feature_b, coefficient, gain`` for each pair of numeric features.

    ``encoded`` holds the scaled ``inputs`` and the label, and is read once per step. ``coefficient`` is the
    weight of the product, ``gain`` by how much it lowers the objective; both are null when a class is absent.
    """
    spark = encoded.sparkSession
    rows = encoded.select(F.array(F.lit(1.0), *[F.coalesce(c, F.lit(0.0)) for c in inputs]).alias("x"), F.col(LABEL).cast("double").alias("y"))
    named = list(combinations(NUMERIC_FEATURES, 2))
    schema = "feature_a string, feature_b string, coefficient double, gain double"
    if rows.agg(F.count_distinct("y")).first()[0] < 2:
        return spark.createDataFrame([(a, b, None, None) for a, b in named], schema)
    pairs: list[Pair] = [None, *[(1 + inputs.index(a), 1 + inputs.index(b)) for a, b in named]]
    (_, plain), *fitted = fit_all(rows, pairs, 1 + len(inputs))
    return spark.createDataFrame([(a, b, float(w[-1]), float(plain - least)) for (a, b), (w, least) in zip(named, fitted, strict=True)], schema)
