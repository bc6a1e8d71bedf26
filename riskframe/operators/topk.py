"""Top-n lists. Each is a global ordered limit, which Spark plans as a
per-task top-n followed by a merge of at most n rows per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.columns import KEY, LABEL

MAX_N = 20


def _ranked(df: DataFrame, order, n: int, cols) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    # at most n rows remain: numbering them is trivial
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def clamp_n(n: int) -> int:
    return max(0, min(int(n), MAX_N))


def top_n_by_score(scored: DataFrame, n: int = 5) -> DataFrame:
    """Highest scores first, ties by ascending customer id; n at most 20."""
    return _ranked(scored, [F.desc("score"), F.asc(KEY)], clamp_n(n), [KEY, "score"])


def top_n_by_health(df: DataFrame, n: int = 5) -> DataFrame:
    """Labelled high-risk customers with the lowest health scores."""
    rows = df.where((F.col(LABEL) == 1) & F.col("health_score").isNotNull())
    return _ranked(rows, [F.asc("health_score"), F.asc(KEY)], clamp_n(n), [KEY, "health_score"])


def first_n_flagged(df: DataFrame, n: int = 5) -> DataFrame:
    """The first labelled high-risk customers by customer number."""
    return _ranked(df.where(F.col(LABEL) == 1), [F.asc(KEY)], clamp_n(n), [KEY])
