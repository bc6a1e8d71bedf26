"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 100_000
SAMPLE_FRACTION = 0.01


def hot_keys(big: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS, max_keys: int = MAX_HOT_KEYS,
             fraction: float = SAMPLE_FRACTION, seed: int = 7) -> list:
    """Keys of ``big`` estimated to hold more than ``min_rows`` rows, heaviest first.

    The estimate comes from a seeded sample: a key above ``min_rows`` rows
    shows up about ``min_rows * fraction`` times in it, far above the noise.
    Counting the sample is partially aggregated before its shuffle, and only
    the heaviest ``max_keys`` keys (a top-n) reach Spark's driver.
    """
    threshold = max(1, int(min_rows * fraction))
    sample = big.where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    heavy = counts.where(F.col("_n") >= F.lit(threshold)).orderBy(F.desc("_n")).limit(max_keys).collect()
    return [r[key] for r in heavy]


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                   min_rows: int = MIN_HOT_ROWS, keys: Sequence | None = None) -> DataFrame:
    """Join ``big`` to ``small`` (at most one row per key) on ``key``.

    Rows of the hot keys are joined to the matching rows of ``small`` (one per
    hot key, so a bounded table) by broadcast, without moving them; the other
    rows take an ordinary shuffle join. The result equals ``big.join(small,
    key, how)``.
    """
    hot = list(keys) if keys is not None else hot_keys(big, key, min_rows, fraction=SAMPLE_FRACTION)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    small_hot = small.where(is_hot)
    joined_hot = big.where(is_hot).join(F.broadcast(small_hot), key, how)
    joined_cold = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return joined_hot.unionByName(joined_cold)
