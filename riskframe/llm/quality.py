"""Quality classifier trained without labels.

Overlapping heuristics vote on every document: good, bad, or no opinion.
Expectation-maximisation over the counts of vote patterns estimates how reliable each
one is, and gives every document a probability of being good. Those probabilities are
the labels of a linear scorer on hashed features (pairs of neighbouring bytes and the
heuristics' own measurements in steps), which then scores all documents.

Votes are counted over the whole corpus; the scorer is fitted on at most
``TRAINING_ROWS`` documents, chosen by hash. A null text counts as empty; an empty text has no
bad votes and is scored like any other. An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.tables import read_table, slices

TRAINING_ROWS = 8192
FEATURES = 512
#: The heuristics' limits are wide: each calls at most this share of good documents bad. Without
#: that bound a common kind of junk which only one of them sees would pass for good.
FALSE_ALARMS = 0.001
#: Words among which repeats are counted, so that the share does not grow with the text.
STRETCH = 1000
#: A document is kept from this score on.
KEEP_FROM = 0.5

_MARKUP = np.isin(np.arange(256), list(b"#$%&*|<>{}\\^~=+_@"))
#: Letters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
_PAIRS = np.array([zlib.crc32(bytes([a, b])) % FEATURES for a in range(256) for b in range(256)])

#: Name: good below, bad above, needed words. Between the two limits a heuristic abstains.
HEURISTICS = {
    "markup share of bytes": (0.01, 0.02, 1),
    "upper-case share of letters": (0.15, 0.3, 4),
    "words equal to the one before": (0.1, 0.2, 5),
    "repeated words": (0.5, 0.8, 20),
    "exclamation marks per word": (0.1, 0.5, 4),
    "separate bars per word": (0.02, 0.1, 4),
    "mean word length": (10.0, 14.0, 5),
}


def word_length(data: bytes, counts: np.ndarray, words: int) -> float:
    """Mean characters per word; between the limits, so no opinion, where a tenth of them is written without spaces."""
    chars = len(data) - counts[128:192].sum()
    if counts[224:].sum() > chars / 10:
        if sum(map(len, _UNSPACED.findall(data.decode()))) > chars / 10:
            return sum(HEURISTICS["mean word length"][:2]) / 2
    return chars / words


def measure(data: bytes) -> tuple[int, np.ndarray]:
    """The number of words, and what each heuristic looks at."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    words = data.split()
    n = max(len(words), 1)
    same = sum(a == b for a, b in zip(words, words[1:]))
    new = sum(len(set(words[at:at + STRETCH])) for at in range(0, len(words), STRETCH))
    return len(words), np.array([
        counts[_MARKUP].sum() / max(len(data), 1), upper / max(upper + lower, 1), same / n,
        1 - new / n, counts[33] / n, words.count(b"|") / n, word_length(data, counts, n)])


def vote(words: int, measured: np.ndarray) -> str:
    """A letter per heuristic: g(ood), b(ad) or - for none."""
    return "".join("-" if words < least or good <= m <= bad else "g" if m < good else "b"
                   for m, (good, bad, least) in zip(measured, HEURISTICS.values(), strict=True))


def features(data: bytes, measured: np.ndarray) -> np.ndarray:
    """Hashed features of unit length, and a constant."""
    b = np.frombuffer(data, np.uint8).astype(np.int64)
    pairs = np.sqrt(np.bincount(_PAIRS[b[:-1] * 256 + b[1:]], minlength=FEATURES)) if len(b) > 1 else np.zeros(FEATURES)
    x = pairs / max(np.linalg.norm(pairs), 1)
    for name, m, (good, bad, _) in zip(HEURISTICS, measured, HEURISTICS.values(), strict=True):
        step = min(int(4 * m / (good + bad)), 8)
        x[zlib.crc32(f"{name} {step}".encode()) % FEATURES] += 1
    return np.append(x, 1.0)


def reliabilities(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of a good document for each vote pattern, by expectation-maximisation."""
    names, n = list(patterns), np.array(list(patterns.values()), float)
    bad = np.array([[c == "b" for c in p] for p in names], float)
    good = np.array([[c == "g" for c in p] for p in names], float)
    is_good = np.where(bad.any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        log_odds = np.log((n @ is_good + 1) / (n @ (1 - is_good) + 1))
        for weight, sign, most in ((n * is_good, 1, FALSE_ALARMS), (n * (1 - is_good), -1, 1)):
            says_bad = np.minimum((weight @ bad + 0.5) / (weight @ (bad + good) + 1), most)
            log_odds = log_odds + sign * (bad @ np.log(says_bad) + good @ np.log(1 - says_bad))
        is_good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return dict(zip(names, is_good.tolist(), strict=True))


def fit_scorer(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression on probabilities ``y``, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - ridge * w)
    return w


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [vote(*measure((t or "").encode())) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["votes"])


def train_scorer(docs: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights fitted to the heuristics' votes on ``docs``."""
    patterns = docs.select("text").mapInArrow(_votes, "votes string").groupBy("votes").count()
    counts = {r["votes"]: r["count"] for r in patterns.collect()}  # at most three votes a heuristic
    is_good = reliabilities(counts) if counts else {}
    share = min(1.0, 1.2 * rows / max(sum(counts.values()), 1))
    order = F.xxhash64("doc_id", "text")
    chosen = docs.where(F.pmod(order, F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select(order.alias("order"), "text")

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x, y = [], []
            for text in batch["text"].to_pylist():
                data = (text or "").encode()
                words, measured = measure(data)
                x.append(features(data, measured).astype("<f4").tobytes())
                y.append(is_good.get(vote(words, measured), 0.5))
            yield pa.RecordBatch.from_arrays([batch["order"], pa.array(x, pa.binary()), pa.array(y, pa.float64())], ["order", "x", "y"])

    sample = chosen.mapInArrow(sampled, "order long, x binary, y double").orderBy("order").limit(rows).toArrow()
    if not sample.num_rows:
        return np.zeros(FEATURES + 1)
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), "<f4").reshape(-1, FEATURES + 1).astype(float)
    return fit_scorer(x, sample["y"].to_numpy())


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Score of ``text`` from 0 (bad) to 1 (good). Only the text goes to Python, and only a number comes back."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        values = []
        for text in texts:
            data = (text.as_py() or "").encode()
            values.append(float(1 / (1 + np.exp(-np.clip(features(data, measure(data)[1]) @ weights, -30, 30)))))
        return pa.array(values, pa.float64())

    return score(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return docs.where(quality_score(F.col("text"), train_scorer(docs)) >= KEEP_FROM)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality_score(F.col("text"), train_scorer(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= KEEP_FROM)
