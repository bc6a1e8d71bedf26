"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits used as
letters become plain ones, and everything else separates words. An Aho-Corasick automaton
then finds all lexicon entries and exception phrases in one pass; an entry inside an
exception phrase does not count. The weights found, divided by the text's length, give the
score through a fitted curve.

The lexicon is learned from labelled documents: whole words and word beginnings that mark
toxic ones, weighted by a cautious estimate of their log odds. At most ``TRAINING_ROWS``
labelled documents are used, chosen by hash. A null text counts as empty; without any
entry a text gets the lowest score. Without toxic examples nothing is toxic.
Repeated rows and ids are kept, other columns are not looked at, texts are read whole
however long, and an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import read_table, slices

TRAINING_ROWS = 20_000
TOXIC_FROM = 0.7
#: Harmless phrases that hold a word which may be an insult elsewhere.
EXCEPTIONS = ("clown fish", "class clown", "trash can", "trash bag", "trash collection", "pond scum", "sore loser award")

#: Letters of other scripts, digits and signs that stand in for Latin letters.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕԁһкмтвнαεορτυνικβ" "ı" "013457" "@$",
    "aeopcyxijsdhkmtbhaeoptuvikb" "i" "oieast" "as")
_WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST = 3, 9


def fold(text: str | None) -> str:
    """Folded words with one blank between them and at both ends."""
    text = re.sub(r"[@$](?!\w)", " ", (text or "").lower()) if text and ("@" in text or "$" in text) else (text or "").lower()
    return f" {' '.join(_WORD.findall(text.translate(LOOK_ALIKES)))} "


def entries(folded: str) -> set[str]:
    """Candidates for the lexicon: the words of a text and their beginnings, each after a blank."""
    found = set()
    for word in set(folded.split()):
        found.update(f" {word[:n]}" for n in range(SHORTEST, min(len(word), LONGEST) + 1))
        found.add(f" {word} ")
    return found


def _weight(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Lower bound of the log odds that an entry marks a toxic text."""
    odds = math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))
    return odds - 1.64 * math.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))


def choose_lexicon(counts: dict[str, tuple[int, int]], all_toxic: int, all_clean: int, least: float = 1.0) -> dict[str, float]:
    """Entries with their weights: of nested ones the longest that loses no toxic text."""
    strong = {e: w for e, (t, c) in counts.items() if t >= 3 and (w := _weight(t, c, all_toxic, all_clean)) >= least}
    longer: dict[str, int] = {}
    for e in strong:
        shorter = e[:-1]
        longer[shorter] = max(longer.get(shorter, 0), counts[e][0])
    lexicon: dict[str, float] = {}
    for e in sorted(strong, key=lambda e: (len(e.strip()), e.endswith(" "), e)):
        narrowed = longer.get(e, 0) >= 0.9 * counts[e][0]
        if not narrowed and not any(e[:n] in lexicon for n in range(SHORTEST + 1, len(e))):
            lexicon[e] = strong[e]
    return lexicon


@functools.lru_cache(maxsize=4)
def _automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon:
        automaton.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
    automaton.make_automaton()
    return automaton


def density(text: str | None, lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...] = EXCEPTIONS) -> float:
    """Weight of the lexicon entries in a text per hundred words."""
    if not lexicon:
        return 0.0
    folded = fold(text)
    hits, excused = [], []
    for end, (length, weight) in _automaton(lexicon, exceptions).iter(folded):
        (excused if weight is None else hits).append((end - length + 1, end, weight))
    weight = sum(w for start, end, w in hits if not any(a <= start and end <= b for a, b, _ in excused))
    return 100 * weight / max(folded.count(" ") - 1, 20)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over ``log(1 + density)``."""
    features, w = np.stack([np.log1p(x), np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        curve = (features * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ features + 0.02 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, features.T @ (y - p) - 0.02 * w), -2, 2)
    return float(w[0]), float(w[1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many toxic and clean texts of each half an entry occurs."""
    counts: Counter = Counter()
    for batch in slices(batches):
        for text, toxic, half in zip(*(batch[c].to_pylist() for c in ("text", "toxic", "half")), strict=True):
            counts.update((e, toxic, half) for e in entries(fold(text)))
    rows = list(zip(*counts, strict=True)) if counts else [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.string()), pa.array(rows[1], pa.int32()), pa.array(rows[2], pa.int32()),
                                      pa.array(list(counts.values()), pa.int64())], ["entry", "toxic", "half", "n"])


Model = tuple[tuple[tuple[str, float], ...], float, float]


def train(examples: DataFrame) -> Model:
    """Lexicon and curve from ``text, toxic, half`` (0 or 1); the curve is fitted across the halves."""
    examples = examples.cache()
    try:
        sizes = {(r.toxic, r.half): r["count"] for r in examples.groupBy("toxic", "half").count().collect()}
        by = lambda toxic, half: F.sum(F.when((F.col("toxic") == toxic) & (F.col("half") == half), F.col("n")).otherwise(0))
        found = (
            examples.mapInArrow(_count, "entry string, toxic int, half int, n long").groupBy("entry")
            .agg(by(1, 0).alias("t0"), by(1, 1).alias("t1"), by(0, 0).alias("c0"), by(0, 1).alias("c1"))
            .where("t0 + t1 >= 3 and t0 + t1 > (c0 + c1) / 10").toPandas()
        )
        size = lambda toxic, *halves: sum(sizes.get((toxic, h), 0) for h in halves)

        def lexicon(*halves: int) -> tuple[tuple[str, float], ...]:
            toxic, clean = (sum(found[f"{c}{h}"] for h in halves) for c in "tc")
            counts = dict(zip(found["entry"], zip(toxic.tolist(), clean.tolist()), strict=True))
            return tuple(choose_lexicon(counts, size(1, *halves), size(0, *halves)).items())

        other = (lexicon(1), lexicon(0))

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                x = [density(t, other[h]) for t, h in zip(batch["text"].to_pylist(), batch["half"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.float64()), batch["toxic"].cast(pa.float64())], ["x", "y"])

        points = examples.mapInArrow(measured, "x double, y double").toPandas()
        slope, offset = fit_curve(points["x"].to_numpy(), points["y"].to_numpy()) if len(points) else (0.0, -5.0)
        return lexicon(0, 1), max(slope, 0.0), offset
    finally:
        examples.unpersist()


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``."""
    lexicon, slope, offset = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = [1 / (1 + math.exp(-min(max(slope * math.log1p(density(t, lexicon)) + offset, -30), 30)))
                      for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def part_of(doc_id: str) -> Column:
    """Documents fall into three parts by the checksum of their id; part 1 is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 3


def labelled_examples(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their labels, without the held-out part: at most ``rows``, so that the join can broadcast them."""
    chosen = (
        labels.where((part_of("doc_id") != 1) & F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("int"), F.expr("int(pmod(xxhash64(doc_id), 2))").alias("half"))
        .orderBy(F.xxhash64("doc_id", F.lit(7))).limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "half")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents takes no part in learning."""
    docs = read_table(spark, data_dir, "documents")
    model = train(labelled_examples(docs, read_table(spark, data_dir, "labels")))
    return score(docs, model).select("doc_id", F.coalesce(part_of("doc_id") == 1, F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
