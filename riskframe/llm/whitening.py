"""Whitening of vectors: uncorrelated components of equal variance, by principal axes.

Entries are scaled, rounded down and shifted to integers. Equal vectors are grouped first: each
distinct vector is weighed once for the fit, by one or by its number of copies, and turned once; the
result is joined back to all rows. The fit takes two passes, exact integer sums for the mean and then
weighted products of the centred vectors, both added up within a task before they are shuffled. What
reaches Spark's driver is one number per dimension or pair of dimensions.

Rows whose vector is null, empty or holds null or non-finite entries are left out. A scaled entry
beyond ``LARGEST`` is held there. Vectors of each width are fitted and whitened among themselves. Where
a component has no variance (few or equal vectors) its whitened values are null. Repeated rows and ids
are kept. An empty table gives an empty result, and other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import checkpointed, read_table

LARGEST = 1 << 40
#: Variance below this share of the total is rounding, not signal.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Fit:
    """Mean and principal axes of the vectors of one width."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return _centred(x, self.n, self.sums)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Coordinates on the axes in units of their deviation; NaN where an axis has none."""
        scale = np.where(self.variances > LEAST_SHARE * self.trace, self.variances, np.nan)
        return self.centred(x) @ self.axes / np.sqrt(scale)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - sum) squared; null where a long cannot hold it."""
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n for s in self.sums])
        fits = ((self.n * self.centred(x)) ** 2).sum(axis=1) < 2.0**63 - 2.0**40
        exact = iter(((self.n * (x[fits] - whole) - rest) ** 2).sum(axis=1).tolist())
        return [next(exact) if fit else None for fit in fits]


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    # the whole part of the mean is subtracted between integers, so nothing is lost to its size
    return (x - np.array([s // n for s in sums])) - np.array([s % n / n for s in sums])


def integer_vectors(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id, x, key``: usable rows with their vector as packed 64-bit integers, and its digest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
            x = np.floor(np.clip(flat * scale, -LARGEST, LARGEST)).astype("<i8") + shift
            ends = 8 * np.cumsum(batch["embedding"].value_lengths().to_numpy(zero_copy_only=False))
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(x)])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], packed], ["vec_id", "x"])

    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = vectors.where((F.size("embedding") > 0) & finite)
    rows = usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(pack, "vec_id long, x binary").withColumn("key", F.unhex(F.md5("x")))


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of each width in a batch with packed vectors ``x``."""
    packed = batch["x"].to_pylist()
    widths = np.array([len(x) // 8 for x in packed])
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        yield at, np.frombuffer(b"".join([packed[i] for i in at]), "<i8").reshape(len(at), width)


def _means(distinct: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Per width the total weight and the weighted sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _by_width(batch):
                weight = batch["weight"].to_numpy()[at]
                sums = [int(weight.sum()), *(weight @ x).tolist()]
                yield pa.record_batch({"width": [x.shape[1]] * len(sums), "i": range(-1, len(sums) - 1), "total": sums})

    sums = distinct.select("x", "weight").mapInArrow(add, "width long, i long, total long").groupBy("width", "i").agg(F.sum("total").alias("total"))
    found: dict[int, dict[int, int]] = {}
    for r in sums.collect():
        found.setdefault(r.width, {})[r.i] = r.total
    return {width: (own[-1], [own[i] for i in range(width)]) for width, own in found.items()}


def _products(rows: DataFrame, vectors) -> dict[int, np.ndarray]:
    """Per width the sum of weighted products of what ``vectors`` reads from each batch."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, x, weight in vectors(batch):
                sums[width] = sums.get(width, 0) + (x * weight[:, None]).T @ x
        for width, own in sums.items():
            i, j = np.indices(own.shape, np.int32)
            yield pa.record_batch({"width": np.full(own.size, width, np.int32), "i": i.ravel(), "j": j.ravel(), "total": own.ravel()})

    sums = rows.mapInArrow(multiply, "width int, i int, j int, total double").groupBy("width", "i", "j").agg(F.sum("total").alias("total"))
    table = sums.toArrow().to_pandas()
    return {int(width): own.sort_values(["i", "j"])["total"].to_numpy().reshape(own["i"].max() + 1, -1)
            for width, own in table.groupby("width")}


def fit_whitening(distinct: DataFrame, components: int = 16) -> dict[int, Fit]:
    """The fit of each width from distinct packed vectors ``x`` and their ``weight``."""
    means = _means(distinct)

    def centred(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for at, x in _by_width(batch):
            yield x.shape[1], _centred(x, *means[x.shape[1]]), batch["weight"].to_numpy()[at]

    fits = {}
    for width, products in _products(distinct.select("x", "weight"), centred).items():
        n, sums = means[width]
        variances, axes = np.linalg.eigh(products / n)
        order = np.argsort(-variances, kind="stable")[:components]
        fits[width] = Fit(n, sums, axes[:, order], variances[order], float(np.trace(products / n)))
    return fits


def identity_errors(turned: DataFrame, fits: dict[int, Fit]) -> dict[int, float]:
    """How far the covariance of the whitened vectors is from the identity, per width."""

    def own(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        widths = batch["width"].to_numpy()
        for width in np.unique(widths).tolist():
            at = np.flatnonzero(widths == width)
            x = np.array(batch["whitened"].take(pa.array(at)).to_pylist(), float)  # null becomes NaN
            x = x[:, ~np.isnan(x).any(axis=0)]
            yield width, np.column_stack([np.ones(len(x)), x]), batch["weight"].to_numpy()[at]

    errors = {}
    for width, products in _products(turned.select("width", "whitened", "weight"), own).items():
        mean = products[0, 1:] / fits[width].n
        covariance = products[1:, 1:] / fits[width].n - np.outer(mean, mean)
        if len(mean):
            errors[width] = float(np.abs(covariance - np.eye(len(mean))).max())
    return errors


def whiten(vectors: DataFrame, components: int = 16, by_copies: bool = False) -> tuple[DataFrame, dict[int, Fit], dict[int, float]]:
    """``vec_id, width, deviation, whitened`` of every usable row, the fits and their errors.

    With ``by_copies`` a distinct vector weighs as much as it has copies, else one.
    """
    rows = integer_vectors(vectors)
    weight = F.count(F.lit(1)) if by_copies else F.max(F.lit(1)).cast("long")
    distinct = checkpointed(rows.groupBy("x", "key").agg(weight.alias("weight")))
    fits = fit_whitening(distinct, components)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _by_width(batch):
                fit, take = fits[x.shape[1]], pa.array(at)
                whitened = [[None if np.isnan(v) else v for v in row] for row in fit.whitened(x).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(take), batch["weight"].take(take), pa.array(np.full(len(at), x.shape[1], np.int32)),
                     pa.array(fit.deviation(x), pa.int64()), pa.array(whitened, pa.list_(pa.float64()))],
                    ["key", "weight", "width", "deviation", "whitened"])

    turned = checkpointed(distinct.mapInArrow(turn, "key binary, weight long, width int, deviation long, whitened array<double>"))
    joined = rows.select("vec_id", "key").join(turned.drop("weight"), "key").drop("key")
    return joined, fits, identity_errors(turned, fits)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 16 whitened components of every vector, fitted on the distinct vectors."""
    rows, fits, errors = whiten(read_table(spark, data_dir, "embeddings"))
    constants = [
        F.when(F.col("width") == width, F.struct(
            F.lit(fit.n).cast("long").alias("n"),
            F.lit(np.array([e / fit.trace if fit.trace else np.nan for e in fit.variances])).alias("explained"),
            F.lit(errors.get(width)).cast("double").alias("identity_error")))
        for width, fit in fits.items()]
    fit = F.coalesce(*constants) if constants else F.expr("cast(null as struct<n: long, explained: array<double>, identity_error: double>)")
    values = rows.select("vec_id", "deviation", fit.alias("fit"), F.posexplode("whitened").alias("i", "whitened"))
    return values.select("vec_id", (F.col("i") + 1).alias("component"), "fit.n", "deviation", "whitened",
                         F.nanvl(F.get("fit.explained", F.col("i")), F.lit(None).cast("double")).alias("explained"), "fit.identity_error")
