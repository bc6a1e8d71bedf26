"""Near-duplicate vectors by PCA-ordered tiled comparison.

All vectors are scaled to unit length and turned onto their principal axes, so the
first coordinates carry most of every product. Tiles of vectors are compared pair by pair:
the leading coordinates are multiplied first, and what the rest can still add is bounded by
the lengths of the remaining parts. Pairs that can no longer reach the threshold are left;
the others go on to the next coordinates and end with their full cosine in double precision.

Equal vectors are compared once for all their copies. A tile pair returns one row per vector,
never its pairs. Null, empty or zero vectors and those with null or non-finite components
link with nothing. Vectors of each length are compared among themselves. The axes are fitted
on at most ``AXES_ROWS`` vectors, for lengths that have enough of them there; they change the
speed, not the result. Repeated rows and ids are kept, other columns are not looked at, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.tables import checkpointed, read_table

#: Vectors of a tile at least, tiles that a table is cut into at most, and bytes of a tile at most.
TILE, TILES, TILE_BYTES = 2048, 16, 32 << 20
AXES_ROWS = 10_000
#: Coordinates multiplied before each look at the bound.
STEPS = (16, 32)


def tile_count(vectors: int, width: int) -> int:
    """Tiles for so many vectors. Each vector is copied once per tile, so their number stays
    the same as the table grows, until a tile would no longer fit a task."""
    return max(min(-(-vectors // TILE), TILES), -(-vectors * width * 8 // TILE_BYTES))


def unit_rows(vectors: list[list[float]]) -> np.ndarray:
    x = np.array(vectors, dtype=float)
    x /= np.abs(x).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, rows: int = 256, columns: int = 2048) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the rows of ``a`` and ``b`` whose product reaches the threshold, some at a time."""
    width = a.shape[1]
    ends = [*(s for s in STEPS if s < width), width]
    rest = [[np.linalg.norm(x[:, end:], axis=1) for end in ends] for x in (a, b)]
    # with the length of the rest as one more coordinate, a product is its own upper bound
    bounds = [np.column_stack([x[:, :ends[0]], r[0]]).astype(np.float32) for x, r in zip((a, b), rest, strict=True)]
    for at in range(0, len(a), rows):
        for to in range(0, len(b), columns):
            # rounding must not cost a pair before its last step
            i, j = np.nonzero(bounds[0][at:at + rows] @ bounds[1][to:to + columns].T >= threshold - 1e-5)
            i, j, product = i + at, j + to, np.zeros(len(i))
            for k, (start, end) in enumerate(zip([0, *ends], ends)):
                product = product + np.einsum("ij,ij->i", a[i, start:end], b[j, start:end])
                left = product + rest[0][k][i] * rest[1][k][j] >= threshold - 1e-12 * (end < width)
                i, j, product = i[left], j[left], product[left]
            if len(i):
                yield i, j


def link(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, the smallest member of each one's group, after joining the groups of ``i`` and ``j``."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def tile_links(first: np.ndarray, second: np.ndarray | None, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector: copies of its partners, and the smallest index that its links lead to here.

    With ``second`` null the vectors of ``first`` are compared with each other.
    """
    n, offset = len(copies), 0 if second is None else len(first)
    partners, root = np.zeros(n, np.int64), np.arange(n)
    for i, j in close_pairs(first, first if second is None else second, threshold):
        j = j + offset
        if second is None:
            i, j = i[i != j], j[i != j]
        np.add.at(partners, i, copies[j])
        if second is not None:
            np.add.at(partners, j, copies[i])
        root = link(root, i, j)
    return partners, root


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id``, ``embedding``)."""
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    nodes = checkpointed(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    counts = nodes.groupBy(F.size("embedding").alias("width")).count().collect()
    tiles = {r["width"]: tile_count(r["count"], r["width"]) for r in counts}
    sample: dict[int, list[list[float]]] = {}
    for r in nodes.select("embedding").limit(AXES_ROWS).collect():
        sample.setdefault(len(r.embedding), []).append(r.embedding)
    axes = {}
    for width, own in sample.items():
        if len(own) >= width:
            x = unit_rows(own)
            axes[width] = np.linalg.eigh(x.T @ x)[1][:, ::-1]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["embedding"].to_pylist()
            widths = np.array([len(v) for v in vectors], np.int32)
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                turned = unit_rows([vectors[i] for i in at])
                if width in axes:
                    turned = turned @ axes[width]
                yield pa.RecordBatch.from_arrays(
                    [batch["node"].take(pa.array(at)), batch["copies"].take(pa.array(at)), pa.array(widths[at]),
                     pa.array(np.full(len(at), tiles[width], np.int32)), pa.array([r.tobytes() for r in turned], pa.binary())],
                    ["node", "copies", "width", "tiles", "turned"])

    def compare(table: pa.Table) -> pa.Table:
        own, i, j = (table[c].to_numpy() for c in ("own", "i", "j"))
        order = np.argsort(own != i[0], kind="stable")
        x = np.frombuffer(b"".join(table["turned"].to_pylist()), float).reshape(table.num_rows, -1)[order]
        node, copies = table["node"].to_numpy()[order], table["copies"].to_numpy()[order]
        size = int((own == i[0]).sum())
        if i[0] != j[0] and size in (0, len(x)):
            partners, root = np.zeros(len(x), np.int64), np.arange(len(x))
        else:
            partners, root = tile_links(x[:size], None if i[0] == j[0] else x[size:], copies, threshold)
        return pa.table({"a": node, "partners": partners, "b": node[root]})

    placed = (
        nodes.mapInArrow(turn, "node long, copies long, width int, tiles int, turned binary")
        .withColumn("own", F.pmod(F.xxhash64("node"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("node", "copies", "width", "turned", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    found = checkpointed(placed.groupBy("width", "i", "j").applyInArrow(compare, "a long, partners long, b long").where("partners > 0"))
    named = checkpointed(
        nodes.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("partners").alias("partners")), "node", "left")
        .join(connected_components(found.select("a", "b")), "node", "left")
        .select("embedding", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id")))
    return vectors.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every vector at a cosine of at least 0.9, and the component they lead to."""
    found = similar_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
