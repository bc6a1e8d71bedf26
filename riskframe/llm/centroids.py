"""Clusters of vectors by k-means over integers, in Spark's own expressions.

Components are scaled and rounded down to integers, so distances and sums are exact and every
rerun gives the same clusters, however the rows are partitioned. A round is one pass: each vector
is compared with the centroids, which are literals of the plan, and each component is summed by
cluster before anything is shuffled. Only the sums of the clusters reach Spark's driver.

Vectors of another width than asked for, and those that are null or hold null or non-finite
components, are left out. A scaled component beyond ``largest_component`` is held there, so that no
distance overflows. Of equally near centroids the first wins; a centroid without vectors stays where
it is. Repeated vectors and ids count as often as they occur. With fewer vectors than centroids
asked for there are as many centroids as vectors; an empty table gives an empty result. A sum of
distances too large for a long is null. Other columns are not looked at.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import checkpointed, read_table


def largest_component(width: int) -> int:
    """The largest magnitude at which squared distances of ``width`` components fit a long."""
    return math.isqrt((2**63 - 1) // width) // 2


def integer_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id, x``: the usable rows of ``vectors`` with their components as long integers."""
    most = float(largest_component(width))
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    whole = lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(most)), F.lit(-most)))
    return vectors.where((F.size("embedding") == width) & finite).select("vec_id", F.transform("embedding", whole).alias("x"))


def nearest(x: Column, centroids: list[list[int]]) -> Column:
    """``distance`` (squared) and ``cluster`` of the centroid nearest to ``x``."""

    def distance(centroid: list[int]) -> Column:
        squares = F.zip_with(x, F.lit(np.array(centroid, np.int64)), lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*(
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose seeded ids have the smallest SHA-256; rows without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r.x for r in rows.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()]


def moved_centroids(rows: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, every component rounded down."""
    width = len(centroids[0])
    sums = rows.groupBy(nearest(F.col("x"), centroids)["cluster"].alias("cluster")).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(width)))
    moved = {r.cluster: [r[f"s{i}"] // r.n for i in range(width)] for r in sums.collect()}
    return [moved.get(i, c) for i, c in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` of every usable row of ``vectors``, and the final centroids."""
    rows = checkpointed(integer_vectors(vectors, width, scale))
    centroids = first_centroids(rows, clusters, seed)
    if not centroids:
        return rows.selectExpr("vec_id", "0 as cluster", "0L as distance"), []
    for _ in range(rounds):
        moved = moved_centroids(rows, centroids)
        if moved == centroids:  # every further round would repeat this one
            break
        centroids = moved
    found = rows.select("vec_id", nearest(F.col("x"), centroids).alias("nearest"))
    return found.select("vec_id", "nearest.cluster", "nearest.distance"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every vector, with how tight the clusters are and a digest of their centroids."""
    found, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    found = checkpointed(found)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertia.values() or sum(inertia.values()) >= 2**63 else sum(inertia.values())
    of_cluster = lambda values, kind: F.get(F.array(*(F.lit(v).cast(kind) for v in values)).cast(f"array<{kind}>"), F.col("cluster"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return found.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(i) for i in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
