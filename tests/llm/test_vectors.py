"""Clusters and whitening of vectors against brute force, on vectors made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from riskframe.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, cluster int"
ODD = [(900, None), (901, []), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64)]


def made_up_vectors() -> list[tuple]:
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 64))
    x = middles[rng.integers(0, 5, 300)] + rng.normal(scale=0.3, size=(300, 64))
    x[40:90] = x[3]
    return [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)


def brute_force_clusters(rows, k, rounds, scale=1024, seed=3):
    x = {i: np.array([int(np.floor(scale * c)) for c in v], object) for i, v in rows}
    order = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    middles = [x[i] for i in order[:k]]
    find = lambda v: min((int(((v - m) ** 2).sum()), c) for c, m in enumerate(middles))
    for _ in range(rounds):
        own = {i: find(v)[1] for i, v in x.items()}
        middles = [sum(x[i] for i in x if own[i] == c) // max(sum(v == c for v in own.values()), 1)
                   if c in own.values() else m for c, m in enumerate(middles)]
    return {i: find(v)[::-1] for i, v in x.items()}, [m.tolist() for m in middles]


@pytest.mark.parametrize("k, rounds", [(8, 10), (3, 1), (1, 0)])
def test_clusters_match_brute_force(spark, k, rounds):
    rows = made_up_vectors()
    found, middles = centroids.cluster_vectors(table(spark, rows + ODD + [(905, [1.0] * 63)]), k, rounds)
    want, want_middles = brute_force_clusters(rows, k, rounds)
    assert middles == want_middles
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want


def test_few_vectors_and_huge_components_are_clustered(spark):
    rows = [(1, [3e38] * 64), (2, [-3e38] * 64), (2, [-3e38] * 64)]
    found, middles = centroids.cluster_vectors(table(spark, rows))
    assert len(middles) == 3 and sorted((r.vec_id, r.distance) for r in found.collect()) == [(1, 0), (2, 0), (2, 0)]
    assert centroids.cluster_vectors(table(spark, ODD))[0].count() == 0


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_matches_brute_force(spark, by_copies):
    rows = made_up_vectors()
    found, fits, errors = whitening.whiten(table(spark, rows + ODD), by_copies=by_copies)
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for _, v in rows])
    fit = x if by_copies else np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {r.vec_id: r for r in found.collect()}
    assert sorted(got) == [i for i, _ in rows] and fits[64].n == len(fit) and errors[64] < 1e-9
    np.testing.assert_allclose(fits[64].variances, variances[::-1][:16], rtol=1e-9)
    want = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :16] / np.sqrt(variances[::-1][:16])
    whitened = np.array([got[i].whitened for i, _ in rows])
    signs = np.sign((whitened * want).sum(axis=0))
    np.testing.assert_allclose(whitened * signs, want, atol=1e-6)
    sums = fit.sum(axis=0).tolist()
    for i, row in enumerate(x.tolist()):
        assert got[i].deviation == sum((len(fit) * c - s) ** 2 for c, s in zip(row, sums))


def test_widths_are_whitened_apart_and_flat_components_are_null(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, [2.0, 1.0]), (4, [5.0]), (5, [3e38] * 3), (6, [-3e38] * 3)]
    found, fits, _ = whitening.whiten(table(spark, rows))
    got = {r.vec_id: r.whitened for r in found.collect()}
    assert sorted(fits) == [1, 2, 3] and got[4] == [None] and got[2] == got[3]
    assert abs(got[1][0]) == pytest.approx(1) and got[1][1] is None
    assert whitening.whiten(table(spark, ODD))[0].count() == 0


def test_queries_read_the_whole_table(spark, tmp_path):
    rows = made_up_vectors()
    table(spark, rows + ODD).write.parquet(str(tmp_path / "embeddings.parquet"))
    clusters = centroids.vector_clusters(spark, str(tmp_path)).collect()
    assert len(clusters) == len(rows) and clusters[0].inertia == sum(r.distance for r in clusters)
    _, middles = brute_force_clusters(rows, 8, 10)
    for r in clusters:
        assert r.cluster_inertia == sum(o.distance for o in clusters if o.cluster == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[r.cluster])).encode()).hexdigest()
    whitened = whitening.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(whitened) == 16 * len(rows) and {r.component for r in whitened} == set(range(1, 17))
    assert all(r.identity_error < 1e-4 and 0 < r.explained < 1 for r in whitened)
