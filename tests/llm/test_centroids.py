"""Clusters against the same rounds in plain whole-number arithmetic."""

from __future__ import annotations

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from orderclean.llm.centroids import Simplex, cluster, embedding_clusters, nearest


def plain_clusters(rows: list[tuple], k: int = 8, rounds: int = 10) -> list[tuple]:
    """Every row of the registered job, from distances between all vectors and all centroids."""
    kept = [(i, [floor(1024 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda v: min((gap(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in kept:
            groups.setdefault(closest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    placed = [(i, *closest(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, c, d in placed if c == n) for n in range(len(centroids))]
    return [(i, c, d, inertia[c], sum(inertia), sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in placed]


def clustered(spark, folder, rows: list[tuple]) -> list[tuple]:
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    found = embedding_clusters(spark, str(folder))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return sorted(map(tuple, found.collect()))


def test_odd_vectors_equal_plain_arithmetic(spark, tmp_path):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(5, 64))
    rows = [(i, (centres[i % 5] + draw.normal(scale=0.4, size=64)).astype(np.float32).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)] + [(2000, [0.0] * 64), (2001, [-0.0] * 64), (2002, [-1e-30] * 64)]
    rows += [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [1.0] * 65), (3004, [None] + [1.0] * 63), (3005, [nan] + [1.0] * 63), (3006, [inf] + [1.0] * 63)]
    assert clustered(spark, tmp_path, rows) == sorted(plain_clusters(rows))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5] * 64)], [(i, [0.25] * 64) for i in range(20)]])
def test_few_or_equal_vectors(spark, tmp_path, rows):
    assert clustered(spark, tmp_path, rows) == sorted(plain_clusters(rows))


def test_repeated_and_missing_ids_and_other_columns(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (4, [0.0, 3.0], 3), (4, [0.0, 3.0], 3)]
    found, centroids = cluster(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int"), k=2, dimensions=2)
    # Both first centroids are the repeated row; the first one then takes the other vectors.
    assert centroids.tolist() == [[1024, 0], [0, 3072]]
    assert sorted(str(r["vec_id"]) for r in found.collect()) == ["4", "4", "4", "None"]


def test_bounds_enclose_distances_and_lose_no_centroid():
    draw = np.random.default_rng(1)
    for spread in (1, 50, 1000):
        points = draw.integers(-spread, spread + 1, size=(400, 16))
        centroids = draw.integers(-spread, spread + 1, size=(20, 16))
        simplex = Simplex.of(centroids)
        a, c = simplex.apexes(points), simplex.apexes(centroids)
        exact = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        lower = ((a[:, None] - c[None]) ** 2).sum(axis=2)
        assert (lower <= exact + 1e-6 * (1 + exact)).all()
        assert (lower + 4 * a[:, None, -1] * c[None, :, -1] >= exact - 1e-6 * (1 + exact)).all()
        number, distance = nearest(points, a, centroids, c)
        assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
