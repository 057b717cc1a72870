"""Clustering against a plain computation in Python integers."""

import hashlib
import math
import random

import numpy as np

from threadscope.llm.clustering import cluster_vectors, distances, embedding_clusters


def plain(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    for turn in range(rounds + 1):
        near = []
        for _, v in kept:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            near.append((far.index(min(far)), min(far)))
        if turn == rounds:
            return {i: (c, d) for (i, _), (c, d) in zip(kept, near)}, centroids
        for c in range(len(centroids)):
            mine = [v for (_, v), (n, _) in zip(kept, near) if n == c]
            centroids[c] = [sum(x) // len(mine) for x in zip(*mine)] if mine else centroids[c]


def made_up(n):
    rnd = random.Random(3)
    rows = [(i, [rnd.gauss(i % 5, 1) for _ in range(64)]) for i in range(n)]
    rows += [(n + i, rows[i % 3][1]) for i in range(30)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [1.0] * 63 + [None], [1.0] * 63 + [math.nan], [math.inf] + [1.0] * 63, [0.0] * 64, [-0.001] * 64]
    return rows + [(1000 + i, v) for i, v in enumerate(odd)]


def test_equals_plain_integers(spark, scratch_dir):
    rows = made_up(250)
    table = spark.createDataFrame([(i, v, 3) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    expected, centroids = plain(rows)
    got, found = cluster_vectors(table)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == expected
    assert found.tolist() == centroids and len(expected) == 282
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    for r in embedding_clusters(spark, scratch_dir).collect():
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_repeated_or_no_vectors(spark):
    one = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [2.0] * 64), (4, [1e30] * 64)]
    table = spark.createDataFrame(one, "vec_id long, embedding array<float>")
    got, centroids = cluster_vectors(table)
    assert sorted((r.vec_id is None, r.distance) for r in got.collect()) == [(False, 0), (False, 0), (True, 0)] and len(centroids) == 3
    assert cluster_vectors(table.where("vec_id = 4"))[0].count() == 0


def test_tables_give_squared_distances():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-900, 900, (50, 7)), rng.integers(-900, 900, (4, 7))
    assert (distances(a, b) == ((a[:, None] - b) ** 2).sum(axis=2)).all()
