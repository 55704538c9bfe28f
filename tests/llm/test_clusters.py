"""Clusters against plain integer arithmetic."""

import hashlib
import math

import numpy as np
import pytest

from paysift.llm.clusters import bit_planes, cluster_vectors, column_sums, dot_products

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance int"


def test_bit_planes_give_exact_products_and_sums():
    draw = np.random.default_rng(2)
    a, b = draw.integers(-4096, 4096, (50, 70)), draw.integers(-4096, 4096, (7, 70))
    planes = bit_planes(a, 13)
    assert (dot_products(planes, bit_planes(b, 13)) == a @ b.T).all()
    assert (column_sums(planes)[:70] == a.sum(0)).all()


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(col) // len(m) for col in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(v)[::-1] for i, v in kept}, centroids


@pytest.mark.parametrize("seed", [0, 1])
def test_matches_plain_arithmetic(spark, seed):
    draw = np.random.default_rng(seed)
    good = [(i, (draw.normal(size=64) * (5 if i % 9 == 0 else 0.2) + i % 3).tolist()) for i in range(150)]
    good += [(1000 + i, good[3][1]) for i in range(40)]  # copies and so ties
    good += [good[5]]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] * 64, [1e30] * 64]
    rows = good + [(2000 + i, v) for i, v in enumerate(odd)]
    got = cluster_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(6)).collect()
    expected, centroids = plain_clusters(good, 8, 10)
    assert len(got) == len(good)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == expected
    total = sum(expected[i][1] for i, _ in good)
    for r in got:
        assert r.inertia == total
        assert r.cluster_inertia == sum(expected[i][1] for i, _ in good if expected[i][0] == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    got = cluster_vectors(spark.createDataFrame([(None, [0.5] * 64, "x", 1), (4, [-0.5] * 64, "x", 1)], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.distance, r.inertia) for r in got) == [(0, 0, 0), (4, 0, 0)]
