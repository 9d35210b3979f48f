"""Clusters of vectors against a plain version that compares everything."""

import hashlib
import math

import numpy as np
import pytest

from adrecon.llm import centroids

SCHEMA = "vec_id long, embedding array<float>"


def plain_clusters(rows, clusters, rounds, size, seed):
    kept = []
    for key, vector in rows:
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((key, [math.floor(1024 * float(np.float32(x))) for x in vector]))
    draws = sorted(kept, key=lambda row: hashlib.sha256("{0}:{1}".format(seed, row[0]).encode()).hexdigest())
    middles = [vector for _, vector in draws[:clusters]]

    def nearest(vector):
        distances = [sum((a - b) ** 2 for a, b in zip(vector, middle)) for middle in middles]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        groups = {}
        for _, vector in kept:
            groups.setdefault(nearest(vector)[0], []).append(vector)
        middles = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else m for i, m in enumerate(middles)]
    found = [(key, *nearest(vector)) for key, vector in kept]
    digests = [hashlib.sha256(",".join(map(str, middle)).encode()).hexdigest() for middle in middles]
    return sorted(
        (key, i, distance, sum(d for _, j, d in found if i == j), sum(d for _, _, d in found), digests[i]) for key, i, distance in found
    )


@pytest.mark.parametrize("mostly_sure", [0.3, 1.0, 0.0])
def test_equals_plain_version(spark, monkeypatch, mostly_sure):
    monkeypatch.setattr(centroids, "MOSTLY_SURE", mostly_sure)
    rng = np.random.default_rng(7)
    middles = rng.normal(0, 1, (6, 4))
    rows = [(i, (middles[i % 6] + rng.normal(0, 0.4, 4)).tolist()) for i in range(500)]
    rows += [(500, None), (501, [1.0] * 3), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("inf")] * 4)]
    rows += [(505, [0.0] * 4), (506, [])] + rows[:20]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=5, rounds=8, size=4, seed=3)
    assert sorted(tuple(row) for row in found.collect()) == plain_clusters(rows, 5, 8, 4, 3)


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0, 2.0])]
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=8, rounds=3, size=2)
    assert sorted(tuple(row) for row in found.collect()) == plain_clusters(rows, 8, 3, 2, 0)
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA), clusters=8, rounds=3, size=2).count() == 0


def test_sure_vectors_keep_their_centroid():
    rng = np.random.default_rng(1)
    for _ in range(50):
        old = rng.normal(0, 10, (5, 3))
        new = old + rng.normal(0, 2, (5, 3))
        points = rng.normal(0, 12, (400, 3))
        before = np.linalg.norm(points[:, None] - old, axis=2)
        cluster = before.argmin(axis=1)
        ranked = np.sort(before, axis=1)
        radii = np.array([before[cluster == i, i].max(initial=0) for i in range(5)])
        sure = ranked[:, 1] - ranked[:, 0] > centroids.doubtful_margins(old, new, radii)[cluster]
        after = np.linalg.norm(points[:, None] - new, axis=2).argmin(axis=1)
        assert (after[sure] == cluster[sure]).all()
