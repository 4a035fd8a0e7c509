from hashlib import sha256

import numpy as np
import pytest

from auditlake.llm import clusters


def plain_clusters(ids, points, k=8, rounds=10):
    """Every distance in every round."""
    order = sorted(range(len(ids)), key=lambda i: sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = points[order[:k]]
    for number in range(rounds + 1):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if number < rounds:
            centroids = np.array([points[nearest == c].sum(axis=0) // max((nearest == c).sum(), 1) if (nearest == c).any()
                                  else centroid for c, centroid in enumerate(centroids)])
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("spread, n", [(0.01, 900), (1.0, 900), (300.0, 5)])
def test_clusters_equal_those_of_all_distances(spark, spread, n):
    draw = np.random.default_rng(11)
    vectors = (draw.normal(size=(n, 64)) * spread + draw.integers(0, 4, (n, 1))).astype(np.float32)
    vectors[n // 2 :] = vectors[n // 2]  # one very common vector: ties and empty clusters
    rows = [(i * 7, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(3)
    found = clusters.cluster(df).toPandas().sort_values("vec_id")
    points = np.floor(1024 * vectors.astype(float)).astype(int)
    nearest, distances, centroids = plain_clusters([i * 7 for i in range(n)], points)
    assert found["cluster"].tolist() == nearest.tolist()
    assert found["distance"].tolist() == distances.tolist()
    assert set(found["inertia"]) == {distances.sum()}
    assert found["cluster_inertia"].tolist() == [distances[nearest == c].sum() for c in nearest]
    assert found["centroid_sha256"].tolist() == [sha256(",".join(map(str, centroids[c])).encode()).hexdigest() for c in nearest]


def test_few_distances_are_taken_once_centroids_settle():
    draw = np.random.default_rng(5)
    points = clusters.scaled(draw.normal(size=(2000, 64)) * 0.05 + draw.integers(0, 8, (2000, 1)))
    history = points[:8][None]
    bounds = clusters.Bounds.unknown(len(points), 8)
    taken = []
    for number in range(8):
        bounds.update(points, history)
        taken.append(int((bounds.seen == number).sum()))
        means = [points[bounds.nearest == c].sum(axis=0) // max(1, (bounds.nearest == c).sum()) for c in range(8)]
        history = np.concatenate([history, np.array(means)[None]])
    assert taken[0] == 16_000 and taken[-1] < 4_000


def test_odd_vectors_take_no_part(spark):
    good, nan, inf = [0.5] * 64, float("nan"), float("inf")
    rows = [(1, good), (2, None), (3, []), (4, good[:63]), (5, [nan] + good[1:]), (6, [-inf] + good[1:]), (7, [None] + good[1:]),
            (None, good), (8, good), (8, good), (9, [1e30] + good[1:])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(row["vec_id"] for row in clusters.cluster(df).collect()) == [1, 8, 8, 9]
    assert clusters.cluster(df.limit(0)).count() == 0
