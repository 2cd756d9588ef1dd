import hashlib
import math

import numpy as np
import pytest

from citypulse.llm.centroids import Cells, Centroids, cluster_vectors
from citypulse.llm.queries import vector_clusters


def cluster_plainly(rows, clusters, rounds, dimensions, scale=256):
    """The same clustering with every distance computed."""
    kept = [(i, v) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), [math.floor(scale * x) for x in r[1]]))
    vectors = np.array([[math.floor(scale * x) for x in v] for _, v in kept])
    points = vectors[:clusters]
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
        own = distance.argmin(axis=1)
        if turn < rounds:
            points = np.stack([vectors[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else points[c]
                               for c in range(len(points))])
    return sorted(zip((i for i, _ in kept), own.tolist(), distance.min(axis=1).tolist())), points


def test_intervals_hold_the_nearest_centroid_and_exclude_others():
    rng = np.random.default_rng(4)
    centres = rng.integers(-200, 200, (12, 16))
    vectors = np.concatenate([c + rng.integers(-30, 30, (100, 16)) for c in centres])
    edges = np.quantile(vectors, np.arange(1, 32) / 32, axis=0).astype(np.int64).T
    cells = Cells(vectors.min(axis=0), vectors.max(axis=0), edges, bits=5)
    packed = cells.compress(vectors)
    assert {len(p) for p in packed} == {10}
    expanded = cells.expand(packed)
    for d in range(16):
        assert (cells.low[d][expanded[d]] <= vectors[:, d]).all() and (vectors[:, d] <= cells.high[d][expanded[d]]).all()
    options = Centroids(cells, centres).options(packed)
    nearest = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert options[np.arange(len(vectors)), nearest].all()
    assert (options.sum(axis=1) == 1).mean() > 0.95


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_clusters_equal_plain_computation(spark, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=5)).tolist()) for i in range(400)]
    rows += [rows[3], rows[3], (900, rows[5][1]), (901, None), (902, [1.0] * 4), (903, [1.0, None, 0.0, 0.0, 0.0]),
             (904, [math.nan] * 5), (905, [math.inf] * 5), (906, []), (907, [0.0] * 5), (908, [0.0] * 5)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "vec_id long, embedding array<double>, cluster int, key string")
    found, points = cluster_vectors(spark, table, clusters=9, rounds=4, dimensions=5)
    expected, centroids = cluster_plainly(rows, 9, 4, 5)
    assert sorted(map(tuple, found.collect())) == expected
    assert (points == centroids).all()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark, spark.createDataFrame([], schema), dimensions=2)[0].count() == 0
    found, points = cluster_vectors(spark, spark.createDataFrame([(1, [0.5, 0.5]), (2, [-0.5, 0.0])], schema), dimensions=2)
    assert len(points) == 2 and [r["distance"] for r in found.collect()] == [0, 0]


def test_summary_of_a_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected, points = cluster_plainly([(r[0], r[1]) for r in table], 40, 5, 64)
    total = {}
    for _, cluster, distance in expected:
        total[cluster] = total.get(cluster, 0) + distance
    digests = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points.tolist()]
    assert sorted(map(tuple, vector_clusters(spark, odd_dir).collect())) == [
        (i, c, d, total[c], sum(total.values()), digests[c]) for i, c, d in expected]
