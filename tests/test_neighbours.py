import numpy as np
import pytest

from citypulse.operators.neighbours import across, k_nearest, to_pivots, within_reach


@pytest.mark.parametrize("k,block_rows", [(3, 4096), (40, 20)])
def test_neighbours_equal_brute_force(spark, k, block_rows):
    rng = np.random.default_rng(k)
    places = np.round(rng.normal(size=(9, 3)) * 50)[rng.integers(0, 9, 500)] + np.round(rng.normal(size=(500, 3)), 1)
    places[::7] = places[0]  # many equal points
    group = ["a" if i % 5 else "b" for i in range(500)]
    rows = [(i, p.tolist(), g) for i, (p, g) in enumerate(zip(places, group))]
    held = spark.createDataFrame([*rows, (900, None, "a"), (901, [1.0, None, 2.0], "a")], "cid long, cx array<double>, g string")
    asked = spark.createDataFrame([*rows[:200], (950, [0.0, 0.0, 0.0], "none here"), (951, None, "a")],
                                  "qid long, qx array<double>, g string")
    found = k_nearest(asked, held, k, group_col="g", exclude_self=True, block_rows=block_rows).collect()
    expected = []
    for q in range(200):
        distance = np.sqrt(((places - places[q]) ** 2).sum(axis=1)).tolist()
        near = sorted((d, c) for c, d in enumerate(distance) if c != q and group[c] == group[q])[:k]
        expected += [(q, c, rank) for rank, (_, c) in enumerate(near, 1)]
    assert sorted((r["qid"], r["cid"], r["nn_rank"]) for r in found) == sorted(expected)


def test_most_groups_are_out_of_reach():
    rng = np.random.default_rng(1)
    points = rng.uniform(0, 1000, (20_000, 2))
    pivots, queries = points[:140], points[-300:]
    home = to_pivots(points, pivots)
    part, away = home.argmin(axis=1), home.min(axis=1)
    nearest, farthest = (np.array([f(away[part == p]) for p in range(140)]) for f in (np.min, np.max))
    distance = to_pivots(queries, points)
    third = np.sort(distance, axis=1)[:, 2]
    visited = within_reach(to_pivots(queries, pivots), third, nearest, farthest)
    assert all(visited[q, part[distance[q] <= third[q]]].all() for q in range(300))
    compared = (visited * np.bincount(part, minlength=140)).sum() / distance.size
    assert compared < 0.05


def test_no_candidates(spark):
    asked = spark.createDataFrame([(1, [0.0])], "qid long, qx array<double>")
    assert k_nearest(asked, spark.createDataFrame([], "cid long, cx array<double>"), 3).count() == 0


def test_many_queries_do_not_multiply_the_candidates(spark, monkeypatch):
    """Candidates are copied for blocks of their own visitors, not for blocks of all queries."""
    from citypulse.operators import neighbours
    rng, compared = np.random.default_rng(3), spark.sparkContext.accumulator(0)
    plain = neighbours._best_in_tile

    def counted(k, exclude_self):
        run = plain(k, exclude_self)

        def count(left, right):
            compared.add(len(right))
            return run(left, right)
        return count

    monkeypatch.setattr(neighbours, "_best_in_tile", counted)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(rng.uniform(0, 100, (3000, 2)))], "cid long, cx array<double>")
    found = k_nearest(rows.toDF("qid", "qx"), rows, 2, exclude_self=True, block_rows=100)
    assert found.count() == 6000
    assert compared.value < 4 * 3000


def test_borders_between_groups_keep_every_neighbour():
    rng = np.random.default_rng(8)
    points, queries = rng.uniform(0, 1000, (5000, 3)), rng.uniform(0, 1000, (200, 3))
    pivots = points[:60]
    part, away, distance = to_pivots(points, pivots).argmin(axis=1), to_pivots(queries, pivots), to_pivots(queries, points)
    third = np.sort(distance, axis=1)[:, 2]
    visited = across(away, third, to_pivots(pivots[away.argmin(axis=1)], pivots))
    assert all(visited[q, part[distance[q] <= third[q]]].all() for q in range(200))
    assert visited.mean() < 0.2


def test_every_core_compares_points_with_pivots(spark, monkeypatch, tmp_path):
    """Written tables have few files; the long comparisons must not be left to as few tasks."""
    from citypulse.operators import neighbours
    monkeypatch.setattr(neighbours, "work_dir", lambda _, name: str(tmp_path / name))
    rng = np.random.default_rng(4)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(rng.uniform(0, 100, (2000, 2)))], "cid long, cx array<double>")
    assert k_nearest(rows.toDF("qid", "qx"), rows, 2, exclude_self=True, block_rows=100).count() == 4000
    for name in ("candidates", "visits_home", "visits"):
        assert len(list((tmp_path / "neighbours" / name).glob("part-*"))) >= 4 * spark.sparkContext.defaultParallelism
