"""Exact k-nearest neighbours by Euclidean distance, skipping parts that are too far away.

Candidates are grouped around pivots, so that the triangle inequality bounds how near
any of a group can be to a query. Each query first searches the group of its nearest
pivot. The k-th distance found there rules out most other groups; it then searches the
rest. A small table is one group, searched once. Groups and their visitors are cut into blocks of
bounded size, compared by NumPy, so no pair is ever a row and a crowded group is shared out.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citypulse.session import work_dir

BLOCK_ROWS = 4096
GROUP_BLOCKS = 5
MOST_PIVOTS = 4096
VISITOR_BLOCKS = 8
CHUNK_ROWS = 256
#: Distances worked out at once, so that they stay in a core's cache.
CHUNK_CELLS = 1 << 16


def to_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from each point to each pivot: exact differences, no norm expansion."""
    total = np.zeros((len(points), len(pivots)))
    for x, y in zip(points.T, pivots.T):
        apart = x[:, None] - y
        total += np.multiply(apart, apart, out=apart)
    return np.sqrt(total, out=total)


def _slices(size: int, width: int):
    """Parts of ``size`` points whose distances to ``width`` others stay in cache."""
    step = max(1, min(CHUNK_ROWS, CHUNK_CELLS // width))
    return (slice(lo, lo + step) for lo in range(0, size, step))


def _best_in_tile(k: int, exclude_self: bool):
    """Tile reducer: for each query row, its k nearest candidates within ``reach``.

    Distances are computed for chunks of query rows to bound memory. Ties go to the smaller id.
    """
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"qid": pd.Series([], dtype="int64"), "cid": pd.Series([], dtype="int64"),
                              "dist": pd.Series([], dtype="float64")})
        if left.empty or right.empty:
            return empty
        q, c = np.stack(left["qx"]).astype(float), np.stack(right["cx"]).astype(float)
        qid, cid, reach = left["qid"].to_numpy(), right["cid"].to_numpy(), left["reach"].to_numpy(float)
        kk = min(k, len(cid))
        parts = []
        for lo in range(0, len(qid), CHUNK_ROWS):
            hi = min(lo + CHUNK_ROWS, len(qid))
            d = to_pivots(q[lo:hi], c)
            if exclude_self:
                d[qid[lo:hi, None] == cid[None, :]] = np.inf
            most = reach[lo:hi]
            if np.isinf(most).any():
                most = np.minimum(most, np.partition(d, kk - 1, axis=1)[:, kk - 1])
            rows, cols = np.nonzero((d <= most[:, None]) & np.isfinite(d))
            order = np.lexsort((cid[cols], d[rows, cols], rows))
            rows, cols = rows[order], cols[order]
            first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
            rows, cols = rows[first], cols[first]
            parts.append(pd.DataFrame({"qid": qid[lo:hi][rows], "cid": cid[cols], "dist": d[rows, cols]}))
        return pd.concat(parts, ignore_index=True) if parts else empty
    return run


def within_reach(away: np.ndarray, reach: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    """Which groups can hold a candidate within ``reach`` of each query.

    ``away`` has the distances from queries to pivots, ``nearest`` and ``farthest`` those from
    each pivot to the candidates of its group. A small margin covers rounding.
    """
    least = np.maximum(away - farthest, nearest - away)
    return least <= (reach * (1 + 1e-9) + 1e-9 * away.max(axis=1, initial=0))[:, None]


def across(away: np.ndarray, reach: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Which groups lie within ``reach`` across the border to the group of the nearest pivot.

    All points of a group are nearer to its pivot than to any other. ``between`` has the distances
    from the nearest pivot of each query to all pivots.
    """
    least = (away ** 2 - away.min(axis=1, keepdims=True) ** 2) / np.maximum(2 * between, 1e-300)
    margin = 1e-9 * away.max(axis=1, initial=0)[:, None] * (1 + away / np.maximum(between, 1e-300))
    return least <= reach[:, None] * (1 + 1e-9) + margin


def k_nearest(queries: DataFrame, candidates: DataFrame, k: int, *, group_col: str | None = None,
              exclude_self: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(qid, cid, dist, nn_rank) for the k nearest candidates of every query.

    ``queries`` has columns ``qid`` and ``qx`` (array<double>), ``candidates``
    has ``cid`` and ``cx``; both carry ``group_col`` when given, a column with few
    values within which neighbours are sought. Ties in distance go to the smaller
    candidate id. Points with a missing component take no part.
    """
    spark, path = queries.sparkSession, work_dir(queries.sparkSession, "neighbours")
    group = F.coalesce(F.col(group_col).cast("string"), F.lit("")) if group_col else F.lit("")

    def whole(x):
        return F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v))

    def written(rows: DataFrame, name: str) -> DataFrame:
        """Each side is read several times, so it is worked out once."""
        rows.write.parquet(os.path.join(path, name))
        return spark.read.parquet(os.path.join(path, name))

    asked = written(queries.where(whole("qx")).select(
        group.alias("g"), F.col("qid").cast("long").alias("qid"), "qx"), "queries")
    # Of equal points only those with the smallest ids can be among the k nearest.
    equal = F.row_number().over(Window.partitionBy("g", "cx").orderBy("cid"))
    held = written(candidates.where(whole("cx")).select(
        group.alias("g"), F.col("cid").cast("long").alias("cid"), "cx").withColumn("equal", equal).where(
        F.col("equal") <= k + exclude_self).drop("equal"), "points")
    size = held.count()
    wanted = min(MOST_PIVOTS, 2 * size // block_rows) if size > GROUP_BLOCKS * block_rows else 1
    first = held.orderBy(F.xxhash64("cid"), "cid").limit(wanted).select("cx").collect()
    pivots = np.array([r["cx"] for r in first], float)

    def assign(frames):
        for frame in frames:
            if len(frame):
                points, found = np.stack(frame["cx"]).astype(float), []
                for some in _slices(len(frame), len(pivots)):
                    away = to_pivots(points[some], pivots)
                    found.append((away.argmin(axis=1), away.min(axis=1)))
                part, away = map(np.concatenate, zip(*found))
                yield frame.assign(part=part, away=away)

    # Written tables have few files, but each row is compared with all pivots: fixed numbers of partitions share that out.
    spread = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    held = written(held.repartition(spread).mapInPandas(
        assign, "g string, cid long, cx array<double>, part int, away double"), "candidates")
    sizes = held.groupBy("g", "part").agg(F.count("*").alias("n"), F.min("away").alias("nearest"),
                                          F.max("away").alias("farthest")).orderBy("g", "part").toPandas()
    sizes["blocks"] = -(-sizes["n"] // block_rows)
    groups = {g: s.reset_index(drop=True) for g, s in sizes.groupby("g")}

    def visits(home: bool):
        """Rows of (query, part, block): the nearest group that has candidates, or all others within reach."""
        def run(frames):
            for frame in frames:
                for g, own in frame.groupby("g"):
                    if g not in groups:
                        continue
                    parts, points, reach, found = groups[g], np.stack(own["qx"]).astype(float), own["reach"].to_numpy(float), []
                    centres = pivots[parts["part"]]
                    for some in _slices(len(own), len(parts)):
                        away = to_pivots(points[some], centres)
                        nearest = away.argmin(axis=1)
                        chosen = np.arange(len(parts)) == nearest[:, None]
                        if not home:
                            chosen = ~chosen & within_reach(away, reach[some], parts["nearest"].to_numpy(), parts["farthest"].to_numpy())
                            chosen &= across(away, reach[some], to_pivots(centres[nearest], centres))
                        row, part = np.nonzero(chosen)
                        found.append((row + some.start, part))
                    row, part = map(np.concatenate, zip(*found))
                    yield own.iloc[row][["g", "qid", "qx", "reach"]].assign(part=parts["part"].to_numpy()[part])
        return run

    blocks = spark.createDataFrame(sizes[["g", "part", "blocks"]], "g string, part int, blocks int") if len(sizes) else None

    def search(rows: DataFrame, home: bool) -> DataFrame:
        visitors = written(rows.repartition(spread).mapInPandas(
            visits(home), "g string, qid long, qx array<double>, reach double, part int"),
                           "visits_home" if home else "visits")
        turns = F.ceil(F.count("*") / F.lit(VISITOR_BLOCKS * block_rows)).cast("int").alias("turns")
        tiles = F.broadcast(visitors.groupBy("g", "part").agg(turns).join(blocks, ["g", "part"]))
        left = visitors.join(tiles, ["g", "part"]).select(
            "g", "qid", "qx", "reach", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
            F.pmod(F.xxhash64("qid"), "turns").cast("int").alias("turn"))
        right = held.join(tiles, ["g", "part"]).select(
            "g", "cid", "cx", "part", F.pmod(F.xxhash64("cid"), "blocks").cast("int").alias("block"),
            F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
        keys = ["g", "part", "block", "turn"]
        # Fixed numbers of partitions: tiles are small to move but long to compare, so they must not be joined into one task.
        left, right = (side.repartition(spread, *keys) for side in (left, right))
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            _best_in_tile(k, exclude_self), "qid long, cid long, dist double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("qid").orderBy("dist", "cid")
        return found.withColumn("nn_rank", F.row_number().over(order)).where(F.col("nn_rank") <= k)

    if not len(sizes):
        return spark.createDataFrame([], "qid long, cid long, dist double, nn_rank int")
    asked = asked.withColumn("reach", F.lit(float("inf")))
    if len(pivots) == 1:
        return best(search(asked, home=True))
    near = written(best(search(asked, home=True)), "home")
    reach = near.where(F.col("nn_rank") == k).select("qid", F.col("dist").alias("reach"))
    rest = asked.drop("reach").join(reach, "qid", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    return best(near.drop("nn_rank").unionByName(search(rest, home=False)))
