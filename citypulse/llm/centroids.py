"""Centroid clustering over compressed vectors (a vector-approximation file)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.session import work_dir


class Cells:
    """A grid over integer vectors: each component becomes the number of a cell, in ``bits`` bits.

    ``edges`` holds the lowest value of every cell but the first, for each dimension.
    """

    def __init__(self, lowest: np.ndarray, highest: np.ndarray, edges: np.ndarray, bits: int):
        self.edges, self.bits = edges, bits
        self.low = np.concatenate([lowest[:, None], edges], axis=1)
        self.high = np.concatenate([edges - 1, highest[:, None]], axis=1)

    def compress(self, vectors: np.ndarray) -> list[bytes]:
        cells = np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, vectors.T)], axis=1)
        bits = np.unpackbits(cells.astype(np.uint8)[:, :, None], axis=2)[:, :, 8 - self.bits:]
        return [row.tobytes() for row in np.packbits(bits.reshape(len(vectors), -1), axis=1)]

    def expand(self, packed: list[bytes]) -> np.ndarray:
        """The cell numbers of compressed vectors, one row for each dimension."""
        dimensions = len(self.edges)
        data = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        bits = np.unpackbits(data, axis=1, count=dimensions * self.bits).reshape(len(packed), dimensions, self.bits)
        return np.packbits(bits, axis=2).T[0] >> 8 - self.bits


class Centroids:
    """Centroids with tables of the least and most that each cell adds to a squared distance.

    What is equal for all centroids, the distance from their common centre, is left out:
    it would only widen the intervals.
    """

    def __init__(self, cells: Cells, points: np.ndarray):
        self.cells, self.points = cells, points
        centre = points.sum(axis=0) // len(points)
        offset = points - centre
        self.square = (offset ** 2).sum(axis=1)
        low, high = (-2 * (edge - centre[:, None])[:, :, None] * offset.T[:, None, :] for edge in (cells.low, cells.high))
        self.least, self.most = np.minimum(low, high), np.maximum(low, high)

    def options(self, packed: list[bytes]) -> np.ndarray:
        """For each compressed vector, which centroids can be the nearest: their intervals overlap the best one."""
        least = np.tile(self.square, (len(packed), 1))
        most = least.copy()
        for cell, low, high in zip(self.cells.expand(packed), self.least, self.most):
            least += low[cell]
            most += high[cell]
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, packed: list[bytes], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid and exact squared distance, measured only where intervals overlap."""
        distance = np.full((len(vectors), len(self.points)), np.iinfo(np.int64).max)
        row, option = np.nonzero(self.options(packed))
        distance[row, option] = ((vectors[row] - self.points[option]) ** 2).sum(axis=1)
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(vectors)), best]


def _batches(frames: Iterator[pd.DataFrame], size: int = 1000) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), size):
            yield frame.iloc[start:start + size]


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and floor(scale * component) of all vectors with ``dimensions`` finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter((F.size("embedding") == dimensions) & ~bad).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 40, rounds: int = 5,
                    dimensions: int = 64, scale: int = 256, seed: int = 2,
                    bits: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, embedding) around ``clusters`` centroids, in exact integer arithmetic.

    Components become integers, ``floor(scale * component)``. The centroids start as the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each round assigns every
    vector to its nearest centroid (ties: the smaller number) and moves each centroid to
    the rounded-down mean of its vectors; one without any stays. Then all are assigned once more.

    Vectors are read in full in the first and last pass. The rounds between read
    cells of ``bits`` bits for each component, and fetch only those vectors that may have
    changed: their distance intervals overlap, or lead to another centroid than before.
    Tasks add up what such changes mean for the centroids' sums.

    Returns a table of vec_id, cluster and squared distance, and the final centroids. Left
    out are vectors that are null, of another length, or hold null or infinite components.
    Repeated rows each count. Scaled components must be below 2 ** 28, else it is an error.
    Without vectors, the table is empty.
    """
    path, kind = work_dir(spark, "centroids"), vectors.schema["vec_id"].dataType.simpleString()
    integer_vectors(vectors, dimensions, scale).select(
        F.monotonically_increasing_id().alias("key"), "vec_id", "vector").write.parquet(f"{path}/vectors")
    full = spark.read.parquet(f"{path}/vectors")

    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    grid = full.select(F.posexplode("vector").alias("dimension", "value")).groupBy("dimension").agg(
        F.min("value"), F.max("value"), F.percentile_approx("value", share, 1000)).orderBy("dimension").toPandas()
    if not len(grid):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), np.zeros((0, dimensions), np.int64)
    lowest, highest = (grid.iloc[:, i].to_numpy(np.int64) for i in (1, 2))
    if max(-lowest.min(), highest.max()) >= 1 << 28:
        raise ValueError("components are too large for exact distances")
    cells = Cells(lowest, highest, np.stack(grid.iloc[:, 3]).astype(np.int64), bits)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = full.orderBy(order, "vector").select("vector").limit(clusters).collect()
    points = np.array([r["vector"] for r in first], np.int64)
    sums, counts = np.zeros_like(points), np.zeros(len(points), np.int64)

    def assign(rows: DataFrame, centroids: Centroids) -> DataFrame:
        """New clusters of fetched vectors; then, one row for each cluster, how its sum and size change."""
        def run(frames):
            change = np.zeros((len(centroids.points), dimensions + 1), np.int64)
            for frame in _batches(frames):
                vector, before = np.stack(frame["vector"]).astype(np.int64), frame["cluster"].to_numpy()
                packed = list(frame["cells"]) if "cells" in frame else cells.compress(vector)
                cluster, _ = centroids.nearest(packed, vector)
                one = np.concatenate([vector, np.ones((len(vector), 1), np.int64)], axis=1)
                moved = cluster != before
                np.add.at(change, cluster[moved], one[moved])
                np.subtract.at(change, before[moved & (before >= 0)], one[moved & (before >= 0)])
                yield pd.DataFrame({"key": frame["key"], "cells": packed, "cluster": cluster, "change": None})
            yield pd.DataFrame({"key": None, "cells": None, "cluster": range(len(change)), "change": list(change)})

        return rows.mapInPandas(run, "key long, cells binary, cluster int, change array<long>")

    def unchanged(state: DataFrame, centroids: Centroids) -> DataFrame:
        """Adds whether the cells alone show that a vector stays in its cluster."""
        def run(frames):
            for frame in _batches(frames):
                options, before = centroids.options(list(frame["cells"])), frame["cluster"].to_numpy()
                yield frame.assign(stays=(options.sum(axis=1) == 1) & options[np.arange(len(before)), before])

        return state.mapInPandas(run, "key long, cells binary, cluster int, stays boolean")

    for turn in range(rounds):
        centroids = Centroids(cells, points)
        if turn:
            known = unchanged(state, centroids)
            fetched = assign(known.filter("not stays").drop("stays").join(full.select("key", "vector"), "key"), centroids)
            found = fetched.unionByName(known.filter("stays").drop("stays"), allowMissingColumns=True)
        else:
            found = assign(full.select("key", "vector", F.lit(-1).alias("cluster")), centroids)
        found.write.parquet(f"{path}/{turn}")
        written = spark.read.parquet(f"{path}/{turn}")
        state = written.filter("key is not null").select("key", "cells", "cluster")
        total = written.filter("key is null").groupBy("cluster").agg(
            *[F.sum(F.col("change")[i]) for i in range(dimensions + 1)]).toPandas().to_numpy(np.int64)
        sums[total[:, 0]] += total[:, 1:-1]
        counts[total[:, 0]] += total[:, -1]
        points = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], points)

    final = Centroids(cells, points)

    def measure(frames):
        for frame in _batches(frames):
            vector = np.stack(frame["vector"]).astype(np.int64)
            cluster, distance = final.nearest(cells.compress(vector), vector)
            yield pd.DataFrame({"vec_id": frame["vec_id"], "cluster": cluster, "distance": distance})

    full.select("vec_id", "vector").mapInPandas(
        measure, f"vec_id {kind}, cluster int, distance long").write.parquet(f"{path}/clusters")
    return spark.read.parquet(f"{path}/clusters"), points
