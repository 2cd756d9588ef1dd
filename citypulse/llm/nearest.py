"""Approximate nearest neighbours by cross-polytope hashing, with exact reranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citypulse.session import work_dir


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: random signs, then a fast Hadamard transform, three times over."""
    out = np.zeros((len(vectors), signs.shape[1]))
    out[:, :vectors.shape[1]] = vectors
    for flip in signs:
        out, width = out * flip, 1
        while width < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            out, width = out.reshape(len(vectors), -1), width * 2
    return out


def axes(vectors: np.ndarray, tables: int, probes: int, seed: int = 0) -> np.ndarray:
    """The ``probes`` signed axes nearest to each vector in each rotated table, as bucket numbers."""
    dimension = vectors.shape[1]
    size = 1 << max(dimension - 1, 0).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, size))
    found = []
    for table, flips in enumerate(signs):
        turned = rotate(vectors, flips)
        nearest = np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]
        found.append(nearest + table * 2 * size)
    return np.concatenate(found, axis=1)


def closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k rows nearest to each query by Euclidean distance, ties to the smaller vec_id."""
    ids, found = rows["vec_id"].to_numpy(), []
    if len(rows) and len(queries):
        vectors = np.stack(rows["embedding"]).astype(float)
        for query, vector in zip(queries["query_id"], queries["target"]):
            distance = np.sqrt(((vectors - vector.astype(float)) ** 2).sum(axis=1))
            distance[ids == query] = np.inf
            near = distance <= np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1]
            at = np.flatnonzero(near & np.isfinite(distance))
            at = at[np.lexsort((ids[at], distance[at]))[:k]]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": distance[at]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def usable(embedding: Column) -> Column:
    """Whether a vector has only finite components, and not all of them zero."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10,
                    tables: int = 8, probes: int = 16, strip: int = 20_000) -> DataFrame:
    """The k vectors of ``vectors`` nearest to each of ``queries`` (both vec_id, embedding).

    Every vector lies in one bucket per table: its nearest signed axis after a
    pseudo-random rotation. A query looks into the buckets of its ``probes`` nearest
    axes and ranks what they hold by exact distance. Buckets are split into strips
    of about ``strip`` vectors, so a crowded one is shared out. Queries that gather
    fewer than k candidates are compared with all vectors instead.

    Returns query_id, rank (from 1), vec_id and score (the Euclidean distance in
    double precision), ties to the smaller vec_id. A query is never its own
    neighbour. Vectors that are null, zero or not finite take no part, nor do those
    of another length than most. Repeated rows with one vec_id count once.
    """
    good = vectors.filter(usable(F.col("embedding"))).select("vec_id", "embedding")
    lengths = good.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 1
    good = good.filter(F.size("embedding") == length)
    asked = queries.filter(usable(F.col("embedding"))).select("vec_id", "embedding").filter(
        F.size("embedding") == length).dropDuplicates(["vec_id"])
    kind = good.schema["vec_id"].dataType.simpleString()
    row = f"vec_id {kind}, embedding {good.schema['embedding'].dataType.simpleString()}"

    def buckets(rows: DataFrame, count: int) -> DataFrame:
        def assign(frames):
            for frame in frames:
                if len(frame):
                    units = np.stack(frame["embedding"]).astype(float)
                    units /= np.abs(units).max(axis=1, keepdims=True)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    yield frame.assign(buckets=list(axes(units, tables, count)))

        return rows.mapInPandas(assign, f"{row}, buckets array<int>").select(
            "vec_id", "embedding", F.explode("buckets").alias("bucket"))

    def rank(asked: DataFrame, held: DataFrame) -> DataFrame:
        """Exact ranks within each bucket, strip by strip."""
        sizes = held.groupBy("bucket").count().withColumn("strips", F.ceil(F.col("count") / strip).cast("int"))
        sizes = F.broadcast(sizes.select("bucket", "strips"))  # at most two rows per dimension and table
        left = asked.join(sizes, "bucket").select(
            F.col("vec_id").alias("query_id"), F.col("embedding").alias("target"), F.col("bucket").alias("place"),
            F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("part"))
        right = held.join(sizes, "bucket").select("vec_id", "embedding", "bucket", F.pmod(
            F.hash("vec_id"), "strips").alias("strip"))
        return left.groupBy("place", "part").cogroup(right.groupBy("bucket", "strip")).applyInPandas(
            lambda q, v: closest(q, v, k), f"query_id {kind}, vec_id {kind}, score double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))

    path = work_dir(spark, "nearest")
    best(rank(buckets(asked, probes), buckets(good, 1))).write.parquet(path)
    first = spark.read.parquet(path)
    full = first.groupBy("query_id").count().filter(F.col("count") >= k)
    short = asked.join(full, asked["vec_id"] == full["query_id"], "left_anti")
    everything = F.lit(0).alias("bucket")
    rest = best(rank(short.select("*", everything), good.select("*", everything)))
    whole = first.join(full.select("query_id"), "query_id", "left_semi")
    return whole.union(rest).select("query_id", "rank", "vec_id", "score")
