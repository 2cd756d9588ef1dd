"""Streaming sources and replay-safe micro-batch sinks."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.session import is_file, path_exists


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream with a declared schema.

    ``path`` is a landing folder, or a single file, in which case its folder
    is watched for files of that name only.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.load(path)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising a failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keyed_batch_writer(sink: str, keys: Sequence[str], prune_col: str,
                       transform: Callable[[DataFrame], DataFrame],
                       finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each key at most once across batches and replays.

    ``transform`` gives the rows of a batch their ``prune_col``. They are kept until the batch is
    written, so that ``finish`` may read them several times, as a join does. The rows it returns are deduplicated on ``keys``, rows whose key is already
    in the sink from an earlier batch are dropped (only sink partitions with
    the batch's ``prune_col`` values are read), and the rest overwrite the
    sink partitions ``(prune_col, batch_id)`` of this batch, so a replayed
    batch rewrites the same files instead of adding rows. A batch may be empty: the
    sink is read by its declared schema, not by what the first files hold.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = transform(batch).persist()
        spark = batch.sparkSession
        # Distinct partition values of one micro-batch (dates), a short list. Only this reads the batch itself.
        values = [r[0] for r in kept.select(prune_col).distinct().collect()]
        rows = finish(kept).dropDuplicates(list(keys)).withColumn("batch_id", F.lit(batch_id))
        if values and path_exists(spark, sink):
            seen = spark.read.schema(rows.schema).parquet(sink).where(
                F.col(prune_col).isin(values) & (F.col("batch_id") != batch_id)).select(*keys)
            rows = rows.join(seen, list(keys), "left_anti")
        # Brought together by partition value, so that not every task writes a file for every value.
        (rows.hint("rebalance", F.col(prune_col)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(prune_col, "batch_id").parquet(sink))
        kept.unpersist()
    return write
