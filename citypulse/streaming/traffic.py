"""Live congestion context: enrich each landed road-speed snapshot and publish it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.plans import traffic
from citypulse.session import path_exists

STREAM_COLUMNS = ["link_id", "polled_at", "road_name", "speed_band", "incident_message", "gantry_road"]


def stream_congestion(spark: SparkSession, stream: DataFrame, incidents_path: str, places_path: str,
                      table: str, feed: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Run ``congestion_context`` on every micro-batch of snapshots; write a table and a JSON feed.

    Both outputs are partitioned by (snapshot date, batch id) and a batch
    overwrites only its own partitions, so a replayed batch after a restart
    rewrites the same rows. Rows already published by an earlier batch (same
    link and snapshot) are skipped.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ctx = traffic.congestion_context(batch, spark.read.parquet(incidents_path),
                                         spark.read.parquet(places_path))
        ctx = ctx.withColumn("snapshot_date", F.to_date("polled_at")).withColumn(
            "batch_id", F.lit(batch_id))
        # Distinct snapshot dates of one micro-batch, a short list.
        dates = [r[0] for r in ctx.select("snapshot_date").distinct().collect()]
        if dates and path_exists(spark, table):
            seen = spark.read.schema(ctx.schema).parquet(table).where(
                F.col("snapshot_date").isin(dates) & (F.col("batch_id") != batch_id)).select(
                "link_id", "polled_at")
            ctx = ctx.join(seen, ["link_id", "polled_at"], "left_anti")
        ctx = ctx.persist()
        (ctx.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date", "batch_id").parquet(table))
        record = F.to_json(F.struct(*traffic.CONTEXT_COLUMNS), {"ignoreNullFields": "false"})
        (ctx.select(record.alias("value"), "snapshot_date", "batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "batch_id")
         .text(feed))
        ctx.unpersist()
        batch.unpersist()
    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
