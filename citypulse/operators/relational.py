"""Relational building blocks: latest row per key, preferred union and top rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` per key (ties must be broken by ``order``).

    Uses ``max_by`` over a struct, which aggregates before the shuffle,
    so a hot key is pre-reduced on the map side instead of sorted in one task.
    """
    others = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
    return picked.select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def union_prefer(primary: DataFrame, fallback: DataFrame, key: Sequence[str]) -> DataFrame:
    """All primary rows, plus fallback rows whose key is absent from primary."""
    missing = fallback.join(primary.select(*key).distinct(), list(key), "left_anti")
    return primary.unionByName(missing)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` with their 1-based rank.

    Filtering right after ``row_number`` lets Spark plan a window group limit,
    which keeps only ``n`` rows per group before the final sort.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def attach_latest(events: DataFrame, states: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Add to each event the newest ``state`` of its ``key`` that is not later than the event; null without one.

    Events and states are merged in time order within each day of a key, and the last
    state is carried forward. What a day starts with comes from a table of one row for each key and
    day, so an event meets one state only and no window holds more than a day of a key.
    ``states`` has one row for each key and time.
    """
    empty = F.lit(None)
    merged = events.select(F.struct("*").alias("event"), key, time,
                           empty.cast(states.schema[state].dataType).alias(state)).unionByName(
        states.select(key, time, state), allowMissingColumns=True).withColumn("day", F.to_date(time))
    closing = F.max_by(state, F.when(F.col(state).isNotNull(), F.col(time)))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = merged.groupBy(key, "day").agg(closing.alias("closing")).select(
        key, "day", F.last("closing", True).over(before).alias("opening"))
    so_far = Window.partitionBy(key, "day").orderBy(time, F.col("event").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = merged.withColumn(state, F.last(state, True).over(so_far)).where(F.col("event").isNotNull())
    return carried.join(opening, [key, "day"], "left").select("event.*", F.coalesce(state, "opening").alias(state))
