"""Compare a Spark result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "is_finite"):  # Decimal
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, data_dir: str):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(duckdb_rows(sql, data_dir))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
