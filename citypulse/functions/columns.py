"""Column expressions shared by the jobs.

Every function here returns a ``Column`` built from Spark's native functions,
so the work stays inside whole-stage code generation; nothing calls Python
per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_text(c: str | Column) -> Column:
    """Trim text; empty text and the text NULL (any case) become null."""
    t = F.trim(col_of(c))
    return F.when((t == "") | (F.upper(t) == "NULL"), F.lit(None)).otherwise(t)


def parse_local_time(c: str | Column, length: int | None = None) -> Column:
    """Text to ``timestamp_ntz``; null when it does not parse.

    With ``length`` only that many leading characters are read, which drops a
    trailing UTC offset without applying it.
    """
    t = col_of(c)
    if length is not None:
        t = F.substring(t, 1, length)
    return t.try_cast("timestamp_ntz")


def parse_date(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in exactly ``fmt`` to a date, null when it does not convert."""
    t = col_of(c)
    parsed = F.try_to_timestamp(t, F.lit(fmt))
    # Round trip guards against lenient parses of foreign formats.
    return F.when(F.date_format(parsed, fmt) == t, F.to_date(parsed))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (end - start)."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def micros_of_day(ts: str | Column) -> Column:
    """Microseconds since midnight of a ``timestamp_ntz``, from its wall-clock fields only."""
    t = col_of(ts)
    seconds = F.extract(F.lit("SECOND"), t)          # decimal seconds with the fraction
    return (F.hour(t).cast("long") * 3_600_000_000 + F.minute(t).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def hms_micros(h: int, m: int, s: int) -> int:
    return ((h * 60 + m) * 60 + s) * 1_000_000


def hour_from_text(c: str | Column) -> Column:
    """Hour timestamp from a line starting ``yyyy-MM-dd HH``."""
    return F.concat(F.substring(col_of(c), 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def geo_distance(lat1: str | Column, lon1: str | Column,
                 lat2: str | Column, lon2: str | Column) -> Column:
    """Haversine distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(col_of(lat1)), F.radians(col_of(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_of(lon2)) - F.radians(col_of(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def bucket_scores(c: str | Column, bounds: Sequence[float], scores: Sequence[int],
                  otherwise: int) -> Column:
    """First upper bound with ``x <= bound`` gives its score; null and above all give ``otherwise``."""
    x = col_of(c)
    expr = None
    for bound, score in zip(bounds, scores):
        expr = (F.when(x <= bound, F.lit(score)) if expr is None
                else expr.when(x <= bound, F.lit(score)))
    return expr.otherwise(F.lit(otherwise)).cast("int")


def traffic_light_count(c: str | Column, amber_max: int = 3) -> Column:
    """0 green, 1..amber_max amber, more red (stuck threads, pool full, pending)."""
    x = col_of(c)
    return (F.when(x <= 0, "green").when(x <= amber_max, "amber").otherwise("red"))


def decode_codes(c: str | Column, mapping: dict, default) -> Column:
    """Map code values to labels with a ``when`` chain; anything else gets ``default``."""
    x = col_of(c)
    expr = None
    for key, value in mapping.items():
        cond = x.isin(list(key)) if isinstance(key, tuple) else (x == key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def prefixed_key(prefix: str, c: str | Column) -> Column:
    """``prefix`` + value as text; a null value gives null."""
    return F.concat(F.lit(prefix), col_of(c).cast("string"))


def compose_address(parts: Sequence[tuple[str, str | Column]]) -> Column:
    """Join (label, column) parts with single spaces, skipping null, empty and NULL parts."""
    pieces = []
    for label, c in parts:
        v = null_text(c)
        pieces.append(F.concat(F.lit(label), v) if label else v)
    return F.concat_ws(" ", *pieces)


def first_non_empty(*cols: str | Column) -> Column:
    return F.coalesce(*[F.nullif(col_of(c), F.lit("")) for c in cols])


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round half away from zero through decimal arithmetic (exact for printed values)."""
    return F.round(col_of(c).cast("decimal(38,10)"), scale).cast("double")


def truncate_decimal(c: str | Column, scale: int, precision: int = 12) -> Column:
    """Truncate toward zero to ``scale`` decimals as ``decimal(precision, scale)``."""
    x = col_of(c).cast("decimal(38,10)")
    factor = 10 ** scale
    return (F.when(x >= 0, F.floor(x * factor)).otherwise(F.ceil(x * factor)) / factor).cast(
        f"decimal({precision},{scale})")


def hour_start(ts: str | Column) -> Column:
    """Start of the wall-clock hour of a ``timestamp_ntz`` (no time-zone arithmetic)."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
