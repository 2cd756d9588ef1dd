"""Parsers for landed API responses: bus arrivals, service lists and road speeds.

Responses arrive as rows ``(response_id, polled_at, body)`` where ``body`` is the JSON
text returned by the feed. Bodies that are cut off or hold an error message are told
apart from whole ones, never a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUS_KEYS = ["NextBus", "SubsequentBus", "SubsequentBus3"]

BUS = T.StructType([T.StructField("EstimatedArrival", T.StringType()),
                    T.StructField("Latitude", T.StringType()),
                    T.StructField("Longitude", T.StringType()),
                    T.StructField("VisitNumber", T.StringType()),
                    T.StructField("Load", T.StringType()),
                    T.StructField("Feature", T.StringType())])
SERVICE = T.StructType([T.StructField("ServiceNo", T.StringType()),
                        T.StructField("Status", T.StringType()),
                        T.StructField("Operator", T.StringType()),
                        T.StructField("OriginatingID", T.StringType()),
                        T.StructField("TerminatingID", T.StringType()),
                        *[T.StructField(k, BUS) for k in BUS_KEYS]])
ARRIVAL_RESPONSE = T.StructType([T.StructField("BusStopID", T.StringType()),
                                 T.StructField("Services", T.ArrayType(SERVICE))])

#: Fields of the elements of a list answer, with the column and type that each becomes.
SCHEDULE_FIELDS = [("ServiceNo", "service_no", "string"), ("Operator", "operator", "string"), ("Direction", "direction", "int"),
                   ("Category", "category", "string"), ("OriginCode", "origin_code", "string"),
                   ("DestinationCode", "destination_code", "string"), ("AM_Peak_Freq", "am_peak", "string"),
                   ("AM_Offpeak_Freq", "am_offpeak", "string"), ("PM_Peak_Freq", "pm_peak", "string"),
                   ("PM_Offpeak_Freq", "pm_offpeak", "string"), ("LoopDesc", "loop_desc", "string")]
SPEED_FIELDS = [("LinkID", "link_id", "bigint"), ("Location", "location", "string"), ("MaximumSpeed", "max_speed", "string"),
                ("MinimumSpeed", "min_speed", "int"), ("RoadCategory", "road_category", "string"),
                ("RoadName", "road_name", "string"), ("SpeedBand", "speed_band", "int")]


def _services(body: str):
    """The list of services of a whole answer; null if it is cut off or is something else."""
    return F.try_variant_get(F.try_parse_json(body), "$.Services", "array<variant>")


def unreadable_arrivals(responses: DataFrame) -> DataFrame:
    """Answers that are not one whole JSON object with a list of services, once each, as landed."""
    return responses.where(_services("body").isNull()).dropDuplicates(["response_id"])


def announced_buses(responses: DataFrame) -> DataFrame:
    """One row for each bus that an arrival answer announces, of every service in it.

    ``service_pos`` is the service's place in the answer, from 0, and ``bus_no`` the bus's, from
    1, whether or not the buses before it have an estimate. ``eta`` is local time: the zone
    offset is dropped. Each response_id counts once.
    """
    whole = responses.where(_services("body").isNotNull()).dropDuplicates(["response_id"])
    parsed = whole.select("response_id", F.col("polled_at").try_cast("timestamp_ntz").alias("polled_at"),
                          F.from_json("body", ARRIVAL_RESPONSE).alias("r"))
    services = parsed.select("response_id", "polled_at", F.col("r.BusStopID").alias("stop_id"),
                             F.posexplode("r.Services").alias("service_pos", "s"))
    buses = services.select("response_id", "polled_at", "stop_id", "service_pos", F.col("s.ServiceNo").alias("service_no"),
                            F.posexplode(F.array(*[F.col(f"s.{k}") for k in BUS_KEYS])).alias("place", "bus"))
    eta = F.when(F.col("bus.EstimatedArrival").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"),
                 F.left("bus.EstimatedArrival", F.lit(19)).try_cast("timestamp_ntz"))
    return buses.select(
        "response_id", "service_pos", (F.col("place") + 1).alias("bus_no"), "polled_at", "stop_id", "service_no",
        eta.alias("eta"), F.col("bus.Latitude").try_cast("double").alias("lat"),
        F.col("bus.Longitude").try_cast("double").alias("lon"), F.col("bus.Load").alias("load")).where("eta IS NOT NULL")


def _values(body: str):
    """The list of a whole list answer; null if it is cut off or is something else."""
    return F.try_variant_get(F.try_parse_json(body), "$.value", "array<variant>")


def unreadable_lists(responses: DataFrame) -> DataFrame:
    """Answers that are not one whole JSON object with a list ``value``, once each, as landed."""
    return responses.where(_values("body").isNull()).dropDuplicates(["response_id"])


def listed_items(responses: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """One row for each object in the lists of list answers, with ``fields`` as typed columns.

    ``position`` is the object's place in its list, from 0. Whole numbers may land as numbers
    or as text; anything else in their place is null, as is a missing field. Each response_id
    counts once.
    """
    items = responses.dropDuplicates(["response_id"]).select(
        "response_id", F.col("polled_at").try_cast("timestamp_ntz").alias("polled_at"),
        F.posexplode(_values("body")).alias("position", "item"))

    def typed(name: str, kind: str):
        text = F.try_variant_get("item", f"$.{name}", "string")
        return text if kind == "string" else F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast(kind))

    return items.where(F.schema_of_variant("item").startswith("OBJECT")).select(
        "response_id", "position", "polled_at", *[typed(name, kind).alias(column) for name, column, kind in fields])
