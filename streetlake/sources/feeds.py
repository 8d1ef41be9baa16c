"""The five telemetry feeds as values: name, topic, record table, dataset, fields.

A feed is data, not code: decoding, landing, publishing and the quality reports
all iterate over these definitions, so a new feed needs only a new entry here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, TS, D, I = T.StringType(), T.TimestampType(), T.DoubleType(), T.IntegerType()


@dataclass(frozen=True)
class Feed:
    name: str            # short feed name
    topic: str           # broker topic the producer writes to
    table: str           # record table (one broker record per row)
    dataset: str         # landed dataset name under <root>/data
    fields: tuple        # (field name, Spark type) in declared order

    @property
    def has_location(self) -> bool:
        return any(name == "location" for name, _ in self.fields)

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def schema(self) -> T.StructType:
        """The declared event schema, as the producer sends it."""
        return T.StructType([T.StructField(n, t, True) for n, t in self.fields])

    def ingest(self, records):
        """Broker records of this feed as stored rows (decoded, location split)."""
        from streetlake.sources.decode import stored_rows

        return stored_rows(records, self)

    @property
    def stored_columns(self) -> list[str]:
        """Columns of a stored row: the fields without location, then the coordinates."""
        cols = [n for n in self.field_names if n != "location"]
        return cols + (["latitude", "longitude"] if self.has_location else [])


# Field lists in the declared order of each feed's event schema; topic names as
# the producer uses them (the gps topic is spelled "gsp_data").
VEHICLE = Feed("vehicle", "vehicle_data", "vehicle_records", "vehicle_data", (
    ("id", S), ("deviceId", S), ("timestamp", TS), ("location", S), ("speed", D),
    ("direction", S), ("make", S), ("model", S), ("year", I), ("fuelType", S)))
GPS = Feed("gps", "gsp_data", "gps_records", "gps_data", (
    ("id", S), ("deviceId", S), ("timestamp", TS), ("speed", D), ("direction", S),
    ("vehicleType", S)))
TRAFFIC = Feed("traffic", "traffic_data", "traffic_records", "traffic_data", (
    ("id", S), ("deviceId", S), ("cameraId", S), ("location", S), ("timestamp", TS),
    ("snapshot", S)))
WEATHER = Feed("weather", "weather_data", "weather_records", "weather_data", (
    ("id", S), ("deviceId", S), ("location", S), ("timestamp", TS), ("temperature", D),
    ("weatherCondition", S), ("precipitation", D), ("windSpeed", D), ("humidity", I),
    ("airQualityIndex", D)))
EMERGENCY = Feed("emergency", "emergency_data", "emergency_records", "emergency_data", (
    ("id", S), ("deviceId", S), ("incidentId", S), ("type", S), ("timestamp", TS),
    ("location", S), ("status", S), ("description", S)))

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
LOCATION_FEEDS: tuple[Feed, ...] = tuple(f for f in FEEDS if f.has_location)
ENRICHED_DATASET = "enriched_data"


def feed(name: str) -> Feed:
    for f in FEEDS:
        if name in (f.name, f.topic, f.table, f.dataset):
            return f
    raise KeyError(f"unknown feed {name!r}")
