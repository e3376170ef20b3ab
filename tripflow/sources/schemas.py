"""Declared input schemas and the per-mode profile.

The four transport modes name the same concepts differently.  A
:class:`ModeProfile` records, once per mode, the declared input columns and
which of them are the trip's start and end stamps; cleaning, features and
reports read the profile instead of repeating column names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


YELLOW_SCHEMA = _schema(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TS),
    ("tpep_dropoff_datetime", TS),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", LongType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
    ("Airport_fee", DoubleType()),
)

GREEN_SCHEMA = _schema(
    ("VendorID", IntegerType()),
    ("lpep_pickup_datetime", TS),
    ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", StringType()),
    ("RatecodeID", LongType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("passenger_count", LongType()),
    ("trip_distance", DoubleType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("payment_type", LongType()),
    ("trip_type", LongType()),
    ("congestion_surcharge", DoubleType()),
)

FHV_SCHEMA = _schema(
    ("dispatching_base_num", StringType()),
    ("pickup_datetime", TS),
    ("dropOff_datetime", TS),
    ("PUlocationID", DoubleType()),
    ("DOlocationID", DoubleType()),
    ("SR_Flag", IntegerType()),
    ("Affiliated_base_number", StringType()),
)

BIKE_SCHEMA = _schema(
    ("ride_id", StringType()),
    ("rideable_type", StringType()),
    ("started_at", StringType()),
    ("ended_at", StringType()),
    ("start_station_name", StringType()),
    ("start_station_id", StringType()),
    ("end_station_name", StringType()),
    ("end_station_id", StringType()),
    ("start_lat", DoubleType()),
    ("start_lng", DoubleType()),
    ("end_lat", DoubleType()),
    ("end_lng", DoubleType()),
    ("member_casual", StringType()),
)

ZONES_SCHEMA = _schema(
    ("zone_id", IntegerType()),
    ("zone_name", StringType()),
    ("borough", StringType()),
    ("service_zone", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("zone_type", StringType()),
)

BASES_SCHEMA = _schema(("dispatching_base_num", StringType()), ("company", StringType()))

KPI_LOADS_SCHEMA = _schema(
    ("load_id", LongType()),
    ("dataset", StringType()),
    ("metric_name", StringType()),
    ("metric_value", DoubleType()),
    ("data_month", StringType()),
    ("recorded_at", TS),
    ("updated_at", TS),
)

KPI_STORE_SCHEMA = _schema(
    ("dataset", StringType()),
    ("metric_name", StringType()),
    ("data_month", StringType()),
    ("load_date", DateType()),
    ("metric_value", DoubleType()),
    ("recorded_at", TS),
    ("updated_at", TS),
)

HOURLY_TABLE_SCHEMA = _schema(
    ("load_id", LongType()),
    ("dataset", StringType()),
    ("hour_of_day", IntegerType()),
    ("data_month", StringType()),
    ("trips", LongType()),
    ("avg_fare", DoubleType()),
    ("avg_tip", DoubleType()),
    ("avg_duration", DoubleType()),
    ("recorded_at", TS),
)

ZONE_LOADS_SCHEMA = _schema(
    ("load_id", LongType()),
    ("dataset", StringType()),
    ("zone_id", IntegerType()),
    ("zone_name", StringType()),
    ("trips", LongType()),
    ("avg_fare", DoubleType()),
    ("avg_dist", DoubleType()),
    ("data_month", StringType()),
    ("recorded_at", TS),
)

STORED_ZONES_SCHEMA = _schema(
    ("dataset", StringType()),
    ("data_month", StringType()),
    ("zone_id", IntegerType()),
    ("load_id", LongType()),
    ("zone_name", StringType()),
    ("trips", LongType()),
    ("avg_fare", DoubleType()),
    ("avg_dist", DoubleType()),
    ("recorded_at", TS),
)

INPUT_CHECK_SCHEMA = _schema(
    ("mode", StringType()),
    ("present", BooleanType()),
    ("total_rows", LongType()),
    ("period_rows", LongType()),
)

# Warehouse tables that can be read back for serving, with their declared schemas.
WAREHOUSE_SCHEMAS = {
    "kpi_store": KPI_STORE_SCHEMA,
    "hourly_table": HOURLY_TABLE_SCHEMA,
    "stored_zones": STORED_ZONES_SCHEMA,
    "kpi_loads": KPI_LOADS_SCHEMA,
    "hourly_loads": HOURLY_TABLE_SCHEMA,
    "zone_loads": ZONE_LOADS_SCHEMA,
}


@dataclass(frozen=True)
class ModeProfile:
    """How one transport mode names its columns."""

    dataset: str  # value of the ``dataset`` column and of KPI records
    table: str  # input table name
    schema: StructType
    start: str  # trip start stamp (for bikes, the text column)
    end: str
    caption: str  # provider named in ``data_source``
    max_minutes: int  # longest valid trip
    text_stamps: bool = False  # stamps arrive as text and must be parsed

    @property
    def start_ts(self) -> str:
        return self.start + "_ts" if self.text_stamps else self.start

    @property
    def end_ts(self) -> str:
        return self.end + "_ts" if self.text_stamps else self.end


YELLOW = ModeProfile("yellow", "yellow_trips", YELLOW_SCHEMA, "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     "Yellow taxi trip records", 180)
GREEN = ModeProfile("green", "green_trips", GREEN_SCHEMA, "lpep_pickup_datetime", "lpep_dropoff_datetime",
                    "Green taxi trip records", 180)
FHV = ModeProfile("fhv", "fhv_trips", FHV_SCHEMA, "pickup_datetime", "dropOff_datetime",
                  "For-hire vehicle trip records", 300)
BIKE = ModeProfile("citibike", "bike_trips", BIKE_SCHEMA, "started_at", "ended_at",
                   "Bike share trip records", 180, text_stamps=True)

MODES = {p.dataset: p for p in (YELLOW, GREEN, FHV, BIKE)}
MODE_ORDER = ("yellow", "green", "fhv", "citibike")


def profile(mode: "str | ModeProfile") -> ModeProfile:
    if isinstance(mode, ModeProfile):
        return mode
    key = {"bike": "citibike"}.get(mode, mode)
    try:
        return MODES[key]
    except KeyError as exc:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(MODES)}") from exc
