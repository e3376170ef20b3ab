"""Trip features added by the monthly jobs.

``enrich`` takes cleaned rows and returns the processed trip table of a mode:
every input column unchanged, followed by the mode's features in a fixed
order.  All features are built-in expressions, evaluated in the same
whole-stage-generated projection as the scan and filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import labels as lb
from tripflow.functions import timecols as tc
from tripflow.functions.geo import haversine_km_sql
from tripflow.operators.lookups import with_company, with_zone_name
from tripflow.period import Period
from tripflow.sources.schemas import BIKE, FHV, GREEN, YELLOW, ModeProfile, profile


def _q(name: str) -> str:
    return tc.q(name)


def _time_sql(start: str, end: str, rush: bool = True) -> list[str]:
    cols = [f"{tc.elapsed_minutes_sql(start, end)} AS duration_min", *tc.calendar_sql(start),
            f"{tc.weekend_sql(start)} AS is_weekend"]
    if rush:
        cols.append(f"{tc.rush_hour_sql(start)} AS is_rush_hour")
    return cols


def _ratio_sql(num: str, den: str, alias: str) -> str:
    return f"CASE WHEN {_q(den)} > 0 THEN {_q(num)} / {_q(den)} END AS {alias}"


def _source_sql(prof: ModeProfile, period: Period) -> list[str]:
    return [f"'{prof.dataset}' AS dataset", f"'{period.label}' AS data_month",
            f"'{prof.caption} {period.label}' AS data_source"]


def _passthrough(df: DataFrame) -> list[str]:
    return [_q(c) for c in df.columns]


def yellow_features(df: DataFrame, period: Period) -> DataFrame:
    return df.selectExpr(
        *_passthrough(df),
        *_time_sql(YELLOW.start, YELLOW.end),
        f"{lb.label_sql('payment_type', lb.YELLOW_PAYMENT_LABELS)} AS payment_label",
        f"{lb.label_sql('VendorID', lb.YELLOW_VENDOR_LABELS)} AS vendor_label",
        _ratio_sql("fare_amount", "trip_distance", "revenue_per_mile"),
        _ratio_sql("tip_amount", "fare_amount", "tip_rate"),
        *_source_sql(YELLOW, period))


def green_features(df: DataFrame, period: Period) -> DataFrame:
    return df.selectExpr(
        *_passthrough(df),
        *_time_sql(GREEN.start, GREEN.end),
        f"{lb.label_sql('payment_type', lb.GREEN_PAYMENT_LABELS)} AS payment_label",
        f"{lb.label_sql('trip_type', lb.GREEN_TRIP_TYPE_LABELS)} AS trip_type_label",
        _ratio_sql("tip_amount", "fare_amount", "tip_rate"),
        *_source_sql(GREEN, period))


def fhv_features(df: DataFrame, period: Period, zones: DataFrame | None, bases: DataFrame | None) -> DataFrame:
    """FHV trips with integer zone ids, company, zone names, ride type and calendar features.

    Without ``zones`` and ``bases`` the company and zone names are left out, for
    reports that need neither: the lookups are left joins Catalyst cannot drop.
    """
    ids = df.selectExpr(*[f"try_cast(`{c}` AS INT) AS `{c}`" if c in ("PUlocationID", "DOlocationID") else _q(c)
                          for c in df.columns])
    base_cols = ids.columns
    lookups = []
    joined = ids
    if zones is not None and bases is not None:
        joined = with_company(joined, bases)
        joined = with_zone_name(joined, zones, "PUlocationID", "pickup_zone")
        joined = with_zone_name(joined, zones, "DOlocationID", "dropoff_zone")
        lookups = ["company", "pickup_zone", "dropoff_zone"]
    return joined.selectExpr(
        *[_q(c) for c in base_cols],
        *lookups,
        f"CASE WHEN `SR_Flag` = 1 THEN '{lb.SHARED_LABEL}' ELSE '{lb.SOLO_LABEL}' END AS shared_ride",
        *_time_sql(FHV.start, FHV.end),
        *_source_sql(FHV, period))


def bike_features(df: DataFrame, period: Period) -> DataFrame:
    distance = haversine_km_sql("start_lat", "start_lng", "end_lat", "end_lng")
    with_dist = df.selectExpr(
        *_passthrough(df),
        *_time_sql(BIKE.start_ts, BIKE.end_ts, rush=False),
        "CASE WHEN `member_casual` = 'member' THEN 1 ELSE 0 END AS is_member",
        "CASE WHEN `rideable_type` = 'electric_bike' THEN 1 ELSE 0 END AS is_electric",
        f"{distance} AS distance_km")
    return with_dist.selectExpr(
        "*", "CASE WHEN duration_min > 0 THEN distance_km / (duration_min / 60.0D) END AS speed_kmh",
        *_source_sql(BIKE, period))


def enrich(df: DataFrame, mode: "str | ModeProfile", period: "Period | str",
           zones: DataFrame | None = None, bases: DataFrame | None = None) -> DataFrame:
    """Add a mode's features to its cleaned rows."""
    prof, period = profile(mode), Period.parse(period)
    if prof is YELLOW:
        return yellow_features(df, period)
    if prof is GREEN:
        return green_features(df, period)
    if prof is FHV:
        return fhv_features(df, period, zones, bases)
    return bike_features(df, period)


# Whole seconds behind ``duration_min``, as SQL text for exact means.
DURATION_SECONDS_SQL = "floor(`duration_min` * 60.0D + 0.5D)"


def duration_seconds(duration_min: Column | None = None) -> Column:
    """Whole seconds behind a ``duration_min`` value, for exact means."""
    col = F.col("duration_min") if duration_min is None else duration_min
    return F.floor(col * 60 + F.lit(0.5))
