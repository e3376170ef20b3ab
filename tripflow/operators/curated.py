"""Curated reports: aggregates over a mode's processed (cleaned, enriched) trips.

Every report is a single hash aggregation.  Spark runs it as a partial
aggregate in each scan task and a final aggregate after a shuffle of one row
per key and task, so a key holding a third of all trips costs no more shuffle
than any other key.  Means and money totals use the exact measures of
:mod:`tripflow.functions.rounding`.  Zone names are joined after aggregation,
onto at most one row per zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import rounding as r
from tripflow.functions.timecols import weekday_name
from tripflow.operators.features import DURATION_SECONDS_SQL, duration_seconds
from tripflow.operators.lookups import with_company, with_zone_name


def trips() -> Column:
    return F.count(F.lit(1)).alias("trips")


def avg2(name: str, alias: str | None = None) -> Column:
    return r.mean_of(r.col(name), 2).alias(alias or f"avg_{name}")


def avg_duration(alias: str = "avg_duration") -> Column:
    return r.mean_minutes(DURATION_SECONDS_SQL, 2).alias(alias)


def avg_km(alias: str = "avg_distance_km") -> Column:
    return r.mean_derived(r.col("distance_km"), 3).alias(alias)


def total(name: str, alias: str) -> Column:
    return r.sum_rounded(r.col(name)).alias(alias)


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """Rows ordered by ``order``; the first ``k`` when ``k`` is given."""
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def ranked(df: DataFrame, key: str) -> DataFrame:
    """Sort by trips descending, ties by key ascending with NULL last."""
    return df.orderBy(F.col("trips").desc(), F.col(key).asc_nulls_last())


def sorted_small(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a result whose row count is bounded by a calendar key (24 hours, 31 days).

    One partition holds it whole, so sorting inside it gives the global order
    without the sampling pass and shuffle of a range-partitioned sort.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def by_key(t: DataFrame, key: str, *measures: Column) -> DataFrame:
    """Per-key aggregate of a calendar key (hour, day, weekday), in key order."""
    return sorted_small(t.groupBy(key).agg(trips(), *measures), F.col(key).asc_nulls_last())


def with_day_name(df: DataFrame, num_col: str = "day_of_week_num") -> DataFrame:
    cols = df.columns
    out = df.withColumn("day_name", weekday_name(F.col(num_col)))
    return out.select(num_col, "day_name", *[c for c in cols if c != num_col])


def top_zones(t: DataFrame, zones: DataFrame, k: int, id_col: str = "PULocationID",
              measures: tuple[Column, ...] = ()) -> DataFrame:
    """The ``k`` busiest pickup zones with a name; ties to the smaller id, NULL last."""
    order = (F.col("trips").desc(), F.col(id_col).asc_nulls_last())
    best = top_k(t.groupBy(id_col).agg(trips(), *measures), k, *order)
    return sorted_small(with_zone_name(best, zones, id_col), *order)


def daily(t: DataFrame) -> DataFrame:
    """Trips per day of the month, with the mean fare where the mode has fares."""
    return by_key(t, "day_of_month", *([avg2("fare_amount", "avg_fare")] if "fare_amount" in t.columns else []))


# ---- yellow -----------------------------------------------------------------

def yellow_kpis(t: DataFrame) -> DataFrame:
    return t.agg(
        F.count(F.lit(1)).alias("total_trips"),
        avg2("fare_amount", "avg_fare"), avg2("trip_distance", "avg_distance"), avg_duration(),
        avg2("passenger_count", "avg_passengers"), avg2("tip_amount", "avg_tip"),
        total("fare_amount", "total_fare"), total("tip_amount", "total_tips"),
        total("tolls_amount", "total_tolls"), total("mta_tax", "total_mta_tax"),
        total("congestion_surcharge", "total_congestion"),
        total("improvement_surcharge", "total_improvement"), total("total_amount", "total_revenue"))


def yellow_hourly(t: DataFrame) -> DataFrame:
    return by_key(t, "hour_of_day", avg2("fare_amount", "avg_fare"), avg2("tip_amount", "avg_tip"), avg_duration())


def yellow_daily(t: DataFrame) -> DataFrame:
    return by_key(t, "day_of_month", avg2("fare_amount", "avg_fare"))


def yellow_dow(t: DataFrame) -> DataFrame:
    return with_day_name(by_key(t, "day_of_week_num", avg2("fare_amount", "avg_fare"), avg2("tip_amount", "avg_tip")))


def yellow_top_zones(t: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    return top_zones(t, zones, k, measures=(avg2("fare_amount", "avg_fare"), avg2("trip_distance", "avg_dist")))


def yellow_payment(t: DataFrame) -> DataFrame:
    return ranked(t.groupBy("payment_label").agg(trips()), "payment_label")


def revenue_components(t: DataFrame, components: list[tuple[str, str]]) -> DataFrame:
    return t.agg(*[total(col, alias) for col, alias in components])


YELLOW_REVENUE_PARTS = [("fare_amount", "base_fare"), ("tip_amount", "tips"), ("tolls_amount", "tolls"),
                        ("mta_tax", "mta_tax"), ("congestion_surcharge", "congestion_surcharge"),
                        ("improvement_surcharge", "improvement_surcharge"), ("total_amount", "total_revenue")]
GREEN_REVENUE_PARTS = [("fare_amount", "base_fare"), ("tip_amount", "tips"), ("total_amount", "total_revenue")]


def yellow_revenue(t: DataFrame) -> DataFrame:
    return revenue_components(t, YELLOW_REVENUE_PARTS)


def yellow_vendor(t: DataFrame) -> DataFrame:
    return ranked(t.groupBy("vendor_label").agg(trips(), avg2("fare_amount", "avg_fare")), "vendor_label")


# ---- green ------------------------------------------------------------------

def green_kpis(t: DataFrame) -> DataFrame:
    return t.agg(
        F.count(F.lit(1)).alias("total_trips"),
        avg2("fare_amount", "avg_fare"), avg2("trip_distance", "avg_distance"), avg_duration(),
        avg2("passenger_count", "avg_passengers"),
        total("total_amount", "total_revenue"), total("fare_amount", "total_fare"), total("tip_amount", "total_tips"))


def green_hourly(t: DataFrame) -> DataFrame:
    return by_key(t, "hour_of_day", avg2("fare_amount", "avg_fare"))


def green_dow(t: DataFrame) -> DataFrame:
    return with_day_name(by_key(t, "day_of_week_num", avg2("fare_amount", "avg_fare")))


def green_top_zones(t: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    return top_zones(t, zones, k, measures=(avg2("fare_amount", "avg_fare"), avg2("trip_distance", "avg_dist")))


def green_trip_type(t: DataFrame) -> DataFrame:
    return ranked(t.groupBy("trip_type_label").agg(trips()), "trip_type_label")


def green_revenue(t: DataFrame) -> DataFrame:
    return revenue_components(t, GREEN_REVENUE_PARTS)


# ---- for-hire vehicles -----------------------------------------------------------

def fhv_kpis(t: DataFrame) -> DataFrame:
    return t.agg(F.count(F.lit(1)).alias("total_trips"), avg_duration(),
                 F.count_distinct(F.col("dispatching_base_num")).alias("unique_bases"))


def fhv_hourly(t: DataFrame) -> DataFrame:
    return by_key(t, "hour_of_day", avg_duration())


def fhv_dow(t: DataFrame) -> DataFrame:
    return with_day_name(by_key(t, "day_of_week_num"))


def fhv_top_zones(t: DataFrame, k: int = 15) -> DataFrame:
    agg = t.groupBy("pickup_zone").agg(trips(), avg_duration())
    return top_k(agg, k, F.col("trips").desc(), F.col("pickup_zone").asc_nulls_last())


def fhv_companies(t: DataFrame) -> DataFrame:
    return ranked(t.groupBy("company").agg(trips(), avg_duration()), "company")


def _named_totals(t: DataFrame, key: str) -> DataFrame:
    """Trips and whole seconds per key, to be added up once the keys have names."""
    return t.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.expr(f"sum({DURATION_SECONDS_SQL})").alias("secs"),
                              F.expr(f"count({DURATION_SECONDS_SQL})").alias("timed"))


def _added_up(named: DataFrame, name: str) -> DataFrame:
    return named.groupBy(name).agg(F.sum("n").alias("trips"),
                                   r.round_div(F.sum("secs"), F.sum("timed") * 60, 2).alias("avg_duration"))


def fhv_top_zones_of_ids(t: DataFrame, zones: DataFrame, k: int = 15) -> DataFrame:
    """:func:`fhv_top_zones` for trips without zone names; only totals per zone id are joined with names."""
    named = with_zone_name(_named_totals(t, "PUlocationID"), zones, "PUlocationID", "pickup_zone")
    return top_k(_added_up(named, "pickup_zone"), k, F.col("trips").desc(), F.col("pickup_zone").asc_nulls_last())


def fhv_companies_of_bases(t: DataFrame, bases: DataFrame) -> DataFrame:
    """:func:`fhv_companies` for trips without companies; only totals per base are joined with companies."""
    return ranked(_added_up(with_company(_named_totals(t, "dispatching_base_num"), bases), "company"), "company")


def fhv_shared(t: DataFrame) -> DataFrame:
    return ranked(t.groupBy("shared_ride").agg(trips()), "shared_ride")


# ---- bike share -----------------------------------------------------------------

def bike_kpis(t: DataFrame) -> DataFrame:
    member = F.coalesce(F.col("member_casual") == "member", F.lit(False))
    electric = F.coalesce(F.col("rideable_type") == "electric_bike", F.lit(False))
    return t.agg(
        F.count(F.lit(1)).alias("total_trips"), avg_duration(), avg_km(),
        F.count_if(member).alias("member_trips"), F.count_if(~member).alias("casual_trips"),
        F.count_if(electric).alias("electric_trips"), F.count_if(~electric).alias("classic_trips"))


def bike_hourly(t: DataFrame) -> DataFrame:
    return by_key(t, "hour_of_day", avg_duration(), avg_km())


def bike_dow(t: DataFrame) -> DataFrame:
    return with_day_name(by_key(t, "day_of_week_num", avg_duration()))


def bike_daily(t: DataFrame) -> DataFrame:
    return by_key(t, "day_of_month")


def bike_top_start_stations(t: DataFrame, k: int = 20) -> DataFrame:
    agg = t.groupBy("start_station_name").agg(trips(), avg_duration(), avg_km())
    return top_k(agg, k, F.col("trips").desc(), F.col("start_station_name").asc_nulls_last())


def bike_top_end_stations(t: DataFrame, k: int = 20) -> DataFrame:
    agg = t.groupBy("end_station_name").agg(trips())
    return top_k(agg, k, F.col("trips").desc(), F.col("end_station_name").asc_nulls_last())


def bike_user_type(t: DataFrame) -> DataFrame:
    return ranked(t.groupBy("member_casual").agg(trips(), avg_duration(), avg_km()), "member_casual")


def bike_vehicle_type(t: DataFrame) -> DataFrame:
    return ranked(t.groupBy("rideable_type").agg(trips(), avg_duration(), avg_km()), "rideable_type")


HISTOGRAM_BUCKETS = 40
BUCKET_MINUTES = 5


def bike_duration_histogram(t: DataFrame, buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    bucket = F.floor(duration_seconds() / F.lit(BUCKET_MINUTES * 60)).cast("long").alias("duration_bucket_5min")
    agg = t.groupBy(bucket).agg(trips())
    return top_k(agg, buckets, F.col("duration_bucket_5min").asc_nulls_last())


def mode_reports(mode: str, t: DataFrame, zones: DataFrame | None = None) -> dict[str, DataFrame]:
    """All curated reports of one mode, by name (lazy)."""
    if mode == "yellow":
        return {"yellow_kpis": yellow_kpis(t), "yellow_hourly": yellow_hourly(t), "yellow_daily": yellow_daily(t),
                "yellow_dow": yellow_dow(t), "yellow_top_zones": yellow_top_zones(t, zones),
                "yellow_payment": yellow_payment(t), "yellow_revenue": yellow_revenue(t),
                "yellow_vendor": yellow_vendor(t)}
    if mode == "green":
        return {"green_kpis": green_kpis(t), "green_hourly": green_hourly(t), "green_dow": green_dow(t),
                "green_top_zones": green_top_zones(t, zones), "green_trip_type": green_trip_type(t),
                "green_revenue": green_revenue(t)}
    if mode == "fhv":
        return {"fhv_kpis": fhv_kpis(t), "fhv_hourly": fhv_hourly(t), "fhv_dow": fhv_dow(t),
                "fhv_top_zones": fhv_top_zones(t), "fhv_companies": fhv_companies(t), "fhv_shared": fhv_shared(t)}
    return {"bike_kpis": bike_kpis(t), "bike_hourly": bike_hourly(t), "bike_dow": bike_dow(t),
            "bike_daily": bike_daily(t), "bike_top_start_stations": bike_top_start_stations(t),
            "bike_top_end_stations": bike_top_end_stations(t), "bike_user_type": bike_user_type(t),
            "bike_vehicle_type": bike_vehicle_type(t), "bike_duration_histogram": bike_duration_histogram(t)}


def station_pairs(t: DataFrame) -> DataFrame:
    """Rides and mean duration per start and end station; each direction is a pair of its own."""
    return t.groupBy("start_station_name", "end_station_name").agg(trips(), avg_duration())


def zone_pair_fares(t: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean fare and mean duration per pickup and drop-off zone pair, both named."""
    pairs = t.groupBy("PULocationID", "DOLocationID").agg(trips(), avg2("fare_amount", "avg_fare"), avg_duration())
    named = with_zone_name(pairs, zones, "PULocationID", "pickup_zone")
    named = with_zone_name(named, zones, "DOLocationID", "dropoff_zone")
    return named.select("PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trips", "avg_fare", "avg_duration")


def zone_matrix(t: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup and drop-off zone pair, both named; NULL ids are values of their own.

    The pair count is bounded by the square of the zone count, and both name
    lookups join that aggregate, never the trips.
    """
    pairs = t.groupBy("PULocationID", "DOLocationID").agg(trips())
    named = with_zone_name(pairs, zones, "PULocationID", "pickup_zone")
    named = with_zone_name(named, zones, "DOLocationID", "dropoff_zone")
    return named.select("PULocationID", "DOLocationID", "trips", "pickup_zone", "dropoff_zone")
