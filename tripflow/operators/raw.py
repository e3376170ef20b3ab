"""Raw reports: aggregates straight over the uncleaned trip tables.

Each report applies only its own filters, and durations are minute-boundary
counts (:func:`tripflow.functions.timecols.minute_boundaries`), so these
figures differ from the curated ones by design.  Period and year tests are
half-open stamp ranges that reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import labels as lb
from tripflow.functions import rounding as r
from tripflow.functions import timecols as tc
from tripflow.operators.cleaning import (DISTANCE_RANGE, FARE_RANGE, PASSENGER_RANGE, bike_stamp_form_sql,
                                        with_cast_stamps, with_parsed_stamps)
from tripflow.operators.curated import YELLOW_REVENUE_PARTS, ranked, sorted_small, top_k, trips
from tripflow.operators.lookups import with_zone_name
from tripflow.period import Period, year_range
from tripflow.sources.schemas import BIKE, FHV, GREEN, YELLOW

def _boundaries(start: str, end: str) -> Column:
    return tc.minute_boundaries(F.col(start), F.col(end))


def _boundaries_sql(start: str, end: str) -> str:
    """Minute boundaries between two stamps, as SQL text for exact means."""
    return f"(floor(unix_timestamp({r.col(end)}) / 60.0D) - floor(unix_timestamp({r.col(start)}) / 60.0D))"


def _fare_ok() -> Column:
    return F.col("fare_amount").between(*FARE_RANGE)


def _mean(x: str, places: int = 2) -> Column:
    return r.mean_of(x, places)


# ---- yellow -----------------------------------------------------------------

def raw_yellow_kpis(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    dur = _boundaries(YELLOW.start, YELLOW.end)
    kept = raw.filter(p.contains(F.col(YELLOW.start)) & _fare_ok()
                      & F.col("trip_distance").between(*DISTANCE_RANGE)
                      & F.col("passenger_count").between(*PASSENGER_RANGE)
                      & dur.between(1, 180))
    return kept.agg(
        F.count(F.lit(1)).alias("total_trips"),
        _mean(r.col("fare_amount")).alias("avg_fare"), _mean(r.col("trip_distance")).alias("avg_distance"),
        _mean(_boundaries_sql(YELLOW.start, YELLOW.end)).alias("avg_duration_min"),
        _mean(r.col("passenger_count")).alias("avg_passengers"),
        _mean(r.col("tip_amount")).alias("avg_tip"),
        r.sum_rounded(r.col("fare_amount")).alias("total_base_fare"),
        r.sum_rounded(r.col("tip_amount")).alias("total_tips"),
        r.sum_rounded(r.col("tolls_amount")).alias("total_tolls"),
        r.sum_rounded(r.col("mta_tax")).alias("total_mta_tax"),
        r.sum_rounded(r.col("congestion_surcharge")).alias("total_congestion"),
        r.sum_rounded(r.col("improvement_surcharge")).alias("total_improvement"),
        r.sum_rounded(r.col("total_amount")).alias("total_revenue"))


def raw_yellow_hourly(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.contains(F.col(YELLOW.start)) & _fare_ok())
    return (kept.groupBy(F.hour(F.col(YELLOW.start)).alias("hour_of_day"))
            .agg(trips(), _mean(r.col("fare_amount")).alias("avg_fare"), _mean(r.col("tip_amount")).alias("avg_tip"),
                 _mean(_boundaries_sql(YELLOW.start, YELLOW.end)).alias("avg_duration"))
            .transform(lambda d: sorted_small(d, "hour_of_day")))


def raw_yellow_daily(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.contains(F.col(YELLOW.start)))
    return (kept.groupBy(F.dayofmonth(F.col(YELLOW.start)).alias("day_of_month"))
            .agg(trips(), _mean(r.col("fare_amount")).alias("avg_fare")).transform(lambda d: sorted_small(d, "day_of_month")))


def raw_yellow_dow(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.contains(F.col(YELLOW.start)))
    agg = (kept.groupBy(tc.weekday_sunday0(F.col(YELLOW.start)).alias("dow_num"))
           .agg(trips(), _mean(r.col("fare_amount")).alias("avg_fare"), _mean(r.col("tip_amount")).alias("avg_tip")))
    # Sunday-0 number n is Monday-0 number (n + 6) % 7.
    named = agg.withColumn("day_name", tc.weekday_name((F.col("dow_num") + 6) % 7))
    return sorted_small(named.select("dow_num", "day_name", "trips", "avg_fare", "avg_tip"), "dow_num")


def _zone_top(kept: DataFrame, zones: DataFrame, k: int, measures: tuple[Column, ...], named: bool = True,
              id_alias: str = "zone_id") -> DataFrame:
    agg = kept.groupBy(F.col("PULocationID").alias(id_alias)).agg(trips(), *measures)
    order = (F.col("trips").desc(), F.col(id_alias).asc_nulls_last())
    best = top_k(agg, k, *order)
    if not named:
        return best
    return sorted_small(with_zone_name(best, zones, id_alias), *order)


def raw_yellow_top_zones(raw: DataFrame, zones: DataFrame, period: "Period | str", k: int = 15) -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.contains(F.col(YELLOW.start)) & _fare_ok())
    return _zone_top(kept, zones, k, (_mean(r.col("fare_amount")).alias("avg_fare"),
                                      _mean(r.col("trip_distance")).alias("avg_dist")))


def raw_yellow_payment(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.year_contains(F.col(YELLOW.start)))
    agg = kept.groupBy(F.col("payment_type").alias("payment_code")).agg(trips())
    labelled = agg.withColumn("payment_label",
                              lb.label(F.col("payment_code"), lb.RAW_PAYMENT_LABELS, lb.RAW_PAYMENT_DEFAULT))
    return ranked(labelled.select("payment_code", "payment_label", "trips"), "payment_code")


def raw_yellow_revenue(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.year_contains(F.col(YELLOW.start)))
    return kept.agg(*[r.sum_rounded(r.col(c)).alias(a) for c, a in YELLOW_REVENUE_PARTS])


# ---- green ------------------------------------------------------------------

def raw_green_kpis(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.year_contains(F.col(GREEN.start)) & _fare_ok()
                      & F.col("trip_distance").between(*DISTANCE_RANGE))
    return kept.agg(F.count(F.lit(1)).alias("total_trips"), _mean(r.col("fare_amount")).alias("avg_fare"),
                    _mean(r.col("trip_distance")).alias("avg_distance"),
                    r.sum_rounded(r.col("total_amount")).alias("total_revenue"))


def raw_green_hourly(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.year_contains(F.col(GREEN.start)))
    return (kept.groupBy(F.hour(F.col(GREEN.start)).alias("hour_of_day"))
            .agg(trips(), _mean(r.col("fare_amount")).alias("avg_fare")).transform(lambda d: sorted_small(d, "hour_of_day")))


def raw_green_top_zones(raw: DataFrame, zones: DataFrame, period: "Period | str", k: int = 15) -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.year_contains(F.col(GREEN.start)))
    return _zone_top(kept, zones, k, (_mean(r.col("fare_amount")).alias("avg_fare"),))


# ---- for-hire vehicles -----------------------------------------------------------

def raw_fhv_kpis(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    dur = _boundaries(FHV.start, FHV.end)
    kept = raw.filter(p.contains(F.col(FHV.start)) & dur.between(1, 300))
    return kept.agg(F.count(F.lit(1)).alias("total_trips"),
                    _mean(_boundaries_sql(FHV.start, FHV.end)).alias("avg_duration_min"),
                    F.count_distinct(F.col("dispatching_base_num")).alias("unique_bases"))


def raw_fhv_hourly(raw: DataFrame, period: "Period | str") -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.contains(F.col(FHV.start)))
    return (kept.groupBy(F.hour(F.col(FHV.start)).alias("hour_of_day"))
            .agg(trips(), _mean(_boundaries_sql(FHV.start, FHV.end)).alias("avg_duration")).transform(lambda d: sorted_small(d, "hour_of_day")))


def raw_fhv_top_bases(raw: DataFrame, period: "Period | str", k: int = 10) -> DataFrame:
    p = Period.parse(period)
    kept = raw.filter(p.year_contains(F.col(FHV.start)))
    agg = kept.groupBy(F.col("dispatching_base_num").alias("base")).agg(trips())
    return top_k(agg, k, F.col("trips").desc(), F.col("base").asc_nulls_last())


# ---- bike share -----------------------------------------------------------------

BIKE_BOUNDARIES_SQL = _boundaries_sql(BIKE.start_ts, BIKE.end_ts)


def raw_bike_up_to(raw: DataFrame, max_minutes: int = 180) -> DataFrame:
    """Raw rides whose stamps both parse and lie 1 to ``max_minutes`` minute boundaries apart."""
    cast = (f"(floor(unix_timestamp(try_cast(`{BIKE.end}` AS TIMESTAMP_NTZ)) / 60.0D) "
            f"- floor(unix_timestamp(try_cast(`{BIKE.start}` AS TIMESTAMP_NTZ)) / 60.0D))")
    return with_cast_stamps(raw.filter(F.expr(f"{bike_stamp_form_sql()} AND {cast} BETWEEN 1 AND {max_minutes}")))


def raw_bike_kpis(raw: DataFrame) -> DataFrame:
    kept = raw_bike_up_to(raw)
    return kept.agg(
        F.count(F.lit(1)).alias("total_trips"), _mean(BIKE_BOUNDARIES_SQL).alias("avg_duration_min"),
        F.count_if(F.col("member_casual") == "member").alias("member_trips"),
        F.count_if(F.col("member_casual") == "casual").alias("casual_trips"),
        F.count_if(F.col("rideable_type") == "electric_bike").alias("electric_trips"),
        F.count_if(F.col("rideable_type") == "classic_bike").alias("classic_trips"))


def raw_bike_hourly(raw: DataFrame) -> DataFrame:
    kept = raw_bike_up_to(raw)
    return (kept.groupBy(F.hour(F.col(BIKE.start_ts)).alias("hour_of_day"))
            .agg(trips(), _mean(BIKE_BOUNDARIES_SQL).alias("avg_duration"))
            .transform(lambda d: sorted_small(d, "hour_of_day")))


def raw_bike_top_stations(raw: DataFrame, k: int = 20) -> DataFrame:
    parsed = with_parsed_stamps(raw).filter(F.col("start_station_name").isNotNull())
    agg = (parsed.groupBy(F.col("start_station_name").alias("station"))
           .agg(trips(), _mean(BIKE_BOUNDARIES_SQL).alias("avg_duration")))
    return top_k(agg, k, F.col("trips").desc(), F.col("station").asc_nulls_last())


def raw_bike_user_type(raw: DataFrame) -> DataFrame:
    parsed = with_parsed_stamps(raw)
    return (parsed.groupBy(F.col("member_casual").alias("user_type"))
            .agg(trips(), _mean(BIKE_BOUNDARIES_SQL).alias("avg_duration")))


def raw_bike_vehicle_type(raw: DataFrame) -> DataFrame:
    parsed = with_parsed_stamps(raw)
    return (parsed.groupBy(F.col("rideable_type").alias("bike_type"))
            .agg(trips(), _mean(BIKE_BOUNDARIES_SQL).alias("avg_duration")))


# ---- cross-mode summary ------------------------------------------------------------

SUMMARY_PREFIXES = {"yellow": "yellow_taxi", "green": "green_taxi", "fhv": "fhv", "citibike": "citibike"}


def combined_summary(spark, kpis_by_mode: dict[str, "DataFrame | None"],
                     columns: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """One row: every mode's raw KPI row, columns prefixed by mode, plus ``total_all_trips``.

    ``kpis_by_mode`` maps each mode to its one-row KPI frame, or None when the
    mode's input is absent; an absent mode's columns are NULL and add 0 trips.
    The one-row frames are stacked by name and folded into one row.
    """
    stacked = None
    for mode, prefix in SUMMARY_PREFIXES.items():
        kpis = kpis_by_mode.get(mode)
        if kpis is None:
            continue
        part = kpis.select(*[F.col(name).alias(f"{prefix}_{name}") for name, _ in columns[mode]])
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    if stacked is None:
        stacked = spark.range(0)
    present = set(stacked.columns)
    out_cols = []
    for mode, prefix in SUMMARY_PREFIXES.items():
        for name, dtype in columns[mode]:
            full = f"{prefix}_{name}"
            out_cols.append(F.first(F.col(full), ignorenulls=True).alias(full) if full in present
                            else F.lit(None).cast(dtype).alias(full))
    row = stacked.agg(*out_cols)
    total = None
    for prefix in SUMMARY_PREFIXES.values():
        term = F.coalesce(F.col(f"{prefix}_total_trips"), F.lit(0))
        total = term if total is None else total + term
    return row.select(total.cast("long").alias("total_all_trips"), *row.columns)


# ---- queries over the whole raw yellow file or one year ------------------------------

def yearly_kpis(raw: DataFrame, year: int) -> DataFrame:
    """Yellow trips of a year with fares in range: count, mean fare, billed revenue."""
    kept = raw.filter(year_range(F.col(YELLOW.start), year) & _fare_ok())
    return kept.agg(F.count(F.lit(1)).alias("total_trips"), _mean(r.col("fare_amount")).alias("avg_fare"),
                    r.sum_rounded(r.col("total_amount")).alias("total_revenue"))


def yearly_hourly(raw: DataFrame, year: int) -> DataFrame:
    kept = raw.filter(year_range(F.col(YELLOW.start), year))
    return (kept.groupBy(F.hour(F.col(YELLOW.start)).alias("hour"))
            .agg(trips(), _mean(r.col("fare_amount")).alias("avg_fare"))
            .transform(lambda d: sorted_small(d, "hour")))


def yearly_top_zones(raw: DataFrame, year: int, k: int = 15) -> DataFrame:
    kept = raw.filter(year_range(F.col(YELLOW.start), year))
    agg = kept.groupBy("PULocationID").agg(trips(), _mean(r.col("fare_amount")).alias("avg_fare"))
    return top_k(agg, k, F.col("trips").desc(), F.col("PULocationID").asc_nulls_last())


def fare_by_passenger_count(raw: DataFrame) -> DataFrame:
    return (raw.groupBy("passenger_count").agg(trips(), F.avg("fare_amount").alias("avg_fare"))
            .orderBy(F.col("passenger_count").asc_nulls_last()))


def hourly_timeline(raw: DataFrame) -> DataFrame:
    """Trips per wall-clock hour, date included; a NULL pickup is its own row."""
    return (raw.groupBy(tc.hour_start(F.col(YELLOW.start)).alias("pickup_hour")).agg(trips())
            .orderBy(F.col("pickup_hour").asc_nulls_last()))


def revenue_by_hour(raw: DataFrame) -> DataFrame:
    return (raw.groupBy(F.hour(F.col(YELLOW.start)).alias("hour_of_day")).agg(F.sum("total_amount").alias("revenue"))
            .transform(lambda d: sorted_small(d, F.col("hour_of_day").asc_nulls_last())))


def fhv_top_pickup_ids(raw: DataFrame, k: int = 5) -> DataFrame:
    agg = raw.groupBy("PUlocationID").agg(trips())
    return top_k(agg, k, F.col("trips").desc(), F.col("PUlocationID").asc_nulls_last())
