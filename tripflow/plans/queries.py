"""Ready-to-run queries over a data folder.

Each function takes a session and the folder holding the input tables
(``yellow_trips.parquet``, ``zones.parquet``, ...) and returns a lazy
DataFrame; parameters have the defaults of a regular monthly run.  Jobs that
write (the monthly jobs, warehouse loads and exports) write under the
cluster's shared folder and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.operators import curated, insights, movement, network, quality, raw
from tripflow.operators import warehouse as wh
from tripflow.period import DEFAULT_PERIOD, Period
from tripflow.plans import inputs as src
from tripflow.plans import pipeline
from tripflow.plans.monthly import run_monthly_job
from tripflow.plans.sql import PAYMENT_MIX_SQL, register_tables, sql_query
from tripflow.session import run_dir
from tripflow.sources.places import sink_by_place
from tripflow.sources.schemas import HOURLY_TABLE_SCHEMA, KPI_STORE_SCHEMA, MODE_ORDER, STORED_ZONES_SCHEMA, profile
from tripflow.sources.sinks import read_processed, sink_csv_snapshot, sink_if_absent, sink_processed
from tripflow.sources.warehouse_io import scan_warehouse
from tripflow.streaming.hourly import run_hourly_stream, run_stream
from tripflow.streaming.windows import windowed_pickups


def default_as_of(period: str) -> dt.datetime:
    """Record time used when none is given: the first instant after the month."""
    return Period.parse(period).end

# ---- curated monthly reports --------------------------------------------------


def yellow_kpis(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.yellow_kpis(src.processed(spark, data_dir, "yellow", period))


def yellow_hourly(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.yellow_hourly(src.processed(spark, data_dir, "yellow", period))


def yellow_daily(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.yellow_daily(src.processed(spark, data_dir, "yellow", period))


def yellow_dow(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.yellow_dow(src.processed(spark, data_dir, "yellow", period))


def yellow_top_zones(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 15) -> DataFrame:
    return curated.yellow_top_zones(src.processed(spark, data_dir, "yellow", period), src.zones(spark, data_dir), k)


def yellow_payment(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.yellow_payment(src.processed(spark, data_dir, "yellow", period))


def yellow_revenue(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.yellow_revenue(src.processed(spark, data_dir, "yellow", period))


def yellow_vendor(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.yellow_vendor(src.processed(spark, data_dir, "yellow", period))


def green_kpis(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.green_kpis(src.processed(spark, data_dir, "green", period))


def green_hourly(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.green_hourly(src.processed(spark, data_dir, "green", period))


def green_dow(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.green_dow(src.processed(spark, data_dir, "green", period))


def green_top_zones(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 15) -> DataFrame:
    return curated.green_top_zones(src.processed(spark, data_dir, "green", period), src.zones(spark, data_dir), k)


def green_trip_type(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.green_trip_type(src.processed(spark, data_dir, "green", period))


def green_revenue(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.green_revenue(src.processed(spark, data_dir, "green", period))


def fhv_kpis(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.fhv_kpis(src.processed(spark, data_dir, "fhv", period, lookups=False))


def fhv_hourly(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.fhv_hourly(src.processed(spark, data_dir, "fhv", period, lookups=False))


def fhv_dow(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.fhv_dow(src.processed(spark, data_dir, "fhv", period, lookups=False))


def fhv_top_zones(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 15) -> DataFrame:
    t = src.processed(spark, data_dir, "fhv", period, lookups=False)
    return curated.fhv_top_zones_of_ids(t, src.zones(spark, data_dir), k)


def fhv_companies(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    t = src.processed(spark, data_dir, "fhv", period, lookups=False)
    return curated.fhv_companies_of_bases(t, src.bases(spark, data_dir))


def fhv_shared(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.fhv_shared(src.processed(spark, data_dir, "fhv", period, lookups=False))


def bike_kpis(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.bike_kpis(src.processed(spark, data_dir, "citibike", period))


def bike_hourly(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.bike_hourly(src.processed(spark, data_dir, "citibike", period))


def bike_dow(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.bike_dow(src.processed(spark, data_dir, "citibike", period))


def bike_daily(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.bike_daily(src.processed(spark, data_dir, "citibike", period))


def bike_top_start_stations(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                            k: int = 20) -> DataFrame:
    return curated.bike_top_start_stations(src.processed(spark, data_dir, "citibike", period), k)


def bike_top_end_stations(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                          k: int = 20) -> DataFrame:
    return curated.bike_top_end_stations(src.processed(spark, data_dir, "citibike", period), k)


def bike_user_type(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.bike_user_type(src.processed(spark, data_dir, "citibike", period))


def bike_vehicle_type(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.bike_vehicle_type(src.processed(spark, data_dir, "citibike", period))


def bike_duration_histogram(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.bike_duration_histogram(src.processed(spark, data_dir, "citibike", period))


# ---- raw reports ------------------------------------------------------------------


def raw_yellow_kpis(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_yellow_kpis(src.raw_trips(spark, data_dir, "yellow"), period)


def raw_yellow_hourly(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_yellow_hourly(src.raw_trips(spark, data_dir, "yellow"), period)


def raw_yellow_daily(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_yellow_daily(src.raw_trips(spark, data_dir, "yellow"), period)


def raw_yellow_dow(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_yellow_dow(src.raw_trips(spark, data_dir, "yellow"), period)


def raw_yellow_top_zones(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 15) -> DataFrame:
    return raw.raw_yellow_top_zones(src.raw_trips(spark, data_dir, "yellow"), src.zones(spark, data_dir), period, k)


def raw_yellow_payment(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_yellow_payment(src.raw_trips(spark, data_dir, "yellow"), period)


def raw_yellow_revenue(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_yellow_revenue(src.raw_trips(spark, data_dir, "yellow"), period)


def raw_green_kpis(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_green_kpis(src.raw_trips(spark, data_dir, "green"), period)


def raw_green_hourly(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_green_hourly(src.raw_trips(spark, data_dir, "green"), period)


def raw_green_top_zones(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 15) -> DataFrame:
    return raw.raw_green_top_zones(src.raw_trips(spark, data_dir, "green"), src.zones(spark, data_dir), period, k)


def raw_fhv_kpis(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_fhv_kpis(src.raw_trips(spark, data_dir, "fhv"), period)


def raw_fhv_hourly(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return raw.raw_fhv_hourly(src.raw_trips(spark, data_dir, "fhv"), period)


def raw_fhv_top_bases(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 10) -> DataFrame:
    return raw.raw_fhv_top_bases(src.raw_trips(spark, data_dir, "fhv"), period, k)


def raw_bike_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.raw_bike_kpis(src.raw_trips(spark, data_dir, "citibike"))


def raw_bike_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.raw_bike_hourly(src.raw_trips(spark, data_dir, "citibike"))


def raw_bike_top_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return raw.raw_bike_top_stations(src.raw_trips(spark, data_dir, "citibike"), k)


def raw_bike_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.raw_bike_user_type(src.raw_trips(spark, data_dir, "citibike"))


def raw_bike_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.raw_bike_vehicle_type(src.raw_trips(spark, data_dir, "citibike"))


def trip_count(spark: SparkSession, data_dir: str, mode: str = "yellow") -> DataFrame:
    """Plain row count of a raw trip table."""
    return src.raw_trips(spark, data_dir, mode).agg(F.count(F.lit(1)).alias("trips"))


# ---- published queries over the raw file -------------------------------------------


def yearly_kpis(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return raw.yearly_kpis(src.raw_trips(spark, data_dir, "yellow"), year)


def yearly_hourly(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    return raw.yearly_hourly(src.raw_trips(spark, data_dir, "yellow"), year)


def yearly_top_zones(spark: SparkSession, data_dir: str, year: int = 2025, k: int = 15) -> DataFrame:
    return raw.yearly_top_zones(src.raw_trips(spark, data_dir, "yellow"), year, k)


def fare_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.fare_by_passenger_count(src.raw_trips(spark, data_dir, "yellow"))


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.hourly_timeline(src.raw_trips(spark, data_dir, "yellow"))


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.revenue_by_hour(src.raw_trips(spark, data_dir, "yellow"))


def fhv_top_pickup_ids(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return raw.fhv_top_pickup_ids(src.raw_trips(spark, data_dir, "fhv"), k)


def zone_matrix(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return curated.zone_matrix(src.processed(spark, data_dir, "yellow", period), src.zones(spark, data_dir))


# ---- analyses ---------------------------------------------------------------------


def _all_modes(spark: SparkSession, data_dir: str, period: str) -> dict[str, DataFrame]:
    """Every mode's processed trips; the cross-mode analyses use no FHV lookup."""
    return {m: src.processed(spark, data_dir, m, period, lookups=False) for m in MODE_ORDER}


def revenue_shares(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.revenue_shares(yellow_revenue(spark, data_dir, period))


def zone_fare_ranking(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 15) -> DataFrame:
    return insights.zone_fare_ranking(yellow_top_zones(spark, data_dir, period, k))


def zone_hotspots(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                  k: int | None = None) -> DataFrame:
    return insights.zone_hotspots(src.processed(spark, data_dir, "yellow", period), src.zones(spark, data_dir), k)


def category_shares(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.category_shares({
        "yellow": (src.processed(spark, data_dir, "yellow", period), ("payment_label", "vendor_label")),
        "citibike": (src.processed(spark, data_dir, "citibike", period), ("member_casual", "rideable_type"))})


def hourly_by_mode(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.hourly_by_mode(_all_modes(spark, data_dir, period))


def hourly_demand_tiers(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                        thresholds: dict | None = None) -> DataFrame:
    return insights.hourly_demand_tiers(_all_modes(spark, data_dir, period), thresholds)


def demand_heatmap(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.demand_heatmap(src.processed(spark, data_dir, "yellow", period), period)


def mode_share(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.mode_share(_all_modes(spark, data_dir, period))


def mode_comparison(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                    baseline: str = "yellow") -> DataFrame:
    return insights.mode_comparison(_all_modes(spark, data_dir, period), baseline)


def peak_periods(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.peak_periods(_all_modes(spark, data_dir, period))


def airport_premium(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.airport_premium(src.processed(spark, data_dir, "yellow", period), src.zones(spark, data_dir))


def hourly_growth(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, hours: int = 2) -> DataFrame:
    return insights.hourly_growth(_all_modes(spark, data_dir, period), hours)


def time_band_modes(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, start: int = 6,
                    end: int = 8) -> DataFrame:
    return insights.time_band_modes(_all_modes(spark, data_dir, period), start, end)


def daily_anomalies(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                    threshold: float = 20.0) -> DataFrame:
    return insights.daily_anomalies(src.processed(spark, data_dir, "yellow", period), period,
                                    "tpep_pickup_datetime", threshold)


def segment_contrast(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.segment_contrast(src.processed(spark, data_dir, "yellow", period), period)


def trip_correlations(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return insights.trip_correlations(src.processed(spark, data_dir, "yellow", period))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.month_over_month({m: (src.valid_rows_any_month(spark, data_dir, m), profile(m).start_ts)
                                      for m in MODE_ORDER})


def pickup_density(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, cell_m: float = 150.0,
                   ref_lat: float = 40.73) -> DataFrame:
    return insights.pickup_density(src.processed(spark, data_dir, "citibike", period), cell_m, ref_lat)


# ---- data quality -------------------------------------------------------------------


def column_completeness(spark: SparkSession, data_dir: str,
                        columns: Sequence[str] = quality.YELLOW_CHECKED_COLUMNS) -> DataFrame:
    return quality.column_completeness(src.raw_trips(spark, data_dir, "yellow"), columns)


def quality_issues(spark: SparkSession, data_dir: str, as_of: "dt.datetime | str | None" = None,
                   period: str = DEFAULT_PERIOD) -> DataFrame:
    return quality.quality_issues(src.raw_trips(spark, data_dir, "yellow"), as_of or default_as_of(period))


def repair_trips(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                 as_of: "dt.datetime | str | None" = None) -> DataFrame:
    return quality.repair_trips(src.raw_trips(spark, data_dir, "yellow"), period, as_of or default_as_of(period))


def quality_scorecard(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return quality.quality_scorecard({m: src.raw_trips(spark, data_dir, m) for m in MODE_ORDER}, period)


def cleaning_counts(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    return pipeline.cleaning_counts({m: src.raw_trips(spark, data_dir, m) for m in MODE_ORDER}, period)


def trip_inputs_check(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    raws = {m: src.raw_trips_if_present(spark, data_dir, m) for m in MODE_ORDER}
    return pipeline.trip_inputs_check(spark, raws, period)


# ---- warehouse -------------------------------------------------------------------------


def kpi_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI store built from an empty store and every incoming KPI record (lazy)."""
    return wh.kpi_upsert(None, src.kpi_loads(spark, data_dir))


def hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse hourly table built from an empty table and every incoming load (lazy)."""
    return wh.hourly_store_insert(None, src.hourly_loads(spark, data_dir))


def kpi_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every incoming KPI record; the store is written to a new location and read back."""
    path = run_dir(spark, "kpi_store")
    kpi_store(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.schema(KPI_STORE_SCHEMA).parquet(path)


def hourly_store_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_dir(spark, "hourly_table")
    hourly_table(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.schema(HOURLY_TABLE_SCHEMA).parquet(path)


def hourly_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.hourly_constraint_violations(src.hourly_loads(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.kpi_summary(kpi_store(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.revenue_breakdown(kpi_store(spark, data_dir))


def stored_kpis(spark: SparkSession, data_dir: str, dataset: str | None = None, limit: int | None = None
                ) -> DataFrame:
    return wh.stored_kpis(kpi_store(spark, data_dir), dataset, limit)


def stored_top_zones(spark: SparkSession, data_dir: str, k: int | None = 5) -> DataFrame:
    return wh.stored_top_zones(src.zone_loads(spark, data_dir), k)


def stored_hourly(spark: SparkSession, data_dir: str, dataset: str = "yellow") -> DataFrame:
    return wh.stored_hourly(hourly_table(spark, data_dir), dataset)


def busiest_hours(spark: SparkSession, data_dir: str, dataset: str = "yellow", data_month: str = "2025-01",
                  k: int = 5) -> DataFrame:
    return wh.busiest_hours(hourly_table(spark, data_dir), dataset, data_month, k)


def kpis_to_long(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                 as_of: "dt.datetime | str | None" = None) -> DataFrame:
    as_of = as_of or default_as_of(period)
    label = Period.parse(period).label
    rows = [wh.kpis_to_long(yellow_kpis(spark, data_dir, period), "yellow", label, as_of),
            wh.kpis_to_long(green_kpis(spark, data_dir, period), "green", label, as_of),
            wh.kpis_to_long(fhv_kpis(spark, data_dir, period), "fhv", label, as_of),
            wh.kpis_to_long(bike_kpis(spark, data_dir, period), "citibike", label, as_of)]
    out = rows[0]
    for f in rows[1:]:
        out = out.unionByName(f)
    return out


def conform_hourly_reports(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                           as_of: "dt.datetime | str | None" = None) -> DataFrame:
    as_of = as_of or default_as_of(period)
    label = Period.parse(period).label
    parts = [wh.conform_hourly(yellow_hourly(spark, data_dir, period), "yellow", label, as_of),
             wh.conform_hourly(green_hourly(spark, data_dir, period), "green", label, as_of),
             wh.conform_hourly(fhv_hourly(spark, data_dir, period), "fhv", label, as_of),
             wh.conform_hourly(bike_hourly(spark, data_dir, period), "citibike", label, as_of)]
    out = parts[0]
    for f in parts[1:]:
        out = out.unionByName(f)
    return out


def conform_dow_reports(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                        as_of: "dt.datetime | str | None" = None) -> DataFrame:
    as_of = as_of or default_as_of(period)
    label = Period.parse(period).label
    parts = [wh.conform_dow(yellow_dow(spark, data_dir, period), "yellow", label, as_of),
             wh.conform_dow(green_dow(spark, data_dir, period), "green", label, as_of),
             wh.conform_dow(fhv_dow(spark, data_dir, period), "fhv", label, as_of),
             wh.conform_dow(bike_dow(spark, data_dir, period), "citibike", label, as_of)]
    out = parts[0]
    for f in parts[1:]:
        out = out.unionByName(f)
    return out


def conform_zone_reports(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, k: int = 15,
                         as_of: "dt.datetime | str | None" = None) -> DataFrame:
    """The yellow and green top pickup zones as rows of the warehouse's zone table."""
    label, as_of = Period.parse(period).label, as_of or default_as_of(period)
    return wh.conform_zones(yellow_top_zones(spark, data_dir, period, k), "yellow", label, as_of).unionByName(
        wh.conform_zones(green_top_zones(spark, data_dir, period, k), "green", label, as_of))


def conform_daily_reports(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                          as_of: "dt.datetime | str | None" = None) -> DataFrame:
    """Trips per day of the month of all four modes as rows of the warehouse's daily table."""
    label, as_of = Period.parse(period).label, as_of or default_as_of(period)
    parts = [wh.conform_daily(curated.daily(src.processed(spark, data_dir, m, period, lookups=False)), m, label, as_of)
             for m in MODE_ORDER]
    return reduce(DataFrame.unionByName, parts)


def zone_pair_fares(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Trips, mean fare and mean duration of the month's valid yellow trips for each pair of zones."""
    return curated.zone_pair_fares(src.processed(spark, data_dir, "yellow", period), src.zones(spark, data_dir))


def station_pairs(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The month's valid bike rides for each start and end station, with mean duration."""
    return curated.station_pairs(src.processed(spark, data_dir, "citibike", period))


def _warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, StructType, list]]:
    """Rows, schema and snapshot order of every warehouse table that is served."""
    return {
        "analytics_kpis": (kpi_store(spark, data_dir), KPI_STORE_SCHEMA,
                           [F.col("dataset").asc_nulls_last(), F.col("metric_name").asc_nulls_last()]),
        "top_pickup_zones": (wh.stored_top_zones(src.zone_loads(spark, data_dir), None), STORED_ZONES_SCHEMA,
                             [F.col("trips").desc_nulls_last(), "dataset", "data_month", "zone_id"]),
        "hourly_analytics": (hourly_table(spark, data_dir), HOURLY_TABLE_SCHEMA,
                             [F.col("dataset").asc_nulls_last(), F.col("hour_of_day").asc_nulls_last()]),
    }


def warehouse_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write KPI, zone and hourly snapshots as headed text; return the KPI snapshot rows."""
    out = out_dir or run_dir(spark, "warehouse_export")
    tables = _warehouse_tables(spark, data_dir)
    for name, (rows, _, order) in tables.items():
        sink_csv_snapshot(rows, f"{out}/{name}", order)
    store, _, order = tables["analytics_kpis"]
    return store.orderBy(*order)


def warehouse_read_with_fallback(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                                 table: str = "analytics_kpis") -> DataFrame:
    """Serve a warehouse table: from the database if reachable, else its exported snapshot.

    ``table`` is ``analytics_kpis``, ``top_pickup_zones`` or ``hourly_analytics``.
    """
    snapshot = f"{run_dir(spark, 'warehouse_serve')}/{table}"
    rows, schema, order = _warehouse_tables(spark, data_dir)[table]
    sink_csv_snapshot(rows, snapshot, order)
    return scan_warehouse(spark, table, schema, jdbc_url=jdbc_url, snapshot=snapshot)


def sql_on_trips(spark: SparkSession, data_dir: str, text: str = PAYMENT_MIX_SQL, params: dict | None = None,
                 period: str = DEFAULT_PERIOD) -> DataFrame:
    register_tables(spark, data_dir)
    p = Period.parse(period)
    args = params if params is not None else {"start": p.start.strftime("%Y-%m-%d %H:%M:%S"),
                                              "end": p.end.strftime("%Y-%m-%d %H:%M:%S")}
    return sql_query(spark, text, args)


# ---- jobs ------------------------------------------------------------------------------


def _monthly_job(spark: SparkSession, data_dir: str, mode: str, period: str, out_dir: str | None) -> DataFrame:
    out = f"{out_dir.rstrip('/')}/{mode}" if out_dir else run_dir(spark, f"{mode}_monthly_job")
    zones = bases = None
    if mode == "fhv":
        zones, bases = src.zones(spark, data_dir), src.bases(spark, data_dir)
    elif mode in ("yellow", "green"):
        zones = src.zones(spark, data_dir)
    result = run_monthly_job(spark, src.raw_trips(spark, data_dir, mode), mode, period, out, zones, bases)
    return result.processed(spark)


def yellow_monthly_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                       out_dir: str | None = None) -> DataFrame:
    """Months run into the same ``out_dir`` stay side by side; without one the job gets a new folder."""
    return _monthly_job(spark, data_dir, "yellow", period, out_dir)


def green_monthly_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                      out_dir: str | None = None) -> DataFrame:
    return _monthly_job(spark, data_dir, "green", period, out_dir)


def fhv_monthly_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                    out_dir: str | None = None) -> DataFrame:
    return _monthly_job(spark, data_dir, "fhv", period, out_dir)


def bike_monthly_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                     out_dir: str | None = None) -> DataFrame:
    return _monthly_job(spark, data_dir, "citibike", period, out_dir)


def months_backfill(spark: SparkSession, data_dir: str, periods: Sequence[str] = ("2024-12", "2025-01", "2025-02"),
                    out_dir: str | None = None) -> DataFrame:
    """Run the four monthly jobs for several months into one store; trips stored there per mode and month.

    A month is replaced whole and no other is touched, so a stopped backfill is simply run again.
    """
    out = out_dir or run_dir(spark, "months_backfill")

    def fill(mode: str) -> DataFrame:
        for period in dict.fromkeys(periods):
            _monthly_job(spark, data_dir, mode, period, out)
        stored = read_processed(spark, f"{out.rstrip('/')}/{mode}/processed")
        return stored.groupBy(F.lit(mode).alias("dataset"), "data_month").agg(curated.trips())

    with ThreadPoolExecutor(max_workers=len(MODE_ORDER)) as pool:
        return reduce(DataFrame.unionByName, pool.map(fill, MODE_ORDER))


def warehouse_month_load(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                         as_of: "dt.datetime | str | None" = None, out_dir: str | None = None) -> DataFrame:
    """Add a month's reports to the four warehouse tables under ``out_dir``; rows already there stay as they are.

    Returns the rows and trips that each table now holds for the month.
    """
    out = (out_dir or run_dir(spark, "warehouse")).rstrip("/")
    month = F.col("data_month") == Period.parse(period).label
    tables = {"top_pickup_zones": (conform_zone_reports(spark, data_dir, period, as_of=as_of), wh.ZONE_KEY),
              "hourly_analytics": (conform_hourly_reports(spark, data_dir, period, as_of), wh.HOURLY_KEY),
              "dow_analytics": (conform_dow_reports(spark, data_dir, period, as_of), wh.TABLE_RULES["weekday"][0]),
              "daily_analytics": (conform_daily_reports(spark, data_dir, period, as_of), wh.TABLE_RULES["daily"][0])}
    held = [sink_if_absent(rows, f"{out}/{name}", key).filter(month).groupBy(F.lit(name).alias("table_name"), "dataset")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("trips").alias("trips")) for name, (rows, key) in tables.items()]
    return reduce(DataFrame.unionByName, held)


def raw_reports_job(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    raws = {m: src.raw_trips_if_present(spark, data_dir, m) for m in MODE_ORDER}
    return pipeline.run_raw_reports_job(spark, raws, src.zones(spark, data_dir), period,
                                        run_dir(spark, "raw_reports_job"))


def monthly_schedule_run(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD,
                         as_of: "dt.datetime | str | None" = None) -> DataFrame:
    """Gate, four monthly jobs, raw reports, then the month's KPI records merged into the store."""
    raws = {m: src.raw_trips_if_present(spark, data_dir, m) for m in MODE_ORDER}
    result = pipeline.run_monthly_schedule(spark, raws, src.zones(spark, data_dir), src.bases(spark, data_dir),
                                           period, run_dir(spark, "monthly_schedule_run"),
                                           as_of or default_as_of(period), current_store=kpi_store(spark, data_dir))
    return spark.read.schema(KPI_STORE_SCHEMA).parquet(result.store_path)


def yellow_hourly_stream(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The hourly report kept current by a stream over the folder's yellow trip files."""
    work = run_dir(spark, "yellow_hourly_stream")
    return run_hourly_stream(spark, f"{data_dir.rstrip('/')}/yellow_trips*.parquet", period, f"{work}/checkpoint",
                             f"{work}/result")


def weekly_kpis(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Trips, mean duration and share of the month per mode and ISO week."""
    return insights.weekly_kpis(_all_modes(spark, data_dir, period))


def station_balance(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Bike departures, arrivals and net flow per station for the month's valid rides."""
    return insights.station_balance(src.processed(spark, data_dir, "citibike", period))


# ---- all modes together ----------------------------------------------------------------


# ---- the flow of trips -------------------------------------------------------------------


def running_trips(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The most trips under way at once in each hour, per mode."""
    return movement.running_trips(_all_modes(spark, data_dir, period), period)


def taxi_before_bike(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, reach_minutes: float = 10) -> DataFrame:
    """For each bike ride, the last taxi drop-off in its zone shortly before."""
    taxis = {m: src.processed(spark, data_dir, m, period) for m in ("yellow", "green")}
    return movement.taxi_before_bike(taxis, src.processed(spark, data_dir, "citibike", period), src.zones(spark, data_dir),
                                     dt.timedelta(minutes=reach_minutes))


def duration_quantiles(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """Median and long durations per mode, for each day and the month, from daily summaries kept under ``out_dir``."""
    summaries = movement.duration_summaries(_all_modes(spark, data_dir, period))
    path = sink_processed(summaries, out_dir or run_dir(spark, "duration_summaries"), Period.parse(period).label)
    return movement.duration_quantiles(spark.read.schema(summaries.schema).parquet(path))


def station_busy_spells(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, gap_minutes: float = 5) -> DataFrame:
    """Spells in which rides leave a bike station in close succession."""
    return movement.station_busy_spells(src.processed(spark, data_dir, "citibike", period), dt.timedelta(minutes=gap_minutes))


def station_ranks(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Bike stations ranked by how much the flow of rides leads to them."""
    return network.station_ranks(station_pairs(spark, data_dir, period), run_dir(spark, "station_ranks"))


def cleaning_differences(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Yellow trips that strict cleaning or lenient repair keeps, with their copies in each."""
    return quality.cleaning_differences(src.processed(spark, data_dir, "yellow", period), repair_trips(spark, data_dir, period))


def late_trip_windows(spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD, delay_minutes: float = 30) -> DataFrame:
    """Yellow pickups in sliding one-hour windows from a stream of trip files, late reports counted apart."""
    work = run_dir(spark, "late_trip_windows")
    return run_stream(spark, f"{data_dir.rstrip('/')}/yellow_trips*.parquet", period, f"{work}/checkpoint", f"{work}/result",
                      totals=partial(windowed_pickups, delay_minutes=delay_minutes))
