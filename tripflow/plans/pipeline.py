"""The scheduled monthly run and its parts: input gate, raw reports job, KPI load.

Order of a run: check that every mode's input exists (fail naming all absent
ones), run the four monthly jobs, run the raw reports, turn the curated KPI
rows into long-form records and apply them to the KPI store, which is written
to a new location.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.rounding import pct
from tripflow.operators import raw as rawops
from tripflow.operators import warehouse as wh
from tripflow.operators.cleaning import cleaning_count_row, with_parsed_stamps
from tripflow.plans.monthly import MonthlyJobResult, run_monthly_job
from tripflow.period import Period
from tripflow.sources.schemas import MODE_ORDER, profile
from tripflow.sources.sinks import sink_json, sink_reports

# Columns of each mode's raw KPI row, as they appear in the cross-mode summary.
RAW_KPI_COLUMNS = {
    "yellow": [("total_trips", "bigint"), ("avg_fare", "double"), ("avg_distance", "double"),
               ("avg_duration_min", "double"), ("avg_passengers", "double"), ("avg_tip", "double"),
               ("total_base_fare", "double"), ("total_tips", "double"), ("total_tolls", "double"),
               ("total_mta_tax", "double"), ("total_congestion", "double"), ("total_improvement", "double"),
               ("total_revenue", "double")],
    "green": [("total_trips", "bigint"), ("avg_fare", "double"), ("avg_distance", "double"),
              ("total_revenue", "double")],
    "fhv": [("total_trips", "bigint"), ("avg_duration_min", "double"), ("unique_bases", "bigint")],
    "citibike": [("total_trips", "bigint"), ("avg_duration_min", "double"), ("member_trips", "bigint"),
                 ("casual_trips", "bigint"), ("electric_trips", "bigint"), ("classic_trips", "bigint")],
}


class MissingInputs(RuntimeError):
    """Raised by the input gate; ``modes`` lists every absent mode."""

    def __init__(self, modes: list[str]):
        super().__init__("missing trip inputs for: " + ", ".join(modes))
        self.modes = modes


def trip_inputs_check(spark: SparkSession, raw_by_mode: dict[str, "DataFrame | None"], period: "Period | str",
                      fail_on_missing: bool = True) -> DataFrame:
    """Per mode: present, total rows, rows starting in the period; one pass per present table."""
    p = Period.parse(period)
    absent = [m for m in MODE_ORDER if raw_by_mode.get(m) is None]
    if absent and fail_on_missing:
        raise MissingInputs(absent)
    frames = []
    for i, mode in enumerate(MODE_ORDER):
        raw = raw_by_mode.get(mode)
        if raw is None:
            frames.append(spark.range(1).select(F.lit(mode).alias("mode"), F.lit(False).alias("present"),
                                                F.lit(0).cast("long").alias("total_rows"),
                                                F.lit(0).cast("long").alias("period_rows"), F.lit(i).alias("_o")))
            continue
        prof = profile(mode)
        src = with_parsed_stamps(raw) if prof.text_stamps else raw
        frames.append(src.agg(F.count(F.lit(1)).alias("total_rows"),
                              F.count_if(F.coalesce(p.contains(F.col(prof.start_ts)), F.lit(False)))
                              .alias("period_rows"))
                      .select(F.lit(mode).alias("mode"), F.lit(True).alias("present"), "total_rows",
                              "period_rows", F.lit(i).alias("_o")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.coalesce(1).sortWithinPartitions("_o").drop("_o")


def cleaning_counts(raw_by_mode: dict[str, DataFrame], period: "Period | str") -> DataFrame:
    """Rows before and after each mode's cleaning for the month."""
    frames = [cleaning_count_row(raw_by_mode[m], m, period).withColumn("_o", F.lit(i))
              for i, m in enumerate(MODE_ORDER) if m in raw_by_mode]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return (out.select("mode", "rows_before", "rows_after",
                       (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"),
                       F.when(F.col("rows_before") > 0, pct(F.col("rows_after"), F.col("rows_before"), 2))
                       .alias("kept_pct"), "_o")
            .coalesce(1).sortWithinPartitions("_o").drop("_o"))


def raw_reports(raw_by_mode: dict[str, "DataFrame | None"], zones: DataFrame, period: "Period | str"
                ) -> dict[str, DataFrame]:
    """The eighteen raw reports of the modes whose input is present (lazy)."""
    y, g, f, b = (raw_by_mode.get(m) for m in MODE_ORDER)
    out: dict[str, DataFrame] = {}
    if y is not None:
        out.update(raw_yellow_kpis=rawops.raw_yellow_kpis(y, period),
                   raw_yellow_hourly=rawops.raw_yellow_hourly(y, period),
                   raw_yellow_daily=rawops.raw_yellow_daily(y, period),
                   raw_yellow_dow=rawops.raw_yellow_dow(y, period),
                   raw_yellow_top_zones=rawops.raw_yellow_top_zones(y, zones, period),
                   raw_yellow_payment=rawops.raw_yellow_payment(y, period),
                   raw_yellow_revenue=rawops.raw_yellow_revenue(y, period))
    if g is not None:
        out.update(raw_green_kpis=rawops.raw_green_kpis(g, period),
                   raw_green_hourly=rawops.raw_green_hourly(g, period),
                   raw_green_top_zones=rawops.raw_green_top_zones(g, zones, period))
    if f is not None:
        out.update(raw_fhv_kpis=rawops.raw_fhv_kpis(f, period),
                   raw_fhv_hourly=rawops.raw_fhv_hourly(f, period),
                   raw_fhv_top_bases=rawops.raw_fhv_top_bases(f, period))
    if b is not None:
        out.update(raw_bike_kpis=rawops.raw_bike_kpis(b), raw_bike_hourly=rawops.raw_bike_hourly(b),
                   raw_bike_top_stations=rawops.raw_bike_top_stations(b),
                   raw_bike_user_type=rawops.raw_bike_user_type(b),
                   raw_bike_vehicle_type=rawops.raw_bike_vehicle_type(b))
    return out


RAW_KPI_REPORT = {"yellow": "raw_yellow_kpis", "green": "raw_green_kpis", "fhv": "raw_fhv_kpis",
                  "citibike": "raw_bike_kpis"}


def summary_nested(flat: DataFrame) -> DataFrame:
    """The summary row nested by mode, for the JSON record."""
    nested = []
    for mode, prefix in rawops.SUMMARY_PREFIXES.items():
        nested.append(F.struct(*[F.col(f"{prefix}_{n}").alias(n) for n, _ in RAW_KPI_COLUMNS[mode]]).alias(prefix))
    return flat.select(*nested, "total_all_trips")


def run_raw_reports_job(spark: SparkSession, raw_by_mode: dict[str, "DataFrame | None"], zones: DataFrame,
                        period: "Period | str", out_dir: str) -> DataFrame:
    """Write each raw report as its own Parquet dataset and the cross-mode summary as JSON.

    A mode whose input is absent is skipped.  Returns the flat summary row,
    read back from the written KPI reports.
    """
    paths = sink_reports(raw_reports(raw_by_mode, zones, period), f"{out_dir}/reports")
    kpis = {m: (spark.read.parquet(paths[RAW_KPI_REPORT[m]]) if RAW_KPI_REPORT[m] in paths else None)
            for m in MODE_ORDER}
    flat = rawops.combined_summary(spark, kpis, RAW_KPI_COLUMNS)
    sink_json(summary_nested(flat), f"{out_dir}/combined_summary")
    return flat


@dataclass
class ScheduledRunResult:
    period: str
    inputs: DataFrame
    jobs: dict[str, MonthlyJobResult] = field(default_factory=dict)
    raw_summary: DataFrame | None = None
    kpi_records: DataFrame | None = None
    store_path: str = ""


def curated_kpi_records(spark: SparkSession, jobs: dict[str, MonthlyJobResult], as_of: "dt.datetime | str"
                        ) -> DataFrame:
    """The curated KPI rows of the month's jobs as long-form KPI records."""
    frames = []
    for mode, res in jobs.items():
        kpis = spark.read.json(res.kpi_path) if res.kpi_path else None
        if kpis is None:
            continue
        frames.append(wh.kpis_to_long(kpis, mode, res.period, as_of))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_monthly_schedule(spark: SparkSession, raw_by_mode: dict[str, "DataFrame | None"], zones: DataFrame,
                         bases: DataFrame, period: "Period | str", out_root: str, as_of: "dt.datetime | str",
                         current_store: DataFrame | None = None) -> ScheduledRunResult:
    """Gate, four monthly jobs, raw reports, then the KPI load into a new store location."""
    p = Period.parse(period)
    inputs = trip_inputs_check(spark, raw_by_mode, p)
    result = ScheduledRunResult(p.label, inputs)
    # The four mode jobs are independent; their Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(MODE_ORDER)) as pool:
        futures = {mode: pool.submit(run_monthly_job, spark, raw_by_mode[mode], mode, p, f"{out_root}/{mode}",
                                     zones, bases) for mode in MODE_ORDER}
        result.jobs = {mode: futures[mode].result() for mode in MODE_ORDER}
    result.raw_summary = run_raw_reports_job(spark, raw_by_mode, zones, p, f"{out_root}/raw")
    records = curated_kpi_records(spark, result.jobs, as_of)
    store = wh.kpi_upsert(current_store, records)
    result.store_path = f"{out_root}/kpi_store"
    store.write.mode("errorifexists").parquet(result.store_path)
    result.kpi_records = records
    return result

