"""The monthly job of one transport mode.

Steps: read raw trips with declared types, keep the month's valid rows, add
features, replace the month's partition of the processed store, then compute
the mode's reports from the stored partition and write them with the KPI
record.  Reading the reports back from the stored partition cuts the lineage:
a lost executor during report writing re-reads Parquet instead of re-running
the cleaning.  The reports run side by side, and each scans only its own
columns of the partition.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import curated
from tripflow.operators.cleaning import clean
from tripflow.operators.features import enrich
from tripflow.period import Period
from tripflow.sources.sinks import read_processed, sink_json, sink_processed, sink_reports
from tripflow.sources.schemas import profile

log = logging.getLogger(__name__)


@dataclass
class MonthlyJobResult:
    mode: str
    period: str
    processed_root: str
    processed_columns: list[str]
    rows_before: int
    rows_after: int
    report_paths: dict[str, str] = field(default_factory=dict)
    kpi_path: str = ""

    def processed(self, spark: SparkSession) -> DataFrame:
        """The month's stored processed trips, columns in processed order."""
        df = read_processed(spark, self.processed_root, self.period)
        return df.select(*self.processed_columns)


def processed_plan(raw: DataFrame, mode: str, period: "Period | str", zones: DataFrame | None = None,
                   bases: DataFrame | None = None) -> DataFrame:
    prof = profile(mode)
    return enrich(clean(raw, prof, period), prof, period, zones, bases)


def run_monthly_job(spark: SparkSession, raw: DataFrame, mode: str, period: "Period | str", out_root: str,
                    zones: DataFrame | None = None, bases: DataFrame | None = None,
                    write_reports: bool = True) -> MonthlyJobResult:
    """Run one mode's monthly job; outputs go under ``out_root``.

    ``out_root/processed`` is the partitioned trip store (only this month is
    replaced), ``out_root/reports/<month>/<report>`` the reports and
    ``out_root/kpis/<dataset>/<month>`` the KPI record as JSON.
    """
    prof, period = profile(mode), Period.parse(period)
    rows_before = raw.count()
    observed = Observation(f"{prof.dataset}_kept")
    plan = processed_plan(raw, prof.dataset, period, zones, bases)
    columns = plan.columns
    store = f"{out_root.rstrip('/')}/processed"
    sink_processed(plan.observe(observed, F.count(F.lit(1)).alias("rows")), store, period.label)
    rows_after = int(observed.get["rows"])
    log.info("%s %s: %d rows read, %d kept", prof.dataset, period.label, rows_before, rows_after)
    result = MonthlyJobResult(prof.dataset, period.label, store, columns, rows_before, rows_after)
    if write_reports:
        reports = curated.mode_reports(prof.dataset, result.processed(spark), zones)
        result.report_paths = sink_reports(reports, f"{out_root.rstrip('/')}/reports/{period.label}")
        kpi_name = {"citibike": "bike_kpis"}.get(prof.dataset, f"{prof.dataset}_kpis")
        result.kpi_path = sink_json(spark.read.parquet(result.report_paths[kpi_name]),
                                    f"{out_root.rstrip('/')}/kpis/{prof.dataset}/{period.label}")
    return result


def rerun_month(spark: SparkSession, raw: DataFrame, mode: str, period: "Period | str", out_root: str,
                zones: DataFrame | None = None, bases: DataFrame | None = None) -> DataFrame:
    """Run a mode's monthly job again after a stop and report the month's stored rows.

    The month's partition is replaced whole, so however many times this runs
    and whatever a stopped run left behind, the partition ends up holding
    exactly the rows the job keeps; other months are not touched.
    """
    period = Period.parse(period)
    result = run_monthly_job(spark, raw, mode, period, out_root, zones, bases)
    stored = read_processed(spark, result.processed_root, period.label)
    return stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(period.label).alias("data_month"), "rows")
