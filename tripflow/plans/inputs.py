"""Named inputs of a data folder and the lazy processed-trip plans built on them.

Every call lists a table's files anew, so a query sees all that has arrived by
the time it is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.cleaning import clean
from tripflow.operators.features import enrich
from tripflow.period import Period
from tripflow.sources.readers import read_table, read_trips, try_read_trips
from tripflow.sources.schemas import (
    BASES_SCHEMA,
    HOURLY_TABLE_SCHEMA,
    KPI_LOADS_SCHEMA,
    ZONE_LOADS_SCHEMA,
    ZONES_SCHEMA,
    profile,
)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones", ZONES_SCHEMA)


def bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_bases", BASES_SCHEMA)


def kpi_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kpi_loads", KPI_LOADS_SCHEMA)


def hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_loads", HOURLY_TABLE_SCHEMA)


def zone_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_loads", ZONE_LOADS_SCHEMA)


def raw_trips(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    df = raw_trips_if_present(spark, data_dir, mode)
    return df if df is not None else read_trips(spark, data_dir, mode)


def raw_trips_if_present(spark: SparkSession, data_dir: str, mode: str) -> DataFrame | None:
    return try_read_trips(spark, data_dir, mode)


def processed(spark: SparkSession, data_dir: str, mode: str, period: "Period | str",
              lookups: bool = True) -> DataFrame:
    """Lazy plan of a mode's processed trips for one month (nothing is written).

    ``lookups=False`` leaves out the FHV company and zone-name joins.
    """
    prof = profile(mode)
    cleaned = clean(raw_trips(spark, data_dir, prof.dataset), prof, period)
    if prof.dataset == "fhv" and lookups:
        return enrich(cleaned, prof, period, zones(spark, data_dir), bases(spark, data_dir))
    return enrich(cleaned, prof, period)


def valid_rows_any_month(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    """Rows passing a mode's row rules except the period test."""
    prof = profile(mode)
    return clean(raw_trips(spark, data_dir, prof.dataset), prof, None)
