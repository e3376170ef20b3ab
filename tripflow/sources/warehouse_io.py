"""Reading and publishing warehouse tables.

Serving reads a table from the warehouse database over JDBC; when the
database is unreachable it falls back to the table's text snapshot, and when
that is missing too, to an empty table of the declared schema, so a report
page still renders.  Publishing writes KPI rows over JDBC after merging them
with the rows already there, because Spark's JDBC writer cannot upsert.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.operators.warehouse import kpi_upsert
from tripflow.sources.readers import conform
from tripflow.sources.schemas import KPI_STORE_SCHEMA

log = logging.getLogger(__name__)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A headed text snapshot read with the declared schema; empty fields are NULL."""
    df = (spark.read.option("header", True).option("nullValue", "").option("mode", "PERMISSIVE")
          .schema(schema).csv(path))
    _ = df.schema
    return df


def scan_warehouse(spark: SparkSession, table: str, schema: StructType, jdbc_url: str | None = None,
                   snapshot: str | None = None, properties: dict | None = None) -> DataFrame:
    """Database first, then the text snapshot, then an empty frame of ``schema``."""
    if jdbc_url:
        try:
            df = read_jdbc(spark, jdbc_url, table, properties)
            return conform(df, schema).select(*schema.fieldNames())
        except Exception as exc:  # any driver or connection failure falls through to the snapshot
            log.warning("warehouse table %s unreachable over JDBC (%s); using its snapshot", table, exc)
    if snapshot:
        try:
            df = read_snapshot(spark, snapshot, schema)
            df.limit(1).collect()
            return df
        except (AnalysisException, Exception) as exc:
            log.warning("snapshot %s of %s unreadable (%s); serving an empty table", snapshot, table, exc)
    return spark.createDataFrame([], schema)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write rows to a database table."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def publish_kpis(spark: SparkSession, records: DataFrame, jdbc_url: str, table: str, staging_dir: str,
                 properties: dict | None = None, create: bool = False) -> DataFrame:
    """Merge long-form KPI records into a database table: same-day rows are updated, new ones inserted.

    Spark's JDBC writer cannot upsert, so the current table is read, merged
    with the records (:func:`tripflow.operators.warehouse.kpi_upsert`), and the
    merged table is first written to ``staging_dir`` (a new folder in the
    shared storage) so that overwriting the database table never reads from it
    while writing.  Returns the merged table as staged.

    A table that cannot be read stops the run before anything is written.  With
    ``create`` the table is known to be absent: it starts empty, and the write
    fails if it exists after all.
    """
    current = None
    if not create:
        current = conform(read_jdbc(spark, jdbc_url, table, properties), KPI_STORE_SCHEMA) \
            .select(*KPI_STORE_SCHEMA.fieldNames())
    merged = kpi_upsert(current, records)
    merged.write.mode("errorifexists").parquet(staging_dir)
    staged = spark.read.schema(KPI_STORE_SCHEMA).parquet(staging_dir)
    staged.write.option("truncate", True).jdbc(jdbc_url, table, mode="errorifexists" if create else "overwrite",
                                               properties=properties or {})
    return staged
