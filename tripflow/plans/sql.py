"""Caller-supplied SQL over the registered trip and warehouse tables.

Tables of a data folder are registered as temporary views under their own
names (``yellow_trips``, ``zones``, ``kpi_loads`` ...), and the text runs
through ``spark.sql`` with named parameters (``:name``), so Catalyst plans it
exactly like the DataFrame reports, with the same pushdown.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.readers import try_read_table
from tripflow.sources.schemas import MODES

TABLE_NAMES = tuple(p.table for p in MODES.values()) + ("zones", "fhv_bases", "kpi_loads", "hourly_loads",
                                                        "zone_loads")


def register_tables(spark: SparkSession, data_dir: str, names: tuple[str, ...] = TABLE_NAMES) -> list[str]:
    """Register every present table of ``data_dir`` as a temporary view; returns their names.

    Views of tables that this folder lacks are dropped, so none shows rows of another folder.
    """
    registered = []
    for name in names:
        df = try_read_table(spark, data_dir, name)
        spark.catalog.dropTempView(name)
        if df is not None:
            df.createOrReplaceTempView(name)
            registered.append(name)
    return registered


def sql_query(spark: SparkSession, text: str, params: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL with named parameters against the registered views."""
    return spark.sql(text, args=dict(params or {}))


# A parameterised monthly query: trips and billed revenue per payment code.
PAYMENT_MIX_SQL = """
SELECT payment_type, count(*) AS trips, sum(total_amount) AS revenue
FROM yellow_trips
WHERE tpep_pickup_datetime >= CAST(:start AS TIMESTAMP_NTZ)
  AND tpep_pickup_datetime < CAST(:end AS TIMESTAMP_NTZ)
GROUP BY payment_type
ORDER BY trips DESC, payment_type ASC NULLS LAST
"""
