"""Dimension lookups: zone names, coordinates and FHV companies.

Spark broadcasts a dimension if its size in bytes is below the session's
bound, and sorts and merges otherwise.  Lookups that
follow an aggregation join the aggregated rows, never the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.labels import OTHER_COMPANY


def default_zone_name(zone_id: Column) -> Column:
    """``Zone <id>`` for an id missing from the zone table, the id as an integer."""
    return F.concat(F.lit("Zone "), zone_id.cast("long").cast("string"))


def zone_name_dim(zones: DataFrame, prefix: str) -> DataFrame:
    return zones.select(F.col("zone_id").alias(f"{prefix}_id"), F.col("zone_name").alias(f"{prefix}_name"))


def with_zone_name(df: DataFrame, zones: DataFrame, id_col: str, out_col: str = "zone_name",
                   null_id_gives_null: bool = True) -> DataFrame:
    """Left-join a zone name onto ``df`` by ``id_col``.

    Unknown ids get ``Zone <id>``; a NULL id gives NULL.
    """
    prefix = f"_z_{out_col}"
    dim = zone_name_dim(zones, prefix)
    joined = df.join(dim, F.col(id_col).cast("int") == F.col(f"{prefix}_id"), "left")
    name = F.coalesce(F.col(f"{prefix}_name"), default_zone_name(F.col(id_col)))
    if null_id_gives_null:
        name = F.when(F.col(id_col).isNotNull(), name)
    return joined.withColumn(out_col, name).drop(f"{prefix}_id", f"{prefix}_name")


def with_zone_details(df: DataFrame, zones: DataFrame, id_col: str) -> DataFrame:
    """Add zone_name, latitude, longitude and zone_type for ``id_col``."""
    dim = zones.select(
        F.col("zone_id").alias("_zd_id"), F.col("zone_name").alias("_zd_name"),
        F.col("latitude").alias("_zd_lat"), F.col("longitude").alias("_zd_lng"),
        F.col("zone_type").alias("_zd_type"))
    joined = df.join(dim, F.col(id_col) == F.col("_zd_id"), "left")
    known = F.col("_zd_id").isNotNull()
    return (joined
            .withColumn("zone_name", F.when(F.col(id_col).isNotNull(),
                                            F.coalesce(F.col("_zd_name"), default_zone_name(F.col(id_col)))))
            .withColumn("latitude", F.when(known, F.col("_zd_lat")))
            .withColumn("longitude", F.when(known, F.col("_zd_lng")))
            .withColumn("zone_type", F.when(known, F.col("_zd_type")))
            .drop("_zd_id", "_zd_name", "_zd_lat", "_zd_lng", "_zd_type"))


def with_company(df: DataFrame, bases: DataFrame, base_col: str = "dispatching_base_num") -> DataFrame:
    """Company of the dispatching base, matched exactly; anything else is ``Other TNC``."""
    dim = bases.select(F.col("dispatching_base_num").alias("_b_num"), F.col("company").alias("_b_company"))
    joined = df.join(dim, F.col(base_col) == F.col("_b_num"), "left")
    return (joined.withColumn("company", F.coalesce(F.col("_b_company"), F.lit(OTHER_COMPANY)))
            .drop("_b_num", "_b_company"))
