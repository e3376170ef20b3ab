"""Warehouse tables as DataFrames: KPI store, hourly table, stored zones and their views.

Merges never update files in place.  Each merge is a pure function of the
current table and the incoming rows that returns the new table, which the
caller writes to a new location; re-running a merge with the same incoming
rows returns the same table.  Per-key choices ("last load of the day wins",
"first accepted row wins", "latest load of a zone") are ``max_by``/``min_by``
aggregates, which Spark combines partially before the shuffle, so a key
loaded a million times still sends one partial row per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import rounding as r
from tripflow.functions.timecols import weekday_name
from tripflow.period import Period
from tripflow.sources.schemas import HOURLY_TABLE_SCHEMA, KPI_STORE_SCHEMA, STORED_ZONES_SCHEMA

KPI_KEY = ("dataset", "metric_name", "data_month", "load_date")
HOURLY_KEY = ("dataset", "hour_of_day", "data_month")
ZONE_KEY = ("dataset", "data_month", "zone_id")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str,
                   right_prefix: str = "_r_") -> DataFrame:
    """Join on ``keys`` treating NULL as a value of its own; right key columns are prefixed."""
    renamed = right.select(*[F.col(c).alias(right_prefix + c) for c in right.columns])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(right_prefix + k))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how)


def _as_of(value: "dt.datetime | str | None") -> Column:
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


# ---- KPI records ---------------------------------------------------------------

KPI_RENAMES = {"total_fare": "total_base_fare"}


def kpis_to_long(kpis: DataFrame, dataset: str, month: str, as_of: "dt.datetime | str | None") -> DataFrame:
    """One KPI record per non-NULL numeric column of a one-row KPI frame."""
    numeric = [f.name for f in kpis.schema.fields
               if f.dataType.typeName() in ("double", "long", "integer", "float", "decimal", "short")]
    wide = kpis.select(*[F.col(c).cast("double").alias(KPI_RENAMES.get(c, c)) for c in numeric])
    long = wide.unpivot([], wide.columns, "metric_name", "metric_value")
    return (long.filter(F.col("metric_value").isNotNull())
            .select(F.lit(dataset).alias("dataset"), "metric_name", "metric_value",
                    F.lit(month).alias("data_month"), _as_of(as_of).alias("recorded_at")))


def _incoming_kpis(incoming: DataFrame) -> DataFrame:
    """Incoming records reduced to one row per store key, in application order."""
    if "load_id" not in incoming.columns:
        incoming = incoming.withColumn("load_id", F.lit(None).cast("long"))
    order = F.struct(F.col("recorded_at"), F.col("load_id"))
    return (incoming.filter(F.col("metric_value").isNotNull())
            .withColumn("load_date", F.to_date(F.col("recorded_at")))
            .groupBy(*KPI_KEY)
            .agg(F.max_by("metric_value", order).alias("metric_value"),
                 F.min("recorded_at").alias("first_at"),
                 F.max("recorded_at").alias("last_at")))


def kpi_upsert(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Apply incoming KPI records to the store.

    Key: dataset, metric, month and the date of ``recorded_at``.  Within a key
    records apply in order of ``recorded_at`` then ``load_id``: the last sets
    ``metric_value``; the first inserts the row and fixes its ``recorded_at``;
    ``updated_at`` is the stamp of the last record that changed an existing
    row.  Records with a NULL value are skipped.
    """
    inc = _incoming_kpis(incoming)
    fresh = inc.select(*KPI_KEY, "metric_value", F.col("first_at").alias("recorded_at"),
                       F.when(F.col("last_at") != F.col("first_at"), F.col("last_at")).alias("updated_at"))
    if current is None:
        return fresh.select(*[F.col(f.name).cast(f.dataType) for f in KPI_STORE_SCHEMA.fields])
    joined = null_safe_join(current.select(*[f.name for f in KPI_STORE_SCHEMA.fields]), inc, KPI_KEY, "full_outer")
    matched = F.col("_r_dataset").isNotNull() | F.col("_r_metric_name").isNotNull()
    in_current = F.col("dataset").isNotNull() | F.col("metric_name").isNotNull()
    key_cols = [F.coalesce(F.col(k), F.col("_r_" + k)).alias(k) if k in ("dataset", "metric_name")
                else F.when(in_current, F.col(k)).otherwise(F.col("_r_" + k)).alias(k) for k in KPI_KEY]
    recorded = F.when(in_current, F.col("recorded_at")).otherwise(F.col("_r_first_at"))
    changed = matched & in_current & (F.col("_r_last_at") != F.col("recorded_at"))
    updated = (F.when(changed, F.col("_r_last_at"))
               .when(in_current, F.col("updated_at"))
               .otherwise(F.when(F.col("_r_last_at") != F.col("_r_first_at"), F.col("_r_last_at"))))
    value = F.when(matched, F.col("_r_metric_value")).otherwise(F.col("metric_value"))
    return joined.select(*key_cols, value.alias("metric_value"), recorded.alias("recorded_at"),
                         updated.alias("updated_at"))


def kpi_summary(store: DataFrame, metrics: Sequence[str] = ("total_trips", "avg_fare", "total_revenue",
                                                            "avg_duration", "avg_distance")) -> DataFrame:
    """Wide view per dataset and month: the maximum stored value of each headline metric."""
    return (store.groupBy("dataset", "data_month").pivot("metric_name", list(metrics)).agg(F.max("metric_value"))
            .select("dataset", "data_month", *[F.col(m).cast("double").alias(m) for m in metrics])
            .orderBy(F.col("dataset").asc_nulls_last(), F.col("data_month").asc_nulls_last()))


REVENUE_COMPONENTS = ("total_base_fare", "total_tips", "total_congestion")


def revenue_breakdown(store: DataFrame, dataset: str = "yellow",
                      components: Sequence[str] = REVENUE_COMPONENTS) -> DataFrame:
    """Each month's latest revenue components and their share of that month's latest total revenue."""
    wanted = list(components) + ["total_revenue"]
    latest = (store.filter((F.col("dataset") == dataset) & F.col("metric_name").isin(wanted))
              .groupBy("data_month", "metric_name")
              .agg(F.max_by("metric_value", F.struct("load_date", "recorded_at")).alias("value")))
    # each month's total revenue, spread over that month's rows by a window
    total = F.max(F.when(F.col("metric_name") == "total_revenue", F.col("value"))).over(Window.partitionBy("data_month"))
    joined = latest.withColumn("_t_total", total).filter(F.col("metric_name").isin(list(components)))
    pct = F.when(F.col("_t_total") != 0,
                 r.round_div(r.as_decimal(F.col("value")) * 100, r.as_decimal(F.col("_t_total")), 1))
    return (joined.select("data_month", F.col("metric_name").alias("component"),
                          F.col("value").alias("amount_usd"), pct.alias("pct_of_total"))
            .orderBy(F.col("data_month").asc_nulls_last(), F.col("amount_usd").desc_nulls_last(),
                     F.col("component")))


def stored_kpis(store: DataFrame, dataset: str | None = None, limit: int | None = None) -> DataFrame:
    rows = store if dataset is None else store.filter(F.col("dataset") == dataset)
    ordered = rows.orderBy(*[F.col(k).asc_nulls_last() for k in KPI_KEY])
    return ordered.limit(limit) if limit is not None else ordered


# ---- hourly table --------------------------------------------------------------

HOUR_RANGE = (0, 23)


def hourly_rule() -> Column:
    return (F.col("dataset").isNotNull() & F.col("hour_of_day").isNotNull()
            & F.col("hour_of_day").between(*HOUR_RANGE))


def insert_if_absent(current: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                     order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Existing rows win; of the incoming rows of a new key, the first in ``order`` is inserted whole."""
    row = F.struct(*[F.col(c) for c in columns])
    first = (incoming.groupBy(*key).agg(F.min_by(row, F.struct(*order)).alias("_row"))
             .select("_row.*"))
    if current is None:
        return first
    new = null_safe_join(first, current.select(*key), key, "left_anti")
    return current.select(*columns).unionByName(new.select(*columns))


def hourly_store_insert(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """The hourly table after applying incoming loads; rows breaking the table's rules are rejected."""
    cols = [f.name for f in HOURLY_TABLE_SCHEMA.fields]
    accepted = loads.filter(hourly_rule())
    order = [F.col("recorded_at").isNull(), F.col("recorded_at"), F.col("load_id")]
    return insert_if_absent(current, accepted.select(*cols), HOURLY_KEY, order, cols)


# Rules of the warehouse report tables: key columns, the ranged column, its bounds and rule prefix.
TABLE_RULES = {
    "hourly": (HOURLY_KEY, "hour_of_day", (0, 23), "hour"),
    "weekday": (("dataset", "dow_num", "data_month"), "dow_num", (0, 6), "dow"),
    "daily": (("dataset", "day_of_month", "data_month"), "day_of_month", (1, 31), "day"),
}


def constraint_violations(rows: DataFrame, table: str) -> DataFrame:
    """Rows breaking each rule of a warehouse report table, one count per rule, in one pass.

    Rules: dataset not NULL, the ranged column not NULL, the ranged column
    within its bounds, and the key unique (rows beyond the first of each key,
    NULLs comparing equal).  A row can break several rules.
    """
    key, ranged, (lo, hi), prefix = TABLE_RULES[table]
    counts = rows.agg(
        F.count_if(F.col("dataset").isNull()).alias("dataset_not_null"),
        F.count_if(F.col(ranged).isNull()).alias(f"{prefix}_not_null"),
        F.count_if(~F.col(ranged).between(lo, hi)).alias(f"{prefix}_in_range"),
        F.count(F.lit(1)).alias("_rows"),
        # a struct is never NULL, so keys with NULL parts still count, NULLs comparing equal
        F.count_distinct(F.struct(*key)).alias("_keys"))
    wide = counts.withColumn("unique_key", F.col("_rows") - F.col("_keys"))
    rules = ["dataset_not_null", f"{prefix}_not_null", f"{prefix}_in_range", "unique_key"]
    return wide.select(*[F.col(c).cast("long").alias(c) for c in rules]).unpivot([], rules, "rule", "violations")


def hourly_constraint_violations(loads: DataFrame) -> DataFrame:
    """Rows breaking each rule of the hourly table."""
    return constraint_violations(loads, "hourly")


def stored_hourly(table: DataFrame, dataset: str = "yellow") -> DataFrame:
    return (table.filter(F.col("dataset") == dataset)
            .orderBy(F.col("hour_of_day").asc_nulls_last(), F.col("data_month").asc_nulls_last()))


def busiest_hours(table: DataFrame, dataset: str = "yellow", data_month: str = "2025-01", k: int = 5) -> DataFrame:
    rows = table.filter((F.col("dataset") == dataset) & (F.col("data_month") == data_month))
    return (rows.orderBy(F.col("trips").desc_nulls_last(), F.col("hour_of_day").asc_nulls_last())
            .limit(k).select("hour_of_day", "trips"))


# ---- stored zones --------------------------------------------------------------

def stored_top_zones(zone_loads: DataFrame, k: int | None = 5) -> DataFrame:
    """Latest load of each dataset, month and zone, ranked by trips."""
    cols = [f.name for f in STORED_ZONES_SCHEMA.fields]
    row = F.struct(*[F.col(c) for c in cols])
    latest = (zone_loads.groupBy(*ZONE_KEY)
              .agg(F.max_by(row, F.struct("recorded_at", "load_id")).alias("_row")).select("_row.*"))
    ordered = latest.orderBy(F.col("trips").desc_nulls_last(),
                             *[F.col(c).asc_nulls_last() for c in ZONE_KEY])
    return ordered.limit(k) if k is not None else ordered


# ---- conforming curated reports into warehouse rows ------------------------------

def conform_hourly(report: DataFrame, dataset: str, month: str, as_of: "dt.datetime | str | None") -> DataFrame:
    def opt(name: str) -> Column:
        return F.col(name).cast("double") if name in report.columns else F.lit(None).cast("double")
    return report.select(F.lit(dataset).alias("dataset"), F.col("hour_of_day").cast("int").alias("hour_of_day"),
                         F.col("trips").cast("long").alias("trips"), opt("avg_fare").alias("avg_fare"),
                         opt("avg_tip").alias("avg_tip"), opt("avg_duration").alias("avg_duration"),
                         F.lit(month).alias("data_month"), _as_of(as_of).alias("recorded_at"))


def conform_dow(report: DataFrame, dataset: str, month: str, as_of: "dt.datetime | str | None") -> DataFrame:
    """Weekday rows with ``dow_num`` Monday 0, as the weekday table stores them."""
    def opt(name: str) -> Column:
        return F.col(name).cast("double") if name in report.columns else F.lit(None).cast("double")
    return report.select(F.lit(dataset).alias("dataset"), F.col("day_of_week_num").cast("int").alias("dow_num"),
                         weekday_name(F.col("day_of_week_num")).alias("day_name"),
                         F.col("trips").cast("long").alias("trips"), opt("avg_fare").alias("avg_fare"),
                         opt("avg_tip").alias("avg_tip"), F.lit(month).alias("data_month"),
                         _as_of(as_of).alias("recorded_at"))


def conform_zones(report: DataFrame, dataset: str, month: str, as_of: "dt.datetime | str | None") -> DataFrame:
    """A top-zone report as rows of the pickup-zone table."""
    return report.select(F.col("PULocationID").cast("int").alias("zone_id"), "zone_name", "trips", "avg_fare", "avg_dist",
                         F.lit(dataset).alias("dataset"), F.lit(month).alias("data_month"), _as_of(as_of).alias("recorded_at"))


def conform_daily(report: DataFrame, dataset: str, month: str, as_of: "dt.datetime | str | None") -> DataFrame:
    """Trips per day as rows of the daily table."""
    fare = F.col("avg_fare") if "avg_fare" in report.columns else F.lit(None)
    return report.select(F.lit(dataset).alias("dataset"), F.col("day_of_month").cast("int").alias("day_of_month"), "trips",
                         fare.cast("double").alias("avg_fare"), F.lit(month).alias("data_month"),
                         _as_of(as_of).alias("recorded_at"))


def month_label(period: "Period | str") -> str:
    return Period.parse(period).label
