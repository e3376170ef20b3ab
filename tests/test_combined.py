"""Jobs over all modes: what they store, what a second run changes, and how well demand is forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripflow.plans import queries as q
from tripflow.plans.inputs import processed


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_months_run_into_one_store_stay_side_by_side(spark, small, scratch):
    first = rows(q.months_backfill(spark, small, ["2025-01"], scratch))
    both = rows(q.months_backfill(spark, small, ["2024-12"], scratch))
    assert set(first) < set(both)
    assert rows(q.months_backfill(spark, small, ["2025-01", "2024-12"], scratch)) == both
    reports = spark.read.parquet(f"{scratch}/yellow/reports/2025-01/yellow_kpis")
    assert reports.first()["total_trips"] == dict((d, n) for d, _, n in first)["yellow"]


def test_warehouse_keeps_the_rows_it_has(spark, small, scratch):
    first = rows(q.warehouse_month_load(spark, small, out_dir=scratch))
    assert rows(q.warehouse_month_load(spark, small, as_of="2025-03-01 00:00:00", out_dir=scratch)) == first
    q.warehouse_month_load(spark, small, "2024-12", out_dir=scratch)
    stored = spark.read.parquet(f"{scratch}/hourly_analytics").filter("data_month = '2025-01'")
    assert stored.select("recorded_at").distinct().count() == 1
    assert rows(q.warehouse_month_load(spark, small, out_dir=scratch)) == first
    trips = {(table, mode): n for table, mode, _, n in first}
    for mode in ("yellow", "green", "fhv", "citibike"):
        assert len({trips[f"{t}_analytics", mode] for t in ("hourly", "dow", "daily")}) == 1
    zones = q.conform_zone_reports(spark, small).groupBy("dataset").agg(F.count("*"), F.sum("trips"))
    assert rows(zones) == [r[1:] for r in first if r[0] == "top_pickup_zones"]


@pytest.mark.parametrize("table, expected", [
    ("hourly_analytics", q.hourly_table), ("top_pickup_zones", lambda *a: q.stored_top_zones(*a, k=None))])
def test_served_snapshot_equals_its_table(spark, small, table, expected):
    served = q.warehouse_read_with_fallback(spark, small, table=table)
    assert rows(served) == rows(expected(spark, small).select(*served.columns))
