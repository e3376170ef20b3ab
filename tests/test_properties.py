"""Properties: totals reconcile across reports, and results depend on neither the
session time zone nor how rows are split into partitions."""

from __future__ import annotations

import pytest

from tripflow.operators import curated
from tripflow.plans import inputs as src
from tripflow.plans import queries as q
from tripflow.plans.monthly import processed_plan

KPIS = {"yellow": q.yellow_kpis, "green": q.green_kpis, "fhv": q.fhv_kpis, "citibike": q.bike_kpis}
BREAKDOWNS = {
    "yellow": (q.yellow_hourly, q.yellow_daily, q.yellow_dow, q.yellow_payment, q.yellow_vendor),
    "green": (q.green_hourly, q.green_dow, q.green_trip_type),
    "fhv": (q.fhv_hourly, q.fhv_dow, q.fhv_companies, q.fhv_shared),
    "citibike": (q.bike_hourly, q.bike_dow, q.bike_daily, q.bike_user_type, q.bike_vehicle_type),
}


@pytest.mark.parametrize("mode", list(KPIS))
def test_breakdowns_total_the_kpi_count(spark, medium, mode):
    total = KPIS[mode](spark, medium).first()["total_trips"]
    for report in BREAKDOWNS[mode]:
        assert sum(r["trips"] for r in report(spark, medium).collect()) == total, report.__name__


@pytest.mark.parametrize("name", ["yellow_kpis", "raw_yellow_kpis", "bike_hourly", "fhv_hourly",
                                  "raw_bike_user_type", "hourly_timeline", "daily_anomalies", "month_over_month"])
def test_session_time_zone_does_not_matter(spark, small, name):
    fn = getattr(q, name)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, fn(spark, small).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(map(tuple, fn(spark, small).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ny


def test_partitioning_does_not_matter(spark, medium):
    raw = src.raw_trips(spark, medium, "yellow")
    one = curated.yellow_kpis(processed_plan(raw.coalesce(1), "yellow", "2025-01")).first()
    many = curated.yellow_kpis(processed_plan(raw.repartition(13), "yellow", "2025-01")).first()
    assert one == many
    zones = src.zones(spark, medium)
    a = curated.yellow_top_zones(processed_plan(raw.repartition(5), "yellow", "2025-01"), zones).collect()
    b = curated.yellow_top_zones(processed_plan(raw.coalesce(1), "yellow", "2025-01"), zones).collect()
    assert a == b
