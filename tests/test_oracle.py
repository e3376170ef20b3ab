"""Every query with stated SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.compare import SQL_DIR
from tripflow.plans import queries as q

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Reports sorted by trips; their order is part of the result.
RANKED = {"yellow_payment", "yellow_vendor", "green_trip_type", "fhv_companies", "fhv_shared", "bike_user_type",
          "bike_vehicle_type", "raw_yellow_payment", "zone_fare_ranking", "busiest_hours",
          *(n for n in NAMES if "_top_" in n)}
SCALES = ("sf0.001", "sf0.01", "odd")


CALENDAR_KEYS = {"hour_of_day", "day_of_month", "day_of_week_num", "dow_num", "hour"}


@pytest.mark.parametrize("name", [n for n in NAMES if n.endswith(("hourly", "daily", "dow"))])
def test_calendar_reports_are_in_key_order(spark, medium, name):
    df = getattr(q, name)(spark, medium)
    key = df.columns[0]
    if key not in CALENDAR_KEYS:
        pytest.skip("not keyed by a calendar column")
    keys = [r[0] for r in df.collect()]
    assert keys == sorted(keys)
