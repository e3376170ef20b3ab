"""Physical plans: filters reach the scan, columns are pruned, no Python runs, dimensions broadcast."""

from __future__ import annotations

import pytest

from tripflow.plans import queries as q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_period_and_value_filters_reach_the_scan(spark, medium, capsys):
    plan = plan_of(q.yellow_hourly(spark, medium), capsys)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2025-02-01T00:00)" in plan
    assert "GreaterThanOrEqual(fare_amount,0.01)" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "Airport_fee" not in read_schema and "VendorID" not in read_schema


def test_bike_period_has_a_pushed_text_range(spark, medium, capsys):
    plan = plan_of(q.bike_daily(spark, medium), capsys)
    assert "GreaterThanOrEqual(started_at,2025-01-01)" in plan


@pytest.mark.parametrize("name", ["yellow_kpis", "bike_hourly", "fhv_kpis", "zone_matrix", "hourly_by_mode",
                                  "quality_scorecard", "raw_bike_kpis", "kpi_summary"])
def test_no_python_evaluation(spark, medium, capsys, name):
    plan = plan_of(getattr(q, name)(spark, medium), capsys)
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["fhv_top_zones", "fhv_companies"])
def test_fhv_names_join_totals_only(spark, medium, capsys, name):
    getattr(q, name)(spark, medium).explain("simple")
    lines = capsys.readouterr().out.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert sum("Join" in line for line in lines) == 1
    assert any("HashAggregate" in line for line in lines[join:]), "names are joined below the first aggregate"


def test_fhv_reports_without_names_skip_the_lookups(spark, medium, capsys):
    plan = plan_of(q.fhv_kpis(spark, medium), capsys)
    assert "Join" not in plan


def test_report_aggregates_partially_before_the_shuffle(spark, medium, capsys):
    plan = plan_of(q.yellow_top_zones(spark, medium), capsys)
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("mode", ["yellow", "green", "fhv", "citibike"])
def test_processed_trips_need_no_shuffle(spark, medium, capsys, mode):
    from tripflow.plans import inputs as src
    plan = plan_of(src.processed(spark, medium, mode, "2025-01"), capsys)
    assert "Exchange" not in plan or "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan
    assert "SortMergeJoin" not in plan


SINGLE_SCAN = ["yellow_kpis", "zone_matrix", "category_shares", "peak_periods", "airport_premium", "month_over_month",
               "mode_comparison", "hourly_growth", "station_balance", "revenue_breakdown", "quality_scorecard",
               "weekly_kpis", "segment_contrast", "trip_correlations", "demand_heatmap"]


@pytest.mark.parametrize("name", SINGLE_SCAN)
def test_each_fact_table_is_scanned_once(spark, medium, capsys, name):
    import re
    from collections import Counter
    plan = plan_of(getattr(q, name)(spark, medium), capsys)
    scans = Counter(re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", plan))
    assert all(n == 1 for table, n in scans.items() if table not in ("zones", "fhv_bases")), scans
