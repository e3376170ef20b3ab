"""KPI store merges, hourly table inserts, snapshots and serving fallbacks.

Load records built in these tests are made up for them.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from tripflow.operators import warehouse as wh
from tripflow.plans import inputs as src
from tripflow.plans.sql import register_tables, sql_query
from tripflow.sources.schemas import KPI_STORE_SCHEMA
from tripflow.sources.sinks import sink_csv_snapshot
from tripflow.sources.warehouse_io import scan_warehouse

D = dt.datetime


def loads(spark, rows):
    return spark.createDataFrame(rows, "load_id long, dataset string, metric_name string, metric_value double, "
                                       "data_month string, recorded_at timestamp_ntz, updated_at timestamp_ntz")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_same_day_loads_update_and_null_values_are_skipped(spark):
    inc = loads(spark, [
        (1, "yellow", "avg_fare", 10.0, "2025-01", D(2025, 2, 1, 8), None),
        (2, "yellow", "avg_fare", 11.0, "2025-01", D(2025, 2, 1, 9), None),
        (3, "yellow", "avg_fare", None, "2025-01", D(2025, 2, 1, 10), None),
        (5, "yellow", "avg_fare", 13.0, "2025-01", D(2025, 2, 1, 9), None),  # same stamp, larger id applies last
        (4, "yellow", "avg_fare", 12.0, "2025-01", D(2025, 2, 2, 8), None),
        (6, "yellow", "avg_fare", 14.0, None, D(2025, 2, 2, 8), None)])
    store = {(r["data_month"], r["load_date"]): r for r in wh.kpi_upsert(None, inc).collect()}
    day1 = store[("2025-01", dt.date(2025, 2, 1))]
    assert day1["metric_value"] == 13.0 and day1["recorded_at"] == D(2025, 2, 1, 8)
    assert store[("2025-01", dt.date(2025, 2, 2))]["metric_value"] == 12.0
    assert store[(None, dt.date(2025, 2, 2))]["metric_value"] == 14.0


def test_kpi_load_is_idempotent(spark, small):
    inc = src.kpi_loads(spark, small)
    once = wh.kpi_upsert(None, inc)
    twice = wh.kpi_upsert(once, inc)
    assert rows_of(once) == rows_of(twice)


def test_later_load_updates_existing_store_row(spark):
    first = wh.kpi_upsert(None, loads(spark, [(1, "fhv", "total_trips", 5.0, "2025-01", D(2025, 2, 1, 8), None)]))
    later = wh.kpi_upsert(first, loads(spark, [(2, "fhv", "total_trips", 7.0, "2025-01", D(2025, 2, 1, 20), None),
                                               (3, "fhv", "avg_duration", 9.0, "2025-01", D(2025, 2, 1, 20), None)]))
    got = {r["metric_name"]: r for r in later.collect()}
    assert got["total_trips"]["metric_value"] == 7.0
    assert got["total_trips"]["recorded_at"] == D(2025, 2, 1, 8)
    assert got["total_trips"]["updated_at"] == D(2025, 2, 1, 20)
    assert got["avg_duration"]["updated_at"] is None


def test_hourly_insert_first_accepted_row_wins_and_is_idempotent(spark, small):
    inc = src.hourly_loads(spark, small)
    once = wh.hourly_store_insert(None, inc)
    assert rows_of(wh.hourly_store_insert(once, inc)) == rows_of(once)
    assert once.filter("hour_of_day < 0 OR hour_of_day > 23 OR dataset IS NULL").count() == 0
    keys = once.select("dataset", "hour_of_day", "data_month")
    assert keys.count() == keys.distinct().count()


def test_hourly_insert_order_puts_null_stamps_last(spark):
    rows = [(1, "yellow", 3, "2025-01", 10, None, None, None, None),
            (2, "yellow", 3, "2025-01", 20, None, None, None, D(2025, 2, 1)),
            (3, "yellow", 30, "2025-01", 30, None, None, None, D(2025, 1, 1))]
    df = spark.createDataFrame(rows, "load_id long, dataset string, hour_of_day int, data_month string, trips long, "
                                     "avg_fare double, avg_tip double, avg_duration double, recorded_at timestamp_ntz")
    got = wh.hourly_store_insert(None, df).collect()
    assert [(r["load_id"], r["trips"]) for r in got] == [(2, 20)]


def test_constraint_counts(spark):
    rows = [(1, None, 3, "2025-01"), (2, "yellow", None, "2025-01"), (3, "yellow", 24, "2025-01"),
            (4, "yellow", 3, None), (5, "yellow", 3, None), (6, "yellow", 3, "2025-01")]
    df = spark.createDataFrame(rows, "load_id long, dataset string, hour_of_day int, data_month string")
    got = {r["rule"]: r["violations"] for r in wh.hourly_constraint_violations(df).collect()}
    assert got == {"dataset_not_null": 1, "hour_not_null": 1, "hour_in_range": 1, "unique_key": 1}


def test_snapshot_round_trip_and_serving_fallbacks(spark, small, scratch):
    store = wh.kpi_upsert(None, src.kpi_loads(spark, small))
    sink_csv_snapshot(store, f"{scratch}/kpis", ["dataset", "metric_name"])
    served = scan_warehouse(spark, "analytics_kpis", KPI_STORE_SCHEMA, jdbc_url="jdbc:unknown://nowhere/db",
                            snapshot=f"{scratch}/kpis")
    assert rows_of(served) == rows_of(store)
    empty = scan_warehouse(spark, "analytics_kpis", KPI_STORE_SCHEMA, snapshot=f"{scratch}/absent")
    assert empty.count() == 0 and empty.schema == KPI_STORE_SCHEMA


def test_stored_zone_latest_load_and_views(spark):
    rows = [(1, "yellow", 5, "A", 10, 1.0, 1.0, "2025-01", D(2025, 2, 1)),
            (2, "yellow", 5, "A", 99, 1.0, 1.0, "2025-01", D(2025, 2, 3)),
            (3, "yellow", 6, None, 50, 1.0, 1.0, "2025-01", D(2025, 2, 3)),
            (4, "yellow", 6, None, 40, 1.0, 1.0, "2025-01", D(2025, 2, 3))]
    df = spark.createDataFrame(rows, "load_id long, dataset string, zone_id int, zone_name string, trips long, "
                                     "avg_fare double, avg_dist double, data_month string, recorded_at timestamp_ntz")
    got = [(r["zone_id"], r["load_id"], r["trips"]) for r in wh.stored_top_zones(df, None).collect()]
    assert got == [(5, 2, 99), (6, 4, 40)]


def test_weekday_and_daily_table_rules(spark):
    dow = spark.createDataFrame([("yellow", 0, "2025-01"), ("yellow", 7, "2025-01"), ("yellow", 0, "2025-01")],
                                "dataset string, dow_num int, data_month string")
    got = {r["rule"]: r["violations"] for r in wh.constraint_violations(dow, "weekday").collect()}
    assert got == {"dataset_not_null": 0, "dow_not_null": 0, "dow_in_range": 1, "unique_key": 1}
    daily = spark.createDataFrame([(None, 0, "2025-01"), ("green", 31, "2025-01")],
                                  "dataset string, day_of_month int, data_month string")
    got = {r["rule"]: r["violations"] for r in wh.constraint_violations(daily, "daily").collect()}
    assert got == {"dataset_not_null": 1, "day_not_null": 0, "day_in_range": 1, "unique_key": 0}


def test_publish_merges_with_the_current_table(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from tripflow.sources import warehouse_io
    current = wh.kpi_upsert(None, loads(spark, [(1, "fhv", "total_trips", 5.0, "2025-01", D(2025, 2, 1, 8), None),
                                                (2, "fhv", "avg_duration", 9.0, "2025-01", D(2025, 1, 30, 8), None)]))
    written = {}
    monkeypatch.setattr(warehouse_io, "read_jdbc", lambda spark, url, table, properties=None: current)

    def fake_jdbc(self, url, table, mode=None, properties=None):
        written["rows"] = rows_of(self._df)
        written["mode"] = mode

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc)
    incoming = loads(spark, [(3, "fhv", "total_trips", 7.0, "2025-01", D(2025, 2, 1, 20), None)]) \
        .drop("load_id", "updated_at")
    staged = warehouse_io.publish_kpis(spark, incoming, "jdbc:test", "analytics_kpis", f"{scratch}/stage")
    got = {(r["metric_name"], r["load_date"]): r["metric_value"] for r in staged.collect()}
    assert got == {("total_trips", dt.date(2025, 2, 1)): 7.0, ("avg_duration", dt.date(2025, 1, 30)): 9.0}
    assert written["mode"] == "overwrite" and len(written["rows"]) == 2


def test_views_of_another_folder_do_not_remain(spark, small, scratch):
    register_tables(spark, small)
    assert register_tables(spark, scratch) == []
    with pytest.raises(AnalysisException):
        sql_query(spark, "SELECT count(*) FROM yellow_trips").collect()
