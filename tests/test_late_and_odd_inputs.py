"""Inputs that arrive late, in parts or in another layout, and totals far above those of the test tables."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripflow.operators import insights
from tripflow.plans import queries as q
from tripflow.sources import readers, warehouse_io


def in_parts(small: str, folder: str, table: str = "yellow_trips") -> list:
    """Copies of the small tables' fixed dimensions, and the rows of one table in two halves to be written later."""
    Path(folder).mkdir(exist_ok=True)
    for name in ("zones", "fhv_bases"):
        shutil.copy(f"{small}/{name}.parquet", folder)
    rows = pq.read_table(f"{small}/{table}.parquet")
    return [rows.slice(0, len(rows) // 2), rows.slice(len(rows) // 2)]


def test_files_and_tables_that_arrive_later_are_read(spark, small, scratch):
    folder = f"{scratch}/data"
    first, second = in_parts(small, folder)
    present = lambda: {r["mode"]: r["present"] for r in q.trip_inputs_check(spark, folder).collect()}
    with pytest.raises(Exception, match="yellow"):
        q.trip_inputs_check(spark, folder)
    for name in ("green_trips", "fhv_trips", "bike_trips"):
        shutil.copy(f"{small}/{name}.parquet", folder)
    table = Path(folder, "yellow_trips.parquet")
    table.mkdir()
    pq.write_table(first, table / "part-0.parquet")
    assert present()["yellow"]
    before = q.yellow_kpis(spark, folder).first()["total_trips"]
    pq.write_table(second, table / "part-1.parquet")
    whole = q.yellow_kpis(spark, small).first()
    assert before < whole["total_trips"] and q.yellow_kpis(spark, folder).first() == whole


def test_stream_reads_folder_tables_and_waits_for_the_first_file(spark, small, scratch):
    folder = f"{scratch}/data"
    parts = in_parts(small, folder)
    assert q.yellow_hourly_stream(spark, folder).count() == 0
    table = Path(folder, "yellow_trips.parquet")
    table.mkdir()
    for k, part in enumerate(parts):
        pq.write_table(part, table / f"part-{k}.parquet")
    expected = q.yellow_hourly(spark, small).collect()
    assert q.yellow_hourly_stream(spark, folder).collect() == expected == q.yellow_hourly_stream(spark, small).collect()


def test_shards_under_one_pattern_are_stacked_by_name(spark, scratch):
    Path(scratch, "a 1.csv").write_text("ride_id,start_station_name,end_station_name\nr1,North,South\n")
    Path(scratch, "b.csv").write_text("end_station_name,ride_id,start_station_name\nSouth,r2,North\n")
    Path(scratch, "c.csv").write_text("ride_id\nr3\n")
    for df in (readers.scan_csv(spark, f"{scratch}/*.csv"), readers.scan_discovered(spark, scratch, "*.csv", "citibike")):
        found = {tuple(r) for r in df.select("ride_id", "start_station_name", "end_station_name").collect()}
        assert found == {("r1", "North", "South"), ("r2", "North", "South"), ("r3", None, None)}


def test_failed_read_leaves_the_database_table_alone(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    written = []

    def slow(*args):
        raise TimeoutError("made up for this test")

    monkeypatch.setattr(warehouse_io, "read_jdbc", slow)
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, mode=None, properties=None: written.append(mode))
    records = spark.sql("SELECT 'fhv' AS dataset, 'total_trips' AS metric_name, 7.0D AS metric_value, '2025-01' AS data_month, "
                        "TIMESTAMP_NTZ '2025-02-01 08:00:00' AS recorded_at")
    with pytest.raises(TimeoutError):
        warehouse_io.publish_kpis(spark, records, "jdbc:test", "kpis", f"{scratch}/stage")
    assert written == []
    assert warehouse_io.publish_kpis(spark, records, "jdbc:test", "kpis", f"{scratch}/new", create=True).count() == 1
    assert written == ["errorifexists"]


@pytest.mark.parametrize("times", [1, 10**12])
def test_contrasts_of_very_large_totals(spark, times):
    big = lambda n: F.lit(n * times).cast("decimal(38,0)")
    row = spark.range(1).select(F.inline(F.array(insights._contrast("c", big(45), big(10), big(32), big(8))))).first()
    assert tuple(row) == ("c", 4.5, 4.0, 0.5, 12.5)


def test_airport_premium_of_very_large_totals(spark, monkeypatch):
    trips = spark.createDataFrame([(1, 30.0), (1, 60.0), (2, 15.0)], "PULocationID int, fare_amount double")
    zones = spark.createDataFrame([(1, "A", "airport"), (2, "B", "business")], "zone_id int, zone_name string, zone_type string")
    plain = insights.airport_premium(trips, zones).first()
    exact, count = insights.r.exact_sum, F.count
    monkeypatch.setattr(insights.r, "exact_sum", lambda x: (exact(x) * F.lit(10**12).cast("decimal(13,0)")).cast("decimal(38,6)"))
    monkeypatch.setattr(insights.F, "count", lambda c: count(c) * F.lit(10**12))
    large = insights.airport_premium(trips, zones).first()
    assert (large["avg_fare"], large["fare_multiple"]) == (plain["avg_fare"], plain["fare_multiple"]) == (45.0, 1.29)


def test_stamp_with_a_line_break_is_no_stamp(spark):
    from tripflow.functions.timecols import STAMP_PATTERN

    stamps = spark.createDataFrame([("2025-01-01 00:00:00",), ("2025-01-01 00:00:00\n",), ("",)], "s string")
    assert [r[0] for r in stamps.select(F.regexp_like("s", F.lit(STAMP_PATTERN))).collect()] == [True, False, False]
