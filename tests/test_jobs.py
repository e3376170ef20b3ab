"""Monthly jobs, raw reports job, the scheduled run and their written outputs."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripflow.operators import curated
from tripflow.plans import inputs as src
from tripflow.plans import pipeline
from tripflow.plans.monthly import processed_plan, rerun_month, run_monthly_job
from tripflow.sources.sinks import read_processed, sink_processed


def files_of(folder: str) -> dict[str, int]:
    return {p.name: p.stat().st_size for p in Path(folder).iterdir()}


def test_yellow_job_writes_month_reports_and_kpi_record(spark, small, scratch):
    raw, zones = src.raw_trips(spark, small, "yellow"), src.zones(spark, small)
    res = run_monthly_job(spark, raw, "yellow", "2025-01", scratch, zones)
    assert res.rows_before == raw.count()
    assert res.rows_after == q_total(spark, small) == res.processed(spark).count()
    assert sorted(res.report_paths) == sorted(curated.mode_reports("yellow", res.processed(spark), src.zones(spark, small)))
    assert Path(scratch, "processed", "data_month=2025-01").is_dir()
    record = [json.loads(line) for p in Path(res.kpi_path).glob("part-*.json") for line in p.read_text().splitlines()]
    assert len(record) == 1 and record[0]["total_trips"] == res.rows_after
    stored = res.processed(spark)
    assert stored.columns == res.processed_columns and stored.first()["data_month"] == "2025-01"


def q_total(spark, folder):
    from tripflow.plans import queries as q
    return q.yellow_kpis(spark, folder).first()["total_trips"]


def test_rerun_replaces_only_its_month(spark, small, scratch):
    raw, zones = src.raw_trips(spark, small, "yellow"), src.zones(spark, small)
    run_monthly_job(spark, raw, "yellow", "2024-12", scratch, zones, write_reports=False)
    other = str(Path(scratch, "processed", "data_month=2024-12"))
    before = files_of(other)
    partial = processed_plan(raw, "yellow", "2025-01").filter(F.col("hour_of_day") < 6)
    sink_processed(partial, f"{scratch}/processed", "2025-01")
    expected = q_total(spark, small)
    for _ in range(2):
        row = rerun_month(spark, raw, "yellow", "2025-01", scratch, zones).first()
        assert (row["data_month"], row["rows"]) == ("2025-01", expected)
    assert files_of(other) == before
    months = {r["data_month"] for r in read_processed(spark, f"{scratch}/processed").select("data_month").distinct().collect()}
    assert months == {"2024-12", "2025-01"}


@pytest.mark.parametrize("mode", ["green", "fhv", "citibike"])
def test_other_mode_jobs(spark, small, scratch, mode):
    raw = src.raw_trips(spark, small, mode)
    res = run_monthly_job(spark, raw, mode, "2025-01", scratch, src.zones(spark, small), src.bases(spark, small))
    assert res.processed(spark).count() == res.rows_after > 0
    assert len(res.report_paths) == {"green": 6, "fhv": 6, "citibike": 9}[mode]


def test_raw_reports_job_skips_absent_mode(spark, small, scratch):
    raws = {m: src.raw_trips(spark, small, m) for m in ("yellow", "green", "fhv")}
    raws["citibike"] = None
    flat = pipeline.run_raw_reports_job(spark, raws, src.zones(spark, small), "2025-01", scratch).first()
    assert flat["citibike_total_trips"] is None
    assert flat["total_all_trips"] == flat["yellow_taxi_total_trips"] + flat["green_taxi_total_trips"] + flat["fhv_total_trips"]
    written = sorted(p.name for p in Path(scratch, "reports").iterdir())
    assert len(written) == 13 and "raw_bike_kpis" not in written
    summary = [json.loads(line) for p in Path(scratch, "combined_summary").glob("part-*.json")
               for line in p.read_text().splitlines()]
    assert summary[0]["yellow_taxi"]["total_trips"] == flat["yellow_taxi_total_trips"]


def test_input_gate_names_every_absent_mode(spark, small):
    raws = {"yellow": src.raw_trips(spark, small, "yellow"), "green": None, "fhv": None,
            "citibike": src.raw_trips(spark, small, "citibike")}
    with pytest.raises(pipeline.MissingInputs) as err:
        pipeline.trip_inputs_check(spark, raws, "2025-01")
    assert err.value.modes == ["green", "fhv"]
    rows = {r["mode"]: r for r in pipeline.trip_inputs_check(spark, raws, "2025-01", fail_on_missing=False).collect()}
    assert rows["green"]["present"] is False and rows["green"]["total_rows"] == 0


def test_scheduled_run_loads_month_kpis(spark, small, scratch):
    raws = {m: src.raw_trips(spark, small, m) for m in ("yellow", "green", "fhv", "citibike")}
    res = pipeline.run_monthly_schedule(spark, raws, src.zones(spark, small), src.bases(spark, small), "2025-01",
                                        scratch, "2025-02-01 06:00:00")
    store = spark.read.parquet(res.store_path)
    yellow = {r["metric_name"]: r["metric_value"] for r in store.filter("dataset = 'yellow'").collect()}
    assert yellow["total_trips"] == float(res.jobs["yellow"].rows_after)
    assert "total_base_fare" in yellow


def test_bike_csv_shards_stack_by_name(spark, small, scratch):
    from tripflow.sources.readers import scan_csv
    bike = src.raw_trips(spark, small, "citibike").limit(50)
    cols = bike.columns
    bike.select(*cols).coalesce(1).write.option("header", True).csv(f"{scratch}/a")
    bike.select(*reversed(cols)).coalesce(1).write.option("header", True).csv(f"{scratch}/b")
    stacked = scan_csv(spark, [f"{scratch}/a", f"{scratch}/b", f"{scratch}/missing"])
    assert stacked.count() == 100
    assert stacked.filter(F.col("started_at").rlike("^[0-9]{4}-")).count() == stacked.filter(
        F.col("started_at").isNotNull() & (F.col("started_at") != "n/a")).count()
    assert dict(stacked.dtypes)["start_lat"] == "double"


def test_processed_month_round_trip(spark, small, scratch):
    t = processed_plan(src.raw_trips(spark, small, "green"), "green", "2025-01")
    sink_processed(t, scratch, "2025-01")
    back = read_processed(spark, scratch, "2025-01").select(*t.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, t.collect()), key=repr)
    assert os.path.isdir(f"{scratch}/data_month=2025-01")


def test_discovered_inputs_and_missing_policy(spark, small, scratch):
    import shutil
    from tripflow.sources.readers import scan_discovered
    nested = Path(scratch, "2025", "01")
    nested.mkdir(parents=True)
    shutil.copy(Path(small) / "green_trips.parquet", nested / "green_tripdata_2025-01.parquet")
    found = scan_discovered(spark, scratch, "green_*.parquet", "green")
    assert found.count() == src.raw_trips(spark, small, "green").count()
    assert scan_discovered(spark, scratch, "yellow_*.parquet", "yellow") is None
    with pytest.raises(FileNotFoundError):
        scan_discovered(spark, scratch, "yellow_*.parquet", "yellow", on_missing="fail")


def test_positional_union_keeps_duplicates(spark):
    from tripflow.sources.readers import union_by_name, union_positional
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    b = spark.createDataFrame([(1, "x")], "id int, v string")
    c = spark.createDataFrame([("y",)], "v string")
    assert union_positional([a, b]).count() == 2
    rows = union_by_name([a, c]).collect()
    assert [(r["id"], r["v"]) for r in rows] == [(1, "x"), (None, "y")]


@pytest.mark.parametrize("mode", ["yellow", "green", "fhv", "citibike"])
def test_job_reports_equal_the_single_queries(spark, small, scratch, mode):
    from tripflow.plans import queries as q
    raw = src.raw_trips(spark, small, mode)
    res = run_monthly_job(spark, raw, mode, "2025-01", scratch, src.zones(spark, small), src.bases(spark, small))
    for name, path in res.report_paths.items():
        stored = [tuple(r) for r in spark.read.parquet(path).collect()]
        direct = [tuple(r) for r in getattr(q, name)(spark, small).collect()]
        assert sorted(stored, key=repr) == sorted(direct, key=repr), name


def test_raw_job_reports_equal_the_single_queries(spark, small, scratch):
    from tripflow.plans import queries as q
    raws = {m: src.raw_trips(spark, small, m) for m in ("yellow", "green", "fhv", "citibike")}
    pipeline.run_raw_reports_job(spark, raws, src.zones(spark, small), "2025-01", scratch)
    for path in sorted(Path(scratch, "reports").iterdir()):
        stored = [tuple(r) for r in spark.read.parquet(str(path)).collect()]
        direct = [tuple(r) for r in getattr(q, path.name)(spark, small).collect()]
        assert sorted(stored, key=repr) == sorted(direct, key=repr), path.name
