"""Durations, station ranks, the store by place and the demand stream, against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tripflow.operators.movement import running_trips, station_busy_spells
from tripflow.operators.network import station_ranks
from tripflow.plans import queries as q
from tripflow.plans.inputs import processed


def test_duration_quantiles_keep_their_rank(spark, medium, scratch):
    found = {(r["dataset"], r["trip_date"]): r for r in q.duration_quantiles(spark, medium, out_dir=scratch).collect()}
    held = defaultdict(list)
    for mode, start in (("yellow", "tpep_pickup_datetime"), ("citibike", "started_at_ts"), ("fhv", "pickup_datetime")):
        for stamp, minutes in processed(spark, medium, mode, "2025-01", lookups=False).select(start, "duration_min").collect():
            held[mode, stamp.date()].append(minutes)
            held[mode, None].append(minutes)
    assert set(held) == {k for k in found if k[0] != "green"}
    for key, minutes in held.items():
        row, minutes = found[key], np.array(minutes)
        assert row["trips"] == len(minutes)
        for share, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert (minutes < row[name]).mean() <= share + 0.01 and (minutes <= row[name]).mean() >= share - 0.01


def test_station_ranks_solve_their_equations(spark, medium, scratch):
    pairs = q.station_pairs(spark, medium)
    found = {r[0]: r[1] for r in q.station_ranks(spark, medium).collect()}
    names = sorted(found)
    at = {n: k for k, n in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for r in pairs.collect():
        flow[at[r["end_station_name"]], at[r["start_station_name"]]] = r["trips"]
    leaving = flow.sum(axis=0)
    flow = np.where(leaving > 0, flow / np.where(leaving > 0, leaving, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    assert np.abs(np.array([found[n] for n in names]) / exact - 1).max() < 1e-4
    assert sum(found.values()) == pytest.approx(1)
    assert station_ranks(pairs.limit(0), f"{scratch}/none").count() == 0


def rides(spark, *stamps):
    rows = [("A", dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in stamps]
    return spark.createDataFrame(rows, "start_station_name string, started_at_ts timestamp_ntz, ended_at_ts timestamp_ntz")


def test_trips_that_touch_do_not_overlap(spark):
    t = rides(spark, ("2025-01-01T00:10:00", "2025-01-01T02:00:00"), ("2025-01-01T02:00:00", "2025-01-01T02:30:00.5"),
              ("2025-01-01T02:30:00.4", "2025-02-03T00:00:00"))
    found = [r["most_running"] for r in running_trips({"citibike": t}, "2025-01").orderBy("hour_start").collect()]
    assert found == [1, 1, 2] + [1] * 741


def test_a_gap_of_full_length_opens_a_spell(spark):
    end = "2025-01-02T01:00:00"
    t = rides(spark, ("2025-01-01T23:56:00", end), ("2025-01-02T00:00:59.999999", end), ("2025-01-02T00:05:59.999999", end))
    assert sorted(r["trips"] for r in station_busy_spells(t, dt.timedelta(minutes=5)).collect()) == [1, 2]


def test_late_windows_do_not_depend_on_the_order_of_files(spark, small, scratch):
    from functools import partial

    from tripflow.streaming.hourly import run_stream
    from tripflow.streaming.windows import windowed_pickups

    table = pq.read_table(Path(small) / "yellow_trips.parquet")
    Path(scratch, "in").mkdir()
    half = table.num_rows // 2
    for name, part in (("a", table.slice(half)), ("b", table.slice(0, half))):
        pq.write_table(part, f"{scratch}/in/{name}.parquet")
        found = run_stream(spark, f"{scratch}/in", "2025-01", f"{scratch}/ck", f"{scratch}/out", 1,
                           partial(windowed_pickups, delay_minutes=30))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, q.late_trip_windows(spark, small).collect()))
