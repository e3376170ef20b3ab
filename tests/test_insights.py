"""Analyses without stated SQL, checked against brute force over collected rows or
against reports whose SQL is checked elsewhere."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tripflow.plans import inputs as src
from tripflow.plans import queries as q

MODES = ("yellow", "green", "fhv", "citibike")
KPI = {"yellow": q.yellow_kpis, "green": q.green_kpis, "fhv": q.fhv_kpis, "citibike": q.bike_kpis}
HOURLY = {"yellow": q.yellow_hourly, "green": q.green_hourly, "fhv": q.fhv_hourly, "citibike": q.bike_hourly}


def half_up(x: Decimal, places: int) -> float:
    return float(x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def hourly(spark, small):
    return {m: {r["hour_of_day"]: r["trips"] for r in HOURLY[m](spark, small).collect()} for m in MODES}


@pytest.fixture(scope="module")
def yellow_rows(spark, small):
    return src.processed(spark, small, "yellow", "2025-01").collect()


def test_hourly_by_mode_matches_hourly_reports(spark, small, hourly):
    rows = q.hourly_by_mode(spark, small).collect()
    assert [r["hour_of_day"] for r in rows] == list(range(24))
    for m in MODES:
        assert [r[m] for r in rows] == [hourly[m].get(h, 0) for h in range(24)]


def test_mode_share(spark, small):
    totals = {m: KPI[m](spark, small).first()["total_trips"] for m in MODES}
    rows = {r["dataset"]: r for r in q.mode_share(spark, small).collect()}
    grand = sum(totals.values())
    for m in MODES:
        assert rows[m]["trips"] == totals[m]
        assert rows[m]["share_pct"] == half_up(Decimal(100 * totals[m]) / grand, 1)
    assert rows["yellow"]["avg_duration"] == q.yellow_kpis(spark, small).first()["avg_duration"]


def test_peak_periods_and_time_band(spark, small, hourly):
    peaks = {r["dataset"]: r for r in q.peak_periods(spark, small).collect()}
    band = {r["dataset"]: r for r in q.time_band_modes(spark, small).collect()}
    for m in MODES:
        best = max(hourly[m].values())
        assert peaks[m]["peak_hour"] == min(h for h, n in hourly[m].items() if n == best)
        assert peaks[m]["peak_hour_trips"] == best
        assert band[m]["trips"] == hourly[m].get(6, 0) + hourly[m].get(7, 0)
    for m in MODES:
        assert band[m]["rank"] == 1 + sum(1 for o in MODES if band[o]["trips"] > band[m]["trips"])


def test_hourly_growth_and_tiers(spark, small, hourly):
    rows = q.hourly_growth(spark, small).collect()
    assert len(rows) == 96
    for r in rows:
        n = hourly[r["dataset"]].get(r["hour_of_day"], 0)
        prev = hourly[r["dataset"]].get(r["hour_of_day"] - 2, 0) if r["hour_of_day"] >= 2 else None
        assert r["trips"] == n and r["prev_trips"] == prev
        if prev:
            assert r["pct_change"] == half_up(Decimal(100 * (n - prev)) / prev, 1)
        else:
            assert r["pct_change"] is None
    tiers = q.hourly_demand_tiers(spark, small, thresholds={"yellow": (("high", 100), ("medium", 50))}).collect()
    for r in tiers:
        if r["dataset"] == "yellow":
            assert r["tier"] == ("high" if r["trips"] >= 100 else "medium" if r["trips"] >= 50 else "low")
        else:
            assert r["tier"] is None


def test_mode_comparison(spark, small):
    rows = {(r["dataset"], r["metric"]): r for r in q.mode_comparison(spark, small).collect()}
    base = q.yellow_kpis(spark, small).first()
    green = q.green_kpis(spark, small).first()
    r = rows[("green", "avg_fare")]
    assert r["value"] == green["avg_fare"] and r["baseline_value"] == base["avg_fare"]
    assert r["ratio"] == half_up(Decimal(str(green["avg_fare"])) / Decimal(str(base["avg_fare"])), 2)
    assert ("fhv", "avg_fare") not in rows and ("fhv", "avg_duration") in rows
    assert rows[("yellow", "trips")]["ratio"] == 1.0 and rows[("yellow", "trips")]["pct_diff"] == 0.0


def test_category_shares(spark, small):
    rows = q.category_shares(spark, small).collect()
    pay = {r["payment_label"]: r["trips"] for r in q.yellow_payment(spark, small).collect()}
    got = {r["value"]: r for r in rows if r["category"] == "payment_label"}
    assert {k: v["trips"] for k, v in got.items()} == pay
    total = sum(pay.values())
    for k, v in got.items():
        assert v["pct"] == half_up(Decimal(100 * v["trips"]) / total, 1)
    for cat in ("member_casual", "rideable_type"):
        assert sum(r["trips"] for r in rows if r["category"] == cat) == q.bike_kpis(spark, small).first()["total_trips"]


def test_revenue_shares_and_zone_views(spark, small):
    rev = q.yellow_revenue(spark, small).first()
    shares = {r["component"]: r for r in q.revenue_shares(spark, small).collect()}
    assert shares["tips"]["amount"] == rev["tips"]
    assert shares["tips"]["pct_of_revenue"] == half_up(Decimal(str(rev["tips"])) * 100 / Decimal(str(rev["total_revenue"])), 1)
    top = q.yellow_top_zones(spark, small).collect()
    ranking = q.zone_fare_ranking(spark, small).collect()
    assert {r["PULocationID"] for r in ranking} == {r["PULocationID"] for r in top}
    fares = [r["avg_fare"] for r in ranking]
    assert fares == sorted(fares, reverse=True) and [r["fare_rank"] for r in ranking] == list(range(1, len(top) + 1))
    hot = q.zone_hotspots(spark, small, k=len(top)).collect()
    assert [(r["PULocationID"], r["trips"]) for r in hot] == [(r["PULocationID"], r["trips"]) for r in top]


def test_airport_premium_brute_force(spark, small, yellow_rows):
    zones = {r["zone_id"]: r for r in src.zones(spark, small).collect()}
    airports = sorted(z for z, r in zones.items() if r["zone_type"] == "airport")
    rows = {r["zone_id"]: r for r in q.airport_premium(spark, small).collect()}
    assert sorted(rows) == airports
    all_fares = [Decimal(str(r["fare_amount"])) for r in yellow_rows]
    overall = sum(all_fares) / len(all_fares)
    for z in airports:
        fares = [Decimal(str(r["fare_amount"])) for r in yellow_rows if r["PULocationID"] == z]
        assert rows[z]["trips"] == len(fares)
        assert rows[z]["trip_share_pct"] == half_up(Decimal(100 * len(fares)) / len(yellow_rows), 2)
        if fares:
            mean = sum(fares) / len(fares)
            assert rows[z]["avg_fare"] == half_up(mean, 2)
            assert abs(rows[z]["fare_multiple"] - half_up(mean / overall, 2)) < 0.011
        else:
            assert rows[z]["avg_fare"] is None and rows[z]["fare_multiple"] is None


def test_trip_correlations_against_numpy(spark, small, yellow_rows):
    rows = {(r["x"], r["y"]): r for r in q.trip_correlations(spark, small).collect()}
    for x, y in (("trip_distance", "fare_amount"), ("hour_of_day", "duration_min"), ("trip_distance", "tip_amount")):
        xs = np.array([float(r[x]) for r in yellow_rows if r[x] is not None and r[y] is not None])
        ys = np.array([float(r[y]) for r in yellow_rows if r[x] is not None and r[y] is not None])
        got = rows[(x, y)]
        assert got["n"] == len(xs)
        assert math.isclose(got["pearson_r"], np.corrcoef(xs, ys)[0, 1], rel_tol=1e-9)
        assert math.isclose(got["slope"], np.polyfit(xs, ys, 1)[0], rel_tol=1e-7)


def test_trip_correlations_constant_column_gives_null(spark):
    from tripflow.operators.insights import trip_correlations
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (None, 4.0)], "a double, b double")
    row = trip_correlations(df, [("a", "b")]).first()
    assert row["n"] == 2 and row["pearson_r"] is None and row["slope"] is None


def test_segment_contrast_brute_force(spark, small, yellow_rows):
    rows = {r["contrast"]: r for r in q.segment_contrast(spark, small).collect()}
    card = [Decimal(str(r["tip_amount"])) for r in yellow_rows if r["payment_type"] == 1]
    other = [Decimal(str(r["tip_amount"])) for r in yellow_rows if r["payment_type"] != 1]
    a, b = sum(card) / len(card), sum(other) / len(other)
    got = rows["card_tip"]
    assert (got["segment_a"], got["segment_b"]) == (half_up(a, 2), half_up(b, 2))
    assert got["difference"] == half_up(a - b, 2)
    assert got["pct_difference"] == (half_up(100 * (a - b) / b, 1) if b != 0 else None)
    weekend = sum(1 for r in yellow_rows if r["is_weekend"] == 1)
    days = [dt.date(2025, 1, d) for d in range(1, 32)]
    we_days = sum(1 for d in days if d.weekday() >= 5)
    assert rows["weekend_daily_trips"]["segment_a"] == half_up(Decimal(weekend) / we_days, 2)


def test_month_over_month_brute_force(spark, small):
    valid = src.valid_rows_any_month(spark, small, "yellow").collect()
    counts = Counter(r["tpep_pickup_datetime"].strftime("%Y-%m") for r in valid)
    rows = [r for r in q.month_over_month(spark, small).collect() if r["dataset"] == "yellow"]
    assert {r["month"]: r["trips"] for r in rows} == dict(counts)
    for r in rows:
        y, m = map(int, r["month"].split("-"))
        prev = f"{y - (m == 1):04d}-{(m - 2) % 12 + 1:02d}"
        assert r["prev_trips"] == counts.get(prev)


def test_pickup_density_brute_force(spark, small):
    bike = src.processed(spark, small, "citibike", "2025-01").collect()
    rows = q.pickup_density(spark, small).collect()
    assert sum(r["trips"] for r in rows) == len(bike)
    cos = math.cos(math.radians(40.73))
    expected = Counter((math.floor(6371000 * math.radians(r["start_lng"]) * cos / 150),
                        math.floor(6371000 * math.radians(r["start_lat"]) / 150)) for r in bike)
    got = {(r["cell_x"], r["cell_y"]): r["trips"] for r in rows}
    assert sum(abs(got.get(k, 0) - v) for k, v in expected.items()) <= 2


def test_repair_trips_brute_force(spark, small):
    raw = src.raw_trips(spark, small, "yellow").collect()
    as_of = dt.datetime(2025, 1, 20)
    rows = q.repair_trips(spark, small, as_of=as_of).collect()
    keep = [r for r in raw if r["fare_amount"] is not None and r["fare_amount"] > 0
            and r["tpep_pickup_datetime"] is not None
            and dt.datetime(2025, 1, 1) <= r["tpep_pickup_datetime"] < min(dt.datetime(2025, 2, 1), as_of + dt.timedelta(microseconds=1))]
    assert len(rows) == len(keep)
    assert all(r["passenger_count"] is not None for r in rows)
    assert max(r["duration_min"] for r in rows if r["duration_min"] is not None) <= 180


def test_cleaning_counts_and_input_check(spark, small):
    counts = {r["mode"]: r for r in q.cleaning_counts(spark, small).collect()}
    check = {r["mode"]: r for r in q.trip_inputs_check(spark, small).collect()}
    for m in MODES:
        assert counts[m]["rows_after"] == KPI[m](spark, small).first()["total_trips"]
        assert counts[m]["rows_before"] == check[m]["total_rows"] == src.raw_trips(spark, small, m).count()
        assert counts[m]["rows_dropped"] == counts[m]["rows_before"] - counts[m]["rows_after"]
        assert check[m]["present"] is True


def test_conformed_reports_reconcile_with_kpis(spark, small):
    hourly = q.conform_hourly_reports(spark, small).collect()
    dow = q.conform_dow_reports(spark, small).collect()
    for m in MODES:
        total = KPI[m](spark, small).first()["total_trips"]
        assert sum(r["trips"] for r in hourly if r["dataset"] == m) == total
        assert sum(r["trips"] for r in dow if r["dataset"] == m) == total
    assert all(r["avg_duration"] is None for r in hourly if r["dataset"] == "green")
    assert all(r["avg_tip"] is None for r in hourly if r["dataset"] != "yellow")


def test_kpis_to_long(spark, small):
    rows = q.kpis_to_long(spark, small).collect()
    y = q.yellow_kpis(spark, small).first().asDict()
    got = {r["metric_name"]: r["metric_value"] for r in rows if r["dataset"] == "yellow"}
    assert got["total_base_fare"] == y["total_fare"] and "total_fare" not in got
    assert got["total_trips"] == float(y["total_trips"])
    assert {r["data_month"] for r in rows} == {"2025-01"}


def test_quality_scorecard_shape(spark, small):
    rows = {r["dataset"]: r for r in q.quality_scorecard(spark, small).collect()}
    assert set(rows) == set(MODES) | {"all"}
    assert rows["all"]["records"] == sum(rows[m]["records"] for m in MODES)
    for r in rows.values():
        for c in ("complete_pct", "outlier_pct", "location_pct", "time_valid_pct"):
            assert 0 <= r[c] <= 100
    assert rows["fhv"]["fare_valid_pct"] is None and rows["yellow"]["fare_valid_pct"] is not None


def test_sql_on_trips(spark, small):
    rows = q.sql_on_trips(spark, small).collect()
    raw = src.raw_trips(spark, small, "yellow")
    assert sum(r["trips"] for r in rows) == raw.filter(
        "tpep_pickup_datetime >= '2025-01-01' AND tpep_pickup_datetime < '2025-02-01'").count()


def test_station_balance_conserves_rides(spark, small):
    rows = q.station_balance(spark, small).collect()
    total = q.bike_kpis(spark, small).first()["total_trips"]
    assert sum(r["departures"] for r in rows) == sum(r["arrivals"] for r in rows) == total
    assert sum(r["net_flow"] for r in rows) == 0
    nets = [r["net_flow"] for r in rows]
    assert nets == sorted(nets)


def test_weekly_kpis_total_the_month(spark, small):
    rows = q.weekly_kpis(spark, small).collect()
    for m in MODES:
        assert sum(r["trips"] for r in rows if r["dataset"] == m) == KPI[m](spark, small).first()["total_trips"]
