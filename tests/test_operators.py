"""Row rules, features and lookups on small hand-made tables, including edge rows.

Every trip, zone and base row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tripflow.functions import timecols as tc
from tripflow.functions.geo import haversine_km
from tripflow.operators import cleaning, curated, features, lookups
from tripflow.sources.readers import conform
from tripflow.sources.schemas import BIKE_SCHEMA, FHV_SCHEMA, YELLOW_SCHEMA

T0 = dt.datetime(2025, 1, 15, 10, 0, 0)


def yellow_row(**kw):
    base = dict(VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
                passenger_count=1, trip_distance=1.0, RatecodeID=1, store_and_fwd_flag="N", PULocationID=1,
                DOLocationID=2, payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0,
                tolls_amount=0.0, improvement_surcharge=1.0, total_amount=12.5, congestion_surcharge=2.5,
                Airport_fee=0.0)
    base.update(kw)
    return tuple(base[f.name] for f in YELLOW_SCHEMA.fields)


def yellow_frame(spark, rows):
    return spark.createDataFrame(rows, YELLOW_SCHEMA)


def kept(spark, rows):
    return cleaning.yellow_clean(yellow_frame(spark, rows), "2025-01").count()


def test_fare_distance_passenger_bounds_are_inclusive(spark):
    assert kept(spark, [yellow_row(fare_amount=0.01), yellow_row(fare_amount=500.0)]) == 2
    assert kept(spark, [yellow_row(fare_amount=0.0), yellow_row(fare_amount=500.01), yellow_row(fare_amount=None)]) == 0
    assert kept(spark, [yellow_row(trip_distance=0.01), yellow_row(trip_distance=200.0)]) == 2
    assert kept(spark, [yellow_row(trip_distance=0.0), yellow_row(trip_distance=200.5)]) == 0
    assert kept(spark, [yellow_row(passenger_count=1), yellow_row(passenger_count=6)]) == 2
    assert kept(spark, [yellow_row(passenger_count=0), yellow_row(passenger_count=7),
                        yellow_row(passenger_count=None)]) == 0


def test_period_is_half_open_on_the_start(spark):
    first = dt.datetime(2025, 1, 1)
    nxt = dt.datetime(2025, 2, 1)
    rows = [yellow_row(tpep_pickup_datetime=first, tpep_dropoff_datetime=first + dt.timedelta(minutes=5)),
            yellow_row(tpep_pickup_datetime=nxt - dt.timedelta(seconds=1),
                       tpep_dropoff_datetime=nxt + dt.timedelta(minutes=5)),
            yellow_row(tpep_pickup_datetime=nxt, tpep_dropoff_datetime=nxt + dt.timedelta(minutes=5)),
            yellow_row(tpep_pickup_datetime=first - dt.timedelta(seconds=1),
                       tpep_dropoff_datetime=first + dt.timedelta(minutes=5)),
            yellow_row(tpep_pickup_datetime=None)]
    assert kept(spark, rows) == 2


def test_duration_bounds_use_whole_seconds(spark):
    rows = [yellow_row(tpep_dropoff_datetime=T0 + dt.timedelta(seconds=60)),          # exactly 1 minute
            yellow_row(tpep_dropoff_datetime=T0 + dt.timedelta(seconds=59, microseconds=999999)),  # cut to 59 s
            yellow_row(tpep_dropoff_datetime=T0 + dt.timedelta(minutes=180)),         # exactly 180
            yellow_row(tpep_dropoff_datetime=T0 + dt.timedelta(minutes=180, seconds=1)),
            yellow_row(tpep_dropoff_datetime=T0 - dt.timedelta(minutes=5)),
            yellow_row(tpep_dropoff_datetime=None)]
    assert kept(spark, rows) == 2


def test_repeated_rows_stay(spark):
    assert kept(spark, [yellow_row()] * 3) == 3


def test_two_durations_differ_as_documented(spark):
    start = dt.datetime(2025, 1, 1, 10, 0, 59, 900000)
    end = dt.datetime(2025, 1, 1, 10, 1, 1, 100000)
    df = spark.createDataFrame([(start, end)], "s timestamp_ntz, e timestamp_ntz")
    row = df.select(tc.elapsed_seconds(F.col("s"), F.col("e")).alias("sec"),
                    tc.minute_boundaries(F.col("s"), F.col("e")).alias("mins")).first()
    assert row["sec"] == 2 and row["mins"] == 1


def test_durations_ignore_the_session_time_zone(spark):
    # 01:50 to 02:30 on a night with a clock change in New York is still 40 wall-clock minutes
    start, end = dt.datetime(2025, 3, 9, 1, 50), dt.datetime(2025, 3, 9, 2, 30)
    df = spark.createDataFrame([(start, end)], "s timestamp_ntz, e timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = df.select(tc.elapsed_seconds(F.col("s"), F.col("e"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert ny == 40 * 60


def test_weekday_numbering(spark):
    sunday = dt.datetime(2025, 1, 5, 12, 0)
    df = spark.createDataFrame([(sunday,)], "t timestamp_ntz")
    row = df.select(tc.weekday_monday0(F.col("t")).alias("m"), tc.weekday_sunday0(F.col("t")).alias("s"),
                    tc.weekday_name_of(F.col("t")).alias("n")).first()
    assert (row["m"], row["s"], row["n"]) == (6, 0, "Sunday")


def test_rush_hour_and_weekend_flags(spark):
    stamps = [dt.datetime(2025, 1, 6, h, 59) for h in (6, 7, 9, 10, 16, 19, 20)] + [dt.datetime(2025, 1, 4, 8)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    got = df.select(tc.rush_hour_flag(F.col("t")).alias("r"), tc.weekend_flag(F.col("t")).alias("w")).collect()
    assert [g["r"] for g in got] == [0, 1, 1, 0, 1, 1, 0, 1]
    assert [g["w"] for g in got] == [0] * 7 + [1]


def test_stamp_text_parsing(spark):
    # made-up stamp texts, valid and malformed
    texts = ["2025-01-08 09:24:50.773", "2025-01-08T09:24:50", "n/a", "", None, "2025-02-30 10:00:00",
             "2025-1-8 9:24:50", "2025-01-08"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(tc.parse_stamp(F.col("s"))).collect()]
    assert got[0] == dt.datetime(2025, 1, 8, 9, 24, 50, 773000)
    assert got[1] == dt.datetime(2025, 1, 8, 9, 24, 50)
    assert got[2:] == [None] * 6


def test_haversine_null_guard_and_distance(spark):
    df = spark.createDataFrame([(40.7, -74.0, 40.8, -73.9), (40.7, -74.0, None, -73.9)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    lat1, lng1, lat2, lng2 = map(math.radians, (40.7, -74.0, 40.8, -73.9))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    assert abs(got[0] - 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))) < 1e-9
    assert got[1] is None


def test_yellow_labels_and_ratios(spark):
    rows = [yellow_row(payment_type=p, VendorID=v, fare_amount=10.0, trip_distance=d)
            for p, v, d in [(1, 1, 2.0), (6, 2, 0.5), (0, 6, 1.0), (None, None, 1.0)]]
    t = features.yellow_features(yellow_frame(spark, rows), cleaning.Period.parse("2025-01")).collect()
    assert [r["payment_label"] for r in t] == ["Credit Card", "Voided", None, None]
    assert [r["vendor_label"] for r in t] == ["Creative Mobile Tech", "VeriFone Inc", None, None]
    assert t[0]["revenue_per_mile"] == 5.0 and t[0]["tip_rate"] == 0.1


def test_payment_report_merges_unknown_codes(spark):
    rows = [yellow_row(payment_type=1)] * 3 + [yellow_row(payment_type=0), yellow_row(payment_type=None),
                                                yellow_row(payment_type=9)]
    t = features.enrich(cleaning.yellow_clean(yellow_frame(spark, rows), "2025-01"), "yellow", "2025-01")
    got = {r["payment_label"]: r["trips"] for r in curated.yellow_payment(t).collect()}
    assert got == {"Credit Card": 3, None: 3}


def test_top_zones_ties_and_names(spark):
    zones = spark.createDataFrame([(1, "One", "B", "S", 0.0, 0.0, "business")],
                                  "zone_id int, zone_name string, borough string, service_zone string, "
                                  "latitude double, longitude double, zone_type string")
    rows = ([yellow_row(PULocationID=3)] * 2 + [yellow_row(PULocationID=1)] * 2
            + [yellow_row(PULocationID=None)] * 2 + [yellow_row(PULocationID=2)])
    t = features.enrich(cleaning.yellow_clean(yellow_frame(spark, rows), "2025-01"), "yellow", "2025-01")
    got = [(r["PULocationID"], r["trips"], r["zone_name"]) for r in curated.yellow_top_zones(t, zones, 3).collect()]
    assert got == [(1, 2, "One"), (3, 2, "Zone 3"), (None, 2, None)]


def test_fhv_company_and_zone_defaults(spark):
    zones = spark.createDataFrame([(7, "Seven")], "zone_id int, zone_name string")
    bases = spark.createDataFrame([("B00001", "Acme")], "dispatching_base_num string, company string")
    start = dt.datetime(2025, 1, 3, 8, 0)
    end = start + dt.timedelta(minutes=20)
    rows = [("B00001", start, end, 7.0, 8.0, 1, None), ("b00001", start, end, 7.0, 8.0, None, None),
            (" B00001", start, end, 7.0, 8.0, 0, None), (None, start, end, 7.0, 8.0, None, None)]
    raw = spark.createDataFrame(rows, FHV_SCHEMA)
    t = features.enrich(cleaning.fhv_clean(raw, "2025-01"), "fhv", "2025-01", zones, bases).collect()
    assert [r["company"] for r in t] == ["Acme", "Other TNC", "Other TNC", "Other TNC"]
    assert {r["pickup_zone"] for r in t} == {"Seven"} and {r["dropoff_zone"] for r in t} == {"Zone 8"}
    assert [r["shared_ride"] for r in t] == ["Shared", "Solo", "Solo", "Solo"]
    assert all(isinstance(r["PUlocationID"], int) for r in t)


def test_bike_counts_casual_and_classic_as_the_rest(spark):
    base = ["x", "electric_bike", "2025-01-10 08:00:00", "2025-01-10 08:10:00", "A", "1", "B", "2",
            40.7, -74.0, 40.71, -74.01, "member"]
    rows = [tuple(base),
            tuple(base[:1] + ["docked_bike"] + base[2:12] + [None]),
            tuple(base[:1] + [None] + base[2:12] + ["casual"])]
    raw = spark.createDataFrame(rows, BIKE_SCHEMA)
    t = features.enrich(cleaning.bike_clean(raw, "2025-01"), "citibike", "2025-01")
    k = curated.bike_kpis(t).first()
    assert (k["total_trips"], k["member_trips"], k["casual_trips"], k["electric_trips"], k["classic_trips"]) == \
        (3, 1, 2, 1, 2)


def test_conform_casts_and_passes_extra_columns(spark):
    df = spark.createDataFrame([("1", 2.0, "extra")], "VendorID string, fare_amount double, note string")
    out = conform(df, YELLOW_SCHEMA)
    assert out.columns[:len(YELLOW_SCHEMA.fields)] == YELLOW_SCHEMA.fieldNames() and out.columns[-1] == "note"
    assert out.first()["VendorID"] == 1
