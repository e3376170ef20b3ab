"""Data-quality measures over the raw trip tables, and a lenient repair of yellow trips.

Each measure is a single pass of conditional counts (``count_if``) over the
raw rows; the per-column or per-issue rows are then produced by unpivoting
that one aggregated row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import rounding as r
from tripflow.functions import timecols as tc
from tripflow.operators import cleaning
from tripflow.period import Period, ntz_literal
from tripflow.sources.schemas import BIKE, FHV, GREEN, YELLOW, ModeProfile, profile

YELLOW_CHECKED_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                          "fare_amount", "tip_amount", "payment_type", "PULocationID", "DOLocationID", "total_amount")
COMPLETENESS_BANDS = ((99.0, "good"), (97.0, "fair"))
LONG_TRIP_MINUTES = 180


def column_completeness(raw: DataFrame, columns: Sequence[str] = YELLOW_CHECKED_COLUMNS) -> DataFrame:
    """Non-NULL share of each column, banded on the unrounded share."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [F.count(F.col(c)).alias(c) for c in columns]
    wide = raw.agg(*aggs)
    long = wide.unpivot(["_total"], list(columns), "column_name", "non_null")
    total, nn = F.col("_total"), F.col("non_null")
    band = F.when(nn * 100 >= F.lit(COMPLETENESS_BANDS[0][0]) * total, COMPLETENESS_BANDS[0][1]) \
        .when(nn * 100 >= F.lit(COMPLETENESS_BANDS[1][0]) * total, COMPLETENESS_BANDS[1][1]).otherwise("poor")
    return long.select("column_name", total.cast("long").alias("total"), nn.cast("long").alias("non_null"),
                       F.when(total > 0, r.pct(nn, total, 1)).alias("complete_pct"),
                       F.when(total > 0, band).otherwise("poor").alias("band"))


def _as_of_literal(as_of: "dt.datetime | str") -> Column:
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp_ntz")
    return ntz_literal(as_of)


def quality_issues(raw: DataFrame, as_of: "dt.datetime | str") -> DataFrame:
    """Rows with each common fault of the raw yellow file; a row can have several."""
    minutes = tc.elapsed_seconds(F.col(YELLOW.start), F.col(YELLOW.end))
    issues = {
        "negative_fare": F.col("fare_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
        "missing_passenger_count": F.col("passenger_count").isNull(),
        "future_pickup": F.col(YELLOW.start) > _as_of_literal(as_of),
        "over_3_hours": minutes > LONG_TRIP_MINUTES * 60,
        "missing_location": F.col("PULocationID").isNull() | F.col("DOLocationID").isNull(),
    }
    wide = raw.agg(F.count(F.lit(1)).alias("_total"),
                   *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in issues.items()])
    long = wide.unpivot(["_total"], list(issues), "issue", "records")
    return long.select("issue", F.col("records").cast("long").alias("records"),
                       F.when(F.col("_total") > 0, r.pct(F.col("records"), F.col("_total"), 2)).alias("pct"))


def repair_trips(raw: DataFrame, period: "Period | str", as_of: "dt.datetime | str") -> DataFrame:
    """Lenient yellow cleaning: drop bad fares and future pickups, impute passengers, cap duration."""
    p = Period.parse(period)
    start = F.col(YELLOW.start)
    kept = raw.filter(p.contains(start) & (F.col("fare_amount") > 0) & (start <= _as_of_literal(as_of)))
    minutes = tc.elapsed_minutes(start, F.col(YELLOW.end))
    capped = F.when(minutes.isNotNull(), F.least(minutes, F.lit(float(LONG_TRIP_MINUTES))))
    cols = [F.coalesce(F.col(c), F.lit(1).cast("long")).alias(c) if c == "passenger_count" else F.col(c)
            for c in raw.columns]
    return kept.select(*cols, capped.alias("duration_min"))


def cleaning_differences(strict: DataFrame, repaired: DataFrame) -> DataFrame:
    """Every distinct trip that either set of yellow trips holds, with its number of copies in each.

    Copies are counted per set before the two are put together, so repeats are never paired.
    """
    columns = [F.col(tc.q(c)) for c in YELLOW.schema.fieldNames()]
    marks = ("strict_copies", "repaired_copies")
    parts = [t.select(*columns, *[F.lit(int(own == m)).alias(m) for m in marks]) for own, t in zip(marks, (strict, repaired))]
    return parts[0].unionByName(parts[1]).groupBy(*columns).agg(*[F.sum(m).alias(m) for m in marks])


# ---- scorecard -------------------------------------------------------------------

def _tested_columns(prof: ModeProfile) -> list[str]:
    if prof in (YELLOW, GREEN):
        return [prof.start, prof.end, "fare_amount", "trip_distance", "passenger_count",
                "PULocationID", "DOLocationID"]
    if prof is FHV:
        return [prof.start, prof.end, "PUlocationID", "DOlocationID"]
    return [BIKE.start_ts, BIKE.end_ts, "start_station_name", "end_station_name",
            "start_lat", "start_lng", "end_lat", "end_lng"]


def _quality_flags(raw: DataFrame, mode: "str | ModeProfile", period: Period) -> DataFrame:
    prof = profile(mode)
    df = cleaning.with_parsed_stamps(raw) if prof.text_stamps else raw
    complete = None
    for c in _tested_columns(prof):
        part = F.col(c).isNotNull()
        complete = part if complete is None else complete & part
    seconds = tc.elapsed_seconds(F.col(prof.start_ts), F.col(prof.end_ts))
    duration_ok = seconds.between(cleaning.MIN_MINUTES * 60, prof.max_minutes * 60)
    range_fails = ~duration_ok
    if prof in (YELLOW, GREEN):
        fare_ok = F.col("fare_amount").between(*cleaning.FARE_RANGE)
        range_fails = (range_fails | ~fare_ok | ~F.col("trip_distance").between(*cleaning.DISTANCE_RANGE)
                       | ~F.col("passenger_count").between(*cleaning.PASSENGER_RANGE))
        location = F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    elif prof is FHV:
        fare_ok = None
        location = F.col("PUlocationID").isNotNull() & F.col("DOlocationID").isNotNull()
    else:
        fare_ok = None
        location = F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull()
    time_ok = period.contains(F.col(prof.start_ts)) & duration_ok

    def yes(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return df.select(
        F.lit(prof.dataset).alias("dataset"),
        F.to_date(F.col(prof.start_ts)).alias("start_date"),
        yes(complete).alias("complete"),
        yes(range_fails).alias("outlier"),
        yes(location).alias("location_ok"),
        yes(time_ok).alias("time_ok"),
        (yes(fare_ok) if fare_ok is not None else F.lit(None).cast("boolean")).alias("fare_ok"))


def quality_scorecard(raw_by_mode: Mapping[str, DataFrame], period: "Period | str") -> DataFrame:
    """Per mode and overall: records, days covered and five row percentages.

    complete_pct: no tested column NULL; outlier_pct: a present value breaks
    its range rule (duration, and for taxis fare, distance and passengers;
    NULLs are left to completeness); location_pct: both trip ends present;
    time_valid_pct: start in the period and a valid duration; fare_valid_pct:
    fare in range, taxis only.  Percentages have 2 places.
    """
    p = Period.parse(period)
    flags = None
    for mode, raw in raw_by_mode.items():
        part = _quality_flags(raw, mode, p)
        flags = part if flags is None else flags.unionByName(part)
    n = F.count(F.lit(1))
    fare_rows = F.count(F.col("fare_ok"))
    out = flags.rollup("dataset").agg(
        n.alias("records"),
        F.count_distinct("start_date").alias("days_covered"),
        r.pct(F.count_if("complete"), n, 2).alias("complete_pct"),
        r.pct(F.count_if("outlier"), n, 2).alias("outlier_pct"),
        r.pct(F.count_if("location_ok"), n, 2).alias("location_pct"),
        r.pct(F.count_if("time_ok"), n, 2).alias("time_valid_pct"),
        F.when(fare_rows > 0, r.pct(F.count_if(F.col("fare_ok")), fare_rows, 2)).alias("fare_valid_pct"),
        F.grouping("dataset").alias("_overall"))
    return (out.select(F.when(F.col("_overall") == 1, F.lit("all")).otherwise(F.col("dataset")).alias("dataset"),
                       "records", "days_covered", "complete_pct", "outlier_pct", "location_pct",
                       "time_valid_pct", "fare_valid_pct", "_overall")
            .orderBy("_overall", "dataset").drop("_overall"))
