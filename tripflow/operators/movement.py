"""Trips as a flow through the day: how many run at once, what follows on what, how long they take.

Every step works on rows counted per instant, minute or day first, so a busy hour,
zone or station is no larger for one task than a quiet one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import timecols as tc
from tripflow.operators.combined import with_nearest_zones
from tripflow.operators.curated import trips
from tripflow.period import Period
from tripflow.sources.schemas import BIKE, profile

#: Size of a duration summary; its ranks are then off by about 0.3 % at most.
SUMMARY_SIZE = 1024
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _micros(ts: "str | Column") -> Column:
    """A wall-clock stamp as microseconds, fractions included."""
    return F.unix_micros(F.col(ts).cast("timestamp") if isinstance(ts, str) else ts.cast("timestamp"))


def running_trips(processed: Mapping[str, DataFrame], period: "Period | str") -> DataFrame:
    """The most trips of each mode under way at once in every hour of the period.

    A start adds one and an end takes one away.  Changes are summed within each minute
    and carried over from minute to minute, so no window runs over all trips.
    """
    period = Period.parse(period)
    changes = []
    for mode, t in processed.items():
        prof = profile(mode)
        ends = F.array(F.struct(F.col(prof.start_ts).alias("at"), F.lit(1).alias("change")),
                       F.struct(F.col(prof.end_ts).alias("at"), F.lit(-1).alias("change")))
        changes.append(t.select(F.lit(mode).alias("dataset"), F.inline(ends)))
    first, last = tc.ntz_sql(period.start), tc.ntz_sql(period.end - dt.timedelta(hours=1))
    spark = changes[0].sparkSession
    hours = spark.range(1).select(F.explode(F.array(*map(F.lit, processed))).alias("dataset"),
                                  F.expr(f"sequence({first}, {last}, INTERVAL 1 HOUR)").alias("hours"))
    marks = hours.select("dataset", F.explode("hours").alias("at"), F.lit(0).alias("change"))
    each = reduce(DataFrame.unionByName, [*changes, marks]).filter(F.expr(f"at < {tc.ntz_sql(period.end)}"))
    each = each.groupBy("dataset", "at").agg(F.sum("change").alias("change"))
    each = each.withColumns({"hour_start": tc.hour_start(F.col("at")), "minute": F.minute("at")})
    minute = ["dataset", "hour_start", "minute"]
    within = F.sum("change").over(Window.partitionBy(*minute).orderBy("at"))
    minutes = each.withColumn("within", within).groupBy(*minute).agg(F.max("within").alias("peak"), F.sum("change").alias("change"))
    before = F.sum("change").over(Window.partitionBy("dataset").orderBy("hour_start", "minute")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    running = minutes.withColumn("running", F.coalesce(before, F.lit(0)) + F.col("peak"))
    return running.groupBy("dataset", "hour_start").agg(F.max("running").alias("most_running"))


def taxi_before_bike(taxis: Mapping[str, DataFrame], bikes: DataFrame, zones: DataFrame, reach: dt.timedelta) -> DataFrame:
    """For each bike ride the last taxi drop-off in its zone, if it is no longer ago than ``reach``.

    Time is cut into spans of that length.  A drop-off is looked for in its own span and
    the next, so even the busiest zone is split by time.
    """
    span = int(reach / dt.timedelta(microseconds=1))
    drops = reduce(DataFrame.unionByName, [
        t.select(F.col("DOLocationID").cast("int").alias("zone_id"), F.col(profile(m).end_ts).alias("taxi_dropoff"))
        for m, t in taxis.items()]).dropna().distinct()
    own = F.floor(_micros("taxi_dropoff") / span)
    drops = drops.select("zone_id", F.explode(F.array(own, own + 1)).alias("span"), F.col("taxi_dropoff").alias("at"), "taxi_dropoff")
    rides = with_nearest_zones(bikes, zones, {"zone_id": ("start_lat", "start_lng")}).select(
        "ride_id", F.col(BIKE.start_ts).alias("at"), "zone_id", F.floor(_micros(BIKE.start_ts) / span).alias("span"),
        F.lit(True).alias("ride"))
    both = rides.unionByName(drops, allowMissingColumns=True)
    last = F.max("taxi_dropoff").over(Window.partitionBy("zone_id", "span").orderBy("at"))
    rides = both.withColumn("last", last).filter("ride").withColumn("gap", _micros("at") - _micros("last"))
    near = F.col("gap") <= span
    return rides.select("ride_id", F.col("at").alias(BIKE.start_ts), "zone_id", F.when(near, F.col("last")).alias("taxi_dropoff"),
                        F.when(near, F.col("gap") / 60_000_000).alias("minutes_since"))


def duration_summaries(processed: Mapping[str, DataFrame]) -> DataFrame:
    """One mergeable summary of durations for each mode and day: ``(dataset, trip_date, trips, summary)``."""
    parts = [t.select(F.lit(mode).alias("dataset"), F.to_date(profile(mode).start_ts).alias("trip_date"), "duration_min")
             for mode, t in processed.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("dataset", "trip_date").agg(
        trips(), F.kll_sketch_agg_double("duration_min", SUMMARY_SIZE).alias("summary"))


def duration_quantiles(summaries: DataFrame) -> DataFrame:
    """Median and long durations of each day, and of all days together in a row without a date."""
    whole = summaries.groupBy("dataset").agg(F.lit(None).cast("date").alias("trip_date"), F.sum("trips").alias("trips"),
                                             F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
    return summaries.unionByName(whole).select("dataset", "trip_date", "trips", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in SHARES.items()])


def station_busy_spells(bikes: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Spells in which rides leave a station less than ``gap`` apart.

    Rides within a span as long as the gap always belong together, so they are counted
    per span first, and only spans are compared with the one before.
    """
    length = int(gap / dt.timedelta(microseconds=1))
    span = F.floor(_micros(BIKE.start_ts) / length).alias("span")
    spans = bikes.groupBy("start_station_name", span).agg(
        F.min(BIKE.start_ts).alias("first"), F.max(BIKE.start_ts).alias("last"), trips())
    along = Window.partitionBy("start_station_name").orderBy("span")
    opens = F.coalesce(_micros("first") - _micros(F.lag("last").over(along)) >= length, F.lit(True))
    spells = spans.withColumn("opens", opens.cast("int")).withColumn("spell", F.sum("opens").over(along))
    return spells.groupBy("start_station_name", "spell").agg(
        F.min("first").alias("spell_start"), F.max("last").alias("spell_end"), F.sum("trips").alias("trips")).drop("spell")
