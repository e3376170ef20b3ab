"""Live demand: yellow pickups in sliding windows, as trips are reported.

A trip is reported when it ends.  Whether it is late for a window follows from its
own stamps, not from when its file arrives, so every order of files gives the same
counts.  State and restarts are those of the hourly stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.cleaning import clean
from tripflow.period import Period
from tripflow.sources.readers import conform
from tripflow.sources.schemas import YELLOW

WINDOW, STEP = "1 hour", "15 minutes"


def windowed_pickups(trips: DataFrame, period: "Period | str", delay_minutes: float = 30) -> DataFrame:
    """Trips of every window, those reported up to ``delay_minutes`` after its end and later ones (batch or stream)."""
    kept = clean(conform(trips, YELLOW.schema), YELLOW, period)
    span = F.window(YELLOW.start, WINDOW, STEP)
    limit = F.col("span.end") + F.make_dt_interval(mins=F.lit(0), secs=F.lit(delay_minutes * 60))
    late = F.col(YELLOW.end) > limit
    return kept.select(span.alias("span"), YELLOW.end).groupBy("span").agg(
        F.count_if(~late).alias("trips"), F.count_if(late).alias("late_trips")).select(
        F.col("span.start").alias("window_start"), "trips", "late_trips")
