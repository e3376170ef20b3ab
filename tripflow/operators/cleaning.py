"""Row rules of the monthly jobs and the before/after counts they record.

Each rule is one Column predicate built from the mode profile.  The period
test is a half-open range on the start stamp, which Parquet receives as two
pushed bounds.  A NULL in any tested value fails the rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import timecols as tc
from tripflow.period import Period
from tripflow.sources.schemas import BIKE, FHV, GREEN, YELLOW, ModeProfile, profile

FARE_RANGE = (0.01, 500.0)
DISTANCE_RANGE = (0.01, 200.0)
PASSENGER_RANGE = (1, 6)
MIN_MINUTES = 1


def with_parsed_stamps(df: DataFrame) -> DataFrame:
    """Bike rows with ``started_at_ts`` and ``ended_at_ts`` parsed from text."""
    if "started_at_ts" in df.columns:
        return df
    return df.selectExpr("*", f"{tc.parse_stamp_sql(BIKE.start)} AS started_at_ts",
                         f"{tc.parse_stamp_sql(BIKE.end)} AS ended_at_ts")


def duration_rule_sql(prof: ModeProfile, start: str | None = None, end: str | None = None) -> str:
    """Duration test on the stamps ``start``/``end`` (SQL text; the profile's columns by default)."""
    start = start or tc.q(prof.start_ts)
    end = end or tc.q(prof.end_ts)
    seconds = f"(unix_timestamp({end}) - unix_timestamp({start}))"
    return f"{seconds} BETWEEN {MIN_MINUTES * 60} AND {prof.max_minutes * 60}"


def period_rule_sql(prof: ModeProfile, period: Period, text_prefilter: bool = True, start: str | None = None) -> str:
    ts = start or tc.q(prof.start_ts)
    rule = f"{ts} >= {tc.ntz_sql(period.start)} AND {ts} < {tc.ntz_sql(period.end)}"
    if prof.text_stamps and text_prefilter:
        # A pushable string range that every parseable start inside the period meets.
        lo, hi = period.start.strftime("%Y-%m-%d"), period.end.strftime("%Y-%m-%d")
        rule = f"{tc.q(prof.start)} >= '{lo}' AND {tc.q(prof.start)} < '{hi}' AND {rule}"
    return rule


TAXI_VALUE_RULES = (f"`fare_amount` BETWEEN {FARE_RANGE[0]}D AND {FARE_RANGE[1]}D"
                    f" AND `trip_distance` BETWEEN {DISTANCE_RANGE[0]}D AND {DISTANCE_RANGE[1]}D"
                    f" AND `passenger_count` BETWEEN {PASSENGER_RANGE[0]} AND {PASSENGER_RANGE[1]}")
BIKE_PRESENCE_RULES = " AND ".join(f"`{c}` IS NOT NULL" for c in (
    "start_station_name", "end_station_name", "start_lat", "start_lng", "end_lat", "end_lng"))


def row_rule_sql(mode: "str | ModeProfile", period: "Period | str | None", text_prefilter: bool = True,
                 start: str | None = None, end: str | None = None) -> str:
    """SQL predicate a monthly job keeps rows by; ``period=None`` drops the period test.

    ``start``/``end`` replace the stamp columns with other SQL text.
    """
    prof = profile(mode)
    duration = duration_rule_sql(prof, start, end)
    if prof in (YELLOW, GREEN):
        rule = f"{TAXI_VALUE_RULES} AND {duration}"
    elif prof is FHV:
        rule = f"`PUlocationID` IS NOT NULL AND `DOlocationID` IS NOT NULL AND {duration}"
    else:
        rule = f"{duration} AND {BIKE_PRESENCE_RULES}"
    if period is not None:
        rule = f"{period_rule_sql(prof, Period.parse(period), text_prefilter, start)} AND {rule}"
    return rule


def row_rule(mode: "str | ModeProfile", period: "Period | str | None") -> Column:
    """The predicate a monthly job keeps rows by, as a Column."""
    return F.expr(row_rule_sql(mode, period))


def bike_text_rule_sql(period: "Period | str | None") -> str:
    """The bike row rule tested on the raw text stamps.

    Both texts must have the stamp form first; for such text a plain cast
    gives the parsed stamp, so the pattern is matched once per stamp instead
    of once per use of the parsed value.
    """
    pattern = tc.STAMP_PATTERN.replace("\\", "\\\\")
    form = f"`{BIKE.start}` RLIKE '{pattern}' AND `{BIKE.end}` RLIKE '{pattern}'"
    start = f"try_cast(`{BIKE.start}` AS TIMESTAMP_NTZ)"
    end = f"try_cast(`{BIKE.end}` AS TIMESTAMP_NTZ)"
    rule = row_rule_sql(BIKE, period, text_prefilter=False, start=start, end=end)
    if period is not None:
        p = Period.parse(period)
        lo, hi = p.start.strftime("%Y-%m-%d"), p.end.strftime("%Y-%m-%d")
        form = f"`{BIKE.start}` >= '{lo}' AND `{BIKE.start}` < '{hi}' AND {form}"
    return f"{form} AND {rule}"


def bike_stamp_form_sql() -> str:
    """Both bike stamp texts have the stamp form (after which a plain cast parses them)."""
    pattern = tc.STAMP_PATTERN.replace("\\", "\\\\")
    return f"`{BIKE.start}` RLIKE '{pattern}' AND `{BIKE.end}` RLIKE '{pattern}'"


def with_cast_stamps(df: DataFrame) -> DataFrame:
    """Parsed bike stamps for rows whose texts already have the stamp form."""
    return df.selectExpr("*", f"try_cast(`{BIKE.start}` AS TIMESTAMP_NTZ) AS started_at_ts",
                         f"try_cast(`{BIKE.end}` AS TIMESTAMP_NTZ) AS ended_at_ts")


def clean(df: DataFrame, mode: "str | ModeProfile", period: "Period | str | None") -> DataFrame:
    """Valid rows of a raw trip table; repeated rows stay.  Bike rows gain their parsed stamps."""
    prof = profile(mode)
    if prof.text_stamps:
        if "started_at_ts" in df.columns:
            return df.filter(row_rule(prof, period))
        return with_cast_stamps(df.filter(F.expr(bike_text_rule_sql(period))))
    return df.filter(row_rule(prof, period))


def yellow_clean(df: DataFrame, period: "Period | str") -> DataFrame:
    return clean(df, YELLOW, period)


def green_clean(df: DataFrame, period: "Period | str") -> DataFrame:
    return clean(df, GREEN, period)


def fhv_clean(df: DataFrame, period: "Period | str") -> DataFrame:
    return clean(df, FHV, period)


def bike_clean(df: DataFrame, period: "Period | str") -> DataFrame:
    return clean(df, BIKE, period)


def cleaning_count_row(df: DataFrame, mode: "str | ModeProfile", period: "Period | str") -> DataFrame:
    """One pass over the raw table: rows before and after cleaning for one mode."""
    prof = profile(mode)
    src = with_parsed_stamps(df) if prof.text_stamps else df
    # The text pre-test of bike starts only speeds up scans; inside one pass it changes nothing.
    rule = row_rule_sql(prof, period, text_prefilter=False)
    return src.agg(F.count(F.lit(1)).alias("rows_before"),
                   F.expr(f"count_if(coalesce({rule}, false))").alias("rows_after")) \
              .select(F.lit(prof.dataset).alias("mode"), "rows_before", "rows_after")
