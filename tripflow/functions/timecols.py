"""Time expressions on wall-clock (``timestamp_ntz``) trip stamps.

Two durations are in use and they differ on purpose:

* elapsed minutes (:func:`elapsed_seconds`): each stamp is cut to whole
  seconds, the difference is divided by 60.  The curated monthly jobs use it.
* minute boundaries (:func:`minute_boundaries`): ``floor(end/60) -
  floor(start/60)`` on epoch seconds, an integer.  The raw reports use it;
  10:00:59 to 10:01:01 counts as one minute.

Both read epoch seconds of the NTZ value directly, so the session time zone
never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Rush hours of the working day: 07:00-09:59 and 16:00-19:59.
RUSH_HOURS = ((7, 9), (16, 19))

# Text accepted as a trip stamp: date, a blank or T, time, optional fraction.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a wall-clock stamp (fraction cut off)."""
    return F.unix_timestamp(ts)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds between two stamps, each first cut to whole seconds."""
    return epoch_seconds(end) - epoch_seconds(start)


def elapsed_minutes(start: Column, end: Column) -> Column:
    """``duration_min`` of the monthly jobs, a double."""
    return elapsed_seconds(start, end) / F.lit(60.0)


def minute_boundaries(start: Column, end: Column) -> Column:
    """Integer count of minute boundaries crossed between two stamps."""
    return F.floor(epoch_seconds(end) / F.lit(60)) - F.floor(epoch_seconds(start) / F.lit(60))


def parse_stamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ T]HH:MM:SS[.fff]`` text; anything else is NULL, never an error."""
    trimmed = text
    return F.when(trimmed.rlike(STAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def day_of_month(ts: Column) -> Column:
    return F.dayofmonth(ts)


def weekday_monday0(ts: Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(ts)


def weekday_sunday0(ts: Column) -> Column:
    """Sunday 0 ... Saturday 6."""
    return F.dayofweek(ts) - 1


def weekday_name(monday0: Column) -> Column:
    """Full English name for a Monday-0 weekday number."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), monday0 + 1)


def weekday_name_of(ts: Column) -> Column:
    return weekday_name(weekday_monday0(ts))


def weekend_flag(ts: Column) -> Column:
    return F.when(weekday_monday0(ts) >= 5, 1).otherwise(0)


def rush_hour_flag(ts: Column) -> Column:
    h = hour_of_day(ts)
    cond = None
    for lo, hi in RUSH_HOURS:
        part = h.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return F.when(cond, 1).otherwise(0)


def month_label(ts: Column) -> Column:
    """``YYYY-MM`` of a stamp."""
    return F.date_format(ts, "yyyy-MM")


def hour_start(ts: Column) -> Column:
    """The stamp cut down to the start of its wall-clock hour, still NTZ."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


# ---- the same expressions as SQL text, for building wide projections cheaply ----

def q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ntz_sql(value) -> str:
    """A ``timestamp_ntz`` literal."""
    return f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S')}'"


def elapsed_seconds_sql(start: str, end: str) -> str:
    return f"(unix_timestamp({q(end)}) - unix_timestamp({q(start)}))"


def elapsed_minutes_sql(start: str, end: str) -> str:
    return f"CAST({elapsed_seconds_sql(start, end)} AS DOUBLE) / 60.0D"


def parse_stamp_sql(text: str) -> str:
    pattern = STAMP_PATTERN.replace("\\", "\\\\")
    return f"CASE WHEN {q(text)} RLIKE '{pattern}' THEN try_cast({q(text)} AS TIMESTAMP_NTZ) END"


def calendar_sql(ts: str) -> list[str]:
    t = q(ts)
    return [f"hour({t}) AS hour_of_day", f"dayofmonth({t}) AS day_of_month",
            f"weekday({t}) AS day_of_week_num", f"weekofyear({t}) AS week_of_year"]


def weekend_sql(ts: str) -> str:
    return f"CASE WHEN weekday({q(ts)}) >= 5 THEN 1 ELSE 0 END"


def rush_hour_sql(ts: str) -> str:
    h = f"hour({q(ts)})"
    cond = " OR ".join(f"{h} BETWEEN {lo} AND {hi}" for lo, hi in RUSH_HOURS)
    return f"CASE WHEN {cond} THEN 1 ELSE 0 END"
