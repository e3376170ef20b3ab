"""Service periods: a calendar month written ``YYYY-MM``.

Every monthly report keeps trips that *start* inside the month.  The month is
turned into a half-open range of wall-clock timestamps so that the test reaches
the Parquet scan as two pushed-down bounds instead of a ``year()``/``month()``
expression that no reader can use.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PERIOD = "2025-01"


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal; comparisons with it keep NTZ columns unshifted."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def in_range(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end``; a NULL stamp is outside every range."""
    return (ts >= ntz_literal(start)) & (ts < ntz_literal(end))


@dataclass(frozen=True)
class Period:
    """One calendar month."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: "str | Period") -> "Period":
        if isinstance(text, Period):
            return text
        parts = str(text).strip().split("-")
        if len(parts) != 2:
            raise ValueError(f"period must look like YYYY-MM, got {text!r}")
        year, month = int(parts[0]), int(parts[1])
        if not 1 <= month <= 12:
            raise ValueError(f"month out of range in {text!r}")
        return cls(year, month)

    @property
    def label(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def start(self) -> dt.datetime:
        return dt.datetime(self.year, self.month, 1)

    @property
    def end(self) -> dt.datetime:
        if self.month == 12:
            return dt.datetime(self.year + 1, 1, 1)
        return dt.datetime(self.year, self.month + 1, 1)

    @property
    def year_start(self) -> dt.datetime:
        return dt.datetime(self.year, 1, 1)

    @property
    def year_end(self) -> dt.datetime:
        return dt.datetime(self.year + 1, 1, 1)

    @property
    def n_days(self) -> int:
        return calendar.monthrange(self.year, self.month)[1]

    def dates(self) -> list[dt.date]:
        return [dt.date(self.year, self.month, d) for d in range(1, self.n_days + 1)]

    def weekday_counts(self) -> dict[int, int]:
        """Number of dates in the month per weekday, Monday 0."""
        counts = {d: 0 for d in range(7)}
        for day in self.dates():
            counts[day.weekday()] += 1
        return counts

    def contains(self, ts: Column) -> Column:
        return in_range(ts, self.start, self.end)

    def year_contains(self, ts: Column) -> Column:
        return in_range(ts, self.year_start, self.year_end)

    def __str__(self) -> str:
        return self.label


def year_range(ts: Column, year: int) -> Column:
    return in_range(ts, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))
