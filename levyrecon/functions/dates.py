"""Run dates and date ranges."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class RunDates:
    """An inclusive range of run dates; a single daily run is a range of one day.

    Every levy operator carries the run date as the ``week_date`` column, so a range of days is
    computed in one Spark job grouped by day instead of one job per day.
    """

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: dt.date | str, end: dt.date | str | None = None) -> "RunDates":
        s = as_date(start)
        e = as_date(end) if end is not None else s
        if e < s:
            raise ValueError(f"end date {e} is before start date {s}")
        return cls(s, e)

    def contains(self, column: Column | str) -> Column:
        c = F.col(column) if isinstance(column, str) else column
        if self.start == self.end:
            return c == F.lit(self.start)
        return c.between(F.lit(self.start), F.lit(self.end))

    def days(self) -> list[dt.date]:
        n = (self.end - self.start).days
        return [self.start + dt.timedelta(days=i) for i in range(n + 1)]


def yesterday() -> dt.date:
    return dt.date.today() - dt.timedelta(days=1)
