"""Narration parsing for merchant levy credits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year as written in merchant narrations, e.g. 7-11-2023 or 07-11-2023.
SETTLEMENT_DATE_PATTERN = r"(\d{1,2})-(\d{1,2})-(\d{4})"


def repaired_narration(narration: Column) -> Column:
    """Drops every '/' and widens the two-digit-century typo '-019' to '-2019'."""
    no_slash = F.replace(narration, F.lit("/"), F.lit(""))
    return F.replace(no_slash, F.lit("-019"), F.lit("-2019"))


def settlement_date(narration: Column) -> Column:
    """The leftmost day-month-year in the repaired narration, as a date.

    NULL when there is no such text or the day does not exist (31-02-2023).
    """
    text = repaired_narration(narration)
    found = F.regexp_extract(text, SETTLEMENT_DATE_PATTERN, 0)
    day = F.regexp_extract(text, SETTLEMENT_DATE_PATTERN, 1)
    month = F.regexp_extract(text, SETTLEMENT_DATE_PATTERN, 2)
    year = F.regexp_extract(text, SETTLEMENT_DATE_PATTERN, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(found != "", F.try_to_date(iso, "yyyy-MM-dd"))
