"""Date helpers: whole-number date parts, safe date assembly and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sesong.config import DEFAULT_CALENDAR, CalendarSpec
from sesong.functions.numbers import EXACT, plain_integer
from sesong.functions.text import _col


def whole_number(c) -> Column:
    """Integer value of a text that reads as a whole number ('2023.0' -> 2023), else null."""
    d = _col(c).try_cast(EXACT)
    return F.coalesce(plain_integer(c), F.when(d == F.floor(d), d.try_cast("int")))


def assemble_date(year, month, day) -> Column:
    """Calendar date of integer parts, or null when they form no date (day 32, 29 February...)."""
    midnight = F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0))
    return midnight.cast("date")


def date_parts(c) -> list[Column]:
    """Year, Month and Day numbers of a date column."""
    c = _col(c)
    return [F.year(c).alias("Year"), F.month(c).alias("Month"), F.dayofmonth(c).alias("Day")]


def season_flag(month, months=DEFAULT_CALENDAR.season_months) -> Column:
    """1 when the month is a season month, else 0."""
    return F.when(_col(month).isin(*[int(m) for m in months]), F.lit(1)).otherwise(F.lit(0))


def period_type(year, first: int = DEFAULT_CALENDAR.pandemic_first,
                last: int = DEFAULT_CALENDAR.pandemic_last) -> Column:
    """'Pandemic' for the years first..last, else 'Normal'."""
    return F.when(_col(year).between(first, last), F.lit("Pandemic")).otherwise(F.lit("Normal"))


def calendar_columns(date, spec: CalendarSpec = DEFAULT_CALENDAR) -> list[Column]:
    """The five calendar attributes of a date, null outside the calendar bounds.

    Equal to a left join with ``date_dimension(spec)`` on the date, computed as
    expressions so the fact is neither shuffled nor joined for them."""
    date = _col(date)
    inside = date.between(F.lit(spec.start), F.lit(spec.end))
    year, month = F.year(date), F.month(date)
    return [
        F.when(inside, year).alias("Year"),
        F.when(inside, month).alias("Month"),
        F.when(inside, F.dayofmonth(date)).alias("Day"),
        F.when(inside, season_flag(month, spec.season_months)).alias("IsSeason"),
        F.when(inside, period_type(year, spec.pandemic_first, spec.pandemic_last)).alias("PeriodType"),
    ]
