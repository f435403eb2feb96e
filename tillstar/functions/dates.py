"""Date expressions and calendar helpers."""

import calendar
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.day(day)


def month_key(day: Column) -> Column:
    """Return the month as a yyyy-MM string."""
    return F.date_format(day, "yyyy-MM")


def month_name(day: Column) -> Column:
    """Return the full English month name."""
    return F.date_format(day, "MMMM")


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def week_year(day: Column) -> Column:
    """Return the ISO 8601 week-numbering year, e.g. 2018-12-31 is in week 1 of 2019."""
    return F.extract(F.lit("YEAROFWEEK"), day)


SEASONS = ("winter", "spring", "summer", "autumn")


def season(day: Column) -> Column:
    """Return the meteorological season, where winter is December to February."""
    return F.get(F.lit(list(SEASONS)), F.floor(F.month(day) % 12 / 3).cast("int"))


def months_apart(start: Column, end: Column) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


# Date attributes available for grouping and filtering in reports.
DATE_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_key": date_key,
    "full_date": lambda day: day,
    "year": F.year,
    "month": F.month,
    "month_name": month_name,
    "week": F.weekofyear,
    "day": F.day,
    "month_key": month_key,
    "month_start": month_start,
    "week_start": week_start,
    "week_year": week_year,
    "season": season,
}


def date_attributes(day: str | Column, *names: str) -> list[Column]:
    """Return the requested date attributes, each aliased to its attribute name."""
    column = F.col(day) if isinstance(day, str) else day
    return [DATE_ATTRIBUTES[name](column).alias(name) for name in names]


def shift_months(day: date, months: int) -> date:
    """Shift a date by whole months, clamping to the last day of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_bounds(month: str) -> tuple[date, date]:
    """Return the first and last day of a yyyy-MM month."""
    start = date.fromisoformat(f"{month}-01")
    return start, start.replace(day=calendar.monthrange(start.year, start.month)[1])
