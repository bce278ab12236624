"""Dates: strict parsing of measurement dates, calendar parts, month names."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from phreatic.presets import MONTH_ABBREVIATIONS

# Four-digit year, one- or two-digit month and day, nothing more.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_date(text: Column) -> Column:
    """DATE from 'yyyy-M-d' text; NULL for impossible days, appended times, words, empty."""
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-M-d")))
    return F.when(text.rlike(DATE_PATTERN), parsed)


def month_cosine(month: Column) -> Column:
    """cos(2 pi (month - 1) / 12): 1 in January, -1 in July."""
    return F.cos(F.lit(2.0 * math.pi) * (month - F.lit(1)) / F.lit(12.0))


def month_from_token(text: Column, position: int = 2) -> Column:
    """Month number from the n-th white-space separated token read as 'Jan'..'Dec'."""
    tokens = F.split(F.trim(text), r"\s+")
    token = F.lower(F.try_element_at(tokens, F.lit(position)))
    months = F.create_map(
        *[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))]
    )
    return F.try_element_at(months, token)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Weekday (Monday 1), month position, day of year and ISO week with its year."""
    last = F.last_day(date)
    return {
        "day": (F.weekday(date) + F.lit(1)).cast("int"),
        "day_of_month": F.dayofmonth(date),
        "start_of_month": (F.dayofmonth(date) == 1).cast("int"),
        "days_in_month": F.dayofmonth(last),
        "end_of_month": (date == last).cast("int"),
        "day_of_year": F.dayofyear(date),
        "week_of_year": F.weekofyear(date),
        "iso_year": F.date_part(F.lit("YEAROFWEEK"), date).cast("int"),
    }
