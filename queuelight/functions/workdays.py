"""Closed-form business-day arithmetic that avoids joins and exploding date ranges into rows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _date_array(days: Iterable[date]) -> Column:
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"CAST(array({literals}) AS array<date>)")


class WorkCalendar:
    """Monday-to-Friday calendar excluding the given holidays. Duplicate and weekend holidays do not affect counts."""

    def __init__(self, holidays: Iterable[date] = ()):
        self.holidays = sorted(set(holidays))
        self._all = _date_array(self.holidays)
        self._on_weekdays = _date_array(
            day for day in self.holidays if day.weekday() < 5
        )

    def is_holiday(self, day: Column) -> Column:
        return F.array_contains(self._all, day)

    def business_days(self, start: Column, end: Column) -> Column:
        """Count the business days from ``start`` (exclusive) to ``end`` (inclusive). Return 0 for a reversed range."""
        return F.when(start < end, self._ordinal(end) - self._ordinal(start)).when(
            start >= end, 0
        )

    def _ordinal(self, day: Column) -> Column:
        """Return a running index that increments on each business day."""
        # The Unix epoch is a Thursday, so offset by three days to align weeks to Monday.
        weekday_count = F.floor((F.unix_date(day) + 3) / 7) * 5 + F.least(
            F.weekday(day), F.lit(4)
        )
        next_day = F.date_add(day, 1)
        holiday_count = (
            F.array_position(
                F.sort_array(F.array_append(self._on_weekdays, next_day)), next_day
            )
            - 1
        )
        return weekday_count - holiday_count
