"""Date and timestamp parsing and arithmetic.

Timestamps are ``timestamp_ntz``. Each value is parsed independently, so a column may mix formats.
Unrecognised formats and invalid dates become null.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelight.functions.text import as_column, once_per_name, padded_pattern

_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO = rf"({_DATE})(?:({_TIME})(?:Z|{_OFFSET})?)?"
# Fast path: the most common timestamp format, which can be cast directly.
_ISO_IN_UTC = rf"\A{_DATE}[T ]\d\d:\d\d:\d\dZ?\z"
_YEAR_AND_TIME = rf"({_YEAR})( \d\d?:\d\d(?::\d\d)?)?"


def _reformat_match(text: Column | str, pattern: str, template: str) -> Column:
    """Substitute the capture groups of ``pattern`` into ``template``. Null unless the whole trimmed text matches."""
    return F.when(
        as_column(text).rlike(padded_pattern(pattern)),
        F.regexp_replace(text, padded_pattern(pattern), template),
    )


@once_per_name
def day_first_date(text: Column | str) -> Column:
    """Parse a ``d/M/yyyy`` date."""
    return _reformat_match(text, rf"(\d\d?)/(\d\d?)/({_YEAR})", "$3-$2-$1").try_cast(
        "date"
    )


@once_per_name
def day_first_time(text: Column | str) -> Column:
    """Parse a ``d/M/yyyy H:mm`` timestamp."""
    return _reformat_match(
        text, rf"(\d\d?)/(\d\d?)/({_YEAR}) (\d\d?:\d\d)", "$3-$2-$1 $4"
    ).try_cast("timestamp_ntz")


@once_per_name
def wall_time(text: Column | str) -> Column:
    """Parse an ISO timestamp as wall-clock time, ignoring any time zone offset."""
    return _reformat_match(text, _ISO, "$1$2").try_cast("timestamp_ntz")


def has_timezone(text: Column | str) -> Column:
    """Check whether the text is an ISO timestamp with an explicit time zone."""
    return as_column(text).rlike(padded_pattern(f"{_DATE}{_TIME}(?:Z|{_OFFSET})"))


@once_per_name
def mixed_time(text: Column | str) -> Column:
    """Parse an ISO timestamp, converting to UTC if it has an offset, or ``M/d/yyyy[ H:mm[:ss]]``.

    The slash format falls back to day-first only when the first number is not a valid month.
    """
    text = as_column(text)
    offset = _reformat_match(text, f"{_DATE}{_TIME}({_OFFSET})", "$1").cast(
        "interval hour to minute"
    )
    slash_as_iso = F.coalesce(
        _reformat_match(
            text, rf"(0?[1-9]|1[0-2])/(\d\d?)/{_YEAR_AND_TIME}", "$3-$1-$2$4"
        ),
        _reformat_match(text, rf"(\d\d?)/(\d\d?)/{_YEAR_AND_TIME}", "$3-$2-$1$4"),
    )
    utc_ts = wall_time(text) - F.coalesce(
        offset, F.expr("INTERVAL '0:00' HOUR TO MINUTE")
    )
    fallback_ts = F.coalesce(utc_ts, slash_as_iso.try_cast("timestamp_ntz"))
    return F.when(text.rlike(_ISO_IN_UTC), text.try_cast("timestamp_ntz")).otherwise(
        fallback_ts
    )


def date_in_name(file_name: Column | str, separator: str = "_") -> Column:
    """Extract the first ``dd_MM_yyyy`` date from a file name, or null. ``separator`` is a regular expression."""
    date_str = F.regexp_extract(file_name, rf"\d\d{separator}\d\d{separator}\d{{4}}", 0)
    return _reformat_match(date_str, rf"(\d\d).(\d\d).({_YEAR})", "$3-$2-$1").try_cast(
        "date"
    )


def is_in_dates(day: Column | str, dates: Collection[date | None]) -> Column:
    """Check whether a date is in ``dates``. A None entry matches null."""
    is_listed = as_column(day).isin([F.expr(f"DATE '{d}'") for d in dates if d])
    return is_listed | as_column(day).isNull() if None in dates else is_listed


def to_local(utc_time: Column | str, zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)


def time_of_day(time: Column | str) -> Column:
    """Format as ``HH:mm:ss``. Avoids ``date_format``, which shifts times in the session time zone's DST gap."""
    return F.substring(as_column(time).cast("string"), 12, 8)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return F.expr(f"INTERVAL {count:d} SECONDS")


def half_hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its 30-minute interval."""
    midnight = F.to_date(time).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(
        hours=F.hour(time), mins=F.minute(time) - F.minute(time) % 30
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, as an exact signed decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def descending_time_key(time: Column | str) -> Column:
    """Return negated epoch seconds, as a latest-first sort key where only ascending order is supported."""
    return seconds_between(time, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in hours, signed and rounded half-even to two decimal places."""
    hours = seconds_between(start, end).cast("double") / 3600
    # Small negative differences round to -0.0; adding zero normalises that to 0.0.
    return F.rint(hours * 100) / 100 + 0.0
