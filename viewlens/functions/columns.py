"""Scalar column expressions shared by the operators.

Every expression is a built-in Spark function, so it stays inside
whole-stage code generation and is safe under ANSI mode (the `try_` forms
return NULL instead of failing on bad text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict event time: four-digit year, two-digit month, day, hour, minute and
# second, nothing else.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
STRICT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A plain decimal number, optionally signed and with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _time_text(date_col, time_col) -> Column:
    return F.concat(_col(date_col), F.lit(" "), _col(time_col))


def is_strict_time(date_col="eventdate", time_col="eventtime") -> Column:
    """Whether date and time text have the form `yyyy-MM-dd HH:mm:ss`, real time or not.
    There is no year 0000. The length rules out a line break at the end, which `$` lets pass."""
    text = _time_text(date_col, time_col)
    return text.rlike(STRICT_TIME_PATTERN) & (F.length(text) == 19) & ~text.startswith("0000")


def strict_time(date_col="eventdate", time_col="eventtime") -> Column:
    """The time of text for which `is_strict_time` holds, NULL unless it is a real one.
    A cast takes a fraction of the time that parsing by a format does."""
    return _time_text(date_col, time_col).try_cast("timestamp")


def event_time(date_col="eventdate", time_col="eventtime") -> Column:
    """Date text + ' ' + time text as a timestamp, NULL unless it is a real time
    written in strict `yyyy-MM-dd HH:mm:ss` form. NULL if either part is NULL."""
    return F.when(is_strict_time(date_col, time_col), strict_time(date_col, time_col))


def parse_decimal(text) -> Column:
    """Text with outer spaces removed, read as a double; NULL when it is not a number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def latitude(geo="geo_location") -> Column:
    """The part of 'lat,lon' before the first comma, as a number."""
    return parse_decimal(F.get(F.split(_col(geo), ","), 0))


def longitude(geo="geo_location") -> Column:
    """The part of 'lat,lon' between the first and second comma, as a number."""
    return parse_decimal(F.get(F.split(_col(geo), ","), 1))


def is_standby(code="code", standby_code: str = "SSTAND") -> Column:
    """True only for the exact standby code; NULL codes are not standby."""
    return F.coalesce(_col(code) == F.lit(standby_code), F.lit(False))


def epoch_timestamp(seconds) -> Column:
    """Epoch seconds as a timestamp (printed as wall-clock time in a UTC session)."""
    return F.timestamp_seconds(_col(seconds))


def epoch_date(seconds) -> Column:
    """The calendar date of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def daypart(hour) -> Column:
    """Part of the day of an hour 0-23: night 0-5, morning 6-11, afternoon 12-17, evening 18-23."""
    h = _col(hour)
    return (
        F.when(h < 6, "night")
        .when(h < 12, "morning")
        .when(h < 18, "afternoon")
        .otherwise("evening")
    )


def canonical_channel(name="chname") -> Column:
    """Channel text lower-cased, outer white space removed, inner runs made one space."""
    return F.lower(F.trim(F.regexp_replace(_col(name), r"\s+", " ")))


def file_date(source_file="source_file") -> Column:
    """The yyyyMMdd date in a daily drop name such as events_20240105.json."""
    digits = F.regexp_extract(_col(source_file), r"([0-9]{8})", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")
