"""Time parsing and bucketing expressions.

Text times are parsed into wall-clock TIMESTAMP_NTZ values by checking the exact
layout with a regular expression and building the value with
``try_make_timestamp_ntz``, so no session time zone is involved and impossible
dates (month 13, February 30, hour 24) give null. Instants (TIMESTAMP) are
bucketed in UTC with integer microsecond arithmetic, also independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Trip file layouts: yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction, and
# M/d/yyyy H:mm:ss or M/d/yyyy H:mm.
_ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_US_SLASH = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?\z"

# Request layout: yyyy-MM-dd, optionally T or one space and HH:mm, HH:mm:ss or
# HH:mm:ss.f (1-6 digits), then optionally Z or a +HH:MM / -HH:MM offset.
_REQUEST = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d{1,6})?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
)


def _seconds(whole: Column, fraction: Column) -> Column:
    """Seconds with microseconds as DECIMAL(8,6); null for 60 or more."""
    sec = F.concat(whole, F.coalesce(fraction, F.lit(""))).cast("decimal(8,6)")
    return F.when(whole.cast("int") < 60, sec)


def _build(year, month, day, hour, minute, sec) -> Column:
    return F.try_make_timestamp_ntz(
        years=year.cast("int"),
        months=month.cast("int"),
        days=day.cast("int"),
        hours=hour.cast("int"),
        mins=minute.cast("int"),
        secs=sec,
    )


def parse_trip_time(text: Column) -> Column:
    """Wall-clock time from a trip file field, trying both layouts row by row."""
    iso = _build(
        text.substr(1, 4),
        text.substr(6, 2),
        text.substr(9, 2),
        text.substr(12, 2),
        text.substr(15, 2),
        _seconds(text.substr(18, 2), F.nullif(text.substr(20, 7), F.lit(""))),
    )
    parts = F.split(text, "[/ :]")
    us = _build(
        parts.getItem(2),
        parts.getItem(0),
        parts.getItem(1),
        parts.getItem(3),
        parts.getItem(4),
        _seconds(F.coalesce(F.get(parts, 5), F.lit("00")), F.lit(None).cast("string")),
    )
    return (
        F.when(text.rlike(_ISO_SPACE), iso)
        .when(text.rlike(_US_SLASH), us)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def parse_request_time(text: Column) -> Column:
    """Wall-clock time asked for by a prediction request; an offset is dropped, not applied."""

    def group(i: int) -> Column:
        return F.nullif(F.regexp_extract(text, _REQUEST, i), F.lit(""))

    parsed = _build(
        group(1),
        group(2),
        group(3),
        F.coalesce(group(4), F.lit("0")),
        F.coalesce(group(5), F.lit("0")),
        _seconds(F.coalesce(group(6), F.lit("00")), group(7)),
    )
    return F.when(text.rlike(_REQUEST), parsed).otherwise(F.lit(None).cast("timestamp_ntz"))


def wall_clock_micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one wall-clock time to another."""
    return F.timestamp_diff("MICROSECOND", start, end)


def instant_micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one instant to another."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its hour in UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month_text(ts: Column) -> Column:
    """yyyy-MM of an instant in UTC."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)


def instant_as_wall_clock(ts: Column) -> Column:
    """An instant read as the UTC wall-clock time it shows."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    return F.timestamp_add(
        "MICROSECOND",
        micros - days * F.lit(MICROS_PER_DAY),
        F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz"),
    )


def day_text(ts_ntz: Column) -> Column:
    """yyyy-MM-dd of a wall-clock time."""
    return F.to_date(ts_ntz).cast("string")


def weekday_monday0(day: Column) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(day)


def instant_literal(value) -> Column:
    """A TIMESTAMP literal for a datetime; a naive datetime is read as UTC."""
    import datetime as dt

    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")


def wall_clock_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime or date."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.isoformat()
    return F.lit(text).cast("timestamp_ntz")
