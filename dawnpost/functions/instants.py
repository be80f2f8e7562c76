"""Timestamp, time zone and local date helpers.

An instant is a `timestamp_ntz` in UTC. Nothing here converts to Spark's time-zone-aware timestamp
type, so results are independent of the session and system time zones.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    lit,
    minute,
    regexp_extract,
    replace,
    trunc,
    try_make_timestamp,
    weekday,
    when,
)

# IANA time zone names that are not of the form Area/Location.
_PLAIN_ZONES = (
    "CET CST6CDT Cuba EET Egypt Eire EST EST5EDT GB GB-Eire GMT GMT+0 GMT-0 GMT0 Greenwich "
    "Hongkong HST Iceland Iran Israel Jamaica Japan Kwajalein Libya MET MST MST7MDT Navajo NZ "
    "NZ-CHAT Poland Portugal PRC PST8PDT ROC ROK Singapore Turkey UCT Universal UTC W-SU WET Zulu"
).split()
_ZONE_NAME = (
    r"\A(?:(?!SystemV/)\w+/.+|" + "|".join(_PLAIN_ZONES).replace("+", r"\+") + r")\z"
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_INSTANT = (
    rf"\A({_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

_YEAR_ONE = datetime(1, 1, 1)
_EPOCH = datetime(1970, 1, 1)
# Range of epoch seconds covering the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def to_naive_utc(moment: datetime) -> datetime:
    """Convert `moment` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def instant(moment: datetime) -> Column:
    """Return `moment` as a UTC `timestamp_ntz` literal."""
    return lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def seconds(count: Column | int) -> Column:
    """Return an interval of `count` seconds."""
    return expr("INTERVAL 1 SECOND") * count


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end`, truncated to whole seconds."""
    return (end - start).cast("long")


def to_ordinal_seconds(moment: Column) -> Column:
    """Return the whole seconds since 0001-01-01, for integer arithmetic on timestamps."""
    return seconds_between(instant(_YEAR_ONE), moment)


def from_ordinal_seconds(ordinal_seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp. Inverse of `to_ordinal_seconds`."""
    return instant(_YEAR_ONE) + seconds(ordinal_seconds)


def from_epoch(epoch_seconds: Column) -> Column:
    """Convert Unix time to a UTC timestamp, returning null outside the years 1 to 9999."""
    return when(
        epoch_seconds.between(*_EPOCH_RANGE), instant(_EPOCH) + seconds(epoch_seconds)
    )


def _to_java_zone_id(zone: Column) -> Column:
    """Map an IANA time zone name to a Java zone ID. The JVM lacks the ROC alias."""
    return replace(zone, lit("ROC"), lit("Asia/Taipei"))


def known_zone(name: Column) -> Column:
    """Return `name` if it exactly matches an IANA time zone, otherwise null.

    Spark fails the whole job on an unresolvable zone, and accepts offsets and abbreviations that
    are not IANA zones, so every zone read from the data is validated here before use.
    """
    probe_ts = try_make_timestamp(
        *map(lit, (2000, 1, 1, 0, 0, 0)), _to_java_zone_id(name)
    )
    return when(name.rlike(_ZONE_NAME) & probe_ts.isNotNull(), name)


def local_time(moment: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to local time in `zone`."""
    return convert_timezone(lit("UTC"), _to_java_zone_id(zone), moment)


def local_date(moment: Column, zone: Column) -> Column:
    """Convert a UTC timestamp to the local date in `zone`."""
    return local_time(moment, zone).cast("date")


def local_to_utc(local_ts: Column, zone: Column) -> Column:
    """Convert a local timestamp in `zone` to UTC, treating a date as midnight.

    An ambiguous time resolves to the earlier instant. A nonexistent time, such as one in a DST
    gap, shifts forward by the length of the gap.
    """
    return convert_timezone(
        _to_java_zone_id(zone), lit("UTC"), local_ts.cast("timestamp_ntz")
    )


def local_hour_start(moment: Column, zone: Column) -> Column:
    """Floor a minute-aligned `moment` to the last full hour in `zone`, returned in UTC."""

    def subtract_local_minutes(ts: Column) -> Column:
        return ts - seconds(minute(local_time(ts, zone)) * 60)

    # The second pass only matters when the first crosses a UTC offset change of under an hour.
    return subtract_local_minutes(subtract_local_minutes(moment))


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(day) + 1).cast("long")


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def parse_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for invalid input."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS[.ffffff][Z|+HH:MM|-HH:MM] into a UTC timestamp.

    Returns null for invalid input. A timestamp without an offset is assumed to be UTC.
    """
    local_ts = regexp_extract(text, _ISO_INSTANT, 1).try_cast("timestamp_ntz")
    sign = text.substr(-6, 1)
    offset = (
        text.substr(-5, 2).try_cast("int") * 3600
        + text.substr(-2, 2).try_cast("int") * 60
    )
    return local_ts + seconds(
        when(sign == "+", -offset).when(sign == "-", offset).otherwise(0)
    )
