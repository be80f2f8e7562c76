"""Assign events to each user's local days and order them."""

from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, when

from dawnpost.functions.columns import union_by_name
from dawnpost.functions.display import clock_12
from dawnpost.functions.instants import local_to_utc, local_date, local_time
from dawnpost.operators.days import MAX_DAY_LENGTH, USER_DAY, Days
from dawnpost.operators.events import (
    dedupe_events,
    may_start_between,
    subscribed_events,
    upcoming_events,
)
from dawnpost.operators.weather import weather_events
from dawnpost.skew import nulls_last, number_rows
from dawnpost.sources.tables import Tables

_AGENDA_BOUNDS = ("tz", "local_date", "as_of_utc", "d1", "d2")


class Bounds(Enum):
    """Whether an interval includes its lower bound.

    The digests use OPEN: an event exactly at local midnight is in neither day, which excludes the
    all-day events of calendars in the user's time zone. HALF_OPEN includes them.
    """

    OPEN = "open"
    HALF_OPEN = "half_open"

    def starts_from(self, lower_bound: Column) -> Column:
        start = col("start_utc")
        return start > lower_bound if self is Bounds.OPEN else start >= lower_bound

    def starts_between(self, start_column: str, end_column: str) -> Column:
        return self.starts_from(col(start_column)) & (
            col("start_utc") < col(end_column)
        )


def timeline_order() -> list[Column]:
    return [col("start_utc"), *nulls_last("summary")]


def time_label() -> Column:
    """Format an event's start as a 12-hour time in the user's time zone."""
    return clock_12(local_time(col("start_utc"), col("tz")))


def merge_timeline(events: DataFrame, weather: DataFrame) -> DataFrame:
    """Union events with weather entries, which have no calendar and use `kind` as `event_id`."""
    return union_by_name(events, weather.withColumnRenamed("kind", "event_id"))


def event_display(timeline: DataFrame) -> DataFrame:
    """Add each entry's `time_label` and drop `tz`."""
    return timeline.withColumn("time_label", time_label()).drop("tz")


def order_timeline(
    timeline: DataFrame, *group_keys: str, sources: DataFrame | None = None
) -> DataFrame:
    """Number entries by start time and summary, partitioned by user and `group_keys`."""
    return number_rows(timeline, ["user_id", *group_keys], timeline_order(), sources)


def may_be_shown(days: Days) -> Column:
    """Return a join-free prefilter that keeps every event starting on a covered day or the next."""
    return may_start_between(days.earliest, days.latest + MAX_DAY_LENGTH)


def stored_events_near(tables: Tables, days: Days) -> DataFrame:
    """Return stored events that may start on a covered day or the next, using only a scan filter."""
    return tables.calendar_events.where(may_be_shown(days))


def _events_until(
    tables: Tables,
    days: Days,
    latest: datetime,
    all_day_offset_hours: int | None = None,
) -> DataFrame:
    """Return subscribed events that may start between the first covered day and `latest`."""
    tables = tables.replacing(calendar_events=days.for_join(tables.calendar_events))
    return subscribed_events(tables, (days.earliest, latest), all_day_offset_hours)


def events_rest_of_today(
    timeline: DataFrame, days: Days, bounds: Bounds = Bounds.OPEN
) -> DataFrame:
    """Return entries that start between now and the user's next local midnight."""
    return days.attach(timeline, *_AGENDA_BOUNDS).where(
        bounds.starts_between("as_of_utc", "d1")
    )


def events_tomorrow(
    timeline: DataFrame, days: Days, bounds: Bounds = Bounds.OPEN
) -> DataFrame:
    """Return entries that start tomorrow in the user's time zone."""
    return days.attach(timeline, *_AGENDA_BOUNDS).where(
        bounds.starts_between("d1", "d2")
    )


def events_whole_day(
    timeline: DataFrame, days: Days, bounds: Bounds = Bounds.OPEN
) -> DataFrame:
    """Return entries on the covered days, including past entries, each with its `local_date`."""
    midnight = local_to_utc(col("local_date"), col("tz"))
    return days.records(timeline, "start_utc").where(bounds.starts_from(midnight))


def agenda_entries(
    tables: Tables, days: Days, bounds: Bounds = Bounds.OPEN
) -> DataFrame:
    """Return events and weather for the rest of `today` and for `tomorrow`, tagged by `section`.

    Each calendar is limited to its next 100 events before entries are deduplicated by start and
    summary, so duplicates count toward the limit.
    """
    events = _events_until(tables, days, days.latest + MAX_DAY_LENGTH)
    # Filter before ranking, since later events cannot displace these from the next 100.
    candidates = days.attach(
        events.drop("all_day", "source_pos"), *_AGENDA_BOUNDS
    ).where(col("start_utc") < col("d2"))
    timeline = merge_timeline(
        upcoming_events(candidates, col("as_of_utc")),
        weather_events(tables.forecasts, days),
    )
    section = when(bounds.starts_between("as_of_utc", "d1"), "today").when(
        bounds.starts_between("d1", "d2"), "tomorrow"
    )
    return (
        timeline.select(
            *USER_DAY, "tz", section.alias("section"), "start_utc", "summary"
        )
        .where(col("section").isNotNull())
        .distinct()
    )


def agenda_timeline(
    tables: Tables, days: Days, bounds: Bounds = Bounds.OPEN
) -> DataFrame:
    """Return agenda entries for display, numbered per section and labelled in local time."""
    entries = agenda_entries(tables, days, bounds)
    stored_events = stored_events_near(tables, days)
    formatted = event_display(order_timeline(entries, "section", sources=stored_events))
    return formatted.select(
        "user_id", "section", "pos", "start_utc", "time_label", "summary"
    )


def journal_entries(
    tables: Tables,
    days: Days,
    bounds: Bounds = Bounds.OPEN,
    all_day_offset_hours: int | None = None,
) -> DataFrame:
    """Return the distinct events of each covered day, without weather or a per-calendar limit."""
    events = _events_until(tables, days, days.latest, all_day_offset_hours)
    day_events = events_whole_day(events, days, bounds)
    return day_events.select(*USER_DAY, "tz", "start_utc", "summary").distinct()


def entries_ahead(tables: Tables, days: Days, n_days: int = 7) -> DataFrame:
    """Return distinct events from now to the end of the `n_days`th day, with their `event_date`.

    Days are half-open intervals here, so all-day and midnight events are included.
    """
    events = subscribed_events(
        tables, (days.earliest, days.latest + (n_days - 1) * MAX_DAY_LENGTH)
    )
    start, tz = col("start_utc"), col("tz")
    end = local_to_utc(date_add("local_date", n_days), tz)
    return (
        days.attach(dedupe_events(events), "tz", "local_date", "as_of_utc")
        .where((start >= col("as_of_utc")) & (start < end))
        .withColumn("event_date", local_date(start, tz))
        .select("user_id", "tz", "event_date", "start_utc", "all_day", "summary")
    )
