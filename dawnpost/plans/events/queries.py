"""Queries that build user timelines from locations and calendars, and analyze calendar events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dawnpost.functions.instants import instant
from dawnpost.operators import events, meetings, retyped, schedule, timeline
from dawnpost.operators.days import (
    MAX_DAY_LENGTH,
    Days,
    located_users,
    today,
    with_local_date,
)
from dawnpost.operators.events import EVENT_KEY
from dawnpost.operators.timeline import Bounds
from dawnpost.operators.weather import weather_events
from dawnpost.plans.defaults import AS_OF
from dawnpost.plans.feeds.queries import flatten_events
from dawnpost.sources.tables import Tables

# Start hour (UTC) for all-day events under the fixed-offset rule.
FIXED_ALL_DAY_HOUR = 8


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's selected location to a forecast area, coordinates and time zone."""
    return located_users(Tables(spark, data_dir))


def day_bounds(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's local date and the start timestamps of that day and the next two."""
    return today(Tables(spark, data_dir), as_of).bounds.drop(
        "location", "as_of_utc", "last_date"
    )


def select_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's subscriptions to calendars by name."""
    tables = Tables(spark, data_dir)
    return events.select_calendars(tables.subscriptions, tables.calendars)


def union_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events of all subscribed calendars, with each calendar's list position."""
    raw_events = flatten_events(Tables(spark, data_dir).calendar_events).distinct()
    return events.union_calendars(raw_events, select_calendars(spark, data_dir))


def normalize_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize event starts to UTC, using both calendar-zone and fixed-hour all-day rules."""
    raw_events = Tables(spark, data_dir).calendar_events
    with_fixed_start = raw_events.withColumn(
        "fixed_start_utc", events.start_instant(FIXED_ALL_DAY_HOUR)
    )
    normalized = events.normalize_starts(with_fixed_start)
    return normalized.select(
        *EVENT_KEY, "start_utc", "all_day", "fixed_start_utc"
    ).distinct()


def upcoming_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the next 100 events for each subscribed calendar."""
    candidates = events.subscribed_events(
        Tables(spark, data_dir), (as_of - MAX_DAY_LENGTH, datetime.max)
    )
    return events.upcoming_events(candidates.drop("all_day"), instant(as_of)).select(
        "user_id",
        "calendar_id",
        "pos",
        "event_id",
        "source_pos",
        "start_utc",
        "summary",
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each user's full history of subscribed events by start time and title."""
    return events.event_history(Tables(spark, data_dir))


def _events_near(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[DataFrame, Days]:
    tables = Tables(spark, data_dir)
    days = today(tables, as_of)
    candidates = events.subscribed_events(
        tables, (days.earliest, days.latest + MAX_DAY_LENGTH)
    )
    return events.dedupe_events(candidates), days


def events_rest_of_today(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    bounds: Bounds = Bounds.OPEN,
) -> DataFrame:
    """Return each user's distinct events for the rest of today, with no row limit."""
    filtered = timeline.events_rest_of_today(
        *_events_near(spark, data_dir, as_of), bounds
    )
    return filtered.select(*EVENT_KEY, "start_utc", "summary")


def events_tomorrow(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    bounds: Bounds = Bounds.OPEN,
) -> DataFrame:
    """Return each user's distinct events for tomorrow, with no row limit."""
    filtered = timeline.events_tomorrow(*_events_near(spark, data_dir, as_of), bounds)
    return filtered.select(*EVENT_KEY, "start_utc", "summary")


def events_whole_day(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    bounds: Bounds = Bounds.OPEN,
) -> DataFrame:
    """Return today's distinct events per user, including past ones, with their source calendar."""
    filtered = timeline.events_whole_day(*_events_near(spark, data_dir, as_of), bounds)
    return filtered.select(*EVENT_KEY, "start_utc", "summary")


def merge_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge upcoming events and today's weather into the agenda's candidate entries."""
    tables = Tables(spark, data_dir)
    days = today(tables, as_of)
    upcoming = days.attach(upcoming_events(spark, data_dir, as_of))
    merged = timeline.merge_timeline(upcoming, weather_events(tables.forecasts, days))
    return merged.select(*EVENT_KEY, "start_utc", "summary")


def _dated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    dated_events = with_local_date(
        events.distinct_events(tables), located_users(tables), "start_utc"
    )
    return dated_events.select(*EVENT_KEY, "tz", "local_date", "start_utc", "summary")


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full deduplicated event history, numbered within each user and local date."""
    history = _dated_history(spark, data_dir)
    raw_events = Tables(spark, data_dir).calendar_events
    return timeline.order_timeline(history.drop("tz"), "local_date", sources=raw_events)


def event_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all distinct events with a date and 12-hour time in the user's time zone."""
    return timeline.event_display(_dated_history(spark, data_dir)).drop("start_utc")


def agenda_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's ordered events for the rest of today and tomorrow, including weather."""
    tables = Tables(spark, data_dir)
    return timeline.agenda_timeline(tables, today(tables, as_of))


def agenda_timeline_half_open(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the agenda timeline using half-open bounds, which keep all-day and midnight events."""
    tables = Tables(spark, data_dir)
    return timeline.agenda_timeline(tables, today(tables, as_of), Bounds.HALF_OPEN)


def journal_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's events for all of today, ordered and formatted for the journal."""
    tables = Tables(spark, data_dir)
    days = today(tables, as_of)
    stored_events = timeline.stored_events_near(tables, days)
    ordered = timeline.order_timeline(
        timeline.journal_entries(tables, days), sources=stored_events
    )
    formatted = timeline.event_display(ordered)
    return formatted.select("user_id", "pos", "start_utc", "time_label", "summary")


def week_ahead_agenda(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return seven days of events, including all-day and midnight events the daily agenda omits."""
    tables = Tables(spark, data_dir)
    upcoming = timeline.entries_ahead(tables, today(tables, as_of))
    return timeline.event_display(
        timeline.order_timeline(upcoming, "event_date")
    ).select(
        "user_id", "event_date", "pos", "start_utc", "all_day", "time_label", "summary"
    )


def calendar_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that start within 30 minutes of another event for the same user."""
    return schedule.calendar_clashes(events.timed_events(Tables(spark, data_dir)))


def near_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate events that exact deduplication misses."""
    return retyped.near_duplicate_events(
        events.distinct_events(Tables(spark, data_dir))
    )


def recurring_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's weekly routines from individual events."""
    tables = Tables(spark, data_dir)
    return schedule.recurring_routines(
        events.timed_events(tables), located_users(tables)
    )


def meeting_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five co-attendees by shared meeting count."""
    return meetings.meeting_partners(
        meetings.attendance(Tables(spark, data_dir).calendar_events)
    )


def meeting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by shared meetings."""
    return meetings.meeting_groups(
        meetings.attendance(Tables(spark, data_dir).calendar_events)
    )
