"""Test timeline rules against hand-computed results for a user in Los Angeles at 05:30."""

from datetime import date, datetime, timedelta

import pytest

from dawnpost.operators.days import today
from dawnpost.operators.timeline import (
    Bounds,
    agenda_timeline,
    event_display,
    journal_entries,
)
from dawnpost.sources.tables import Tables
from tests.support import collect_sorted_rows, write_tables

AS_OF = datetime(2024, 1, 15, 13, 30)
HOME = "America/Los_Angeles"


def event(event_id, summary, start, calendar="a", zone=HOME):
    return (
        1,
        calendar,
        event_id,
        summary,
        {"date_time" if "T" in start else "date": start},
        zone,
    )


EVENTS = [
    event("1", "Standup", "2024-01-15T09:00:00-08:00"),
    event("2", "Standup", "2024-01-15T17:00:00Z", calendar="b"),
    event("3", "Gym", "2024-01-15T05:00:00-08:00"),
    event("4", "Holiday", "2024-01-16"),
    event("5", "Away game", "2024-01-16", calendar="b", zone="America/New_York"),
    event("6", "Review", "2024-01-16T10:00:00-08:00"),
    event("7", "Alarm", "2024-01-15T05:30:00-08:00"),
    event("8", "Later", "2024-01-17T00:00:00-08:00"),
    event("9", "Broken", "junk"),
    event("10", "In a namesake calendar", "2024-01-15T11:00:00-08:00", calendar="c"),
]


@pytest.fixture
def tables_with(spark, tmp_path):
    def build_tables(events, **extra_tables):
        data_dir = write_tables(
            tmp_path,
            users=[(1, None, None, "Home")],
            locations=[(1, "Home", 7, None, None, HOME)],
            subscriptions=[(1, "Own", 0), (1, "Team", 1), (1, "No such calendar", 2)],
            calendars=[(1, "a", "Own", 0), (1, "b", "Team", 1), (1, "c", "Own", 2)],
            calendar_events=events,
            **extra_tables,
        )
        return Tables(spark, data_dir)

    return build_tables


def collect_timeline_rows(tables, bounds=Bounds.OPEN):
    timeline_df = agenda_timeline(tables, today(tables, AS_OF), bounds)
    return collect_sorted_rows(timeline_df, "section", "pos", "time_label", "summary")


def test_open_bounds_exclude_events_starting_on_a_boundary(tables_with):
    assert collect_timeline_rows(tables_with(EVENTS)) == [
        ("today", 1, "09:00 AM", "Standup"),
        ("today", 2, "09:00 PM", "Away game"),
        ("tomorrow", 1, "10:00 AM", "Review"),
    ]


def test_half_open_bounds_include_events_starting_on_the_lower_bound(tables_with):
    assert collect_timeline_rows(tables_with(EVENTS), Bounds.HALF_OPEN) == [
        ("today", 1, "05:30 AM", "Alarm"),
        ("today", 2, "09:00 AM", "Standup"),
        ("today", 3, "09:00 PM", "Away game"),
        ("tomorrow", 1, "12:00 AM", "Holiday"),
        ("tomorrow", 2, "10:00 AM", "Review"),
    ]


def test_journal_includes_finished_events(tables_with):
    tables = tables_with(EVENTS)
    entries_df = journal_entries(tables, today(tables, AS_OF))
    assert collect_sorted_rows(entries_df, "summary") == [
        ("Alarm",),
        ("Away game",),
        ("Gym",),
        ("Standup",),
    ]


@pytest.mark.parametrize(
    ("day", "labels"), [("2024-01-15", []), ("2024-07-15", [("01:00 AM",)])]
)
def test_all_day_events_with_fixed_offset_appear_only_during_dst(
    tables_with, day, labels
):
    tables = tables_with([event("1", "Holiday", day)])
    days_df = today(tables, datetime.fromisoformat(f"{day}T20:00"))
    entries_df = journal_entries(tables, days_df, all_day_offset_hours=8)
    assert collect_sorted_rows(event_display(entries_df), "time_label") == labels


def test_duplicates_count_toward_per_calendar_event_limit(tables_with):
    duplicates = [event(f"copy{n}", "Same", "2024-01-15T18:00:00Z") for n in range(99)]
    unique_events = [
        event("x", "Hundredth", "2024-01-15T19:00:00Z"),
        event("y", "One too many", "2024-01-15T20:00:00Z"),
        event("z", "Other calendar", "2024-01-15T21:00:00Z", calendar="b"),
    ]
    summaries = [
        row[-1]
        for row in collect_timeline_rows(
            tables_with(duplicates + duplicates + unique_events)
        )
    ]
    assert summaries == ["Same", "Hundredth", "Other calendar"]


def test_weather_entries_use_the_same_time_bounds_as_events(tables_with):
    forecast = {
        "location_id": 7,
        "forecast_date": date(2024, 1, 15),
        "fetched_at": AS_OF,
        "sunrise_utc": AS_OF - timedelta(minutes=1),
        "sunset_utc": datetime(2024, 1, 16, 1, 5),
        "temp_low": -3.7,
        "temp_low_utc": datetime(2024, 1, 16, 12),
        "temp_high": float("nan"),
        "temp_high_utc": datetime(2024, 1, 15, 22),
        "precip_probability": 0.29,
        "precip_type": "rain",
        "precip_utc": datetime(2024, 1, 15, 20),
    }
    stale_forecast = {
        **forecast,
        "fetched_at": AS_OF - timedelta(hours=1),
        "temp_high": 50.0,
    }
    assert collect_timeline_rows(
        tables_with([], forecasts=[stale_forecast, forecast])
    ) == [
        ("today", 1, "12:00 PM", "28% chance of rain."),
        ("today", 2, "05:05 PM", "🌇"),
        ("tomorrow", 1, "04:00 AM", "\U0001f321️⬇️ of -3°F."),
    ]
