"""Test ties, nulls and boundary cases of the built-in queries against hand-written expected rows."""

import json
from datetime import date, datetime, timedelta

import pytest

from dawnpost.plans.catalogue import queries
from tests.support import ONE_USER, collect_sorted_rows, write_tables

QUERIES = queries()
TODAY = date(2024, 3, 10)
NOON = datetime(2024, 3, 10, 12)
LOS_ANGELES = [(1, "Home", 1, None, None, "America/Los_Angeles")]
PROJECTS = [(1, 10, "Home", 2), (1, 11, "Office", 1), (1, 12, "Home", None)]


def day(offset):
    return TODAY + timedelta(days=offset)


def at(**offset):
    return NOON + timedelta(**offset)


def span(start, activity, seconds, user=1):
    return user, start, activity, seconds, start


def make_completion(completion_id, completed_at, content="Done", project=None):
    return 1, completion_id, None, project, content, completed_at, NOON


def event(name, start):
    return 1, "c", name, name.title(), {"date_time": start.isoformat()}, "UTC"


def make_snapshot(snapshot_id, feed, payload, hours=0, **columns):
    columns = columns or {"user_id": 1}
    metadata = {"snapshot_id": snapshot_id, "fetched_at": at(hours=hours)}
    return {
        **metadata,
        "feed": feed,
        "ok": True,
        "payload": json.dumps(payload),
        **columns,
    }


def forecast(snapshot_id, *days, hours=0, area=1, tz="UTC", **extra_fields):
    """Build a forecast snapshot from one dict of fields per day, starting today."""
    data = [
        {"time": 1_710_028_800 + 86_400 * n, **fields} for n, fields in enumerate(days)
    ]
    payload = {"daily": {"data": data}, **extra_fields}
    return make_snapshot(
        snapshot_id, "forecast", payload, hours, location_id=area, tz=tz
    )


def make_stored_forecast(offset=0, hours=0, **fields):
    return {
        "location_id": 1,
        "forecast_date": day(offset),
        "fetched_at": at(hours=hours),
        **fields,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query and collects the selected columns as sorted rows.

    The given tables are merged over the single-user defaults.
    """

    def run_query(name, columns, **tables):
        data_dir = write_tables(tmp_path, **(ONE_USER | tables))
        return collect_sorted_rows(QUERIES[name](spark, data_dir), *columns.split())

    return run_query


def test_due_task_lists(run):
    tasks = [
        (1, 1, 10, "overdue work", 1, day(-400), [None, 7]),
        *[(1, 2, 11, "work", 9, TODAY, [8, 7])] * 2,
        (1, 3, 11, "look-alike label", 1, TODAY, [8]),
        (1, 4, 99, "unknown project", 0, TODAY, None),
        (1, 5, 11, "work tomorrow", 1, day(1), [7]),
        (1, 6, 11, "too far off", 1, day(2), []),
        (1, 7, 11, "undated", 1, None, [7]),
    ]
    tables = {
        "tasks": tasks,
        "projects": PROJECTS,
        "task_labels": [(1, 7, "Work"), (1, 8, "work")],
    }
    assert run("due_task_lists", "section pos task_id project_name", **tables) == [
        ("other", 1, 3, "Office"),
        ("other", 2, 4, None),
        ("tomorrow", 1, 5, "Office"),
        ("work", 1, 2, "Office"),
        ("work", 2, 1, "Home"),
    ]


def test_order_tasks(run):
    sort_keys = [(None, 1), (12, 0), (10, None), (10, 5), (10, 5), (11, 8)]
    tasks = [
        (1, n, project, None, order) for n, (project, order) in enumerate(sort_keys)
    ]
    ordered = run("order_tasks", "pos task_id", tasks=tasks, projects=PROJECTS)
    assert ordered == [(1, 5), (2, 3), (3, 4), (4, 2), (5, 1), (6, 0)]


def test_completed_today(run):
    completions = [
        make_completion(1, at(hours=-12, microseconds=-1), "yesterday"),
        make_completion(2, at(hours=-12), "midnight"),
        make_completion(3, at(hours=1), "twice", project=10),
        make_completion(5, NOON, "twice", project=12),
        make_completion(4, NOON, "twice", project=11),
        make_completion(6, at(hours=12), "tomorrow"),
        make_completion(7, None),
    ]
    columns = "pos completion_id project_name"
    actual = run(
        "completed_today", columns, completions=completions * 2, projects=PROJECTS
    )
    assert actual == [(1, 2, None), (2, 4, "Office"), (3, 5, "Home")]


def test_select_calendars(run):
    calendars = [
        (1, "z", "Team", 0),
        (1, "a", "Team", 1),
        (1, "m", "main", 2),
        (2, "c", "Main", 0),
    ]
    assert run(
        "select_calendars",
        "source_pos calendar_name calendar_id",
        subscriptions=[(1, "Gone", 0), (1, "Team", 1), (1, "Main", 2), (1, "Team", 3)],
        calendars=calendars,
    ) == [(1, "Team", "z")]


def test_rank_activities(run):
    log = [
        *[span(NOON, "b", 30)] * 2,
        span(NOON, "a", 10),
        span(at(hours=1), "a", 20),
        span(NOON, "A", 1),
        span(NOON, None, 99),
        span(NOON, "c", -5),
        span(at(hours=12), "b", 99),
    ]
    ranked = run("rank_activities", "pos activity seconds", activity_log=log)
    assert ranked == [(1, "a", 30), (2, "b", 30), (3, "A", 1)]


def test_calendar_clashes(run):
    events = [
        event("one", NOON),
        event("ONE", NOON),
        event("two", NOON),
        event("three", at(seconds=1799.5)),
        event("clear", at(seconds=3599.5)),
    ]
    clashes = run(
        "calendar_clashes", "summary n_clashes nearest_seconds", calendar_events=events
    )
    assert clashes == [("One", 2, 0), ("Three", 2, 1799), ("Two", 2, 0)]


def test_weekly_review(run):
    monday = at(hours=12)
    log = [span(at(days=-14), "a", 5), span(NOON, "b", 30), span(at(days=-1), "a", 30)]
    assert run(
        "weekly_review",
        "week_start n_events n_completions tracked_seconds active_days top_activity seconds_change",
        activity_log=log,
        completions=[make_completion(1, NOON), make_completion(2, None)],
        calendar_events=[event("one", monday)],
    ) == [
        (day(-20), 0, 0, 5, 1, "a", None),
        (day(-6), 0, 1, 60, 2, "a", None),
        (day(1), 1, 0, 0, 0, None, -60),
    ]


def test_unusual_days(run):
    # The first seven days have a mean of 100 and a standard deviation of 10.
    log = [
        span(at(days=n), "a", seconds, user)
        for user, last_day_seconds in {1: 130, 2: 131}.items()
        for n, seconds in enumerate([90, 90, 90, 100, 110, 110, 110, last_day_seconds])
    ]
    user_tables = {
        name: [(user, *row[1:]) for user in (1, 2)] for name, [row] in ONE_USER.items()
    }
    columns = "n_baseline user_id baseline_mean is_unusual"
    assert run("unusual_days", columns, activity_log=log, **user_tables)[-3:] == [
        (6, 2, None, False),
        (7, 1, 100, False),
        (7, 2, 100, True),
    ]


def test_completion_context(run):
    log = [span(NOON, "short", 5), span(NOON, "b", 60), span(NOON, "a", 60)]
    completions = [
        make_completion(n, at(seconds=offset))
        for n, offset in enumerate([-1, 0, 60, 3600, 3601])
    ]
    columns = "completion_id activity still_running"
    assert run(
        "completion_context", columns, activity_log=log, completions=completions
    ) == [
        (0, None, None),
        (1, "a", True),
        (2, "a", False),
        (3, "a", False),
        (4, None, None),
    ]


def test_activity_switches(run):
    starts = {0: "a", 310: "b", 320: "b", 330: "a", 340: "c", 651: "a"}
    log = [span(at(seconds=start), activity, 10) for start, activity in starts.items()]
    log += [span(NOON, "a", 10, user=2), span(at(seconds=1), "b", 10, user=2)]
    columns = "from_activity to_activity n_switches n_users share"
    assert run("activity_switches", columns, activity_log=log) == [
        ("a", "b", 2, 2, 2 / 3),
        ("a", "c", 1, 1, 1 / 3),
        ("b", "a", 1, 1, 1),
    ]


def test_overdue_aging(run):
    ages = [(10, 0), (10, 7), (10, 8), (10, 30), (10, 31), (10, 31), (None, 1)]
    assert run(
        "overdue_aging",
        "project_name n_week n_month n_older max_age_days oldest_task_id last_completed_utc",
        tasks=[
            (1, n, project, None, 0, day(-age)) for n, (project, age) in enumerate(ages)
        ],
        completions=[
            make_completion(1, NOON, project=10),
            make_completion(2, at(hours=1), project=10),
            make_completion(3, NOON),
        ],
        projects=PROJECTS,
    ) == [(None, 1, 0, 0, 1, 6, None), ("Home", 1, 2, 2, 31, 4, NOON)]


def test_integrity_audit(run):
    assert run(
        "integrity_audit",
        "user_id problem n_rows",
        users=[(1, None, None, "home")],
        projects=PROJECTS,
        tasks=[
            (1, 1, 10, None, 0, None, [None]),
            *[(1, 2, None, None, 0, None, [5, 6])] * 2,
        ],
        completions=[make_completion(1, None, project=10)],
        activity_log=[
            span(NOON, "a", 1),
            span(NOON, "a", 0, user=9),
            span(NOON, None, 5, user=9),
        ],
    ) == [
        (1, "task_without_project", 1),
        (1, "unknown_label", 1),
        (1, "unknown_location", 1),
        (1, "untimed_completion", 1),
        (9, "invalid_activity", 2),
    ]


def test_day_bounds_supports_timezone_alias_missing_from_java(run):
    actual = run("day_bounds", "tz d0", locations=[(1, "Home", 1, None, None, "ROC")])
    assert actual == [("ROC", datetime(2024, 3, 9, 16))]


def test_completion_counts_on_23_hour_dst_day(run):
    midnight = at(hours=-4)
    next_midnight = at(hours=19)
    epsilon = timedelta(microseconds=1)
    timestamps = [
        midnight - epsilon,
        midnight,
        midnight,
        next_midnight - epsilon,
        next_midnight,
        None,
    ]
    completions = [make_completion(n, ts) for n, ts in enumerate(timestamps)] * 2
    completions.append((2, 9, None, None, "Of an unknown user", NOON, NOON))
    actual = run(
        "completion_counts", "*", completions=completions, locations=LOS_ANGELES
    )
    assert actual == [(1, day(-1), 1), (1, TODAY, 3), (1, day(1), 1)]


def test_scan_forecasts(run):
    alerts = [{"description": "Gale"}, {}, {"description": "Gale"}]
    snapshots = [
        forecast(1, {"summary": "Fetched last"}, {"summary": "Not current"}, hours=1),
        forecast(2, {"summary": "Arrived last"}, alerts=alerts),
        forecast(3, {"summary": "Calm", "temperatureLow": -3.7}, area=2, alerts=[]),
        forecast(
            4, {"summary": "Still Saturday"}, area=3, tz="America/Denver", alerts=alerts
        ),
        forecast(5, {"summary": "Nowhere"}, area=4, tz="Mars/Olympus"),
        forecast(6, area=5),
    ]
    columns = "location_id forecast_date summary temp_low alert_text"
    assert run("scan_forecasts", columns, feed_snapshots=snapshots) == [
        (1, TODAY, "Fetched last", None, None),
        (2, TODAY, "Calm", -3.7, ""),
        (3, day(-1), "Still Saturday", None, "Gale\nGale"),
    ]


def test_scan_calendars(run):
    calendars = [
        {"summary": "No id"},
        {"id": "a", "summary": "First"},
        {"id": "a"},
        {"id": "b"},
    ]
    snapshots = [
        make_snapshot(n, "calendars", {"items": calendars}, user_id=n) for n in (1, 2)
    ]
    snapshots.append(make_snapshot(3, "calendars", {"items": []}, user_id=2))
    columns = "user_id calendar_id calendar_name list_pos"
    actual = run("scan_calendars", columns, feed_snapshots=snapshots)
    assert actual == [(1, "a", "First", 1), (1, "b", None, 3)]


@pytest.mark.parametrize(
    ("name", "feed", "expected"),
    [
        (
            "scan_projects",
            "projects",
            [(1, 5, "First", 3, 2, 7), (1, 6, None, None, None, None)],
        ),
        ("scan_task_labels", "labels", [(1, 5, "First"), (1, 6, None)]),
    ],
)
def test_scan_json_array_feeds(run, name, feed, expected):
    first_record = {
        "order": 3,
        "name": "First",
        "indent": 2,
        "id": 5,
        "comment_count": 7,
        "extra": 0,
    }
    records = [{"name": "No id"}, first_record, {"id": 5, "name": "Again"}, {"id": 6}]
    snapshots = [make_snapshot(n, feed, records, user_id=n) for n in (1, 2)]
    snapshots += [
        make_snapshot(3, feed, [], user_id=2),
        make_snapshot(4, feed, [], user_id=1, ok=False),
    ]
    assert run(name, "*", feed_snapshots=snapshots) == expected


def test_recurring_routines_use_local_time_across_dst_transition(run):
    def make_weekly_events(title, *weeks):
        # 09:00 on Mondays in Los Angeles.
        starts = (at(days=1 + 7 * week, hours=4 if week >= 0 else 5) for week in weeks)
        return [
            (1, "c", f"{title}{start}", *event(title, start)[3:]) for start in starts
        ]

    events = [
        *make_weekly_events("gym", -2, -1, 1),
        *make_weekly_events("twice", -1, 0),
        event("gym", at(days=1, hours=5)),
    ]
    columns = "summary weekday local_time n_dates first_date last_date n_skipped"
    actual = run(
        "recurring_routines", columns, calendar_events=events, locations=LOS_ANGELES
    )
    assert actual == [("Gym", 1, "09:00", 3, day(-13), day(8), 1)]


def test_rainy_events(run):
    def make_forecast(offset, probability, hours=0, precip_type="rain"):
        peak_fields = {"precip_type": precip_type, "precip_utc": at(days=offset)}
        return make_stored_forecast(
            offset, hours, precip_probability=probability, **peak_fields
        )

    forecasts = [
        make_forecast(0, 0.5),
        make_forecast(1, 0.9),
        make_forecast(1, 0.49, hours=1),
        make_forecast(2, 1.0, precip_type=None),
    ]
    starts = {
        "early": at(hours=-2),
        "late": at(hours=2, seconds=1),
        "revised": at(days=1),
    }
    events = [event(*item) for item in (starts | {"untyped": at(days=2)}).items()]
    actual = run(
        "rainy_events",
        "summary precip_utc",
        forecasts=forecasts,
        calendar_events=events,
    )
    assert actual == [("Early", NOON)]


def test_forecast_drift(run):
    def make_forecast(snapshot_id, *temp_highs):
        return forecast(
            snapshot_id, *({"temperatureHigh": value} for value in temp_highs)
        )

    snapshots = [make_forecast(1, 51, 70, 99), *[make_forecast(2, 43, None)] * 2]
    stored = [
        make_stored_forecast(temp_high=50.0),
        make_stored_forecast(hours=-1, temp_high=0.0),
    ]
    stored += [
        make_stored_forecast(1, temp_high=60.0),
        make_stored_forecast(2, temp_high=float("nan")),
    ]
    columns = "lead_days n_pairs mean_abs_error rms_error max_abs_error"
    actual = run("forecast_drift", columns, feed_snapshots=snapshots, forecasts=stored)
    assert actual == [(0, 2, 4, 5, 7), (1, 1, 10, 10, 10)]


def test_label_workload(run):
    due_dates = [day(-9), day(-1), TODAY, day(1), day(2), None]
    tasks = [
        (1, n, None, None, 0, due, [7, 7, None, 99]) for n, due in enumerate(due_dates)
    ] * 2
    labels = [(1, 7, "Errand"), (1, 8, "Unused"), (2, 7, "Of an unknown user")]
    columns = "label_name n_open n_overdue n_today n_tomorrow n_undated"
    actual = run("label_workload", columns, tasks=tasks, task_labels=labels)
    assert actual == [("Errand", 6, 2, 1, 1, 1), ("Unused", 0, 0, 0, 0, 0)]


def test_completion_streaks(run):
    completions = [
        make_completion(n, at(days=offset))
        for n, offset in enumerate([-10, -9, -9, -7, -1, 0])
    ]
    columns = "first_date last_date n_days n_completed is_longest"
    assert run("completion_streaks", columns, completions=completions * 2) == [
        (date(2024, 2, 29), date(2024, 3, 1), 2, 3, False),
        (day(-7), day(-7), 1, 1, False),
        (day(-1), TODAY, 2, 2, True),
    ]


def test_plan_versus_done(run):
    tasks = [
        (1, n, None, None, 0, due)
        for n, due in enumerate([day(-3), *[TODAY] * 3, day(1)])
    ]
    completed_tasks = [
        (0, NOON),
        (0, NOON),
        (1, at(days=-1)),
        (4, NOON),
        (None, NOON),
        (None, NOON),
    ]
    completions = [
        (1, n, task_id, None, None, ts, NOON)
        for n, (task_id, ts) in enumerate(completed_tasks)
    ]
    user_tables = {
        name: [(user, *row[1:]) for user in (1, 2)] for name, [row] in ONE_USER.items()
    }
    columns = "user_id n_planned n_done n_unplanned done_share"
    actual = run(
        "plan_versus_done",
        columns,
        tasks=tasks * 2,
        completions=completions * 2,
        **user_tables,
    )
    assert actual == [(1, 4, 1, 3, 0.25), (2, 0, 0, 0, None)]


def test_feed_health(run):
    snapshots = [
        *[make_snapshot(1, "tasks", [], hours=-24)] * 2,
        make_snapshot(2, "tasks", [], user_id=1, ok=False),
        make_snapshot(3, "tasks", {"not": "a list"}, user_id=2),
        make_snapshot(4, "tasks", [], user_id=3, ok=False),
        make_snapshot(5, "tasks", [], user_id=3),
    ]
    columns = "fetch_date n_snapshots n_failed n_broken usable_share"
    columns += " n_sources n_stale_sources n_blind_sources"
    actual = run("feed_health", columns, feed_snapshots=snapshots)
    assert actual == [(day(-1), 1, 0, 0, 1, 1, 0, 0), (TODAY, 4, 2, 1, 0.25, 3, 1, 1)]


def test_project_history(run):
    names = ["Home", "Home", "House", None, "House"]
    payloads = [[{"id": 5, "name": name}] if name else [] for name in names]
    snapshots = [
        make_snapshot(9 - n, "projects", payload, hours=n)
        for n, payload in enumerate(payloads)
    ]
    columns = "version project_name valid_from valid_to"
    assert run("project_history", columns, feed_snapshots=snapshots) == [
        (1, "Home", NOON, at(hours=2)),
        (2, "House", at(hours=2), at(hours=3)),
        (3, "House", at(hours=4), None),
    ]


def test_week_ahead_agenda(run):
    starts = {
        "past": NOON,
        "now": at(minutes=30),
        "night": at(hours=12),
        "over": at(days=6.5),
    }
    events = [
        event(*item) for item in (starts | {"last": at(days=6.5, seconds=-1)}).items()
    ]
    events.append((1, "c", "holiday", "Holiday", {"date": "2024-03-11"}, "UTC"))
    columns = "event_date pos all_day time_label summary"
    assert run("week_ahead_agenda", columns, calendar_events=events) == [
        (TODAY, 1, False, "12:30 PM", "Now"),
        (day(1), 1, True, "12:00 AM", "Holiday"),
        (day(1), 2, False, "12:00 AM", "Night"),
        (day(6), 1, False, "11:59 PM", "Last"),
    ]
