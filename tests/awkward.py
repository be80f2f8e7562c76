"""Generate small input tables with many ties, boundary values, nulls and duplicates.

All names, addresses and malformed payloads are synthetic. The data is skewed: user 1 accounts for
about a third of every table.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone

from dawnpost.sources.schemas import FEEDS

DAY = date(2024, 3, 10)
NOON = datetime(2024, 3, 10, 12, 30)

USERS = range(1, 15)
ZONES = [
    "America/Los_Angeles",
    "America/Havana",
    "Pacific/Auckland",
    "Asia/Kathmandu",
    "UTC",
    "America/St_Johns",
    "Pacific/Kiritimati",
    "Etc/GMT+12",
    "Japan",
    "America/Los_Angeles",
    "utc",
    "+01:00",
    "PST",
    None,
]
TEXTS = [
    None,
    "",
    " ",
    "Gym",
    "gym",
    "Gym ",
    "a<b & c>d",
    "&amp;",
    "line\nbreak",
    "Café",
    "Café",
    "Ｑ２",
    "🎉",
    "team sync room 1",
    "Team-Sync room 2",
    "room 1: team sync",
    "team sync",
    "weekly team sync room 1",
    "weekly team sync room 3",
    "...",
    "x" * 3000,
]
ACTIVITIES = ["edit", "edit", "Edit", "mail", "", "<web>", "🎉", "Ｑ", None]
CALENDAR_NAMES = ["Work", "Work", "work", "Home", "Club"]
NUMBERS = [None, -3.7, -0.4, 0.0, 0.29, 0.5, 0.5, 0.9375, 1.0, 1.0625, 1.125, 71.9]
NOT_FINITE = [float("nan"), float("inf"), float("-inf")]
MALFORMED_PAYLOADS = [
    None,
    "",
    "<html>",
    '{"items":[{"id":',
    "[] []",
    '{"a":1}}',
    "null",
    "7",
    '"x"',
]


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list]:
        with_duplicates = (
            self.calendar_events,
            self.forecasts,
            self.tasks,
            self.completions,
            self.activity_log,
            self.feed_snapshots,
        )
        without_duplicates = (
            self.users,
            self.locations,
            self.subscriptions,
            self.calendars,
            self.projects,
            self.task_labels,
        )
        tables = {
            factory.__name__: factory()
            for factory in (*with_duplicates, *without_duplicates)
        }
        for factory in with_duplicates:
            rows = tables[factory.__name__]
            rows += self.random.choices(rows, k=len(rows) // 5)
            self.random.shuffle(rows)
        return tables

    def user(self) -> int:
        return self.pick([1] * 7 + [*USERS, 99])

    def moment(self, hours: int = 40, step_minutes: int = 30) -> datetime:
        """Return a random timestamp on a coarse grid, or just off it, to exercise boundaries."""
        steps = hours * 60 // step_minutes
        jitter_micros = self.pick([0] * 6 + [1, -1, 500_000, 1_000_000, -1_000_000])
        minutes = self.random.randint(-steps, steps) * step_minutes
        return NOON + timedelta(minutes=minutes, microseconds=jitter_micros)

    def written(self, timestamp: datetime) -> str | None:
        offset = timezone(timedelta(minutes=self.pick([-480, 0, 345, 840])))
        with_offset = timestamp.replace(tzinfo=UTC).astimezone(offset).isoformat()
        valid = [timestamp.isoformat(), f"{timestamp.isoformat()}Z", with_offset]
        invalid = [
            None,
            "tbd",
            "2024-02-30T10:00:00",
            str(timestamp),
            f"{timestamp.isoformat()}\n",
        ]
        return self.pick(valid if self.random.random() < 0.9 else invalid)

    def written_date(self) -> str:
        day = DAY + timedelta(days=self.random.randint(-1, 2))
        return self.pick([str(day)] * 5 + ["", "2024-3-10", "2023-02-29", f" {day}"])

    def start(self) -> tuple[str | None, str | None]:
        week_offset = timedelta(weeks=self.pick([0, 0, 0, -1, 1]))
        day = self.written_date() if self.random.random() < 0.2 else None
        return day, self.written(self.moment(self.pick([1, 40])) + week_offset)

    def label_ids(self) -> list | None:
        return self.pick(
            [None, [], [None], [1], [2], [1, 1], [3, None, 2], [9], [4, 9]]
        )

    def users(self):
        emails = [
            "a@example.com",
            "a@example.com",
            None,
            "",
            "a b@example.com",
            "a@b@example.com",
        ]
        rows = [(user, self.pick(TEXTS), self.pick(emails), "Home") for user in USERS]
        return [*rows, (20, "Lost", "a@example.com", "home"), (21, None, None, None)]

    def locations(self):
        homes = [(user, "Home", user % 5, 1.5, None, ZONES[user - 1]) for user in USERS]
        return [
            *homes,
            (1, "Work", 2, 0.0, 0.0, "Nowhere/Land"),
            (20, "Home", 1, 0.0, 0.0, "UTC"),
        ]

    def subscriptions(self):
        return [
            (u, self.pick(CALENDAR_NAMES), pos)
            for u in [*USERS, 99]
            for pos in range(6)
        ]

    def calendars(self):
        return [
            (user, f"c{n}", self.pick([*CALENDAR_NAMES, None]), self.pick([0, 1, n]))
            for user in [*USERS, 99]
            for n in range(4)
        ]

    def calendar_events(self):
        def make_event(user, calendar, event_id, summary, start):
            fields = start and dict(zip(("date", "date_time"), start))
            return user, calendar, event_id, summary, fields, self.pick(ZONES)

        rows = [
            make_event(
                self.user(), f"c{self.pick(range(5))}", f"e{n}", self.pick(TEXTS), start
            )
            for n in range(2500)
            for start in [self.start() if n % 50 else None]
        ]
        for calendar in range(4):
            dense_starts = ((None, self.moment(20, 5).isoformat()) for _ in range(230))
            rows += [
                make_event(2, f"c{calendar}", f"b{n}", "Busy", s)
                for n, s in enumerate(dense_starts)
            ]
        for n in range(60):
            invitees = range(100, 160) if n < 4 else range(100 + 7 * n, 112 + 7 * n)
            attendees = self.random.sample(
                invitees, 45 if n < 4 else self.pick([1, 2, 6])
            )
            rows += [
                make_event(user, f"own{user}", f"m{n}", "Meeting", None)
                for user in attendees
            ]
        return rows + [
            make_event(user, "public", "holiday", "Holiday", None) for user in USERS
        ]

    def forecasts(self):
        def random_number():
            return self.pick(NUMBERS + NOT_FINITE)

        def random_time():
            return self.moment(6) if self.random.random() < 0.9 else None

        icons = ["rain", "fog", "clear-day", "partly-cloudy-night", "Rain", None]
        alerts = [None, [], [None], ["a<b", None, "a<b"], [""]]
        return [
            (
                location_id,
                DAY + timedelta(days=day_offset),
                NOON - timedelta(hours=hours_ago),
                self.pick(TEXTS),
                self.pick(TEXTS),
                self.pick(icons),
                random_time(),
                random_time(),
                random_number(),
                random_time(),
                random_number(),
                random_time(),
                self.pick([random_number(), 0.5]),
                self.pick(["rain", "rain", "", None]),
                random_time(),
                random_number(),
                self.pick(alerts),
            )
            for location_id in range(4)
            for day_offset in range(-3, 4)
            for hours_ago in range(self.pick([1, 3]))
        ]

    def projects(self):
        def make_project(user, project_id):
            order = self.pick([None, self.random.randint(-2, 40)])
            indent = self.pick(
                [None, 0, 1, *range(2, 9)] if project_id % 4 == 0 else range(2, 9)
            )
            return user, project_id, self.pick(TEXTS[:8]), order, indent, None

        return [
            make_project(user, n)
            for user in USERS[:-1]
            for n in range(90 if user == 1 else 6)
        ]

    def task_labels(self):
        names = ["Work", "Work", "work", "Work ", None]
        return [
            (user, label, self.pick(names)) for user in USERS for label in range(1, 5)
        ]

    def tasks(self):
        def make_task(user, task_id):
            due_date = DAY + timedelta(
                days=self.pick([-400, -31, -30, -8, -7, -1, 0, 0, 1, 2, 3])
            )
            return (
                user,
                task_id,
                self.pick([None, *range(8)]),
                self.pick(TEXTS),
                self.pick([None, 1, 2]),
                self.pick([due_date] * 6 + [None]),
                self.label_ids(),
            )

        return [
            make_task(user, n)
            for user in [*USERS, 99]
            for n in range(150 if user == 1 else 20)
        ]

    def completions(self):
        def make_completion(n):
            completed_at = self.moment(self.pick([2, 40, 200]))
            return (
                self.user(),
                n,
                self.pick([None, *range(30)]),
                self.pick([None, *range(8)]),
                self.pick(TEXTS[:8]),
                completed_at if n % 20 else None,
                self.arrival(completed_at),
            )

        return [make_completion(n) for n in range(600)]

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(
            hours=self.pick([-1, 0, 0, 0, 0.5, 12, 24, 24.001, 100])
        )

    def activity_log(self):
        durations = [None, -5, 0, 1, 3, 6, 7, 15, 45, 300, 300, 600, 3600]
        spans = [
            (
                self.user(),
                self.moment(self.pick([1, 3, 40, 400]), 5),
                self.pick(ACTIVITIES),
                self.pick(durations) if n % 400 else 200_000,
            )
            for n in range(2500)
        ]
        return [(*span, self.arrival(span[1])) for span in spans + spans[:500]]

    def records(self, **fields) -> list:
        """Generate records that may be null, have missing or null fields, or share an id."""

        def make_record():
            values = {
                name: factory()
                for name, factory in fields.items()
                if self.random.random() < 0.95
            }
            return {**values, "extra": [1]} if self.random.random() < 0.97 else None

        return [make_record() for _ in range(self.pick([0, 3, 8, 12]))]

    def payload(self, feed: str):
        def one_of(*values):
            return lambda: self.pick(values)

        def random_epoch():
            return int(self.moment(20).replace(tzinfo=UTC).timestamp())

        random_text = one_of(*TEXTS[:8])
        random_number = one_of(*NUMBERS)
        random_id = one_of(*range(8), *range(8), None, "x")
        random_position = one_of(*[1] * 20, 2, "top", {})
        if feed == "forecast":
            time_fields = (
                "time sunriseTime sunsetTime temperatureLowTime temperatureHighTime"
            )
            numeric_fields = (
                "temperatureLow temperatureHigh precipProbability moonPhase"
            )
            days = self.records(
                **dict.fromkeys(
                    [*time_fields.split(), "precipIntensityMaxTime"], random_epoch
                ),
                **dict.fromkeys(numeric_fields.split(), random_number),
                icon=one_of("rain", "hail"),
                summary=random_text,
                precipType=one_of("snow", None),
            )
            alerts = self.pick([None, self.records(description=random_text)])
            return {"daily": {"summary": random_text(), "data": days}, "alerts": alerts}
        if feed == "calendars":
            random_calendar_id = one_of("c0", "c1", None)
            return {
                "items": self.records(
                    id=random_calendar_id, summary=one_of(*CALENDAR_NAMES)
                )
            }
        if feed == "events":
            items = self.records(
                id=one_of(*(f"e{n}" for n in range(12))),
                summary=random_text,
                start=lambda: self.pick(
                    [dict(zip(("date", "dateTime"), self.start()))] * 30 + [1]
                ),
            )
            return {"timeZone": self.pick(ZONES), "items": items}
        if feed == "projects":
            random_name = one_of("Home", "Home", "Home", None)
            return self.records(
                id=random_id,
                name=random_name,
                order=random_position,
                indent=random_position,
            )
        if feed == "labels":
            return self.records(id=random_id, name=one_of("Work", "Errand"))
        if feed == "tasks":
            return self.records(
                id=one_of(1, 2, 3, 500, 501),
                project_id=random_id,
                content=random_text,
                order=random_position,
                due_date=self.written_date,
                label_ids=self.label_ids,
            )
        if feed == "completions":
            items = self.records(
                id=one_of(*range(590, 620)),
                task_id=random_id,
                project_id=random_id,
                content=random_text,
                completed_date=lambda: self.written(self.moment()),
            )
            return {"items": items}
        headers = ["Activity", "Time Spent (seconds)", self.pick(["Rank", "Activity"])]
        self.random.shuffle(headers)
        random_cell = one_of(
            "<web>", 6, 7, 15, "45", -9, "n/a", " 8", "+8", "9" * 20, None
        )
        rows = [
            [random_cell() for _ in range(self.pick([3, 3, 3, 1]))]
            for _ in range(self.pick([0, 9]))
        ]
        return {"row_headers": self.pick([headers] * 5 + [headers[:1]]), "rows": rows}

    def feed_snapshots(self):
        def make_snapshot(snapshot_id):
            feed = self.pick([*FEEDS, "events"])
            keys = {"user_id": self.pick([self.user()] * 20 + [None])}
            if feed == "forecast":
                keys = {
                    "location_id": self.pick([*range(5), None]),
                    "tz": self.pick(ZONES),
                }
            elif feed == "events":
                keys["calendar_id"] = self.pick(["c0", "c0", "c1", "c1", None])
            elif feed == "activity":
                keys["report_date"] = self.pick(
                    [DAY, DAY, DAY + timedelta(days=1), None]
                )
            payload = json.dumps(self.payload(feed), indent=self.pick([None, 1]))
            if self.random.random() < 0.2:
                payload = self.pick([*MALFORMED_PAYLOADS, "{}", " []"])
            return {
                "snapshot_id": snapshot_id,
                "feed": feed if snapshot_id % 40 else feed.title(),
                "fetched_at": self.moment(48, 12 * 60),
                "ok": self.random.random() < 0.8,
                "payload": payload,
                **keys,
            }

        return [make_snapshot(n) for n in range(700)]
