"""Test that one user's extreme values neither fail a job nor affect other users' rows."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import count

from dawnpost.plans.catalogue import queries
from tests.support import ONE_USER, collect_sorted_rows, write_tables

QUERIES = queries()
NOON = datetime(2024, 3, 10, 12)
DAY = date(2024, 3, 10)
HUGE = 2**63 - 1


@pytest.fixture(scope="module")
def spoiled_dir(spark, tmp_path_factory):
    """Write extreme span and report durations for user 1 and one normal minute for user 2."""

    def make_report(user_id, *seconds):
        rows = [["edit", duration] for duration in seconds]
        payload = json.dumps(
            {"row_headers": ["Activity", "Time Spent (seconds)"], "rows": rows}
        )
        return user_id, "activity", user_id, None, None, None, DAY, NOON, True, payload

    spans = [
        (1, "edit", HUGE),
        (1, "edit", HUGE - 1),
        (1, "mail", 10**13),
        (2, "edit", 60),
    ]
    starts = [{"date_time": f"2024-03-10T12:0{minute}:00.5"} for minute in (0, 1, 9)]
    return write_tables(
        tmp_path_factory.mktemp("spoiled"),
        **{
            name: [(user_id, *row[1:]) for user_id in (1, 2)]
            for name, [row] in ONE_USER.items()
        },
        activity_log=[(user_id, NOON, *span, NOON) for user_id, *span in spans],
        feed_snapshots=[make_report(1, HUGE, HUGE), make_report(2, 50)],
        calendar_events=[(1, "c", str(start), "Call", start) for start in starts],
    )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "activity_minutes",
            ["pos", "seconds"],
            [(1, 1, None), (1, 2, 10**13), (2, 1, 60)],
        ),
        ("activity_sessions", ["end_utc"], [(1, None), (2, NOON.replace(minute=1))]),
        ("stream_activity_sessions", ["tracked_seconds"], [(1, None), (2, 60)]),
        ("hourly_activity", ["local_hour"], [(1, None), (1, None), (2, 12)]),
        ("weekly_review", ["tracked_seconds"], [(1, None), (2, 60)]),
        ("unusual_days", ["tracked_seconds"], [(1, None), (2, 60)]),
        (
            "reconcile_activity_reports",
            ["difference"],
            [(1, -(10**13)), (1, 1), (2, -10)],
        ),
        ("activity_during_events", ["tracked_seconds"], [(1, 3 * 3600)] * 3),
    ],
)
def test_only_overflowing_values_are_null(spark, spoiled_dir, name, columns, expected):
    assert (
        collect_sorted_rows(QUERIES[name](spark, spoiled_dir), "user_id", *columns)
        == expected
    )


def test_journals_are_generated_for_all_users(spark, spoiled_dir):
    published = QUERIES["write_outbox"](spark, spoiled_dir).where("kind = 'journal'")
    assert collect_sorted_rows(published, "user_id", "n_lines") == [(1, 5), (2, 1)]
    backfilled = QUERIES["journal_backfill"](spark, spoiled_dir, DAY, DAY)
    assert collect_sorted_rows(backfilled, "user_id", "shown_seconds") == [
        (1, None),
        (2, 60),
    ]


def test_multi_year_span_is_split_into_hourly_buckets(spark, tmp_path):
    hours = 3 * 365 * 24
    log = [(1, NOON.replace(minute=10), "edit", hours * 3600, NOON)]
    hourly = QUERIES["hourly_activity"](
        spark, write_tables(tmp_path, activity_log=log, **ONE_USER)
    )
    counts = hourly.groupBy("seconds").agg(count("*"))
    assert collect_sorted_rows(counts) == [(600, 1), (3000, 1), (3600, hours - 1)]
