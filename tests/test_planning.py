"""Test due task scheduling and productivity factor estimation."""

from datetime import date, datetime, time, timedelta

import numpy as np
import pytest

from dawnpost.jobs.planning import productivity_factors, schedule_due_tasks
from dawnpost.models.productivity import FACTORS, OUTCOMES, estimate_factor_effects
from dawnpost.operators.timetable import WorkingDay
from dawnpost.plans.definitions import build_definition_sql
from dawnpost.sources.outputs import open_table
from tests.support import (
    ONE_USER,
    assert_results_equal,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)

TODAY = date(2024, 3, 10)
TOMORROW = date(2024, 3, 11)


def event(name, **start):
    return 1, "c", name, name, start, "UTC"


def tasks(*due_dates, work=()):
    return [
        (1, n, None, None, n, due, [7] * (n in work)) for n, due in enumerate(due_dates)
    ]


@pytest.mark.parametrize(
    ("due_dates", "expected"),
    [
        ([TOMORROW, TODAY], [(TOMORROW, "10:30 AM"), (TODAY, "09:30 AM")]),
        (
            [TODAY, TODAY, TODAY, TOMORROW, TOMORROW],
            [
                (TODAY, "11:00 AM"),
                (TODAY, "09:30 AM"),
                (TOMORROW, "10:30 AM"),
                (TOMORROW, "11:00 AM"),
                (None, None),
            ],
        ),
    ],
    ids=["tomorrow's task waits", "today's tasks spill over"],
)
def test_assigns_tasks_to_free_slots_in_order(spark, tmp_path, due_dates, expected):
    events = [
        event("touches two slots", date_time="2024-03-10T10:00:00"),
        event("overlaps three", date_time="2024-03-11T09:00:01"),
        event("all day", date="2024-03-11"),
    ]
    tables = {"tasks": tasks(*due_dates, work=[1]), "task_labels": [(1, 7, "Work")]}
    data_dir = write_tables(tmp_path, calendar_events=events, **tables, **ONE_USER)
    as_of = datetime(2024, 3, 10, 9, 30)
    schedule_df = schedule_due_tasks(spark, as_of, data_dir, day_end=time(11, 45))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            schedule_df, "task_id", "slot_date", "time_label"
        )
    ] == expected


def test_schedule_handles_dst_gap(spark, tmp_path):
    tables = ONE_USER | {"locations": [(1, "Home", 1, None, None, "America/New_York")]}
    events = [event("from the day before last", date_time="2024-03-08T06:00:00")]
    data_dir = write_tables(
        tmp_path, tasks=tasks(*[TODAY] * 3), calendar_events=events, **tables
    )
    working_day_args = time(0), time(4), 60, 48 * 60
    schedule_df = schedule_due_tasks(
        spark, datetime(2024, 3, 10, 5), data_dir, *working_day_args
    )
    assert collect_sorted_rows(schedule_df, "slot_utc", "time_label") == [
        (datetime(2024, 3, 10, 6), "01:00 AM"),
        (datetime(2024, 3, 10, 7), "03:00 AM"),
        (datetime(2024, 3, 11, 4), "12:00 AM"),
    ]


@pytest.mark.parametrize(
    "odd", [{"slot_minutes": 0}, {"event_minutes": -1}, {"end": time(9, 29)}]
)
def test_working_day_rejects_invalid_settings(odd):
    with pytest.raises(ValueError, match="room for one slot"):
        WorkingDay(**odd)


def test_factor_effects_match_ols_with_user_fixed_effects(spark, data_dir, tmp_path):
    effects_df = productivity_factors(spark, data_dir, str(tmp_path))
    actual = {row[:2]: row[2:] for row in effects_df.collect()}
    expected = connect_duckdb(data_dir).sql(build_definition_sql("productive_days"))
    assert_results_equal(open_table(spark, str(tmp_path)).read(), expected)

    days = expected.df()
    for outcome in OUTCOMES:
        active_user_days = days[days.groupby("user_id")[outcome].transform("max") > 0]
        users = active_user_days["user_id"].to_numpy()
        design = np.column_stack(
            [active_user_days[FACTORS], users[:, None] == np.unique(users)]
        )
        slopes, [rss], *_ = np.linalg.lstsq(design, active_user_days[outcome])
        residual_variance = rss / np.subtract(*design.shape)
        slope_variances = (
            residual_variance * np.linalg.inv(design.T @ design).diagonal()
        )
        for factor, slope, slope_variance in zip(FACTORS, slopes, slope_variances):
            expected_stats = (
                slope,
                slope_variance**0.5,
                len(active_user_days),
                len(set(users)),
            )
            assert actual.pop((outcome, factor)) == pytest.approx(
                expected_stats, rel=1e-8
            )
    assert not actual


@pytest.mark.parametrize(
    ("n_days", "rain"),
    [(5, lambda n: n**3 / 100), (9, lambda n: 0.1), (9, lambda n: (n * n + 3) / 97)],
    ids=[
        "no degree of freedom",
        "a constant factor",
        "one factor follows from another",
    ],
)
def test_non_estimable_slopes_are_null(spark, n_days, rain):
    rows = [
        (1, TODAY + timedelta(n), float(n * n), rain(n), n % 3, n % 2, n, 0)
        for n in range(n_days)
    ]
    days = spark.createDataFrame(rows, ["user_id", "local_date", *FACTORS, *OUTCOMES])
    assert collect_sorted_rows(estimate_factor_effects(days).drop("factor")) == [
        *[("n_completed", None, None, n_days, 1)] * 4,
        *[("tracked_seconds", None, None, 0, 0)] * 4,
    ]
