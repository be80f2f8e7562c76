"""Test that every query with a reference SQL definition matches its DuckDB result."""

from datetime import datetime, timedelta

import pytest

from dawnpost.plans.catalogue import queries
from dawnpost.plans.definitions import build_definition_sql, has_sql_definition
from tests.support import assert_results_equal, connect_duckdb, write_tables

QUERIES = queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_sql_definition(name)]

# Queries with a separate code path for large groups.
ORDERED_QUERIES = """
    activity_minutes activity_sessions activity_switches agenda_timeline calendar_clashes
    completed_today completion_context due_task_lists journal_events project_history
    project_tree_rollup schedule_due_tasks search_journals stream_activity_sessions
    stream_completion_effort week_ahead_agenda
""".split()


def check(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(build_definition_sql(name))
    assert len(expected) > 0
    assert_results_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, sample_dir, name)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_matches_sql_with_range_partitioned_groups(
    spark, awkward_dir, tiny_tasks, name
):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "hourly_activity",
        "completion_context",
        "reissue_late_journals",
        "stream_activity_totals",
    ],
)
def test_matches_sql_with_extreme_timestamps(spark, tmp_path, name):
    timestamps = [
        datetime(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 12, 1),
    ]
    delay = timedelta(days=2)
    data_dir = write_tables(
        tmp_path,
        users=[(1, None, None, "Home")],
        locations=[(1, "Home", 1, None, None, "UTC")],
        activity_log=[(1, ts, "edit", 90, ts + delay) for ts in timestamps],
        completions=[
            (1, n, n, None, "Done", ts, ts) for n, ts in enumerate(timestamps)
        ],
    )
    check(spark, data_dir, name)
