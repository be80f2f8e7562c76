"""Test that a daily run avoids broadcast joins when the user count is large."""

from datetime import date
from unittest.mock import patch

import pytest

from dawnpost.operators.days import Days, located_users, today
from dawnpost.plans.defaults import AS_OF
from dawnpost.plans.digests import queries
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.tables import Tables
from tests.support import (
    ONE_USER,
    get_query_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)

NO_USER_BROADCAST_CONF = {"spark.dawnpost.broadcastUsers": "0"}


@pytest.fixture
def folder(spark, tmp_path):
    completions = [(1, 1, None, None, "Pay tax", AS_OF, AS_OF)]
    log = [(1, AS_OF, "Mail", 60, AS_OF)]
    return write_tables(
        tmp_path / "data", completions=completions, activity_log=log, **ONE_USER
    )


def test_pages_avoid_broadcast_above_user_threshold(spark, folder):
    with settings(spark, NO_USER_BROADCAST_CONF):
        pages = queries.render_section_pages(spark, folder)
    assert "Broadcast" not in get_query_plan(pages)
    non_empty = [
        row for row in collect_sorted_rows(pages, "section", "n_rows") if row[1]
    ]
    assert non_empty == [("completed_tasks", 1), ("time_spent", 1)]


def test_broadcast_is_used_for_few_users_or_long_date_ranges(spark, folder):
    tables = Tables(spark, folder)
    current_days = today(tables, AS_OF).staged()
    with settings(spark, NO_USER_BROADCAST_CONF):
        history_days = Days.between(
            located_users(tables), date(2024, 1, 1), AS_OF.date()
        ).staged()
    for days in (current_days, history_days):
        assert "Broadcast" in get_query_plan(
            days.records(tables.activity_log, "ts_utc")
        )


def test_messages_are_identical_without_broadcast(spark, folder):
    original_replace, plans = OutputTable.replace, []

    def spy_replace(table, df, *args, **kwargs):
        plans.append(get_query_plan(df))
        original_replace(table, df, *args, **kwargs)

    with settings(spark, NO_USER_BROADCAST_CONF), patch.object(
        OutputTable, "replace", spy_replace
    ):
        messages = collect_sorted_rows(queries.publish_outbox(spark, folder, [AS_OF]))
    assert len(plans) == 1 and "Broadcast" not in plans[0]
    assert len(messages) == 2
    assert messages == collect_sorted_rows(
        queries.publish_outbox(spark, folder, [AS_OF])
    )
