"""Test physical plan properties that determine whether a query scales to a large cluster."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from dawnpost.operators.activity import activity_totals
from dawnpost.operators.days import today
from dawnpost.operators.timeline import journal_entries
from dawnpost.plans.catalogue import queries
from dawnpost.plans.defaults import AS_OF
from dawnpost.sources import feeds
from dawnpost.sources.tables import Tables
from tests.support import get_query_plan, settings

QUERIES = queries()
UNSCALABLE_PLAN_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython|InPandas"
)


@pytest.fixture
def intermediate_plans(monkeypatch):
    """Capture the plan of every DataFrame written or checkpointed during a test."""
    plans = []

    def capture_plan(method):
        def wrapper(df):
            plans.append(get_query_plan(df))
            return method(df)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(capture_plan(DataFrame.write.fget))
    )
    monkeypatch.setattr(DataFrame, "checkpoint", capture_plan(DataFrame.checkpoint))
    return plans


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_input_and_avoid_unscalable_operators(
    spark, empty_dir, intermediate_plans, name
):
    result = QUERIES[name](spark, empty_dir)
    assert not UNSCALABLE_PLAN_PATTERN.findall(
        "".join([get_query_plan(result), *intermediate_plans])
    )
    # productivity_factors always returns a row per outcome and factor, even with null estimates.
    assert len(result.collect()) == (8 if name == "productivity_factors" else 0)


@pytest.mark.parametrize(
    "name",
    [
        "render_sections",
        "render_section_pages",
        "due_task_lists",
        "activity_sessions",
        "calendar_clashes",
    ],
)
def test_skewed_group_plans_avoid_unscalable_operators(
    spark, awkward_dir, tiny_tasks, intermediate_plans, name
):
    plans = "".join(
        [get_query_plan(QUERIES[name](spark, awkward_dir)), *intermediate_plans]
    )
    assert "rangepartitioning" in plans
    assert not UNSCALABLE_PLAN_PATTERN.findall(plans)


@pytest.mark.parametrize(
    "name", ["render_sections", "due_task_lists", "completed_today"]
)
def test_content_is_not_materialized_for_row_counts(
    spark, sample_dir, intermediate_plans, name
):
    QUERIES[name](spark, sample_dir)
    assert "content" not in "".join(intermediate_plans)


def test_daily_journal_scans_snapshots_only_to_validate_and_decode(
    spark, sample_dir, intermediate_plans
):
    QUERIES["daily_journal"](spark, sample_dir)
    assert "".join(intermediate_plans).count("feed_snapshots.parquet") == 2
    assert not any("payload" in plan for plan in intermediate_plans if "<html>" in plan)


def test_day_bounds_are_pushed_down_to_file_scans(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    days = today(tables, AS_OF)
    log_plan = get_query_plan(activity_totals(tables.activity_log, days))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts_utc,2024-03-09", log_plan
    )
    assert "received_utc" not in log_plan
    events_plan = get_query_plan(journal_entries(tables, days))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(start.date_time,2024-03-12", events_plan
    )


@pytest.mark.parametrize(
    "scan",
    [feeds.scan_forecasts, feeds.scan_calendar_events, feeds.scan_activity_report],
)
def test_feed_scan_validates_decodes_and_shuffles_once(spark, sample_dir, scan):
    plan = get_query_plan(scan(Tables(spark, sample_dir).feed_snapshots))
    assert plan.count("(allowSingleQuotes,false)") == 1
    assert plan.count("(columnNameOfCorruptRecord,mistyped)") == 1
    assert plan.count(") Exchange") == 1


def test_sessionization_shuffles_once_without_skew(spark, sample_dir):
    assert (
        get_query_plan(QUERIES["activity_sessions"](spark, sample_dir)).count(
            ") Exchange"
        )
        == 1
    )


def test_upcoming_events_applies_partial_window_limit_after_shuffle_join(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(QUERIES["upcoming_events"](spark, sample_dir))
    assert "row_number(), 100, Partial" in plan
