"""End-to-end tests for the load job."""

import json
from datetime import date

import pytest

from dawnpost.jobs import store, sync
from dawnpost.plans.defaults import AS_OF
from dawnpost.sources.outputs import open_table
from dawnpost.sources.tables import Tables
from tests.support import SimulatedCrash, collect_sorted_rows, stopping_at, write_tables

TABLE_NAMES = (
    "calendars calendar_events forecasts projects task_labels tasks completions".split()
)


def read_store_contents(spark, store_dir):
    tables = {
        name: open_table(spark, f"{store_dir}/{name}")
        for name in [*TABLE_NAMES, "set_aside"]
    }
    return {
        name: sorted(map(repr, table.read().collect()))
        for name, table in tables.items()
    }


def test_restart_after_crash_matches_uninterrupted_load(spark, awkward_dir, tmp_path):
    baseline_dir = str(tmp_path / "at_once")
    restart_dir = str(tmp_path / "stopped")
    baseline_stats_df = store.sync_stored_tables(spark, awkward_dir, baseline_dir)
    Tables(spark, baseline_dir).check(*TABLE_NAMES)

    with stopping_at("tasks"), pytest.raises(SimulatedCrash):
        store.sync_stored_tables(spark, awkward_dir, restart_dir)
    restart_stats_df = store.sync_stored_tables(spark, awkward_dir, restart_dir)
    assert read_store_contents(spark, restart_dir) == read_store_contents(
        spark, baseline_dir
    )

    changed_df = restart_stats_df.where("n_inserted + n_updated + n_deleted > 0")
    assert collect_sorted_rows(changed_df.select("table_name").distinct()) == [
        ("tasks",)
    ]
    row_count_columns = ["table_name", "owner_id", "n_rows"]
    assert collect_sorted_rows(
        restart_stats_df.where("n_rows > 0"), *row_count_columns
    ) == collect_sorted_rows(baseline_stats_df.where("n_rows > 0"), *row_count_columns)


def test_load_reports_row_and_change_counts(spark, tmp_path):
    def make_snapshot(snapshot_id, feed, payload, ok=True, **keys):
        metadata = {"snapshot_id": snapshot_id, "fetched_at": AS_OF}
        return {
            **metadata,
            "feed": feed,
            "ok": ok,
            "payload": json.dumps(payload),
            **keys,
        }

    forecast = {"daily": {"summary": "Fetched", "data": [{"time": 1_710_028_800}]}}
    calendar_items = [
        {"id": "same"},
        {"id": "renamed", "summary": "New"},
        {"id": "added"},
    ]
    data_dir = write_tables(
        tmp_path,
        calendars=[
            (1, "same", None, 0),
            (1, "renamed", None, 1),
            (1, "dropped", "Old", 2),
            (2, "emptied", "Old", 0),
            (3, "unanswered", "Old", 0),
        ],
        forecasts=[(7, date(2024, 3, 10), AS_OF, "Stored")] * 2,
        completions=[(1, 1, None, None, "Stored", None, AS_OF)] * 2,
        feed_snapshots=[
            make_snapshot(1, "calendars", {"items": calendar_items}, user_id=1),
            make_snapshot(2, "calendars", {}, user_id=2),
            make_snapshot(3, "calendars", {}, ok=False, user_id=3),
            make_snapshot(4, "forecast", forecast, location_id=7, tz="UTC"),
            make_snapshot(5, "forecast", forecast, location_id=8, tz="UTC"),
            make_snapshot(
                6, "completions", {"items": [{"id": 1}, {"id": 2}]}, user_id=1
            ),
        ],
    )
    assert collect_sorted_rows(store.sync_stored_tables(spark, data_dir, data_dir)) == [
        ("calendars", 1, 3, 1, 1, 1),
        ("calendars", 2, 0, 0, 0, 1),
        ("calendars", 3, 1, 0, 0, 0),
        ("completions", 1, 2, 1, 0, 0),
        ("forecasts", 7, 1, 0, 0, 0),
        ("forecasts", 8, 1, 1, 0, 0),
    ]
    forecasts_df = Tables(spark, data_dir).forecasts
    assert collect_sorted_rows(forecasts_df, "location_id", "week_summary") == [
        (7, "Stored"),
        (8, "Fetched"),
    ]
    quarantined_df = open_table(spark, f"{data_dir}/set_aside").read()
    assert collect_sorted_rows(quarantined_df, "snapshot_id", "reason") == [
        (3, "fetch_failed")
    ]


def test_load_reuses_table_created_by_standalone_job(
    spark, empty_dir, awkward_dir, tmp_path
):
    completions_dir = f"{tmp_path}/completions"
    sync.merge_completions(spark, empty_dir, completions_dir)
    store.sync_stored_tables(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(
        open_table(spark, completions_dir).read().select("origin").distinct()
    ) == [("feed",)]
