"""Test raw feed snapshot compaction and the refetch queue."""

import json
from datetime import timedelta

import pytest

from dawnpost.jobs import ingest
from dawnpost.plans.defaults import AS_OF
from dawnpost.sources.snapshots import latest_good_snapshot
from dawnpost.sources.tables import Tables
from tests.support import (
    ONE_USER,
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)


def hours_ago(hours):
    return AS_OF - timedelta(hours=hours)


def fetched(snapshot_id, age_hours, feed, payload, ok=True, **extra_fields):
    metadata = {"snapshot_id": snapshot_id, "fetched_at": hours_ago(age_hours)}
    return {
        **metadata,
        "feed": feed,
        "ok": ok,
        "payload": json.dumps(payload),
        **extra_fields,
    }


def test_compaction_assigns_each_retention_reason(spark, tmp_path):
    def make_forecast(snapshot_id, age_hours, day):
        payload = {"daily": {"data": [{"time": 86_400 * day}]}}
        return fetched(
            snapshot_id, age_hours, "forecast", payload, location_id=1, tz="UTC"
        )

    def make_completion_page(snapshot_id, age_hours, *ids):
        return fetched(
            snapshot_id,
            age_hours,
            "completions",
            {"items": [{"id": i} for i in ids]},
            user_id=1,
        )

    expected = [
        (fetched(1, 3, "tasks", [], ok=False, user_id=1), "archived"),
        (fetched(2, 2, "tasks", [], user_id=1), "archived"),
        (fetched(3, 2, "tasks", [], user_id=1), "latest"),
        (fetched(4, 1, "tasks", {}, user_id=1), "last_failure"),
        (fetched(5, 1, "misspelt", []), "last_failure"),
        (make_forecast(6, 3, day=1), "archived"),
        (make_forecast(7, 2, day=1), "forecast_day"),
        (make_forecast(8, 1, day=2), "latest"),
        (make_completion_page(9, 5, 1), "completion_page"),
        (make_completion_page(10, 4, 1, None), "archived"),
        (make_completion_page(11, 3, 1), "completion_page"),
        (make_completion_page(12, 2, 2), "latest"),
    ]
    data_dir = write_tables(tmp_path, feed_snapshots=[row for row, _ in expected] * 2)
    actual = collect_sorted_rows(
        ingest.compact_snapshots(spark, data_dir, data_dir), "snapshot_id", "outcome"
    )
    assert actual == [(row["snapshot_id"], outcome) for row, outcome in expected]


def test_compaction_preserves_scan_results(spark, awkward_dir, tmp_path):
    ingest.compact_snapshots(spark, awkward_dir, str(tmp_path))
    original_df, compacted_df = (
        Tables(spark, path).feed_snapshots for path in (awkward_dir, str(tmp_path))
    )
    assert compacted_df.count() < original_df.distinct().count()
    for scan in (latest_good_snapshot, *ingest.FEED_SCANNERS.values()):
        assert sorted(map(repr, scan(compacted_df).collect())) == sorted(
            map(repr, scan(original_df).collect())
        )


def test_incremental_compaction_is_crash_safe_and_idempotent(
    spark, awkward_dir, awkward_rows, tmp_path
):
    single_run_df = ingest.compact_snapshots(
        spark, awkward_dir, str(tmp_path / "at_once")
    )
    input_df = Tables(spark, awkward_dir).feed_snapshots
    assert_same_rows(
        single_run_df.drop("outcome").collect(), input_df.distinct().collect()
    )

    snapshots = awkward_rows["feed_snapshots"]
    data_dir = write_tables(tmp_path / "batches", feed_snapshots=snapshots[::2])
    ingest.compact_snapshots(spark, data_dir, data_dir)
    write_tables(tmp_path / "batches", feed_snapshots=snapshots[1::2])
    with stopping_at("feed_snapshots"), pytest.raises(SimulatedCrash):
        ingest.compact_snapshots(spark, data_dir, data_dir)
    for _ in range(2):
        incremental_df = ingest.compact_snapshots(spark, data_dir, data_dir)
        assert_same_rows(incremental_df.collect(), single_run_df.collect())


def test_compaction_skips_already_archived_snapshots(spark, tmp_path, monkeypatch):
    needed_snapshots = ingest.needed_snapshots
    evaluated_ids = []

    def spy_needed_snapshots(snapshots):
        evaluated_ids.append(
            [
                snapshot_id
                for (snapshot_id,) in collect_sorted_rows(snapshots, "snapshot_id")
            ]
        )
        return needed_snapshots(snapshots)

    monkeypatch.setattr(ingest, "needed_snapshots", spy_needed_snapshots)
    for snapshot_ids in ([1, 2, 4], [1, 2, 3, 4, 5]):
        snapshots = [fetched(n, 9 - n, "tasks", [], user_id=1) for n in snapshot_ids]
        data_dir = write_tables(tmp_path, feed_snapshots=snapshots)
        outcomes = collect_sorted_rows(
            ingest.compact_snapshots(spark, data_dir, data_dir), "outcome"
        )
    assert evaluated_ids == [[1, 2, 4], [3, 4, 5]] and outcomes == [
        *[("archived",)] * 4,
        ("latest",),
    ]


def test_refetch_queue_assigns_each_reason(spark, tmp_path):
    user_tables = {
        "users": [(user, None, None, "Home") for user in (1, 2, 3)],
        "locations": [
            (1, "Home", 1, 0, 0, "UTC"),
            (2, "Home", 1, 0, 0, "UTC"),
            (3, "Home", 1),
        ],
    }
    snapshots = [
        fetched(
            1,
            1,
            "calendars",
            {"items": [{"id": "moved", "summary": "Main"}]},
            user_id=1,
        ),
        fetched(2, 1, "events", {}, user_id=1, calendar_id="c"),
        fetched(3, 1, "projects", {}, user_id=1),
        fetched(4, 2, "labels", [], user_id=1),
        fetched(5, -1, "labels", [], ok=False, user_id=1, location_id=9),
        fetched(6, 23.999, "tasks", [], user_id=1),
        fetched(7, 24, "forecast", {}, location_id=1, user_id=2),
    ]
    data_dir = write_tables(
        tmp_path / "data", feed_snapshots=snapshots, **ONE_USER | user_tables
    )
    queue_dir = str(tmp_path / "queue")
    queue = collect_sorted_rows(
        ingest.queue_refetches(spark, AS_OF, data_dir, queue_dir)
    )
    assert queue == [
        ("calendars", 2, None, None, "never_fetched", None, 1),
        ("events", 1, None, "moved", "never_fetched", None, 1),
        ("forecast", None, 1, None, "stale", hours_ago(24), 2),
        ("labels", 1, None, None, "last_fetch_failed", hours_ago(2), 1),
        ("labels", 2, None, None, "never_fetched", None, 1),
        ("projects", 1, None, None, "never_usable", None, 1),
        ("projects", 2, None, None, "never_fetched", None, 1),
        ("tasks", 2, None, None, "never_fetched", None, 1),
    ]
    longer_ttl_queue_df = ingest.queue_refetches(
        spark, AS_OF, data_dir, queue_dir, stale_hours=25
    )
    assert collect_sorted_rows(longer_ttl_queue_df) == [
        request for request in queue if "stale" not in request
    ]
