"""Test crash recovery and idempotency of the batch jobs."""

import json
from datetime import date, datetime, timedelta

import pytest

from dawnpost.jobs import archive, ingest, outbox, sync
from dawnpost.plans.defaults import AS_OF, LOCAL_MORNING
from dawnpost.sources.feeds import current_responses
from dawnpost.sources.outputs import open_table
from dawnpost.sources.tables import Tables
from tests.support import (
    ONE_USER,
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    staged_frames,
    stopping_at,
    write_tables,
)

FIRST, LAST = date(2024, 3, 9), date(2024, 3, 11)


def test_daily_run_overwrites_only_its_own_messages(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path)
    outbox_tables = outbox.Outbox(spark, output_dir)
    agendas_df = outbox.daily_agenda(spark, AS_OF, awkward_dir, output_dir)
    agenda_dirs = outbox_tables.messages.folders()

    with stopping_at("messages"), pytest.raises(SimulatedCrash):
        outbox.daily_journal(spark, AS_OF, awkward_dir, output_dir)
    assert outbox_tables.messages.folders() == agenda_dirs

    outbox.daily_journal(spark, AS_OF, awkward_dir, output_dir)
    counts = dict(outbox_tables.messages.read().groupBy("kind").count().collect())
    assert counts == {"agenda": agendas_df.count(), "journal": agendas_df.count()}
    assert outbox_tables.messages.folders()[:1] == agenda_dirs

    rejected_df = outbox_tables.set_aside["journal"].read()
    assert (
        rejected_df.count() == rejected_df.select("snapshot_id").distinct().count() > 0
    )
    assert rejected_df.where("reason IS NULL OR feed = 'forecast'").isEmpty()


def test_daily_run_skips_superseded_snapshots_and_records_rejects_once(spark, tmp_path):
    def make_snapshot(snapshot_id, feed, payload, **keys):
        metadata = {
            "snapshot_id": snapshot_id,
            "fetched_at": AS_OF - timedelta(days=snapshot_id % 100),
        }
        return {
            **metadata,
            "feed": feed,
            "ok": True,
            "payload": json.dumps(payload),
            **keys,
        }

    def make_forecast(days_ago):
        return {
            "daily": {
                "data": [{"time": 1_710_028_800 - 86_400 * days_ago, "summary": "Dry"}]
            }
        }

    snapshots = [make_snapshot(999, "tasks", "not a list", user_id=1)]
    for n in range(50):
        task = {"id": 1, "content": f"version {n}", "due_date": "2024-03-10"}
        snapshots.append(make_snapshot(n, "tasks", [task], user_id=1))
        snapshots.append(
            make_snapshot(
                100 + n, "forecast", make_forecast(n), location_id=1, tz="UTC"
            )
        )
    data_dir = write_tables(tmp_path / "data", feed_snapshots=snapshots, **ONE_USER)

    time_range = AS_OF, AS_OF
    with staged_frames() as staged_dfs:
        current_responses(
            Tables(spark, data_dir).feed_snapshots, ["tasks", "forecast"], time_range
        )
    assert [collect_sorted_rows(df, "snapshot_id") for df in staged_dfs] == [
        [(0,), (100,), (101,), (999,)]
    ]

    output_dir = str(tmp_path / "outbox")
    for as_of in (AS_OF, AS_OF + timedelta(hours=1)):
        [agenda] = outbox.daily_agenda(spark, as_of, data_dir, output_dir).collect()
        assert "version 0" in agenda.html and "Dry" in agenda.html
    rejected_df = outbox.Outbox(spark, output_dir).set_aside["agenda"].read()
    assert collect_sorted_rows(rejected_df, "snapshot_id", "reason") == [
        (999, "wrong_shape")
    ]


def test_publish_rejects_unknown_kinds(spark, empty_dir, tmp_path):
    with pytest.raises(ValueError, match="kinds"):
        outbox.publish(spark, AS_OF, empty_dir, str(tmp_path), ["newsletter"])


def test_rescheduling_overwrites_only_partitions_for_that_date(spark, tmp_path):
    def write_user_tables(zone):
        locations = [(1, "Home", 1, None, None, zone)]
        return write_tables(
            tmp_path / zone, users=[(1, None, None, "Home")], locations=locations
        )

    output_dir = str(tmp_path / "schedule")
    for day, zone in [(FIRST, "UTC"), (LAST, "UTC"), (LAST, "Japan")]:
        outbox.schedule_agendas(
            spark, day, LOCAL_MORNING, write_user_tables(zone), output_dir
        )
    assert open_table(spark, output_dir).partitions() == [
        ("2024-03-09", "20240309T053000Z"),
        ("2024-03-11", "20240310T203000Z"),
    ]


def test_resumed_backfill_builds_only_remaining_days(spark, awkward_dir, tmp_path):
    expected_df = archive.backfill(
        spark, FIRST, LAST, awkward_dir, str(tmp_path / "at_once")
    )

    output_dir = str(tmp_path / "stopped")
    table = archive.open_archive(spark, output_dir)
    with stopping_at("stopped", after=1), pytest.raises(SimulatedCrash):
        archive.backfill(spark, FIRST, LAST, awkward_dir, output_dir, days_per_step=1)
    [committed_dir] = table.folders()

    resumed_df = archive.backfill(spark, FIRST, LAST, awkward_dir, output_dir)
    assert_same_rows(resumed_df.collect(), expected_df.collect())
    archive.backfill(spark, FIRST, LAST, awkward_dir, output_dir)
    assert table.folders()[0] == committed_dir and len(table.folders()) == 3


def test_reissue_replaces_only_stale_journals(spark, tmp_path):
    noon = datetime(2024, 3, 9, 12)
    midnight = datetime(2024, 3, 10)
    user_tables = {
        "users": [(user, None, None, "Home") for user in (1, 2)],
        "locations": [(user, "Home", 1, None, None, "UTC") for user in (1, 2)],
    }
    initial_rows = [(user, noon, "edit", 60, noon) for user in (1, 2)]
    later_rows = [
        (1, noon, "mail", 90, midnight),
        (2, noon, "edit", 60, midnight),
        (2, noon, "mail", 90, midnight - timedelta(microseconds=1)),
    ]
    initial_dir = write_tables(
        tmp_path / "then", activity_log=initial_rows, **user_tables
    )
    updated_dir = write_tables(
        tmp_path / "now", activity_log=initial_rows + later_rows, **user_tables
    )
    output_dir = str(tmp_path / "archive")
    table = archive.open_archive(spark, output_dir)

    archive.backfill(spark, FIRST, FIRST, initial_dir, output_dir)
    reissued = archive.reissue(spark, updated_dir, output_dir).collect()
    assert reissued == [(1, FIRST, 0, 1, midnight, 0, 0, 2, 150)]
    assert collect_sorted_rows(table.read(), "user_id", "shown_seconds") == [
        (1, 150),
        (2, 60),
    ]

    dirs_before = table.folders()
    assert archive.reissue(spark, updated_dir, output_dir).collect() == reissued
    assert (
        archive.reissue(spark, updated_dir, output_dir, first=FIRST).collect()
        == reissued
    )
    assert (
        archive.reissue(spark, updated_dir, output_dir, first=midnight.date()).collect()
        == []
    )
    assert table.folders() == dirs_before


@pytest.mark.parametrize(
    "job",
    [
        sync.refresh_projects,
        sync.refresh_task_labels,
        sync.merge_completions,
        sync.record_project_history,
        ingest.update_cache,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    expected = job(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)).collect(), expected)


@pytest.mark.parametrize("job", [ingest.update_cache, sync.record_project_history])
def test_retains_stored_rows_after_raw_snapshots_are_removed(
    spark, awkward_dir, empty_dir, tmp_path, job
):
    expected = job(spark, awkward_dir, str(tmp_path)).collect()
    assert_same_rows(job(spark, empty_dir, str(tmp_path)).collect(), expected)


def test_event_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = sync.upsert_calendar_events(spark, awkward_dir, str(tmp_path))
    second_df = sync.upsert_calendar_events(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(second_df.select("outcome").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]
    target_df = open_table(spark, str(tmp_path)).read().drop("bucket")
    assert_same_rows(target_df.collect(), first_df.drop("outcome").collect())


def test_event_upsert_rewrites_only_affected_user_bucket(spark, tmp_path):
    events = [(user, "c", "e", "Stored") for user in range(50)]
    snapshot = (
        1,
        "events",
        7,
        None,
        None,
        "c",
        None,
        AS_OF,
        True,
        '{"items": [{"id": "new"}]}',
    )
    output_dir = str(tmp_path / "copy")
    sync.upsert_calendar_events(
        spark, write_tables(tmp_path / "a", calendar_events=events), output_dir
    )
    table = open_table(spark, output_dir)
    dirs_before = table.folders()
    sync.upsert_calendar_events(
        spark, write_tables(tmp_path / "b", feed_snapshots=[snapshot]), output_dir
    )
    assert (
        len(set(dirs_before) - set(table.folders())) == 1 and table.read().count() == 51
    )


def test_sync_deletes_closed_tasks_from_target(spark, awkward_dir, tmp_path):
    first_df = sync.sync_open_tasks(spark, awkward_dir, str(tmp_path))
    second_df = sync.sync_open_tasks(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(second_df.select("outcome").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]
    open_tasks = collect_sorted_rows(
        first_df.where("outcome != 'closed'"), "user_id", "task_id", "content"
    )
    target_df = open_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(target_df, "user_id", "task_id", "content") == open_tasks
    assert len(open_tasks) < first_df.count()


def test_loaded_and_refreshed_tables_replace_input_tables(
    spark, awkward_dir, awkward_rows, tmp_path
):
    data_dir = write_tables(tmp_path / "data", **awkward_rows)
    table_by_feed = {
        "forecast": "forecasts",
        "calendars": "calendars",
        "events": "calendar_events",
        "tasks": "tasks",
        "completions": "completions",
    }
    for feed, name in table_by_feed.items():
        ingest.load_feed(spark, feed, data_dir, f"{data_dir}/{name}")
    sync.refresh_projects(spark, data_dir, f"{data_dir}/projects")
    sync.refresh_task_labels(spark, data_dir, f"{data_dir}/task_labels")
    Tables(spark, data_dir).check(*table_by_feed.values())

    actual_df = outbox.publish(
        spark, AS_OF, data_dir, str(tmp_path / "in_steps"), ["agenda"]
    )
    expected_df = outbox.daily_agenda(
        spark, AS_OF, awkward_dir, str(tmp_path / "at_once")
    )
    assert collect_sorted_rows(actual_df, "user_id", "html") == collect_sorted_rows(
        expected_df, "user_id", "html"
    )


def test_each_landing_line_is_routed_to_exactly_one_table(spark, awkward_dir, tmp_path):
    snapshots_df = Tables(spark, awkward_dir).feed_snapshots
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "intake")
    ingest.write_to_landing(snapshots_df, str(landing_dir))
    # Synthetic corrupt records: one truncated line and one without a snapshot ID.
    (landing_dir / "damaged.json").write_text(
        '{"snapshot_id": 1, "fe\n{"feed":"labels"}\n'
    )

    for _ in range(2):
        quarantined_df = ingest.quarantine(spark, str(landing_dir), output_dir)
    accepted_df = open_table(spark, f"{output_dir}/accepted").read()
    combined_df = accepted_df.select(*snapshots_df.columns).union(
        quarantined_df.select(*snapshots_df.columns)
    )
    assert_same_rows(combined_df.collect(), snapshots_df.distinct().collect())
    corrupt_df = open_table(spark, f"{output_dir}/damaged_lines").read()
    assert collect_sorted_rows(corrupt_df) == [
        ('{"feed":"labels"}',),
        ('{"snapshot_id": 1, "fe',),
    ]


def test_25_mb_payload_is_accepted_unchanged(spark, tmp_path):
    tasks = [{"id": n, "content": "é🎉" + "x" * 5_000} for n in range(5_000)]
    payload = json.dumps(tasks, ensure_ascii=False)
    snapshot = (1, "tasks", 1, None, None, None, None, AS_OF, True, payload)
    tables = Tables(spark, write_tables(tmp_path / "data", feed_snapshots=[snapshot]))
    ingest.write_to_landing(tables.feed_snapshots, str(tmp_path / "landing"))
    ingest.quarantine(spark, str(tmp_path / "landing"), str(tmp_path / "intake"))
    [accepted] = open_table(spark, str(tmp_path / "intake/accepted")).read().collect()
    assert hash(accepted.payload) == hash(payload)
