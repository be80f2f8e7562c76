"""Test that the new store excludes all closed-account data and retains other users' data."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dawnpost.cli import main
from dawnpost.jobs import outbox, sync
from dawnpost.jobs.erasure import erase_accounts
from dawnpost.plans.defaults import AS_OF
from dawnpost.sources.schemas import TABLE_SCHEMAS
from dawnpost.sources.tables import Tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    stopping_at,
    write_tables,
)

CLOSED_USER_IDS = [1, 2, 5]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_reports_erased_and_retained_row_counts(spark, tmp_path):
    def make_snapshot(snapshot_id, user_id, area):
        return snapshot_id, "any", user_id, area, None, None, None, AS_OF, True

    data_dir = write_tables(
        tmp_path / "data",
        users=[(1,), (2,)],
        locations=[(1, "Own", 10), (1, "Shared", 2), (9, "Of an unknown user", 2)],
        forecasts=[(area, date(2024, 3, 10), AS_OF) for area in (10, 10, 2, 1)],
        calendar_events=[(1, "a", "meeting"), (2, "b", "meeting"), (2, "b", "meeting")],
        feed_snapshots=[
            make_snapshot(1, 2, 10),
            make_snapshot(2, None, 10),
            make_snapshot(3, None, None),
        ],
    )
    assert collect_sorted_rows(
        erase_accounts(spark, [1, 1, 77], data_dir, str(tmp_path / "store"))
    ) == [
        ("calendar_events", "user", 1, 1, 0),
        ("calendar_events", "user", 2, 0, 2),
        ("feed_snapshots", "area", 10, 1, 0),
        ("feed_snapshots", "nobody", None, 1, 0),
        ("feed_snapshots", "user", 2, 0, 1),
        ("forecasts", "area", 1, 0, 1),
        ("forecasts", "area", 2, 0, 1),
        ("forecasts", "area", 10, 2, 0),
        ("locations", "user", 1, 2, 0),
        ("locations", "user", 9, 0, 1),
        ("users", "user", 1, 1, 0),
        ("users", "user", 2, 0, 1),
    ]


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    """Return a store whose erasure job crashed once and was then rerun from the CLI."""
    store_dir = str(tmp_path_factory.mktemp("store"))
    input_mtimes = get_file_mtimes(awkward_dir)
    with stopping_at("tasks"), pytest.raises(SimulatedCrash):
        erase_accounts(spark, CLOSED_USER_IDS, awkward_dir, store_dir)
    folder_args = ["--input-folder", awkward_dir, "--store-folder", store_dir]
    main(["erase", "--user-ids", *map(str, CLOSED_USER_IDS), *folder_args])
    assert get_file_mtimes(awkward_dir) == input_mtimes
    return store_dir


def test_files_contain_no_erased_rows_and_rerun_is_noop(spark, awkward_dir, store):
    mtimes = get_file_mtimes(store)
    for path in (path for path in mtimes if path.suffix == ".parquet"):
        assert set(CLOSED_USER_IDS).isdisjoint(
            pq.read_table(path).to_pydict().get("user_id", [])
        )

    report = erase_accounts(spark, CLOSED_USER_IDS[::-1], awkward_dir, store)
    assert get_file_mtimes(store) == mtimes
    before = Tables(spark, awkward_dir)
    after = Tables(spark, store)
    after.check(*TABLE_SCHEMAS)
    for name, n_erased, n_kept in (
        report.groupBy("table_name").sum("n_erased", "n_kept").collect()
    ):
        assert (
            getattr(before, name).count() - n_erased
            == getattr(after, name).count()
            == n_kept
        )


def test_messages_for_remaining_users_are_unchanged(
    spark, awkward_dir, store, tmp_path
):
    before = outbox.publish(spark, AS_OF, awkward_dir, str(tmp_path / "before"))
    after = outbox.publish(spark, AS_OF, store, str(tmp_path / "after"))
    columns = ["user_id", "kind", "html"]
    expected = [
        row
        for row in collect_sorted_rows(before, *columns)
        if row[0] not in CLOSED_USER_IDS
    ]
    assert (
        collect_sorted_rows(after, *columns) == expected
        and 0 < len(expected) < before.count()
    )


def test_rejects_target_store_that_could_retain_erased_rows(spark, awkward_dir, store):
    for target_dir in (store, awkward_dir):
        mtimes = get_file_mtimes(target_dir)
        with pytest.raises(ValueError, match="name a new store"):
            erase_accounts(spark, [3], awkward_dir, target_dir)
        assert get_file_mtimes(target_dir) == mtimes


def test_upsert_succeeds_after_erasure(spark, tmp_path):
    events = [(user_id, "c", "e", "Stored", None, None) for user_id in range(4)]
    store_dir = str(tmp_path / "store")
    erase_accounts(
        spark, [0], write_tables(tmp_path / "data", calendar_events=events), store_dir
    )
    sync.upsert_calendar_events(spark, store_dir, f"{store_dir}/calendar_events")
    assert_same_rows(Tables(spark, store_dir).calendar_events.collect(), events[1:])
