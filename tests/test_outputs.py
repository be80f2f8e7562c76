from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dawnpost import scratch
from dawnpost.sources.folders import HadoopDirectory
from dawnpost.sources.outputs import ConcurrentWriteError, OutputTable, open_table
from dawnpost.sources.tables import SchemaMismatchError, Tables
from dawnpost.sources.upserts import upsert_aggregates, upsert
from tests.support import (
    SimulatedCrash,
    get_query_plan,
    collect_sorted_rows,
    stopping_at,
)

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "day date, key string, value long"
    )


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path, rows):
    table = OutputTable(spark, str(tmp_path / "a folder"), ["day"])
    table.replace(rows((MONDAY, "a", 1), (TUESDAY, "a", 2)))
    snapshot_df = table.read()
    table.replace(rows((TUESDAY, "b", 3)), [(TUESDAY,)])
    assert collect_sorted_rows(table.read()) == [(MONDAY, "a", 1), (TUESDAY, "b", 3)]
    table.replace(rows(), [(MONDAY,)])
    assert collect_sorted_rows(table.read()) == [(TUESDAY, "b", 3)]
    assert collect_sorted_rows(snapshot_df) == [(MONDAY, "a", 1), (TUESDAY, "a", 2)]
    assert len(table.unused_folders()) == 2


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = OutputTable(spark, str(tmp_path))
    table.replace(rows((MONDAY, "a", 1)), step=1)
    with stopping_at(""), pytest.raises(SimulatedCrash):
        table.replace(rows((MONDAY, "b", 2)), step=2)
    assert collect_sorted_rows(table.read()) == [(MONDAY, "a", 1)]
    assert table.progress() == {"step": 1}


def test_concurrent_writes_both_commit_only_for_disjoint_partitions(
    spark, tmp_path, rows
):
    class RacingOutputTable(OutputTable):
        """Simulate a concurrent overwrite of Monday's partition between write and commit."""

        def _written(self, write):
            OutputTable(spark, self.path, ["day"]).replace(
                rows((MONDAY, "fast", 1)), [(MONDAY,)]
            )
            return super()._written(write)

    table = RacingOutputTable(spark, str(tmp_path), ["day"])
    table.replace(rows((TUESDAY, "slow", 2)), [(TUESDAY,)])
    with pytest.raises(ConcurrentWriteError):
        table.replace(rows((MONDAY, "slow", 3)), [(MONDAY,)])
    with pytest.raises(ConcurrentWriteError):
        table.append_new(rows((MONDAY, "slow", 4)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, "fast", 1),
        (TUESDAY, "slow", 2),
    ]


def test_commit_marker_is_never_overwritten(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.create("1.json", "first")
    with pytest.raises(FileExistsError):
        directory.create("1.json", "second")
    assert directory.read_last("*.json") == "first"


def test_append_new_inserts_only_new_keys(spark, tmp_path, rows):
    table = OutputTable(spark, str(tmp_path), ["day"])
    table.append_new(rows((MONDAY, "a", 1), (MONDAY, "a", 1)), ["key"])
    table.append_new(rows((MONDAY, "a", 9), (TUESDAY, "b", 2)), ["key"])
    assert collect_sorted_rows(table.read()) == [(MONDAY, "a", 1), (TUESDAY, "b", 2)]


def test_upsert_replaces_and_deletes_keys(spark, tmp_path, rows):
    table = OutputTable(spark, str(tmp_path), ["day"])
    initial_df = rows(
        (MONDAY, "a", 1), (MONDAY, "a", 2), (MONDAY, None, 3), (TUESDAY, "a", 4)
    )
    upsert(table, initial_df, ["key"])
    upsert(
        table,
        rows((MONDAY, None, 5), (MONDAY, "b", 6)),
        ["key"],
        rows((MONDAY, "b", 0)),
    )
    assert collect_sorted_rows(table.read(), "value") == [(1,), (2,), (4,), (5,), (6,)]

    upsert(table, rows(), ["key"], removing=rows((MONDAY, "a", 0)))
    upsert_aggregates(
        table, rows((MONDAY, None, 10)), ["key"], [F.sum("value").alias("value")]
    )
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, None, 15),
        (MONDAY, "b", 6),
        (TUESDAY, "a", 4),
    ]
    upsert(table, rows(), ["key"], removing=rows((TUESDAY, "a", 0)))
    assert table.partitions() == [(str(MONDAY),)]


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(
    spark, tmp_path, rows
):
    table = OutputTable(spark, str(tmp_path), ["day"])
    upsert(table, rows((MONDAY, "a", 1), (MONDAY, "b", 2), (TUESDAY, "a", 3)), ["key"])
    original_rows = collect_sorted_rows(table.read())
    tuesday_dirs = table.folders([(TUESDAY,)])
    upsert_args = rows((MONDAY, "a", 9)), ["key"], rows((MONDAY, "b", 0))
    with stopping_at(""), pytest.raises(SimulatedCrash):
        upsert(table, *upsert_args)
    assert collect_sorted_rows(table.read()) == original_rows

    upsert(table, *upsert_args)
    [monday_dir] = table.folders([(MONDAY,)])
    assert pq.read_table(tmp_path / monday_dir).to_pylist() == [
        {"key": "a", "value": 9}
    ]
    assert table.folders(
        [(TUESDAY,)]
    ) == tuesday_dirs and "Exchange" not in get_query_plan(table.read())


def test_table_persists_and_enforces_partition_layout(spark, tmp_path, rows):
    OutputTable(spark, str(tmp_path), ["day"]).replace(rows((MONDAY, "a", 1)))
    upsert(open_table(spark, str(tmp_path)), rows((MONDAY, "a", 2)), ["key"])
    assert collect_sorted_rows(open_table(spark, str(tmp_path)).read()) == [
        (MONDAY, "a", 2)
    ]
    with pytest.raises(ValueError, match="laid out"):
        OutputTable(spark, str(tmp_path), ["key"]).append(rows((MONDAY, "a", 3)))


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    invalid_df = spark.createDataFrame(
        [], "user_id int, name string, location string, extra date"
    )
    invalid_df.write.parquet(str(tmp_path / "users.parquet"))
    with pytest.raises(SchemaMismatchError) as exc_info:
        Tables(spark, str(tmp_path)).check("users", "tasks")
    assert str(exc_info.value).split("; ") == [
        "users.user_id should be bigint but is int",
        "users.email should be string but is missing",
        "tasks cannot be read (PATH_NOT_FOUND)",
    ]


def test_scratch_scope_cleans_up_only_its_own_staged_data(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.scope(spark):
        scoped_file = Path(urlparse(scratch.stage(outer_df).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.parent.exists()
    assert outer_df.count() == 3


def test_release_requires_original_staged_dataframe(spark):
    staged_df = scratch.stage(spark.range(3))
    staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        scratch.release(spark.read.parquet(str(staging_dir)))
    assert staging_dir.exists()
    scratch.release(staged_df)
    assert not staging_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
