"""Streaming results must not depend on arrival order, batch size or restarts."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from dawnpost.jobs.follow import follow
from dawnpost.operators.activity import SPAN_COLUMNS
from dawnpost.plans.defaults import AS_OF
from dawnpost.plans.definitions import build_definition_sql
from dawnpost.sources.outputs import open_table
from dawnpost.sources.upserts import BUCKETS_CONFIG_KEY, HashPartitionedTable
from dawnpost.streaming import arrivals
from dawnpost.streaming.live import DeduplicationStore
from dawnpost.streaming.records import ActivitySessions
from tests.support import (
    create_arrow_table,
    assert_results_equal,
    connect_duckdb,
    collect_sorted_rows,
    settings,
    stopping_at,
)

# Maps each streaming table to the last output table it writes in a micro-batch.
RESULT_TABLES = {
    "snapshot_cache": "cache",
    "agenda_timeline": "timeline",
    "weather_alerts": "notifications",
    "event_changes": "changes",
    "activity_totals": "totals",
    "activity_sessions": "sessions",
    "completed_tasks": "lists",
    "completion_effort": "effort",
}


def write_stream_batch(source_dir, table_name, rows):
    table_dir = source_dir / table_name
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", RESULT_TABLES)
def test_out_of_order_stream_recovers_from_mid_batch_crash(
    spark, awkward_dir, awkward_rows, tmp_path, name
):
    def write_input_slice(start_fraction, end_fraction):
        for table_name in ("feed_snapshots", "completions", "activity_log"):
            rows = awkward_rows[table_name]
            batch_rows = rows[
                int(start_fraction * len(rows)) : int(end_fraction * len(rows))
            ]
            write_stream_batch(tmp_path / "arrivals", table_name, batch_rows)

    def run_stream():
        paths = awkward_dir, str(tmp_path / "arrivals"), str(tmp_path / "live")
        return follow(spark, name, *paths, as_of=AS_OF, files_per_batch=1)

    write_input_slice(0, 0.6)
    write_input_slice(0.5, 0.95)
    with stopping_at(f"live/{RESULT_TABLES[name]}", after=1), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    write_input_slice(0.95, 1)
    assert_results_equal(
        run_stream(),
        connect_duckdb(awkward_dir).sql(build_definition_sql(f"stream_{name}")),
    )


def test_late_span_merges_sessions_only_within_allowed_lateness(spark, tmp_path):
    def make_span(minute, delay):
        start = datetime(2024, 3, 9, 23, 50) + timedelta(minutes=minute)
        return 1, start, "edit", 60, start + delay

    def process_spans(*rows):
        write_stream_batch(tmp_path, "activity_log", rows)
        stream_df = arrivals.follow(
            spark, "activity_log", str(tmp_path / "activity_log")
        )
        return [
            count
            for _, count in collect_sorted_rows(
                sessions_table.catch_up(stream_df), "start_utc", "n_spans"
            )
        ]

    sessions_table = ActivitySessions(spark, str(tmp_path / "live"))
    no_delay = timedelta(0)
    max_delay = timedelta(days=1)
    excessive_delay = timedelta(days=1, seconds=1)
    assert process_spans(
        make_span(0, no_delay), make_span(12, no_delay), make_span(24, no_delay)
    ) == [1, 1, 1]
    assert process_spans(
        make_span(6, max_delay),
        make_span(18, excessive_delay),
        make_span(24, excessive_delay),
    ) == [3, 1]
    late_spans_table = open_table(spark, str(tmp_path / "live/late_spans"))
    assert collect_sorted_rows(late_spans_table.read(), *SPAN_COLUMNS) == [
        make_span(18, excessive_delay)[:4]
    ]
    assert process_spans(make_span(18, no_delay)) == [5]
    assert late_spans_table.read().collect() == []


def test_timeline_refreshes_when_restarted_for_the_next_day(
    spark, awkward_dir, awkward_rows, tmp_path
):
    def run_stream(as_of):
        paths = awkward_dir, str(tmp_path / "arrivals"), str(tmp_path / "live")
        return follow(spark, "agenda_timeline", *paths, as_of=as_of)

    write_stream_batch(
        tmp_path / "arrivals", "feed_snapshots", awkward_rows["feed_snapshots"]
    )
    previous_day_df = run_stream(AS_OF - timedelta(days=1))
    current_day_df = run_stream(AS_OF)
    assert collect_sorted_rows(previous_day_df) != collect_sorted_rows(current_day_df)
    assert_results_equal(
        current_day_df,
        connect_duckdb(awkward_dir).sql(build_definition_sql("stream_agenda_timeline")),
    )


def test_single_user_batch_reads_and_writes_one_bucket(spark, tmp_path):
    def open_bucketed_table():
        return HashPartitionedTable(spark, str(tmp_path), ["user_id"], "user_id")

    initial_df = spark.range(100).select(
        col("id").alias("user_id"), lit(0).alias("value")
    )
    open_bucketed_table().upsert(initial_df)
    initial_dirs = open_bucketed_table().folders()
    updates_df = initial_df.where("user_id = 7").withColumn("value", lit(1))
    with settings(spark, {BUCKETS_CONFIG_KEY: "3"}):
        combined_df = open_bucketed_table().with_current(updates_df, keys=updates_df)
        open_bucketed_table().upsert(updates_df)
    assert (
        collect_sorted_rows(combined_df) == [(7, 0), (7, 1)]
        and len(combined_df.inputFiles()) == 1
    )
    assert len(open_bucketed_table().folders()) == len(initial_dirs) == 8
    assert (
        len(set(initial_dirs) - set(open_bucketed_table().folders())) == 1
        and open_bucketed_table().read().count() == 100
    )
    assert collect_sorted_rows(
        open_bucketed_table().read().where("user_id = 7"), "value"
    ) == [(1,)]


def test_deduplication_store_preserves_records_when_compacting_a_date_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dawnpost.streaming.live._MAX_APPENDS", 2)
    dedup_store = DeduplicationStore(spark, str(tmp_path), ["n"], "at")
    for batch_id in range(3):
        batch_df = spark.createDataFrame(
            [(0, AS_OF), (batch_id, AS_OF)], "n long, at timestamp_ntz"
        )
        new_df, dates = dedup_store.admit(batch_df, batch_id)
        assert collect_sorted_rows(new_df, "n") == [(batch_id,)] and dates == [
            AS_OF.date()
        ]
    assert (
        collect_sorted_rows(dedup_store.read(), "n") == [(0,), (1,), (2,)]
        and len(dedup_store.table.folders()) == 2
    )
