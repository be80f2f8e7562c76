"""Ordered transformations must scale by adding tasks while keeping task size bounded."""

from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from dawnpost import scratch, skew
from dawnpost.functions.instants import instant, seconds
from dawnpost.operators import attribution, schedule, sessions
from dawnpost.plans.activity.queries import completion_context
from dawnpost.plans.defaults import AS_OF
from dawnpost.plans.events import queries
from tests.support import (
    create_arrow_table,
    collect_sorted_rows,
    settings,
    write_tables,
)

N_USERS, ROWS_PER_USER, TASK_ROWS = 600, 4, 100


@pytest.fixture
def walks(spark):
    """Spy on `walk_apart` in a session with too few shuffle partitions for the input."""
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.dawnpost.taskRows": str(TASK_ROWS),
    }
    with settings(spark, conf), patch.object(
        skew, "walk_apart", wraps=skew.walk_apart
    ) as spy:
        yield spy


@pytest.fixture
def log(spark):
    """Return an activity log with four one-minute spans per user: a, b, a, b."""
    span_index = floor(col("id") / N_USERS)
    return spark.range(N_USERS * ROWS_PER_USER, numPartitions=2).select(
        (col("id") % N_USERS).alias("user_id"),
        (instant(AS_OF) + seconds(span_index * 60)).alias("ts_utc"),
        when(span_index % 2 == 0, "a").otherwise("b").alias("activity"),
        lit(60).cast("long").alias("seconds"),
    )


@pytest.fixture
def busy_log(spark):
    """Yield one user's 1200 one-minute spans, alternating between a and b, each appearing twice."""
    span_index = col("id") % 1200
    with settings(spark, {skew.GROUP_ROWS_SETTING: "50"}):
        spans_df = spark.range(2400, numPartitions=2).select(
            floor(col("id") / 2400).alias("user_id"),
            (instant(AS_OF) + seconds(span_index * 60)).alias("ts_utc"),
            when(span_index % 2 == 0, "a").otherwise("b").alias("activity"),
            lit(60).cast("long").alias("seconds"),
        )
        yield scratch.stage(spans_df)


@pytest.fixture(params=[N_USERS, 1], ids=["ordinary users", "one busy user"])
def calendar_dir(spark, tmp_path, request):
    """Write pairs of meetings a minute apart, storing each meeting twice in both calendars."""
    user_ids = range(request.param)
    calendars = [("a", 0), ("b", 1)]
    start_times = [
        AS_OF + timedelta(hours=n // 2, minutes=n % 2)
        for n in range(1200 // len(user_ids))
    ]
    events = [
        (
            user_id,
            name,
            f"{name}{n}",
            "Meeting",
            {"date_time": f"{start.isoformat()}Z"},
            "UTC",
        )
        for user_id in user_ids
        for name, _ in calendars
        for n, start in enumerate(start_times)
    ]
    with settings(spark, {skew.GROUP_ROWS_SETTING: "50"}):
        yield write_tables(
            tmp_path,
            subscriptions=[
                (user_id, name, pos) for user_id in user_ids for name, pos in calendars
            ],
            calendars=[
                (user_id, name, name, pos)
                for user_id in user_ids
                for name, pos in calendars
            ],
            calendar_events=events * 2,
        )


def assert_tasks_are_bounded(df):
    partition_sizes_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 3 * TASK_ROWS


def test_activity_sessions_bounds_task_size(log, walks):
    actual = collect_sorted_rows(
        sessions.activity_sessions(log), "user_id", "n_spans", "tracked_seconds"
    )
    assert actual == [(user_id, 4, 240) for user_id in range(N_USERS)]
    assert_tasks_are_bounded(walks.call_args.args[0])


def test_single_large_group_is_split_into_bounded_tasks(spark, walks):
    def add_row_numbers(df, window):
        return window.up_to(df, pos=(F.sum, lit(1)))

    input_df = spark.range(1200, numPartitions=2).withColumn(
        "key", floor(col("id") / 1200)
    )
    with settings(spark, {skew.GROUP_ROWS_SETTING: "50"}):
        result_df = skew.transform_ordered_groups(
            input_df, ["key"], ["id"], add_row_numbers
        ).checkpoint()
    assert collect_sorted_rows(result_df, "id", "pos") == [
        (n, n + 1) for n in range(1200)
    ]
    assert (
        max(len(partition) for partition in result_df.rdd.glom().collect())
        <= 4 * TASK_ROWS
    )


def test_calendar_clashes_bounds_task_size(log, walks):
    events_df = log.select(
        "user_id",
        lit("c").alias("calendar_id"),
        col("ts_utc").cast("string").alias("event_id"),
        col("ts_utc").alias("start_utc"),
        col("activity").alias("summary"),
    )
    actual = collect_sorted_rows(
        schedule.calendar_clashes(events_df), "n_clashes", "nearest_seconds"
    )
    assert actual == [(3, 60)] * N_USERS * ROWS_PER_USER
    assert_tasks_are_bounded(walks.call_args.args[0])


def test_dedupe_events_bounds_task_size(spark, calendar_dir, walks):
    deduplicated_df = queries.dedupe_events(spark, calendar_dir)
    assert (
        collect_sorted_rows(deduplicated_df, "calendar_id", "n_copies")
        == [("a", 2)] * 1200
    )
    assert_tasks_are_bounded(deduplicated_df)


def test_calendar_clashes_bounds_task_size_for_stored_events(
    spark, calendar_dir, walks
):
    with patch.object(
        schedule, "calendar_clashes", wraps=schedule.calendar_clashes
    ) as clashes_spy:
        clashes_df = queries.calendar_clashes(spark, calendar_dir).checkpoint()
    assert (
        collect_sorted_rows(clashes_df, "calendar_id", "n_clashes", "nearest_seconds")
        == [("a", 1, 60)] * 1200
    )
    assert_tasks_are_bounded(clashes_spy.call_args.args[0])
    assert_tasks_are_bounded(clashes_df)


def test_aggregate_by_key_handles_skewed_and_null_keys(spark):
    id_col = col("id")
    df = spark.range(900, numPartitions=3).withColumn("key", when(id_col >= 10, 1))
    aggregated_df = skew.aggregate_by_key(
        df, ["key"], 5, n=(F.sum, lit(1)), last=(F.max, id_col)
    )
    assert collect_sorted_rows(aggregated_df) == [(None, 10, 9), (1, 890, 899)]
    assert collect_sorted_rows(skew.aggregate_by_key(df, ["key"], 5)) == [(None,), (1,)]


def test_activity_switches_bounds_task_size(log, walks):
    actual = collect_sorted_rows(
        sessions.activity_switches(log), "from_activity", "n_switches", "n_users"
    )
    assert actual == [("a", 2 * N_USERS, N_USERS), ("b", N_USERS, N_USERS)]
    assert_tasks_are_bounded(walks.call_args.args[0])


def test_activity_switches_bounds_task_size_under_skew(busy_log, walks):
    actual = collect_sorted_rows(
        sessions.activity_switches(busy_log), "from_activity", "n_switches", "n_users"
    )
    assert actual == [("a", 600, 1), ("b", 599, 1)]
    assert_tasks_are_bounded(walks.call_args.args[1])


def test_completion_context_bounds_task_size(spark, log, walks):
    completions_df = spark.range(N_USERS).select(
        col("id").alias("user_id"),
        col("id").alias("completion_id"),
        (instant(AS_OF) + seconds(90)).alias("completed_utc"),
    )
    actual = collect_sorted_rows(
        attribution.completion_context(completions_df, log), "activity", "still_running"
    )
    assert actual == [("b", True)] * N_USERS
    assert_tasks_are_bounded(walks.call_args.args[0])


def test_completion_context_bounds_task_size_under_skew(spark, busy_log, walks):
    completion_id = col("id") % 100
    completions_df = spark.range(200).select(
        floor(col("id") / 200).alias("user_id"),
        completion_id.alias("completion_id"),
        (instant(AS_OF) + seconds(completion_id * 660 + 30)).alias("completed_utc"),
    )
    actual = collect_sorted_rows(
        attribution.completion_context(completions_df, busy_log),
        "completion_id",
        "activity",
    )
    assert actual == [(n, "ab"[n % 2]) for n in range(100)]
    assert_tasks_are_bounded(walks.call_args.args[1])


@pytest.mark.parametrize("n_spans", [24_000, 72_000])
def test_scan_task_size_stays_bounded_as_log_grows(spark, tmp_path, n_spans):
    user_ids = range(N_USERS)
    activity_name = "a" * 1000
    start_times = [AS_OF - timedelta(minutes=n) for n in range(n_spans // N_USERS)]
    spans = create_arrow_table(
        "activity_log",
        [
            (user_id, start, activity_name, 60)
            for start in start_times
            for user_id in user_ids
        ],
    )
    completions = [
        {"user_id": user_id, "completion_id": user_id, "completed_utc": AS_OF}
        for user_id in user_ids
    ]
    data_dir = write_tables(tmp_path, completions=completions)
    # Without compression or dictionary encoding, each row group is about 1 MB.
    write_options = {
        "row_group_size": 1000,
        "compression": "none",
        "use_dictionary": False,
    }
    pq.write_table(spans, f"{data_dir}/activity_log.parquet", **write_options)

    # Simulate a table that is large for its cluster: files are not split just to use idle cores.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    with patch.object(skew, "dealt", wraps=skew.dealt) as shuffle_spy:
        context_df = completion_context(session, data_dir)
    actual = collect_sorted_rows(
        context_df, "user_id", "activity", "activity_start_utc", "still_running"
    )
    assert actual == [(user_id, activity_name, AS_OF, True) for user_id in user_ids]
    partition_sizes_df = (
        shuffle_spy.call_args.args[0].groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 18_000


def test_transform_ordered_groups_preserves_configured_max_partition_bytes(spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64m"}):
        skew.transform_ordered_groups(spark.range(3), ["id"], ["id"], lambda df, _: df)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "64m"
