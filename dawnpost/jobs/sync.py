"""Jobs that apply fetched responses to working copies of the stored tables.

A job's first run initializes its copy from the stored table, and later runs update that copy, so
reapplying the same responses is idempotent. If a copy is written to `<input folder>/<table name>`,
all other jobs read it instead of the original.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dawnpost import scratch
from dawnpost.operators.changes import (
    event_changes,
    retained_events,
    refresh_lists,
    task_changes,
)
from dawnpost.operators.completions import COMPLETION_KEY
from dawnpost.operators.events import EVENT_KEY
from dawnpost.operators.projects import project_history
from dawnpost.sources import feeds
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.snapshots import (
    RECENCY_COLUMNS,
    get_users_with_usable_snapshots,
    usable,
)
from dawnpost.sources.tables import Tables
from dawnpost.sources.upserts import HashPartitionedTable


def current_projects(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each user's fetched projects, or their stored projects if no fetch succeeded."""
    fetched_users = get_users_with_usable_snapshots(snapshots, "projects")
    return refresh_lists(stored, feeds.scan_projects(snapshots), fetched_users)


def current_labels(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each user's fetched labels, or their stored labels if no fetch succeeded."""
    fetched_users = get_users_with_usable_snapshots(snapshots, "labels")
    return refresh_lists(stored, feeds.scan_task_labels(snapshots), fetched_users)


def read_baseline(target: OutputTable, stored: DataFrame) -> DataFrame:
    """Read the target table, falling back to `stored` on the first run."""
    return target.read().select(*stored.columns) if target.exists() else stored


def _refresh_copy(
    refresh: Callable[[DataFrame, DataFrame], DataFrame],
    stored: DataFrame,
    snapshots: DataFrame,
    copy_folder: str,
) -> DataFrame:
    target = OutputTable(stored.sparkSession, copy_folder)
    target.replace(refresh(read_baseline(target, stored), snapshots))
    return target.read()


def refresh_projects(
    spark: SparkSession, input_folder: str, copy_folder: str
) -> DataFrame:
    """Replace the projects of every user whose list was fetched, and return the table."""
    tables = Tables(spark, input_folder)
    return _refresh_copy(
        current_projects, tables.projects, tables.feed_snapshots, copy_folder
    )


def refresh_task_labels(
    spark: SparkSession, input_folder: str, copy_folder: str
) -> DataFrame:
    """Replace the labels of every user whose list was fetched, and return the table."""
    tables = Tables(spark, input_folder)
    return _refresh_copy(
        current_labels, tables.task_labels, tables.feed_snapshots, copy_folder
    )


def open_event_history(spark: SparkSession, copy_folder: str) -> HashPartitionedTable:
    """Open the working copy of the events table, hash-partitioned by `user_id`."""
    return HashPartitionedTable(spark, copy_folder, EVENT_KEY, "user_id")


def upsert_events(
    target: HashPartitionedTable, stored: DataFrame, fetched: DataFrame
) -> DataFrame:
    """Upsert the fetched events into `target`, and return them with their outcomes.

    The first run hash-partitions the full history into buckets, starting from `stored` if `target`
    does not exist. Later runs rewrite only the buckets that changed.
    """
    stored = read_baseline(target, stored)
    changes = scratch.stage(event_changes(stored, fetched))
    if target.has_buckets():
        target.upsert(changes.where(col("outcome") != "unchanged").drop("outcome"))
    else:
        target.rebuild(
            changes.unionByName(retained_events(stored, changes)).drop("outcome")
        )
    return changes


def upsert_calendar_events(
    spark: SparkSession, input_folder: str, copy_folder: str
) -> DataFrame:
    """Upsert the fetched events into the history, and return every event with its outcome."""
    tables = Tables(spark, input_folder)
    target = open_event_history(spark, copy_folder)
    baseline = read_baseline(target, tables.calendar_events)
    changes = upsert_events(
        target, baseline, feeds.scan_calendar_events(tables.feed_snapshots)
    )
    return changes.unionByName(retained_events(baseline, changes))


def sync_open_tasks(
    spark: SparkSession, input_folder: str, copy_folder: str
) -> DataFrame:
    """Sync the open tasks with the fetched lists, and return every task with its outcome."""
    tables = Tables(spark, input_folder)
    snapshots = tables.feed_snapshots
    target = OutputTable(spark, copy_folder)
    stored = read_baseline(target, tables.tasks)
    changes = scratch.stage(
        task_changes(
            stored,
            feeds.scan_tasks(snapshots),
            get_users_with_usable_snapshots(snapshots, "tasks"),
        )
    )
    target.replace(changes.where(col("outcome") != "closed").select(*stored.columns))
    return changes


def merge_completions(
    spark: SparkSession, input_folder: str, copy_folder: str
) -> DataFrame:
    """Append new fetched completions to the history, and return it with each row's `origin`."""
    tables = Tables(spark, input_folder)
    target = OutputTable(spark, copy_folder)
    if not target.exists():
        target.append_new(
            tables.completions.withColumn("origin", lit("stored")), COMPLETION_KEY
        )
    fetched = feeds.scan_completions(tables.feed_snapshots)
    target.append_new(fetched.withColumn("origin", lit("feed")), COMPLETION_KEY)
    return target.read()


def record_project_history(
    spark: SparkSession, input_folder: str, history_folder: str
) -> DataFrame:
    """Rebuild and return the `versions` table, which tracks project names and positions.

    Raw responses expire and can arrive out of order, so every usable project list is archived in
    the `lists` table, and the versions are derived from the full archive.
    """
    fetched = usable(Tables(spark, input_folder).feed_snapshots, "projects")
    lists = OutputTable(spark, f"{history_folder}/lists")
    lists.append_new(
        fetched.select("user_id", *RECENCY_COLUMNS, "payload"), ["snapshot_id"]
    )
    versions = OutputTable(spark, f"{history_folder}/versions")
    versions.replace(project_history(lists.read()))
    return versions.read()
