"""Queries that return each live table's state after replaying stored history in micro-batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dawnpost.plans.defaults import AS_OF
from dawnpost.scratch import new_folder
from dawnpost.sources.tables import Tables
from dawnpost.streaming import records, responses
from dawnpost.streaming.arrivals import replay_as_stream
from dawnpost.streaming.live import LiveTable


def _replay_stream(live_table: LiveTable, data_dir: str) -> DataFrame:
    tables = Tables(live_table.spark, data_dir)
    replay_dir = new_folder(live_table.spark, "arrivals")
    return live_table.catch_up(
        *(
            replay_as_stream(tables, name, f"{replay_dir}/{name}")
            for name in live_table.follows
        )
    )


def stream_snapshot_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each source's latest valid response and current count of consecutive fetch failures."""
    cache = responses.SnapshotCache(spark, new_folder(spark, "cache"))
    return _replay_stream(cache, data_dir)


def stream_agenda_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Update each user's timeline for today and tomorrow from calendar and weather responses."""
    tables = Tables(spark, data_dir)
    timeline = responses.AgendaTimeline(tables, as_of, new_folder(spark, "timeline"))
    return _replay_stream(timeline, data_dir)


def stream_weather_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification per user for each weather alert at their location."""
    alerts = responses.WeatherAlerts(
        Tables(spark, data_dir), new_folder(spark, "alerts")
    )
    return _replay_stream(alerts, data_dir)


def stream_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events that have been rescheduled or renamed since they were first fetched."""
    changes = responses.EventChanges(spark, new_folder(spark, "changes"))
    return _replay_stream(changes, data_dir)


def stream_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily seconds per user and activity, handling late-arriving and duplicate rows."""
    totals = records.ActivityTotals(
        Tables(spark, data_dir), new_folder(spark, "totals")
    )
    return _replay_stream(totals, data_dir)


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize activity spans that arrive at most one day late."""
    sessions = records.ActivitySessions(spark, new_folder(spark, "sessions"))
    return _replay_stream(sessions, data_dir)


def stream_completed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's completed tasks with their completion counts."""
    completed_tasks = records.CompletedTasks(
        Tables(spark, data_dir), new_folder(spark, "lists")
    )
    return _replay_stream(completed_tasks, data_dir)


def stream_completion_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time tracked in the 30 minutes before each task completion."""
    effort = records.CompletionEffort(spark, new_folder(spark, "effort"))
    return _replay_stream(effort, data_dir)
