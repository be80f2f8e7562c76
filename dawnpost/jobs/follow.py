"""Streaming job that updates a live table from file sources."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dawnpost.sources.tables import Tables
from dawnpost.streaming import arrivals, records, responses
from dawnpost.streaming.live import LiveTable


def _open(name: str, tables: Tables, folder: str, as_of: datetime | None) -> LiveTable:
    factories = {
        "snapshot_cache": lambda: responses.SnapshotCache(tables.spark, folder),
        "agenda_timeline": lambda: responses.AgendaTimeline(tables, as_of, folder),
        "weather_alerts": lambda: responses.WeatherAlerts(tables, folder),
        "event_changes": lambda: responses.EventChanges(tables.spark, folder),
        "activity_totals": lambda: records.ActivityTotals(tables, folder),
        "activity_sessions": lambda: records.ActivitySessions(tables.spark, folder),
        "completed_tasks": lambda: records.CompletedTasks(tables, folder),
        "completion_effort": lambda: records.CompletionEffort(tables.spark, folder),
    }
    if name not in factories:
        raise ValueError(f"no live table {name!r}; there are {', '.join(factories)}")
    if name == "agenda_timeline" and as_of is None:
        raise ValueError("the timeline needs as_of to know which days it shows")
    return factories[name]()


def follow(
    spark: SparkSession,
    table: str,
    input_folder: str,
    arrivals_folder: str,
    table_folder: str,
    as_of: datetime | None = None,
    every_seconds: int | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from `<arrivals_folder>/<input table>/` into a live table.

    By default, processes the available files and stops. With `every_seconds`, runs at that trigger
    interval until terminated. Users, locations and other settings are read from `input_folder`.
    """
    live_table = _open(table, Tables(spark, input_folder), table_folder, as_of)
    streams = [
        arrivals.follow(spark, name, f"{arrivals_folder}/{name}", files_per_batch)
        for name in live_table.follows
    ]
    if every_seconds is None:
        return live_table.catch_up(*streams)
    live_table.start(
        *streams, processingTime=f"{every_seconds} seconds"
    ).awaitTermination()
    return live_table.read()
