"""Queries that validate raw responses, cache them and parse them into typed rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col

from dawnpost.jobs import ingest
from dawnpost.operators.events import EVENT_KEY
from dawnpost.operators.tasks import label_list
from dawnpost.plans.defaults import AS_OF
from dawnpost.scratch import new_folder
from dawnpost.sources import snapshots
from dawnpost.sources.tables import Tables


def flatten_events(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the raw `start` struct into `start_date` and `start_date_time` columns."""
    start_cols = (
        col("start")[field].alias(f"start_{field}") for field in ("date", "date_time")
    )
    return events.select(*EVENT_KEY, "summary", *start_cols, "calendar_tz", *extra_cols)


def flatten_tasks(tasks: DataFrame) -> DataFrame:
    """Replace the `label_ids` array with a `label_list` string column."""
    flattened = tasks.withColumn("label_ids", label_list(col("label_ids")))
    return flattened.withColumnRenamed("label_ids", "label_list")


def _load_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return ingest.load_feed(spark, feed, data_dir, new_folder(spark, feed))


def latest_good_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid response per source, flagging fallbacks for failed fetches."""
    cache = ingest.update_cache(spark, data_dir, new_folder(spark, "cache"))
    return cache.select(
        "snapshot_id",
        *snapshots.SOURCE_KEY_COLUMNS,
        "fetched_at",
        "payload",
        "is_fallback",
    )


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses as JSON Lines and return the invalid ones with their rejection reasons."""
    landing_dir = new_folder(spark, "landing")
    ingest.write_to_landing(Tables(spark, data_dir).feed_snapshots, landing_dir)
    rejected = ingest.quarantine(spark, landing_dir, new_folder(spark, "intake"))
    return rejected.select(
        "snapshot_id", "feed", "user_id", "location_id", "fetched_at", "reason"
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily failure rates and sources with no fresh response."""
    return snapshots.feed_health(Tables(spark, data_dir).feed_snapshots)


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact snapshots and report whether each was archived or why daily jobs still need it."""
    compacted = ingest.compact_snapshots(spark, data_dir, new_folder(spark, "store"))
    return compacted.select("snapshot_id", "feed", "fetched_at", "payload", "outcome")


def refetch_queue(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Queue responses for refetching so that missing data is not mistaken for a free day."""
    return ingest.queue_refetches(spark, as_of, data_dir, new_folder(spark, "queue"))


def scan_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current day of each area's fetched forecasts, with newline-separated alerts."""
    alert_cols = {
        "n_alerts": array_size("alerts").cast("long"),
        "alert_text": array_join("alerts", "\n"),
    }
    return (
        _load_feed(spark, data_dir, "forecast").withColumns(alert_cols).drop("alerts")
    )


def scan_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's fetched calendar list in response order."""
    return _load_feed(spark, data_dir, "calendars")


def scan_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each calendar's fetched events with the calendar's time zone."""
    return flatten_events(_load_feed(spark, data_dir, "events"))


def scan_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's fetched projects."""
    return _load_feed(spark, data_dir, "projects")


def scan_task_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's fetched task labels."""
    return _load_feed(spark, data_dir, "labels")


def scan_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each user's fetched open tasks."""
    return flatten_tasks(_load_feed(spark, data_dir, "tasks"))


def scan_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load task completions, deduplicated across overlapping response pages."""
    return _load_feed(spark, data_dir, "completions")


def scan_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ranked daily time-tracking reports as typed rows with durations in minutes."""
    return _load_feed(spark, data_dir, "activity")
