"""Live tables over the stream of raw service responses, which may arrive out of order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.functions.instants import to_naive_utc
from dawnpost.operators.days import Days, located_users, today
from dawnpost.operators.events import EVENT_KEY, normalize_starts
from dawnpost.operators.timeline import agenda_timeline
from dawnpost.skew import join_aggregated
from dawnpost.sources import feeds
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.snapshots import (
    RECENCY_COLUMNS,
    SOURCE_KEY_COLUMNS,
    newest,
    get_rejection_reason,
    aggregate_source_states,
    usable,
)
from dawnpost.sources.tables import Tables
from dawnpost.sources.upserts import HashPartitionedTable
from dawnpost.streaming.live import LiveTable, is_batch_pending


class SnapshotCache(LiveTable):
    """Tracks each source's latest usable response and the consecutive failed fetches since.

    A late-arriving usable response can reset the failure streak at any point, so the individual
    failures in the current streak are stored in a second table.
    """

    follows = ("feed_snapshots",)

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        partition_key = coalesce("source.user_id", "source.location_id")
        self.failures = HashPartitionedTable(
            spark, f"{base_dir}/failures", ["source"], partition_key
        )
        self.table = HashPartitionedTable(
            spark, f"{base_dir}/cache", ["source"], partition_key
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("usable", get_rejection_reason().isNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._staged(batch_df)
        source_key = struct(*SOURCE_KEY_COLUMNS).alias("source")
        batch_states_df = aggregate_source_states(batch_df, col("usable")).select(
            source_key, "last", "good"
        )
        states_df = scratch.checkpoint(
            self.table.with_current(batch_states_df, keys=batch_df.select(source_key))
            .groupBy("source")
            .agg(F.max("last").alias("last"), F.max("good").alias("good"))
        )
        failed_df = batch_df.where(~col("usable")).select(source_key, *RECENCY_COLUMNS)
        last_usable_recency = struct(
            *(col("good")[column].alias(column) for column in RECENCY_COLUMNS)
        )
        last_usable_df = states_df.select(
            "source", last_usable_recency.alias("good_age")
        )
        # Without a usable snapshot the recency struct is all nulls, which sorts first.
        failure_streak_df = scratch.checkpoint(
            self.failures.with_current(failed_df, keys=states_df)
            .distinct()
            .join(last_usable_df, "source")
            .where(struct(*RECENCY_COLUMNS) > col("good_age"))
            .drop("good_age")
        )
        if is_batch_pending(self.failures, batch_id):
            self.failures.upsert(failure_streak_df, removing=states_df, batch=batch_id)
        failure_stats_df = failure_streak_df.groupBy("source").agg(
            count("*").alias("n_failures"), F.min("fetched_at").alias("failing_since")
        )
        self.table.upsert(
            states_df.join(failure_stats_df, "source", "left"), batch=batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            col("last.snapshot_id").alias("last_snapshot_id"),
            "source.*",
            col("good.snapshot_id").alias("good_snapshot_id"),
            col("good.fetched_at").alias("good_fetched_at"),
            "good.payload",
            zeroifnull("n_failures").alias("n_failures"),
            "failing_since",
        )


class WeatherAlerts(LiveTable):
    """Keeps one notification per user and alert for their location, deduplicated across forecasts.

    Streaming state holds each location's alerts. An alert is joined to users only when it is new
    or its first-seen time moves earlier.
    """

    follows = ("feed_snapshots",)
    output_mode = "update"

    def __init__(self, tables: Tables, base_dir: str):
        super().__init__(tables.spark, base_dir)
        self.located = located_users(tables)
        self.sightings = OutputTable(self.spark, f"{base_dir}/sightings")
        key_columns = ["user_id", "description"]
        self.table = HashPartitionedTable(
            self.spark, f"{base_dir}/notifications", key_columns, "user_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        descriptions = explode(array_compact("body.alerts.description"))
        return (
            feeds.parse_forecasts(stream_df)
            .withColumn("description", descriptions)
            .groupBy("location_id", "description")
            .agg(F.min("fetched_at").alias("first_seen_utc"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._staged(batch_df)
        if is_batch_pending(self.sightings, batch_id):
            self.sightings.append_new(batch_df, batch_df.columns, batch=batch_id)
        alerts_df, _ = self.sightings.read_last_write()
        notifications_df = self.located.join(alerts_df, "location_id").select(
            "user_id", "description", "location_id", "first_seen_utc"
        )
        self.table.upsert(notifications_df, batch=batch_id)


class EventChanges(LiveTable):
    """Tracks events whose start or summary differs between their earliest and latest versions.

    Streaming state holds those two versions per event. An event is removed from the table if its
    changes are reverted.
    """

    follows = ("feed_snapshots",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.table = HashPartitionedTable(
            spark, f"{base_dir}/changes", EVENT_KEY, "user_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = normalize_starts(feeds.extract_events(usable(stream_df, "events")))
        # If an event is duplicated within a snapshot, both min and max pick its first occurrence.
        earliest = struct(*RECENCY_COLUMNS, "list_pos", "start_utc", "summary")
        latest = earliest.withField("list_pos", -col("list_pos"))
        return events_df.groupBy(*EVENT_KEY).agg(
            F.min(earliest).alias("old"), F.max(latest).alias("new")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        old, new = col("old"), col("new")
        multi_snapshot_df = self._staged(
            batch_df.where(old["snapshot_id"] != new["snapshot_id"])
        )
        diff_df = multi_snapshot_df.select(
            *EVENT_KEY,
            old["start_utc"].alias("old_start_utc"),
            new["start_utc"].alias("new_start_utc"),
            old["summary"].alias("old_summary"),
            new["summary"].alias("new_summary"),
            (~old["start_utc"].eqNullSafe(new["start_utc"])).alias("moved"),
            (~old["summary"].eqNullSafe(new["summary"])).alias("renamed"),
        )
        is_changed = col("moved") | col("renamed")
        unchanged_df = diff_df.where(~is_changed)
        self.table.upsert(
            diff_df.where(is_changed), removing=unchanged_df, batch=batch_id
        )


class AgendaTimeline(LiveTable):
    """Maintains each user's timeline for today and tomorrow as calendars and forecasts change.

    The `pages` table holds the latest usable response per source, with forecasts keyed by forecast
    date. Each batch rebuilds the timelines of users affected by a newer response. Restarting with
    a different `as_of` first rebuilds all timelines from the stored responses.
    """

    follows = ("feed_snapshots",)

    def __init__(self, tables: Tables, as_of: datetime, base_dir: str):
        super().__init__(tables.spark, base_dir)
        self.tables = tables
        self.days = today(tables, as_of)
        self._as_of = to_naive_utc(as_of).isoformat()
        partition_key = coalesce("user_id", "location_id")
        self.pages = HashPartitionedTable(
            self.spark, f"{base_dir}/pages", SOURCE_KEY_COLUMNS, partition_key
        )
        self.table = HashPartitionedTable(
            self.spark, f"{base_dir}/timeline", ["user_id"], "user_id"
        )

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        if self.table.progress().get("as_of", self._as_of) != self._as_of:
            with scratch.scope(self.spark):
                existing_users_df = self.table.read().select("user_id").distinct()
                self.table.upsert(
                    self._rebuilt(self.days.staged()),
                    existing_users_df,
                    as_of=self._as_of,
                )
        return super().start(*streams, **trigger)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        page_columns = ["feed", *RECENCY_COLUMNS, "ok", "tz", "payload"]
        forecast_days_df = feeds.explode_forecast_days(
            feeds.parse_forecasts(stream_df), current_only=True
        )
        return union_by_name(
            forecast_days_df.select(
                *page_columns, "location_id", col("forecast_date").alias("report_date")
            ),
            usable(stream_df, "calendars").select(*page_columns, "user_id"),
            usable(stream_df, "events").select(*page_columns, "user_id", "calendar_id"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = self._staged(newest(batch_df, SOURCE_KEY_COLUMNS))
        versions_df = self.pages.with_current(
            batch_df.select(*SOURCE_KEY_COLUMNS, *RECENCY_COLUMNS), keys=batch_df
        )
        latest_df = scratch.stage(newest(versions_df, SOURCE_KEY_COLUMNS))
        updates_df = batch_df.join(latest_df, "snapshot_id", "left_semi")
        if is_batch_pending(self.pages, batch_id):
            self.pages.upsert(updates_df, batch=batch_id)

        locations_df = updates_df.select("location_id").distinct()
        location_users_df = join_aggregated(
            self.days.bounds, locations_df, ["location_id"], "left_semi"
        )
        affected_days = self.days.of_users(
            union_by_name(location_users_df, updates_df).select("user_id").distinct()
        )
        timeline_df = self._rebuilt(affected_days)
        self.table.upsert(
            timeline_df,
            removing=affected_days.bounds,
            batch=batch_id,
            as_of=self._as_of,
        )

    def _rebuilt(self, affected_days: Days) -> DataFrame:
        partition_keys = explode(array("user_id", "location_id"))
        pages_df = self.pages.read_owners(affected_days.bounds, partition_keys)
        forecast_keys_df = affected_days.bounds.select(
            "location_id", col("local_date").alias("report_date")
        )
        affected_pages_df = scratch.stage(
            union_by_name(
                pages_df.join(affected_days.bounds, "user_id", "left_semi"),
                pages_df.join(forecast_keys_df.distinct(), forecast_keys_df.columns),
            ).withColumn("usable_as", col("feed"))
        )
        current_tables = self.tables.replacing(
            forecasts=feeds.scan_forecasts(affected_pages_df),
            calendars=feeds.scan_calendars(affected_pages_df),
            calendar_events=feeds.scan_calendar_events(affected_pages_df),
        )
        return agenda_timeline(current_tables, affected_days)
