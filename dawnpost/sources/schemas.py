"""Explicit schemas for the input tables and API responses. Schemas are never inferred."""

from dataclasses import dataclass

TABLE_SCHEMAS = {
    "users": "user_id bigint, name string, email string, location string",
    "locations": (
        "user_id bigint, location string, location_id bigint, lat double, lon double, tz string"
    ),
    "subscriptions": "user_id bigint, calendar_name string, source_pos bigint",
    "calendars": "user_id bigint, calendar_id string, calendar_name string, list_pos bigint",
    "calendar_events": (
        "user_id bigint, calendar_id string, event_id string, summary string, "
        "start struct<date:string,date_time:string>, calendar_tz string"
    ),
    "forecasts": (
        "location_id bigint, forecast_date date, fetched_at timestamp_ntz, week_summary string, "
        "summary string, icon string, sunrise_utc timestamp_ntz, sunset_utc timestamp_ntz, "
        "temp_low double, temp_low_utc timestamp_ntz, temp_high double, "
        "temp_high_utc timestamp_ntz, precip_probability double, precip_type string, "
        "precip_utc timestamp_ntz, moon_phase double, alerts array<string>"
    ),
    "projects": (
        "user_id bigint, project_id bigint, project_name string, project_order bigint, "
        "project_indent bigint, project_comment_count bigint"
    ),
    "task_labels": "user_id bigint, label_id bigint, label_name string",
    "tasks": (
        "user_id bigint, task_id bigint, project_id bigint, content string, task_order bigint, "
        "due_date date, label_ids array<bigint>"
    ),
    "completions": (
        "user_id bigint, completion_id bigint, task_id bigint, project_id bigint, content string, "
        "completed_utc timestamp_ntz, received_utc timestamp_ntz"
    ),
    "activity_log": (
        "user_id bigint, ts_utc timestamp_ntz, activity string, seconds bigint, "
        "received_utc timestamp_ntz"
    ),
    "feed_snapshots": (
        "snapshot_id bigint, feed string, user_id bigint, location_id bigint, tz string, "
        "calendar_id string, report_date date, fetched_at timestamp_ntz, ok boolean, "
        "payload string"
    ),
}


@dataclass(frozen=True)
class FeedSpec:
    """A feed's source key columns and payload schema."""

    keys: tuple[str, ...]
    schema: str

    @property
    def sends_list(self) -> bool:
        return self.schema.startswith("array")


# Field names match the upstream APIs.
_FORECAST_DAY_SCHEMA = (
    "struct<time:bigint,icon:string,summary:string,sunriseTime:bigint,sunsetTime:bigint,"
    "temperatureLow:double,temperatureLowTime:bigint,temperatureHigh:double,"
    "temperatureHighTime:bigint,precipProbability:double,precipType:string,"
    "precipIntensityMaxTime:bigint,moonPhase:double>"
)

FEEDS = {
    "forecast": FeedSpec(
        ("location_id",),
        f"struct<daily:struct<summary:string,data:array<{_FORECAST_DAY_SCHEMA}>>,"
        "alerts:array<struct<description:string>>>",
    ),
    "calendars": FeedSpec(
        ("user_id",), "struct<items:array<struct<id:string,summary:string>>>"
    ),
    "events": FeedSpec(
        ("user_id", "calendar_id"),
        "struct<timeZone:string,items:array<struct<id:string,summary:string,"
        "start:struct<date:string,dateTime:string>>>>",
    ),
    "projects": FeedSpec(
        ("user_id",),
        "array<struct<comment_count:bigint,id:bigint,indent:bigint,name:string,order:bigint>>",
    ),
    "labels": FeedSpec(("user_id",), "array<struct<id:bigint,name:string>>"),
    "tasks": FeedSpec(
        ("user_id",),
        "array<struct<id:bigint,project_id:bigint,content:string,order:bigint,due_date:string,"
        "label_ids:array<bigint>>>",
    ),
    "completions": FeedSpec(
        ("user_id",),
        "struct<items:array<struct<id:bigint,task_id:bigint,project_id:bigint,content:string,"
        "completed_date:string>>>",
    ),
    "activity": FeedSpec(
        ("user_id", "report_date"),
        "struct<row_headers:array<string>,rows:array<array<string>>>",
    ),
}
