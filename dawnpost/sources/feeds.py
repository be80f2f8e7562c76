"""Parse raw service responses into rows that match the stored table schemas.

Every scan takes the snapshot table and ignores unusable snapshots. Within a response, records
without an ID are skipped, and only the first occurrence of a duplicate ID is kept.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from dawnpost import scratch
from dawnpost.functions.columns import with_columns_evaluated_once
from dawnpost.functions.display import minutes
from dawnpost.functions.instants import (
    from_epoch,
    instant,
    known_zone,
    local_date,
    parse_date,
    parse_instant,
)
from dawnpost.functions.payloads import decode
from dawnpost.skew import parallelize_scan
from dawnpost.sources.schemas import FEEDS
from dawnpost.sources.snapshots import (
    RECENCY_COLUMNS,
    are_resolved_snapshots,
    newest,
    get_latest_usable_snapshots,
    normalize_source_keys,
    get_rejection_reason,
    usable,
)

# Column headers used by the time-tracking service.
ACTIVITY_HEADER = "Activity"
SECONDS_HEADER = "Time Spent (seconds)"

_FORECAST_TIMES_SCHEMA = "struct<daily:struct<data:array<struct<time:bigint>>>>"
_DAY = timedelta(days=1)


def current_responses(
    snapshots: DataFrame,
    feeds: list[str],
    near: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Validate snapshots in one pass and stage those needed for the period `near`.

    Keeps the latest usable response per source, so history is never copied. For forecasts and
    activity reports, keeps one per date within a day of the period, or for every date if `near` is
    None. Usable completion pages are all needed, so they are read in place instead of staged.

    The output is partitioned by `usable_as`, which holds the feed name, so each scan reads only its
    own files. Rejected snapshots from the requested feeds or unknown feeds have `usable_as` set to
    "nothing" and a rejection `reason`.
    """
    feed = col("feed")
    is_usable = isnull("reason")
    relevant_df = snapshots.where(feed.isin(feeds) | ~feed.isin(*FEEDS))
    validated_df = with_columns_evaluated_once(
        parallelize_scan(relevant_df), reason=get_rejection_reason(feeds)
    )
    day = col("report_date")
    if "forecast" in feeds:
        validated_df = decode(
            validated_df,
            _FORECAST_TIMES_SCHEMA,
            only_if=is_usable & (feed == "forecast"),
        )
        start_utc = from_epoch(get("body.daily.data", 0)["time"])
        day = when(
            feed == "forecast", local_date(start_utc, known_zone(col("tz")))
        ).otherwise(day)
    is_dated = feed.isin("forecast", "activity")
    validated_df = validated_df.withColumn("day", when(is_dated, day))
    is_in_range = isnotnull("day")
    if near is not None:
        is_in_range = col("day").between(near[0].date() - _DAY, near[1].date() + _DAY)
    is_needed = when(is_dated, is_in_range).otherwise(feed != "completions")

    rejected_id = when(~is_usable, col("snapshot_id")).alias("rejected_id")
    labelled_df = validated_df.where(~is_usable | is_needed).select(
        *snapshots.columns,
        "reason",
        when(is_usable, feed).otherwise("nothing").alias("usable_as"),
        struct(feed, *normalize_source_keys(), "day", rejected_id).alias("source"),
    )
    return scratch.stage(
        newest(labelled_df, ["source"]).drop("source"), partition_by=["usable_as"]
    )


def _explode_records(
    pages_df: DataFrame, array_col: str, first_only: bool
) -> DataFrame:
    """Explode `array_col` into one row per `record`, with a 0-based `list_pos`.

    `first_only` deduplicates by ID before exploding the array, which avoids a shuffle.
    """
    records = col(array_col)
    if not first_only:
        return pages_df.select(
            "*", posexplode(records).alias("list_pos", "record")
        ).drop("body")

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["id"].eqNullSafe(get("by_id", index - 1)["id"])

    def build_sort_key(record: Column, index: Column) -> Column:
        return struct(record["id"].alias("id"), index.alias("pos"))

    first_positions = F.filter("by_id", is_first_occurrence)["pos"]
    exploded = inline(transform(first_positions, lambda pos: struct(pos, records[pos])))
    indexed_df = pages_df.withColumn(
        "by_id", sort_array(transform(records, build_sort_key))
    )
    return indexed_df.select("*", exploded.alias("list_pos", "record")).drop(
        "body", "by_id"
    )


def extract_records(
    pages_df: DataFrame, feed: str, first_only: bool = False
) -> DataFrame:
    """Extract one row per `record` with an ID from usable snapshots, with a 0-based `list_pos`."""
    spec = FEEDS[feed]
    array_col = "body" if spec.sends_list else "body.items"
    records_df = _explode_records(decode(pages_df, spec.schema), array_col, first_only)
    return records_df.withColumn("record_id", col("record.id")).where(
        isnotnull("record_id")
    )


def _current_records(snapshots: DataFrame, feed: str) -> DataFrame:
    return extract_records(
        get_latest_usable_snapshots(snapshots, feed), feed, first_only=True
    )


def scan_calendars(snapshots: DataFrame) -> DataFrame:
    """Return each user's current calendars with their positions in the response."""
    return _current_records(snapshots, "calendars").select(
        "user_id",
        col("record_id").alias("calendar_id"),
        col("record.summary").alias("calendar_name"),
        col("list_pos").cast("long"),
    )


def extract_events(pages_df: DataFrame, first_only: bool = False) -> DataFrame:
    """Extract every event record from the given usable pages, adding the page's time zone."""
    parsed_df = decode(pages_df, FEEDS["events"].schema).withColumn(
        "calendar_tz", col("body.timeZone")
    )
    records_df = _explode_records(parsed_df, "body.items", first_only)
    start = struct("record.start.date", col("record.start.dateTime").alias("date_time"))
    return records_df.where(col("record.id").isNotNull()).select(
        "user_id",
        "calendar_id",
        col("record.id").alias("event_id"),
        "record.summary",
        start.alias("start"),
        "calendar_tz",
        *RECENCY_COLUMNS,
        "list_pos",
    )


def scan_calendar_events(snapshots: DataFrame) -> DataFrame:
    """Return events from each calendar's current page, with start values as unvalidated strings."""
    return extract_events(
        get_latest_usable_snapshots(snapshots, "events"), first_only=True
    ).drop(*RECENCY_COLUMNS, "list_pos")


def project_columns() -> list[Column]:
    """Return expressions that map `record` fields by name to the projects table columns."""
    fields = ("id", "name", "order", "indent", "comment_count")
    return [col("record")[name].alias(f"project_{name}") for name in fields]


def scan_projects(snapshots: DataFrame) -> DataFrame:
    """Return each user's current projects."""
    return _current_records(snapshots, "projects").select("user_id", *project_columns())


def scan_task_labels(snapshots: DataFrame) -> DataFrame:
    """Return each user's current labels."""
    return _current_records(snapshots, "labels").select(
        "user_id",
        col("record_id").alias("label_id"),
        col("record.name").alias("label_name"),
    )


def scan_tasks(snapshots: DataFrame) -> DataFrame:
    """Return each user's current open tasks. Unparseable due dates become null."""
    return _current_records(snapshots, "tasks").select(
        "user_id",
        col("record_id").alias("task_id"),
        "record.project_id",
        "record.content",
        col("record.order").alias("task_order"),
        parse_date(col("record.due_date")).alias("due_date"),
        "record.label_ids",
    )


def scan_completions(
    snapshots: DataFrame, near: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Return one row per completion, optionally limited to those completed in the period `near`.

    Values come from the latest record, and `received_utc` is the earliest fetch time. Pages
    overlap, so all are read; for records outside the period, only key and recency columns are
    shuffled.
    """
    completed_utc = parse_instant(col("record.completed_date"))
    values = struct("record.task_id", "record.project_id", "record.content")
    values = values.withField("completed_utc", completed_utc)
    if near is not None:
        values = when(completed_utc.between(*map(instant, near)), values)
    return (
        extract_records(usable(snapshots, "completions"), "completions")
        .withColumns({"completion_id": col("record_id"), "values": values})
        .groupBy("user_id", "completion_id")
        .agg(
            max_by("values", struct(*RECENCY_COLUMNS, -col("list_pos"))).alias(
                "newest"
            ),
            F.min("fetched_at").alias("received_utc"),
        )
        .where(col("newest").isNotNull())
        .select("user_id", "completion_id", "newest.*", "received_utc")
    )


def scan_activity_report(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the current activity report for each user and day.

    `pos` is the 1-based position in the response. Each report includes its own header, so cells
    are looked up by name regardless of column order.
    """

    def get_column_index(header: str) -> Column:
        return (array_position("body.row_headers", header) - 1).cast("int")

    reports_df = decode(
        get_latest_usable_snapshots(snapshots, "activity"), FEEDS["activity"].schema
    )
    exploded_df = reports_df.select(
        "user_id",
        "report_date",
        get_column_index(ACTIVITY_HEADER).alias("activity_column"),
        get_column_index(SECONDS_HEADER).alias("seconds_column"),
        posexplode("body.rows").alias("list_pos", "cells"),
    )
    raw_seconds = get("cells", "seconds_column")
    return exploded_df.select(
        "user_id",
        "report_date",
        (col("list_pos") + 1).cast("long").alias("pos"),
        get("cells", "activity_column").alias("activity"),
        when(raw_seconds.rlike(r"\A-?\d+\z"), raw_seconds.try_cast("long")).alias(
            "seconds"
        ),
    ).withColumn("minutes", minutes(col("seconds")).cast("double"))


def parse_forecasts(snapshots: DataFrame) -> DataFrame:
    """Parse the payload of every usable forecast response into `body`."""
    return decode(usable(snapshots, "forecast"), FEEDS["forecast"].schema)


def explode_forecast_days(
    forecasts_df: DataFrame, current_only: bool = False
) -> DataFrame:
    """Explode parsed forecasts into one row per `day`, with 0-based `lead_days` and a local date.

    Days without a timestamp or a valid time zone are dropped.
    """
    days = col("body.daily.data")
    exploded = posexplode(F.slice(days, 1, 1) if current_only else days)
    forecast_date = local_date(from_epoch(col("day.time")), known_zone(col("tz")))
    return (
        forecasts_df.select("*", exploded.alias("lead_days", "day"))
        .withColumn("forecast_date", forecast_date)
        .where(col("forecast_date").isNotNull())
    )


def scan_forecasts(snapshots: DataFrame) -> DataFrame:
    """Return the latest same-day forecast for each location and date."""
    day = col("day")
    same_day_df = explode_forecast_days(
        parse_forecasts(snapshots), current_only=True
    ).select(
        "location_id",
        "forecast_date",
        *RECENCY_COLUMNS,
        col("body.daily.summary").alias("week_summary"),
        day["summary"].alias("summary"),
        day["icon"].alias("icon"),
        from_epoch(day["sunriseTime"]).alias("sunrise_utc"),
        from_epoch(day["sunsetTime"]).alias("sunset_utc"),
        day["temperatureLow"].alias("temp_low"),
        from_epoch(day["temperatureLowTime"]).alias("temp_low_utc"),
        day["temperatureHigh"].alias("temp_high"),
        from_epoch(day["temperatureHighTime"]).alias("temp_high_utc"),
        day["precipProbability"].alias("precip_probability"),
        day["precipType"].alias("precip_type"),
        from_epoch(day["precipIntensityMaxTime"]).alias("precip_utc"),
        day["moonPhase"].alias("moon_phase"),
        array_compact("body.alerts.description").alias("alerts"),
    )
    if not are_resolved_snapshots(snapshots):
        same_day_df = newest(same_day_df, ["location_id", "forecast_date"])
    return same_day_df.drop("snapshot_id")
