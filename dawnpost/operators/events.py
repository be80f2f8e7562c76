"""Select subscribed calendars, then normalise and deduplicate each user's events."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from dawnpost.functions.columns import with_columns_evaluated_once
from dawnpost.functions.instants import (
    local_to_utc,
    known_zone,
    parse_date,
    parse_instant,
    seconds,
)
from dawnpost.skew import (
    profile_group_sizes,
    dealt,
    aggregate_by_key,
    split_by_groups,
    top_per_key,
)
from dawnpost.sources.tables import Tables

EVENT_KEY = ["user_id", "calendar_id", "event_id"]
UPCOMING_PER_CALENDAR = 100


def select_calendars(subscriptions: DataFrame, calendars: DataFrame) -> DataFrame:
    """Resolve each subscribed name to the user's first calendar with that name.

    `source_pos` is the name's first position in the subscriptions. Unmatched names are dropped.
    """
    calendar_entry = when(
        col("calendar_id").isNotNull(), struct("list_pos", "calendar_id")
    )
    return (
        subscriptions.unionByName(calendars, allowMissingColumns=True)
        .groupBy("user_id", "calendar_name")
        .agg(
            F.min(calendar_entry)["calendar_id"].alias("calendar_id"),
            F.min("source_pos").alias("source_pos"),
        )
        .dropna()
    )


def union_calendars(events: DataFrame, selected_calendars: DataFrame) -> DataFrame:
    """Return the events of the selected calendars, each with its calendar's `source_pos`."""
    join_keys = ["user_id", "calendar_id"]
    return events.join(selected_calendars.select(*join_keys, "source_pos"), join_keys)


def _all_day_start(offset_hours: int | None) -> Column:
    start_date = parse_date(col("start.date"))
    if offset_hours is not None:
        return start_date.cast("timestamp_ntz") + seconds(offset_hours * 3600)
    zone = known_zone(col("calendar_tz"))
    return when(col("start.date").isNotNull(), local_to_utc(start_date, zone))


def start_instant(all_day_offset_hours: int | None = None) -> Column:
    """Return an event's start timestamp, or null if neither start field can be parsed.

    `start.date` takes precedence over `start.date_time`. It resolves to midnight in the calendar's
    time zone or, if `all_day_offset_hours` is set, to that hour of the date in UTC.
    """
    return coalesce(
        _all_day_start(all_day_offset_hours), parse_instant(col("start.date_time"))
    )


def normalize_starts(
    events: DataFrame, all_day_offset_hours: int | None = None
) -> DataFrame:
    """Replace `start` and `calendar_tz` with a `start_utc` timestamp and an `all_day` flag."""
    day_start = col("day_start")
    return with_columns_evaluated_once(
        events.withColumn("day_start", _all_day_start(all_day_offset_hours)),
        start_utc=coalesce(day_start, parse_instant(col("start.date_time"))),
        all_day=day_start.isNotNull(),
    ).drop("start", "calendar_tz", "day_start")


def may_start_between(earliest: datetime, latest: datetime) -> Column:
    """Build a coarse filter on the unparsed start that supports Parquet predicate pushdown.

    ISO strings sort by date, and the raw date differs from the UTC date by at most one day.
    """
    first_date = date.fromordinal(max(earliest.toordinal() - 1, 1))
    last_date = date.fromordinal(min(latest.toordinal() + 1, date.max.toordinal()))
    lower = first_date.isoformat()
    upper = f"{last_date.isoformat()}T24"
    return col("start.date").between(lower, upper) | col("start.date_time").between(
        lower, upper
    )


def subscribed_events(
    tables: Tables,
    time_range: tuple[datetime, datetime] | None = None,
    all_day_offset_hours: int | None = None,
) -> DataFrame:
    """Return the distinct events of subscribed calendars, with a normalised start or null.

    If `time_range` is set, most events outside it are skipped without being read or parsed.
    """
    events = tables.calendar_events
    if time_range is not None:
        events = events.where(may_start_between(*time_range))
    selected_calendars = select_calendars(tables.subscriptions, tables.calendars)
    return union_calendars(
        normalize_starts(events, all_day_offset_hours).distinct(), selected_calendars
    )


def upcoming_events(
    events: DataFrame, as_of: Column, count: int = UPCOMING_PER_CALENDAR
) -> DataFrame:
    """Return each calendar's next `count` events at or after `as_of`, with a 1-based `pos`."""
    future_events = events.where(col("start_utc") >= as_of)
    return top_per_key(
        future_events, ["user_id", "calendar_id"], ["start_utc", "event_id"], count
    )


def dedupe_events(events: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Deduplicate subscribed events by user, start and summary, counting copies in `n_copies`.

    Keeps the event from the calendar that the user lists first. Events without a start are dropped.
    `n_partitions` sets the parallelism; by default Spark chooses it.
    """
    return aggregate_by_key(
        events.where(col("start_utc").isNotNull()),
        ["user_id", "start_utc", "summary"],
        n_partitions,
        kept=(F.min, struct("source_pos", "event_id", "calendar_id", "all_day")),
        n_copies=(F.sum, lit(1)),
    ).select(
        "user_id",
        "kept.calendar_id",
        "kept.event_id",
        "kept.source_pos",
        "start_utc",
        "kept.all_day",
        "summary",
        "n_copies",
    )


def event_history(tables: Tables) -> DataFrame:
    """Apply `dedupe_events` to all subscribed events, scaling parallelism with the event count.

    Events of non-skewed users are partitioned by calendar to drop exact duplicates and join their
    subscriptions, then by user to deduplicate across calendars. Events of skewed users are
    partitioned by event instead.
    """
    skewed_users, n_regular_partitions, n_skewed_partitions = profile_group_sizes(
        tables.calendar_events, ["user_id"], 1
    )
    regular, skewed = split_by_groups(tables.calendar_events, skewed_users)
    regular = dealt(regular, ["user_id", "calendar_id"], n_regular_partitions)
    regular = subscribed_events(tables.replacing(calendar_events=regular))
    history = dedupe_events(dealt(regular, ["user_id"], n_regular_partitions))
    if skewed is None:
        return history
    skewed = dealt(
        aggregate_by_key(skewed, skewed.columns, n_skewed_partitions),
        EVENT_KEY,
        n_skewed_partitions,
    )
    # The few skewed users' subscriptions can be broadcast, which avoids sorting their calendars.
    _, subscriptions = split_by_groups(tables.subscriptions, skewed_users)
    skewed = subscribed_events(
        tables.replacing(calendar_events=skewed, subscriptions=subscriptions)
    )
    return history.unionByName(dedupe_events(skewed, n_skewed_partitions))


def distinct_events(tables: Tables) -> DataFrame:
    """Return every user's full history of subscribed events, deduplicated."""
    return event_history(tables).drop("n_copies")


def timed_events(tables: Tables) -> DataFrame:
    """Return the distinct events, excluding all-day events."""
    return distinct_events(tables).where(~col("all_day")).drop("all_day")
