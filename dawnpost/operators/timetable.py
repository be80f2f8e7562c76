"""Schedule agenda tasks into the free time slots between today's and tomorrow's events.

Each user's slot array is bounded regardless of their event and task counts. Events only remove
slots from the array, and tasks are assigned to slots by their rank in the scheduling order.
"""

from dataclasses import dataclass
from datetime import time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    date_add,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
)

from dawnpost.functions.display import clock_12
from dawnpost.functions.instants import local_to_utc, local_time, seconds
from dawnpost.operators.days import MAX_DAY_LENGTH, Days
from dawnpost.operators.events import dedupe_events, subscribed_events
from dawnpost.operators.tasks import WORK_LABEL, due_tasks, task_order, with_projects
from dawnpost.skew import (
    GroupWindow,
    busy_users,
    join_aggregated,
    split_by_groups,
    walk_apart,
)
from dawnpost.sources.tables import Tables

_SECTION_PRIORITY = ["work", "other", "tomorrow"]


@dataclass(frozen=True)
class WorkingDay:
    """Scheduling settings: local working hours, slot duration and assumed event duration."""

    start: time = time(9)
    end: time = time(17)
    slot_minutes: int = 30
    event_minutes: int = 60

    def __post_init__(self):
        if min(self.slot_minutes, self.event_minutes) < 1 or not self.slot_offsets():
            raise ValueError(
                "slots and events need a length, and the day room for one slot"
            )

    def slot_offsets(self) -> range:
        """Return the start offset of each full slot, in wall-clock seconds since midnight."""
        start, end = (
            3600 * t.hour + 60 * t.minute + t.second for t in (self.start, self.end)
        )
        return range(start, end - 60 * self.slot_minutes + 1, 60 * self.slot_minutes)


def open_slots(days: Days, working_day: WorkingDay) -> DataFrame:
    """Return each user's day bounds with sorted upcoming `slots` for today and tomorrow.

    Slots that start in a DST gap are dropped, and those in a DST overlap appear only once.
    """
    tz = col("tz")
    offsets = working_day.slot_offsets()
    offset_array = sequence(*map(lit, (offsets.start, offsets[-1], offsets.step)))

    def build_local_starts(day: Column) -> Column:
        return transform(
            offset_array, lambda offset: day.cast("timestamp_ntz") + seconds(offset)
        )

    local_starts = concat(
        *(build_local_starts(date_add("local_date", n)) for n in (0, 1))
    )
    valid_starts = F.filter(
        local_starts, lambda ts: local_time(local_to_utc(ts, tz), tz) == ts
    )
    utc_starts = transform(valid_starts, lambda ts: local_to_utc(ts, tz))
    return days.bounds.withColumn(
        "slots", F.filter(utc_starts, lambda ts: ts >= col("as_of_utc"))
    )


def free_slots(events: DataFrame, days: Days, working_day: WorkingDay) -> DataFrame:
    """Return `open_slots` without the slots that overlap an event. Adjacent slots are kept."""
    slots = open_slots(days, working_day)
    start = col("start_utc")
    slot_length = seconds(60 * working_day.slot_minutes)
    event_length = seconds(60 * working_day.event_minutes)
    overlaps = F.filter(
        "slots", lambda ts: (ts < start + event_length) & (start < ts + slot_length)
    )
    occupied_slots = (
        events.select("user_id", start)
        .join(slots.select("user_id", "slots"), "user_id")
        .select("user_id", explode(overlaps).alias("slot"))
        .groupBy("user_id")
        .agg(collect_set("slot").alias("struck"))
    )
    available = coalesce(array_except("slots", "struck"), "slots")
    return (
        slots.join(occupied_slots, "user_id", "left")
        .withColumn("slots", available)
        .drop("struck")
    )


def timetable(
    tables: Tables,
    days: Days,
    working_day: WorkingDay = WorkingDay(),
    work_label: str = WORK_LABEL,
) -> DataFrame:
    """Assign each agenda task a `slot_utc`, `slot_date` and `time_label` (null if unscheduled).

    Tasks are ranked by section (`work`, `other`, `tomorrow`), then by agenda order. Each task gets
    the earliest remaining free slot, except that tomorrow's tasks cannot use today's slots.
    All-day events do not block any slots.
    """
    section = col("section")
    is_for_tomorrow = col("section") == "tomorrow"

    def add_running_counts(tasks: DataFrame, window: GroupWindow) -> DataFrame:
        counts = {"turn": lit(1), "turn_tomorrow": is_for_tomorrow.cast("int")}
        return window.up_to(
            tasks, **{name: (F.sum, value) for name, value in counts.items()}
        )

    agenda_tasks = due_tasks(tables.tasks, tables.task_labels, days, work_label)
    regular, skewed = split_by_groups(
        with_projects(agenda_tasks, tables.projects), busy_users(tables.tasks)
    )
    sort_keys = [array_position(lit(_SECTION_PRIORITY), section), *task_order()]
    ranked_tasks = walk_apart(
        regular, skewed, ["user_id"], sort_keys, add_running_counts
    )

    time_range = (
        days.earliest - timedelta(minutes=working_day.event_minutes),
        days.latest + MAX_DAY_LENGTH,
    )
    events = dedupe_events(subscribed_events(tables, time_range)).where(~col("all_day"))
    free_today = size(F.filter("slots", lambda slot: slot < col("d1"))).alias(
        "free_today"
    )
    availability = free_slots(events, days, working_day).select(
        "user_id", "tz", "slots", free_today
    )

    min_position = when(is_for_tomorrow, col("free_today") + col("turn_tomorrow"))
    slot = get("slots", (greatest("turn", min_position) - 1).try_cast("int"))
    local_start = local_time(slot, col("tz"))
    return join_aggregated(ranked_tasks, availability, ["user_id"]).select(
        "user_id",
        "task_id",
        section,
        "content",
        "project_name",
        slot.alias("slot_utc"),
        local_start.cast("date").alias("slot_date"),
        clock_12(local_start).alias("time_label"),
    )
