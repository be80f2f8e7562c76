"""Planning jobs that schedule due tasks and analyze productivity factors."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from dawnpost import scratch
from dawnpost.models.productivity import estimate_factor_effects, build_daily_features
from dawnpost.operators.days import located_users, today
from dawnpost.operators.tasks import WORK_LABEL
from dawnpost.operators.timetable import WorkingDay, timetable
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.tables import Tables


def schedule_due_tasks(
    spark: SparkSession,
    as_of: datetime,
    input_folder: str,
    day_start: time = WorkingDay.start,
    day_end: time = WorkingDay.end,
    slot_minutes: int = WorkingDay.slot_minutes,
    event_minutes: int = WorkingDay.event_minutes,
    work_label: str = WORK_LABEL,
) -> DataFrame:
    """Assign each task on every user's agenda to a free slot today or tomorrow, if available.

    Slots fall between `day_start` and `day_end` in the user's local time. Events have no end time,
    so each is assumed to last `event_minutes`.
    """
    working_day = WorkingDay(day_start, day_end, slot_minutes, event_minutes)
    tables = Tables(spark, input_folder)
    return timetable(tables, today(tables, as_of), working_day, work_label)


def productivity_factors(
    spark: SparkSession, input_folder: str, days_folder: str
) -> DataFrame:
    """Overwrite the daily feature table and estimate each factor's association with each outcome."""
    tables = Tables(spark, input_folder)
    feature_table = OutputTable(spark, days_folder)
    with scratch.scope(spark):
        feature_table.replace(
            build_daily_features(tables, scratch.stage(located_users(tables)))
        )
        return estimate_factor_effects(feature_table.read())
