"""Data quality checks for settings and records that a digest would omit or render incompletely."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, explode, lit, struct, to_json

from dawnpost.functions.instants import known_zone
from dawnpost.functions.payloads import TIMESTAMP_FORMAT_OPTIONS
from dawnpost.operators.activity import is_span
from dawnpost.operators.events import start_instant
from dawnpost.sources.tables import Tables


def _orphaned_rows(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: str
) -> DataFrame:
    """Return distinct rows whose `foreign_key` is null or has no parent row for the same user."""
    return child_df.distinct().join(parent_df, ["user_id", foreign_key], "left_anti")


def find_invalid_records(tables: Tables) -> DataFrame:
    """Return one row per `problem` and distinct invalid `record`, serialized in full as JSON."""
    labels_in_use = tables.tasks.withColumn(
        "label_id", explode(array_compact("label_ids"))
    )
    invalid_by_problem = {
        "unknown_location": _orphaned_rows(tables.users, tables.locations, "location"),
        "invalid_zone": tables.locations.where(known_zone(col("tz")).isNull()),
        "unknown_calendar_name": _orphaned_rows(
            tables.subscriptions, tables.calendars, "calendar_name"
        ),
        "unlisted_calendar": _orphaned_rows(
            tables.calendar_events, tables.calendars, "calendar_id"
        ),
        "unreadable_start": tables.calendar_events.where(start_instant().isNull()),
        "task_without_project": _orphaned_rows(
            tables.tasks, tables.projects, "project_id"
        ),
        "completion_without_project": _orphaned_rows(
            tables.completions, tables.projects, "project_id"
        ),
        "unknown_label": _orphaned_rows(
            labels_in_use, tables.task_labels, "label_id"
        ).drop("label_id"),
        "untimed_completion": tables.completions.where(col("completed_utc").isNull()),
        "invalid_activity": tables.activity_log.where(~is_span()),
    }
    record = to_json(struct("*"), TIMESTAMP_FORMAT_OPTIONS).alias("record")
    problem_dfs = (
        df.select("user_id", lit(problem).alias("problem"), record)
        for problem, df in invalid_by_problem.items()
    )
    return reduce(DataFrame.union, problem_dfs).distinct()
