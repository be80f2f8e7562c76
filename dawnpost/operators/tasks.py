"""Open tasks: the agenda's three lists, and summaries of the backlog."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_if,
    datediff,
    explode,
    explode_outer,
    lit,
    min_by,
    struct,
    when,
)

from dawnpost.functions.instants import instant
from dawnpost.operators.days import Days
from dawnpost.skew import nulls_last, number_rows

TASK_KEY = ["user_id", "task_id"]
PROJECT_KEY = ["user_id", "project_id"]
LABEL_KEY = ["user_id", "label_id"]
WORK_LABEL = "Work"


def task_order() -> list[Column]:
    return [*nulls_last("project_order"), *nulls_last("task_order"), col("task_id")]


def days_overdue() -> Column:
    """Return the days since a task was due: 0 if due today and -1 if due tomorrow."""
    return datediff("local_date", "due_date").cast("long")


def label_list(label_ids: Column) -> Column:
    """Format the non-null label ids as a comma-separated string."""
    return array_join(label_ids.cast("array<string>"), ",")


def with_projects(df: DataFrame, projects: DataFrame) -> DataFrame:
    """Add `project_name` and `project_order` to tasks or completions; null if unknown."""
    project_lookup = projects.select(*PROJECT_KEY, "project_name", "project_order")
    return df.join(project_lookup, PROJECT_KEY, "left")


def with_label_flag(
    tasks: DataFrame, task_labels: DataFrame, label: str = WORK_LABEL
) -> DataFrame:
    """Replace `label_ids` with a `has_label` flag. Expects deduplicated tasks.

    Labels are looked up per user. The flag is true if one of the task's labels exactly matches
    `label`, false if it only has other known labels, and null if it has no known labels.
    """
    matches_label = col("label_name").eqNullSafe(label).alias("has_label")
    task_columns = [column for column in tasks.columns if column != "label_ids"]
    return (
        tasks.select(*task_columns, explode_outer("label_ids").alias("label_id"))
        .join(task_labels.select(*LABEL_KEY, matches_label), LABEL_KEY, "left")
        .groupBy(*task_columns)
        .agg(F.max("has_label").alias("has_label"))
    )


def may_be_due(days: Days) -> Column:
    """Return a join-free prefilter that keeps every task due by tomorrow in any user's time zone."""
    return col("due_date") <= days.latest.date() + timedelta(days=1)


def _due_by_tomorrow(tasks: DataFrame, days: Days) -> DataFrame:
    candidates = tasks.where(may_be_due(days)).distinct()
    return days.attach(candidates, "local_date").where(days_overdue() >= -1)


def due_tasks(
    tasks: DataFrame, task_labels: DataFrame, days: Days, label: str = WORK_LABEL
) -> DataFrame:
    """Return the deduplicated agenda tasks with their `section`.

    Tasks due today or overdue go in `work` if they have the label and in `other` if not. Tasks due
    tomorrow go in `tomorrow` regardless of labels. Tasks with no due date are excluded.
    """
    section = (
        when(days_overdue() < 0, "tomorrow")
        .when(col("has_label"), "work")
        .otherwise("other")
    )
    flagged = with_label_flag(
        _due_by_tomorrow(tasks, days), days.for_join(task_labels), label
    )
    return flagged.withColumn("section", section).drop("has_label")


def tasks_due_with_label(
    tasks: DataFrame, task_labels: DataFrame, days: Days, label: str = WORK_LABEL
) -> DataFrame:
    """Return tasks due today or overdue that have the label."""
    return due_tasks(tasks, task_labels, days, label).where(col("section") == "work")


def tasks_due_without_label(
    tasks: DataFrame, task_labels: DataFrame, days: Days, label: str = WORK_LABEL
) -> DataFrame:
    """Return tasks due today or overdue that lack the label, including unlabelled tasks."""
    return due_tasks(tasks, task_labels, days, label).where(col("section") == "other")


def tasks_due_tomorrow(tasks: DataFrame, days: Days) -> DataFrame:
    """Return tasks due tomorrow in the user's time zone."""
    return _due_by_tomorrow(tasks, days).where(days_overdue() < 0).drop("label_ids")


def order_tasks(
    tasks: DataFrame, *group_keys: str, sources: DataFrame | None = None
) -> DataFrame:
    """Number each user's tasks in project order and then task order; unknown projects go last."""
    return number_rows(tasks, ["user_id", *group_keys], task_order(), sources)


def overdue_aging(
    tasks: DataFrame,
    projects: DataFrame,
    completions: DataFrame,
    days: Days,
    as_of: datetime,
) -> DataFrame:
    """Return counts by age, the oldest task and the last completion per project with overdue tasks."""
    age = col("age")
    candidates = tasks.where(col("due_date") < days.latest.date())
    overdue = (
        days.attach(
            candidates.select(*PROJECT_KEY, "task_id", "due_date").distinct(),
            "local_date",
        )
        .withColumn("age", days_overdue())
        .where(age > 0)
        .groupBy(*PROJECT_KEY)
        .agg(
            count_if(age <= 7).alias("n_week"),
            count_if(age.between(8, 30)).alias("n_month"),
            count_if(age > 30).alias("n_older"),
            F.max(age).alias("max_age_days"),
            min_by("task_id", struct(-age, "task_id")).alias("oldest_task_id"),
        )
    )
    last_completed = (
        completions.where(col("completed_utc") < instant(as_of))
        .groupBy(*PROJECT_KEY)
        .agg(F.max("completed_utc").alias("last_completed_utc"))
    )
    metric_columns = [column for column in overdue.columns if column not in PROJECT_KEY]
    return (
        with_projects(overdue, projects)
        .join(last_completed, PROJECT_KEY, "left")
        .select(*PROJECT_KEY, "project_name", *metric_columns, "last_completed_utc")
    )


def label_workload(tasks: DataFrame, task_labels: DataFrame, days: Days) -> DataFrame:
    """Count open tasks per label, in total and by due status, including unused labels."""
    age = col("age")
    count_conditions = {
        "n_open": lit(True),
        "n_overdue": age > 0,
        "n_today": age == 0,
        "n_tomorrow": age == -1,
        "n_undated": age.isNull(),
    }
    labelled = tasks.select(
        *TASK_KEY, "due_date", explode("label_ids").alias("label_id")
    )
    counts = (
        days.attach(labelled.distinct(), "local_date")
        .withColumn("age", days_overdue())
        .groupBy(*LABEL_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        days.attach(task_labels)
        .join(counts, LABEL_KEY, "left")
        .fillna(0, list(count_conditions))
    )
