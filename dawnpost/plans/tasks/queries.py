"""Task lists, backlog summaries and completed work."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dawnpost.jobs import planning
from dawnpost.operators import completions, projects, tasks
from dawnpost.operators.completions import COMPLETION_KEY
from dawnpost.operators.days import located_users, today, with_local_date
from dawnpost.operators.tasks import TASK_KEY
from dawnpost.plans.defaults import AS_OF
from dawnpost.sources.tables import Tables

_TASK_COLUMNS = [*TASK_KEY, "project_id", "content", "due_date"]
_COMPLETION_COLUMNS = [*COMPLETION_KEY, "project_id", "content", "completed_utc"]


def tasks_due_with_label(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return tasks that are due today or overdue and have the work label."""
    tables = Tables(spark, data_dir)
    due_df = tasks.tasks_due_with_label(
        tables.tasks, tables.task_labels, today(tables, as_of)
    )
    return due_df.select(*_TASK_COLUMNS)


def tasks_due_without_label(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return tasks that are due today or overdue and do not have the work label."""
    tables = Tables(spark, data_dir)
    due_df = tasks.tasks_due_without_label(
        tables.tasks, tables.task_labels, today(tables, as_of)
    )
    return due_df.select(*_TASK_COLUMNS)


def tasks_due_tomorrow(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return tasks due tomorrow in each user's time zone."""
    tables = Tables(spark, data_dir)
    return tasks.tasks_due_tomorrow(tables.tasks, today(tables, as_of)).select(
        *_TASK_COLUMNS
    )


def tasks_with_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every open task with its project's name and position."""
    tables = Tables(spark, data_dir)
    return tasks.with_projects(
        tables.tasks.drop("label_ids").distinct(), tables.projects
    )


def order_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full backlog, numbered by project order and then task order."""
    tasks_df = Tables(spark, data_dir).tasks
    backlog_df = tasks.order_tasks(
        tasks_with_projects(spark, data_dir), sources=tasks_df
    )
    return backlog_df.select("user_id", "pos", "task_id", "content", "project_name")


def due_task_lists(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's three agenda task lists: work, other and tomorrow."""
    tables = Tables(spark, data_dir)
    due_df = tasks.due_tasks(tables.tasks, tables.task_labels, today(tables, as_of))
    enriched_df = tasks.with_projects(due_df, tables.projects)
    ordered_df = tasks.order_tasks(enriched_df, "section", sources=tables.tasks)
    return ordered_df.select(
        "user_id", "section", "pos", "task_id", "content", "project_name"
    )


def schedule_due_tasks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Schedule as many agenda tasks as fit into free half-hour slots from 09:00 to 17:00."""
    return planning.schedule_due_tasks(spark, as_of, data_dir)


def overdue_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize overdue task counts, their age and the latest completion per project."""
    tables = Tables(spark, data_dir)
    days = today(tables, as_of)
    return tasks.overdue_aging(
        tables.tasks, tables.projects, tables.completions, days, as_of
    )


def label_workload(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count open, overdue and upcoming tasks per user and label."""
    tables = Tables(spark, data_dir)
    return tasks.label_workload(tables.tasks, tables.task_labels, today(tables, as_of))


def project_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up open tasks through each user's project hierarchy."""
    tables = Tables(spark, data_dir)
    return projects.project_tree_rollup(tables.projects, tables.tasks)


def completions_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all completions on each user's current local date, before deduplication by task."""
    tables = Tables(spark, data_dir)
    completions_df = completions.completions_today(
        tables.completions, today(tables, as_of)
    )
    return completions_df.select(*_COMPLETION_COLUMNS)


def completions_with_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completion with its project's name."""
    tables = Tables(spark, data_dir)
    enriched_df = tasks.with_projects(
        tables.completions.select(*_COMPLETION_COLUMNS).distinct(), tables.projects
    )
    return enriched_df.select(*_COMPLETION_COLUMNS, "project_name")


def dedupe_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each user's earliest completion per local date, task content and project name."""
    tables = Tables(spark, data_dir)
    completions_df = completions.timed_completions(
        tables.completions, "project_id", "content"
    )
    dated_df = with_local_date(completions_df, located_users(tables), "completed_utc")
    return completions.dedupe_completions(
        tasks.with_projects(dated_df, tables.projects)
    )


def order_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal's numbered list of completed tasks for every day in the history."""
    deduped_df = dedupe_completions(spark, data_dir).drop("n_ticks")
    return completions.order_completions(
        deduped_df, Tables(spark, data_dir).completions
    )


def completed_today(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the tasks each user completed today, deduplicated and numbered oldest first."""
    tables = Tables(spark, data_dir)
    days = today(tables, as_of)
    completions_df = days.near(tables.completions, "completed_utc")
    completed_tasks_df = completions.completed_tasks(
        completions_df, tables.projects, days
    )
    return completions.order_completions(completed_tasks_df, completions_df).select(
        "user_id", "pos", "completion_id", "completed_utc", "content", "project_name"
    )


def completion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completions per user and local date."""
    tables = Tables(spark, data_dir)
    return completions.completion_counts(tables.completions, located_users(tables))


def completion_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's streaks of consecutive days with a completed task."""
    return completions.completion_streaks(completion_counts(spark, data_dir))


def plan_versus_done(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each user's morning plan with their planned and unplanned completions."""
    tables = Tables(spark, data_dir)
    return completions.plan_versus_done(
        tables.tasks, tables.completions, today(tables, as_of)
    )
