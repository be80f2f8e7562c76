"""Task completions: journal entries, daily counts, streaks and planned-versus-actual metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from dawnpost.operators.days import USER_DAY, Days, with_local_date
from dawnpost.operators.tasks import TASK_KEY, with_projects
from dawnpost.skew import number_rows

COMPLETION_KEY = ["user_id", "completion_id"]
# Deduplication key for the journal's completed tasks.
LIST_ITEM_KEY = [*USER_DAY, "content", "project_name"]


def completion_order() -> list[Column]:
    return [col("completed_utc"), col("completion_id")]


def timed_completions(completions: DataFrame, *columns: str) -> DataFrame:
    """Return distinct completions with a non-null timestamp, including the given `columns`."""
    timestamped = completions.where(col("completed_utc").isNotNull())
    return timestamped.select(*COMPLETION_KEY, *columns, "completed_utc").distinct()


def completions_today(completions: DataFrame, days: Days) -> DataFrame:
    """Return distinct completions for the covered days, including late-arriving records."""
    deduplicated = timed_completions(completions, "task_id", "project_id", "content")
    return days.records(deduplicated, "completed_utc")


def dedupe_completions(completions: DataFrame) -> DataFrame:
    """Keep the earliest completion per user, day, content and project name.

    Expects distinct completions and counts each group in `n_ticks`. Projects with the same name
    are grouped together, as are all unknown projects.
    """
    return (
        completions.groupBy(*LIST_ITEM_KEY)
        .agg(
            F.min(struct(*completion_order())).alias("first"),
            count("*").alias("n_ticks"),
        )
        .select(*LIST_ITEM_KEY, "first.*", "n_ticks")
    )


def completed_tasks(
    completions: DataFrame, projects: DataFrame, days: Days
) -> DataFrame:
    """Return the journal's completed tasks for each covered day."""
    enriched = with_projects(
        completions_today(completions, days), days.for_join(projects)
    )
    return dedupe_completions(enriched).drop("n_ticks")


def order_completions(
    completions: DataFrame, sources: DataFrame | None = None
) -> DataFrame:
    """Assign row numbers to completions within each user and day, oldest first."""
    return number_rows(completions, USER_DAY, completion_order(), sources)


def completion_counts(completions: DataFrame, user_locations: DataFrame) -> DataFrame:
    """Count completions per user and local date, omitting days with none."""
    return (
        with_local_date(timed_completions(completions), user_locations, "completed_utc")
        .groupBy(*USER_DAY)
        .agg(count("*").alias("n_completed"))
    )


def completion_streaks(daily_counts: DataFrame) -> DataFrame:
    """Find streaks of consecutive days with a completion. Ties for longest go to the most recent.

    The windows run over at most one row per user and day, so high-volume users do not cause skew.
    """
    user_window = Window.partitionBy("user_id")
    # Gaps and islands: date minus row number is constant within a streak.
    streak_key = date_sub(
        "local_date", row_number().over(user_window.orderBy("local_date"))
    )
    longest_first = user_window.orderBy(desc("n_days"), desc("first_date"))
    return (
        daily_counts.withColumn("run", streak_key)
        .groupBy("user_id", "run")
        .agg(
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            count("*").alias("n_days"),
            F.sum("n_completed").alias("n_completed"),
        )
        .withColumn("is_longest", row_number().over(longest_first) == 1)
        .drop("run")
    )


def plan_versus_done(tasks: DataFrame, completions: DataFrame, days: Days) -> DataFrame:
    """Count each user's tasks due by today, how many were completed, and unplanned completions."""
    planned = (
        days.attach(tasks.select(*TASK_KEY, "due_date").distinct(), "local_date")
        .where(col("due_date") <= col("local_date"))
        .select(*TASK_KEY, lit(True).alias("planned"), lit(0).alias("ticks"))
    )
    completed = completions_today(completions, days).select(
        *TASK_KEY, lit(False).alias("planned"), lit(1).alias("ticks")
    )
    per_task = (
        planned.unionByName(completed)
        .groupBy(*TASK_KEY)
        .agg(F.max("planned").alias("planned"), F.sum("ticks").alias("ticks"))
    )
    per_user = per_task.groupBy("user_id").agg(
        count_if("planned").alias("n_planned"),
        count_if(col("planned") & (col("ticks") > 0)).alias("n_done"),
        F.sum(when(~col("planned"), col("ticks"))).alias("n_unplanned"),
    )
    return (
        days.bounds.select("user_id")
        .join(per_user, "user_id", "left")
        .fillna(0)
        .withColumn("done_share", try_divide("n_done", "n_planned"))
    )
