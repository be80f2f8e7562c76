"""Change detection between newly fetched records and the stored tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when

from dawnpost.operators.events import EVENT_KEY
from dawnpost.operators.tasks import TASK_KEY, label_list


def refresh_lists(
    stored: DataFrame, fetched: DataFrame, answered: DataFrame
) -> DataFrame:
    """Replace each `answered` user's stored rows with the fetched snapshot, even if it is empty.

    Other users keep their stored rows. `origin` records the source of each row.
    """
    retained = stored.join(answered, "user_id", "left_anti")
    return fetched.withColumn("origin", lit("feed")).unionByName(
        retained.withColumn("origin", lit("stored"))
    )


def _join_old_and_new(
    stored: DataFrame, fetched: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Return one row per key with the structs `old`, `new` and `current` (`new`, else `old`)."""
    values = struct(*(column for column in stored.columns if column not in key))
    old = stored.select(*key, values.alias("old")).dropDuplicates(key)
    new = fetched.select(*key, values.alias("new"))
    return old.join(new, key, how).withColumn("current", coalesce("new", "old"))


def event_changes(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return each fetched event with its upsert `outcome`: inserted, updated or unchanged."""

    def build_comparison_struct(side: str) -> Column:
        fields = ("summary", "start.date", "start.date_time", "calendar_tz")
        return struct(*(f"{side}.{name}" for name in fields))

    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(
            build_comparison_struct("old") == build_comparison_struct("new"),
            "unchanged",
        )
        .otherwise("updated")
    )
    joined = _join_old_and_new(stored, fetched, EVENT_KEY, "right")
    return joined.select(*EVENT_KEY, "current.*", outcome.alias("outcome"))


def retained_events(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return stored events missing from `fetched`, marked as `kept`.

    A fetched page covers only a few days, so a missing event is not treated as deleted.
    """
    unmatched = stored.dropDuplicates(EVENT_KEY).join(fetched, EVENT_KEY, "left_anti")
    return unmatched.withColumn("outcome", lit("kept"))


def list_changes(
    stored: DataFrame,
    fetched: DataFrame,
    answered: DataFrame,
    key: list[str],
    compared: Callable[[str], Column] = col,
    **figures: Column,
) -> DataFrame:
    """Return each list record with its `outcome`: added, changed, unchanged, closed or kept.

    A missing record is closed only if its user is in `answered`, never when the fetch failed.
    `compared` selects the fields of the `old` and `new` structs to compare (all by default).
    `figures` are additional derived columns to include in the result.
    """
    outcome = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), when(col("answered"), "closed").otherwise("kept"))
        .when(compared("old") == compared("new"), "unchanged")
        .otherwise("changed")
    )
    joined = _join_old_and_new(stored, fetched, key, "full")
    flagged = joined.join(answered.withColumn("answered", lit(True)), "user_id", "left")
    return flagged.withColumns(figures).select(
        *key, "current.*", outcome.alias("outcome"), *figures
    )


def task_changes(
    stored: DataFrame, fetched: DataFrame, answered: DataFrame
) -> DataFrame:
    """Return each task with its `outcome` (see `list_changes`) and due date shift, `days_moved`."""

    def build_comparison_struct(side: str) -> Column:
        fields = ("project_id", "content", "task_order", "due_date")
        labels = label_list(col(f"{side}.label_ids")).alias("labels")
        return struct(*(f"{side}.{name}" for name in fields), labels)

    days_moved = datediff("new.due_date", "old.due_date").cast("long")
    return list_changes(
        stored,
        fetched,
        answered,
        TASK_KEY,
        build_comparison_struct,
        days_moved=days_moved,
    )
