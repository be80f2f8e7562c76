"""Load job that syncs all seven fetched tables and reports change counts.

Lists (calendars, projects, labels, tasks) are replaced for every user whose fetch succeeded. Events
are upserted. Completions and forecasts are append-only, and existing records are skipped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.jobs.ingest import FEED_SCANNERS
from dawnpost.jobs.sync import open_event_history, read_baseline, upsert_events
from dawnpost.operators.changes import list_changes, task_changes
from dawnpost.operators.completions import COMPLETION_KEY
from dawnpost.session import run_concurrently
from dawnpost.sources import feeds
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.snapshots import get_users_with_usable_snapshots
from dawnpost.sources.tables import Tables

_FEEDS = [
    "forecast",
    "calendars",
    "events",
    "projects",
    "labels",
    "tasks",
    "completions",
]
_FORECAST_KEY = ["location_id", "forecast_date", "fetched_at"]

# Maps each list table to its feed and the function that diffs its stored and fetched records.
_LIST_TABLES = {
    "calendars": ("calendars", partial(list_changes, key=["user_id", "calendar_id"])),
    "projects": ("projects", partial(list_changes, key=["user_id", "project_id"])),
    "task_labels": ("labels", partial(list_changes, key=["user_id", "label_id"])),
    "tasks": ("tasks", task_changes),
}

# The outcomes counted by each metric in the sync summary.
_OUTCOMES_BY_METRIC = {
    "n_rows": ["written"],
    "n_inserted": ["added", "inserted"],
    "n_updated": ["changed", "updated"],
    "n_deleted": ["closed"],
}


def sync_stored_tables(
    spark: SparkSession, input_folder: str, store_folder: str
) -> DataFrame:
    """Apply the responses to working copies of all seven tables, and return a change summary.

    For each table and owner (a user, or a location for forecasts), the summary counts total rows
    and the rows this run inserted, updated and deleted. It is saved to `last_sync` in the store,
    and unusable responses are quarantined in `set_aside`. If `store_folder` is the input folder,
    all other jobs read the copies. Each table is committed independently, so after an interruption
    the next run changes only the remaining tables.
    """
    tables = Tables(spark, input_folder)
    summary_table = OutputTable(spark, f"{store_folder}/last_sync")
    quarantine_table = OutputTable(spark, f"{store_folder}/set_aside")
    with scratch.scope(spark):
        snapshots = feeds.current_responses(tables.feed_snapshots, _FEEDS)
        unusable = snapshots.where(col("usable_as") == "nothing").drop("usable_as")
        completions = feeds.scan_completions(tables.feed_snapshots)
        append_history = partial(_append_history, tables, store_folder)
        *outcome_dfs, _ = run_concurrently(
            spark,
            *(
                partial(_replace_lists, tables, store_folder, name, snapshots)
                for name in _LIST_TABLES
            ),
            partial(_upsert_events, tables, store_folder, snapshots),
            partial(append_history, "completions", COMPLETION_KEY, completions),
            partial(
                append_history,
                "forecasts",
                _FORECAST_KEY,
                feeds.scan_forecasts(snapshots),
            ),
            partial(quarantine_table.append_new, unusable, ["snapshot_id"]),
        )
        outcome = col("outcome")
        counts = (
            count_if(outcome.isin(outcomes)).alias(name)
            for name, outcomes in _OUTCOMES_BY_METRIC.items()
        )
        summary_table.replace(
            union_by_name(*outcome_dfs).groupBy("table_name", "owner_id").agg(*counts)
        )
    return summary_table.read()


def _replace_lists(
    tables: Tables, store_folder: str, name: str, snapshots: DataFrame
) -> DataFrame:
    feed, compare = _LIST_TABLES[name]
    target = OutputTable(tables.spark, f"{store_folder}/{name}")
    stored = read_baseline(target, getattr(tables, name))
    fetched = FEED_SCANNERS[feed](snapshots)
    fetched_users = get_users_with_usable_snapshots(snapshots, feed)
    changes = scratch.stage(compare(stored, fetched, fetched_users))
    target.replace(changes.where(col("outcome") != "closed").select(*stored.columns))
    return _build_outcome_rows(name, "user_id", changes, target.read())


def _upsert_events(
    tables: Tables, store_folder: str, snapshots: DataFrame
) -> DataFrame:
    target = open_event_history(tables.spark, f"{store_folder}/calendar_events")
    changes = upsert_events(
        target, tables.calendar_events, feeds.scan_calendar_events(snapshots)
    )
    return _build_outcome_rows("calendar_events", "user_id", changes, target.read())


def _append_history(
    tables: Tables, store_folder: str, name: str, key: list[str], fetched: DataFrame
) -> DataFrame:
    target = OutputTable(tables.spark, f"{store_folder}/{name}")
    stored = read_baseline(target, getattr(tables, name))
    new_rows = scratch.stage(
        fetched.join(stored.select(*key).distinct(), key, "left_anti")
    )
    if target.exists():
        # Only tables created by `merge_completions` have `origin`; the others drop it on append.
        target.append_new(new_rows.withColumn("origin", lit("feed")), key)
    else:
        target.append_new(stored.unionByName(new_rows), key)
    return _build_outcome_rows(
        name, key[0], new_rows.withColumn("outcome", lit("added")), target.read()
    )


def _build_outcome_rows(
    name: str, owner_column: str, changes: DataFrame, written: DataFrame
) -> DataFrame:
    """Return each compared record's `outcome`, plus a "written" row per record in `written`."""
    written_outcomes = written.select(owner_column, lit("written").alias("outcome"))
    outcomes = changes.select(owner_column, "outcome").unionByName(written_outcomes)
    return outcomes.select(
        lit(name).alias("table_name"), col(owner_column).alias("owner_id"), "outcome"
    )
