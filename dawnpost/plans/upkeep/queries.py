"""Queries that apply fetched responses to the stored tables and validate those tables."""

from pyspark.sql import DataFrame, SparkSession

from dawnpost.functions.mail import is_address
from dawnpost.jobs import erasure, ingest, store, sync
from dawnpost.plans.feeds.queries import flatten_events, flatten_tasks
from dawnpost.scratch import new_folder
from dawnpost.sources.tables import Tables


def refresh_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's fetched projects, falling back to stored ones if every fetch failed."""
    return sync.refresh_projects(spark, data_dir, new_folder(spark, "projects"))


def refresh_task_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's fetched labels, falling back to stored ones if every fetch failed."""
    return sync.refresh_task_labels(spark, data_dir, new_folder(spark, "labels"))


def upsert_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched events into the event history and return each event with its outcome."""
    changes_df = sync.upsert_calendar_events(
        spark, data_dir, new_folder(spark, "events")
    )
    return flatten_events(changes_df, "outcome")


def sync_open_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored or fetched task and whether the fetch added, changed or closed it."""
    return flatten_tasks(
        sync.sync_open_tasks(spark, data_dir, new_folder(spark, "tasks"))
    )


def merge_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored completions with newly fetched ones appended."""
    return sync.merge_completions(spark, data_dir, new_folder(spark, "completions"))


def sync_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load and return total and changed record counts per fetched table and owner."""
    return store.sync_stored_tables(spark, data_dir, new_folder(spark, "store"))


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each project's name and position across fetches."""
    return sync.record_project_history(spark, data_dir, new_folder(spark, "history"))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records that a digest would omit or show without a project, per user and problem."""
    return ingest.audit(spark, data_dir, new_folder(spark, "audit"))


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deleted and retained rows per table and owner on erasing invalid-email accounts."""
    users_df = Tables(spark, data_dir).users
    invalid_email_df = users_df.where(~is_address(users_df["email"]))
    return erasure.erase_accounts(
        spark, invalid_email_df, data_dir, new_folder(spark, "store")
    )
