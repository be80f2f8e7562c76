"""Jobs that backfill the journal archive and update it with late-arriving records."""

from datetime import date, timedelta
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from dawnpost import scratch
from dawnpost.operators.days import Days, located_users
from dawnpost.operators.digests import DigestRules, journals
from dawnpost.operators.history import days_with_late_arrivals
from dawnpost.sources.outputs import OutputTable
from dawnpost.sources.tables import Tables
from dawnpost.sources.upserts import upsert

JOURNAL_KEY = ["user_id", "report_date"]
_LINE_COUNTS = {
    "n_events": "day_events",
    "n_completed": "completed_tasks",
    "n_activities": "time_spent",
}


def open_archive(spark: SparkSession, archive_folder: str) -> OutputTable:
    """Return the journal archive table, partitioned by `report_date`."""
    return OutputTable(spark, archive_folder, ["report_date"])


def _build_archive_rows(tables: Tables, days: Days, rules: DigestRules) -> DataFrame:
    counts = (
        col("line_counts")[section].alias(name)
        for name, section in _LINE_COUNTS.items()
    )
    return journals(tables, days, rules).select(
        *JOURNAL_KEY, "subject", *counts, "shown_seconds", "html"
    )


def backfill(
    spark: SparkSession,
    first: date,
    last: date,
    input_folder: str,
    archive_folder: str,
    days_per_step: int = 31,
    rules: DigestRules = DigestRules(),
) -> DataFrame:
    """Backfill and return all users' journals from `first` to `last`, inclusive.

    Each batch of days is built in a single pass over the tables and committed together with its
    progress checkpoint, so a restart resumes from the first incomplete batch.
    """
    if last < first:
        raise ValueError(f"the last day {last} is before the first, {first}")
    tables = Tables(spark, input_folder)
    users_df = located_users(tables)
    archive = open_archive(spark, archive_folder)

    requested_days = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    finished_days = set(archive.progress().get("finished_days", []))
    pending_ranges = [
        list(group)
        for done, group in groupby(requested_days, lambda d: str(d) in finished_days)
        if not done
    ]
    for batch in (
        batch
        for day_range in pending_ranges
        for batch in batched(day_range, days_per_step)
    ):
        finished_days.update(map(str, batch))
        with scratch.scope(spark):
            days = Days.between(users_df, batch[0], batch[-1]).staged()
            journals_df = archive.by_partition(_build_archive_rows(tables, days, rules))
            archive.replace(
                journals_df,
                [(day,) for day in batch],
                finished_days=sorted(finished_days),
            )
    return archive.read([(day,) for day in requested_days])


def reissue(
    spark: SparkSession,
    input_folder: str,
    archive_folder: str,
    first: date | None = None,
    rules: DigestRules = DigestRules(),
) -> DataFrame:
    """Rebuild the journals for days with late-arriving records.

    Scans the full history, or from `first` onward, and rewrites only the date partitions in which
    a journal changed. Returns each affected day with its late arrivals and journal metrics.
    """
    tables = Tables(spark, input_folder)
    users_df = located_users(tables)
    archive = open_archive(spark, archive_folder)

    stale_df = scratch.stage(
        days_with_late_arrivals(
            tables.completions, tables.activity_log, users_df, first
        )
    )
    stale_dates = stale_df.select("local_date").distinct().collect()

    rebuilt_df = _build_archive_rows(tables, Days.listed(users_df, stale_df), rules)
    if not archive.exists():
        upsert(archive, rebuilt_df, JOURNAL_KEY)
    else:
        rebuilt_df = scratch.stage(rebuilt_df)
        changed_df = scratch.stage(
            _compute_fingerprints(rebuilt_df).subtract(
                _compute_fingerprints(archive.read(stale_dates))
            )
        )
        if not changed_df.isEmpty():
            upsert(
                archive,
                rebuilt_df.join(changed_df, JOURNAL_KEY, "left_semi"),
                JOURNAL_KEY,
            )

    metrics_df = archive.read(stale_dates).select(
        *JOURNAL_KEY, *_LINE_COUNTS, "shown_seconds"
    )
    return stale_df.withColumnRenamed("local_date", "report_date").join(
        metrics_df, JOURNAL_KEY
    )


def _compute_fingerprints(journals_df: DataFrame) -> DataFrame:
    return journals_df.select(
        *JOURNAL_KEY, "subject", "shown_seconds", sha2("html", 256)
    )
