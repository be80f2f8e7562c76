"""Daily digest jobs and the outbox they publish messages to."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, translate

from dawnpost import scratch
from dawnpost.functions.columns import union_by_name
from dawnpost.functions.instants import to_naive_utc
from dawnpost.jobs.sync import current_labels, current_projects
from dawnpost.operators.days import Days, located_users, today
from dawnpost.operators.digests import DigestRules, agendas, journals
from dawnpost.operators.tasks import may_be_due
from dawnpost.operators.timeline import may_be_shown
from dawnpost.session import run_concurrently
from dawnpost.sources import feeds
from dawnpost.sources.outputs import ConcurrentWriteError, OutputTable
from dawnpost.sources.schemas import FEEDS
from dawnpost.sources.tables import Tables

DIGEST_KINDS = ("agenda", "journal")

_COMMON_TABLES = (
    "users",
    "locations",
    "subscriptions",
    "calendars",
    "calendar_events",
    "projects",
)
_STORED_TABLES = {
    "agenda": (*_COMMON_TABLES, "forecasts", "task_labels", "tasks"),
    "journal": (*_COMMON_TABLES, "completions", "activity_log"),
}
_FEEDS = {
    "agenda": ["forecast", "calendars", "events", "projects", "labels", "tasks"],
    "journal": ["calendars", "events", "projects", "completions", "activity"],
}
_MESSAGE_COLUMNS = (
    "user_id report_date subject sender recipient text line_counts parts html".split()
)


def run_id(as_of: datetime) -> str:
    """The name of the run at an instant, like 20240310T123000Z."""
    return f"{to_naive_utc(as_of):%Y%m%dT%H%M%SZ}"


class Outbox:
    """The `messages` table, plus a `set_aside` table of quarantined responses per digest kind.

    Messages are partitioned by run and kind. A run spans two or three local dates, some of which
    overlap with the next run, so partitioning by date would let runs overwrite each other.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.messages = OutputTable(spark, f"{folder}/messages", ["run_id", "kind"])
        self.set_aside = {
            kind: OutputTable(spark, f"{folder}/set_aside/{kind}")
            for kind in DIGEST_KINDS
        }

    def write(self, as_of: datetime, digests: dict[str, DataFrame]) -> None:
        """Atomically overwrite a run's messages for the given digest kinds."""
        run = run_id(as_of)
        message_dfs = (
            df.select(
                lit(run).alias("run_id"), lit(kind).alias("kind"), *_MESSAGE_COLUMNS
            )
            for kind, df in digests.items()
        )
        partitions = [(run, kind) for kind in digests]
        self.messages.replace(
            union_by_name(*message_dfs), partitions, **{run: "written"}
        )

    def write_unusable(self, kinds: Sequence[str], snapshots: DataFrame) -> None:
        """Quarantine unusable responses from each kind's feeds or unknown feeds, without duplicates."""
        rejected = snapshots.where(col("usable_as") == "nothing").drop("usable_as")
        feed = col("feed")
        for kind in kinds:
            rejected_for_kind = rejected.where(
                feed.isin(_FEEDS[kind]) | ~feed.isin(*FEEDS)
            )
            # A concurrent run writes the same responses, and the next run adds any it missed.
            with suppress(ConcurrentWriteError):
                self.set_aside[kind].append_new(rejected_for_kind, ["snapshot_id"])

    def read(self, as_of: datetime, kinds: Sequence[str] = DIGEST_KINDS) -> DataFrame:
        """Read a run's messages, raising `FileNotFoundError` if it has not been published."""
        if run_id(as_of) not in self.messages.progress():
            raise FileNotFoundError(f"{self.messages.path} has no run {run_id(as_of)}")
        return self.messages.read([(run_id(as_of), kind) for kind in kinds])


def _validate_kinds(kinds: Sequence[str]) -> None:
    if not kinds or set(kinds) - set(DIGEST_KINDS):
        raise ValueError(f"kinds must be some of {DIGEST_KINDS}, not {kinds}")


def _build_digests(
    tables: Tables,
    days: Days,
    kinds: Sequence[str],
    rules: DigestRules,
    time_reports: DataFrame | None = None,
) -> dict[str, DataFrame]:
    builders = {
        "agenda": lambda: agendas(tables, days, rules),
        "journal": lambda: journals(tables, days, rules, time_reports),
    }
    digests = run_concurrently(tables.spark, *(builders[kind] for kind in kinds))
    return dict(zip(kinds, digests, strict=True))


def _parse_fetched_records(
    stored: Tables, snapshots: DataFrame, days: Days, kinds: Sequence[str]
) -> dict[str, DataFrame]:
    """Parse the current responses into the tables and `time_reports` that `kinds` need, by name.

    Feeds are decoded concurrently, once each, and only records that could appear in a digest are
    staged. Counting high-volume users and building messages then reuse those records instead of
    parsing the payloads again.
    """
    scans = {
        "calendar_events": lambda: feeds.scan_calendar_events(snapshots).where(
            may_be_shown(days)
        ),
        "calendars": lambda: feeds.scan_calendars(snapshots),
        "projects": lambda: current_projects(stored.projects, snapshots),
    }
    if "agenda" in kinds:
        scans["forecasts"] = lambda: feeds.scan_forecasts(snapshots)
        scans["tasks"] = lambda: feeds.scan_tasks(snapshots).where(may_be_due(days))
        scans["task_labels"] = lambda: current_labels(stored.task_labels, snapshots)
    if "journal" in kinds:
        scans["time_reports"] = lambda: feeds.scan_activity_report(snapshots)

    def stage_scan(scan: Callable[[], DataFrame]) -> DataFrame:
        return scratch.stage(scan())

    fetched = run_concurrently(
        stored.spark, *(partial(stage_scan, scan) for scan in scans.values())
    )
    return dict(zip(scans, fetched, strict=True))


def _with_fetched_completions(
    stored: Tables, days: Days, kinds: Sequence[str]
) -> Tables:
    """Substitute the staged, fetched completions for the stored ones if a journal is requested.

    Every page of this feed is needed, so it is read directly from `feed_snapshots`.
    """
    if "journal" not in kinds:
        return stored
    completions = feeds.scan_completions(
        stored.feed_snapshots, (days.earliest, days.latest)
    )
    return stored.replacing(completions=scratch.stage(completions))


def publish(
    spark: SparkSession,
    as_of: datetime,
    input_folder: str,
    outbox_folder: str,
    kinds: Sequence[str] = DIGEST_KINDS,
    rules: DigestRules = DigestRules(),
) -> DataFrame:
    """Publish the given kinds of digest from the stored tables, and return the messages."""
    _validate_kinds(kinds)
    tables = Tables(spark, input_folder)
    tables.check(
        *dict.fromkeys(name for kind in kinds for name in _STORED_TABLES[kind])
    )
    outbox = Outbox(spark, outbox_folder)
    with scratch.scope(spark):
        outbox.write(
            as_of, _build_digests(tables, today(tables, as_of).staged(), kinds, rules)
        )
    return outbox.read(as_of, kinds)


def publish_fetched(
    spark: SparkSession,
    as_of: datetime,
    input_folder: str,
    outbox_folder: str,
    kinds: Sequence[str] = DIGEST_KINDS,
    rules: DigestRules = DigestRules(),
) -> DataFrame:
    """Publish the given kinds of digest directly from the raw responses, and return the messages.

    A failed fetch falls back to the latest usable response. If there is none, projects and labels
    fall back to the stored table. Unusable responses are quarantined and never fail the run.
    """
    _validate_kinds(kinds)
    stored = Tables(spark, input_folder)
    required_feeds = sorted({feed for kind in kinds for feed in _FEEDS[kind]})
    outbox = Outbox(spark, outbox_folder)

    def write_messages(tables: Tables, snapshots: DataFrame, days: Days) -> None:
        fetched = _parse_fetched_records(tables, snapshots, days, kinds)
        reports = fetched.pop("time_reports", None)
        outbox.write(
            as_of,
            _build_digests(tables.replacing(**fetched), days, kinds, rules, reports),
        )

    with scratch.scope(spark):
        days = today(stored, as_of)
        time_range = days.earliest, days.latest
        snapshots, tables, days = run_concurrently(
            spark,
            partial(
                feeds.current_responses,
                stored.feed_snapshots,
                required_feeds,
                time_range,
            ),
            partial(_with_fetched_completions, stored, days, kinds),
            days.staged,
        )
        run_concurrently(
            spark,
            partial(write_messages, tables, snapshots, days),
            partial(outbox.write_unusable, kinds, snapshots),
        )
    return outbox.read(as_of, kinds)


def daily_agenda(
    spark: SparkSession,
    as_of: datetime,
    input_folder: str,
    outbox_folder: str,
    rules: DigestRules = DigestRules(),
) -> DataFrame:
    """Run the morning job, which publishes every user's agenda from the raw responses."""
    return publish_fetched(spark, as_of, input_folder, outbox_folder, ["agenda"], rules)


def daily_journal(
    spark: SparkSession,
    as_of: datetime,
    input_folder: str,
    outbox_folder: str,
    rules: DigestRules = DigestRules(),
) -> DataFrame:
    """Run the evening job, which publishes every user's journal from the raw responses.

    `as_of` selects the day and is not a cutoff. All data fetched for that day is included, so a
    later rerun brings the journals up to date.
    """
    return publish_fetched(
        spark, as_of, input_folder, outbox_folder, ["journal"], rules
    )


def schedule_agendas(
    spark: SparkSession,
    day: date,
    clock: time,
    input_folder: str,
    schedule_folder: str,
    rules: DigestRules = DigestRules(),
) -> DataFrame:
    """Build each user's agenda as of local time `clock` on `day`, and return the messages.

    Output is partitioned by `send_date` and `send_at` (a UTC timestamp in run ID format), so a
    sender can read each batch when it is due. Rerunning a date overwrites only that date.
    """
    tables = Tables(spark, input_folder)
    days = Days.at_local_time(located_users(tables), day, clock).staged()
    compact_ts = translate(col("as_of_utc").cast("string").substr(1, 19), " -:", "T")
    messages = days.attach(agendas(tables, days, rules), "tz", "as_of_utc").withColumns(
        {"send_date": lit(day), "send_at": concat(compact_ts, lit("Z"))}
    )
    schedule = OutputTable(spark, schedule_folder, ["send_date", "send_at"])
    schedule.replace(schedule.by_partition(messages), [(day,)])
    return schedule.read([(day,)])
