"""Agenda and journal queries: section rendering, outbox publishing, email export and archiving."""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, map_values

from dawnpost.functions.display import clock_12
from dawnpost.functions.instants import local_time
from dawnpost.jobs import archive, mail, outbox, search
from dawnpost.operators import digests, pages, sections
from dawnpost.operators.days import today
from dawnpost.operators.digests import DigestRules
from dawnpost.operators.sections import AGENDA_SECTIONS, JOURNAL_SECTIONS
from dawnpost.operators.timeline import Bounds
from dawnpost.plans import defaults
from dawnpost.plans.defaults import AS_OF
from dawnpost.scratch import new_folder
from dawnpost.session import run_concurrently
from dawnpost.skew import busy_users
from dawnpost.sources.tables import Tables

_ENVELOPE_COLUMNS = ["user_id", "report_date", "subject", "sender", "recipient", "text"]
_SECTIONS = (*AGENDA_SECTIONS, *JOURNAL_SECTIONS)
_SEARCHES = ("invoice", "Birthday CAKE", "review release notes", "caf\xe9")
_TEAM_RULES = DigestRules(
    work_label="Focus", day_limits=Bounds.HALF_OPEN, all_day_offset_hours=8
)


def _parts(names: Sequence[str]) -> list[Column]:
    return [col("parts")[name].alias(name) for name in names]


def _line_total() -> Column:
    counts = map_values("line_counts")
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x).alias(
        "n_lines"
    )


def _with_parts(messages: DataFrame, names: Sequence[str]) -> DataFrame:
    return messages.select(*_ENVELOPE_COLUMNS, *_parts(names), "html")


def _with_line_total(messages: DataFrame) -> DataFrame:
    return messages.select("run_id", "kind", *_ENVELOPE_COLUMNS, _line_total(), "html")


def _section_lines(
    tables: Tables, as_of: datetime
) -> tuple[DataFrame, list[DataFrame], DataFrame | None]:
    """Return each user's local date, the lines for all eight sections, and the skewed users."""
    days = today(tables, as_of).staged()
    sources = digests.agenda_sources(tables, days).union(
        digests.journal_sources(tables, days)
    )
    agenda_lines, journal_lines, skewed_users = run_concurrently(
        tables.spark,
        partial(digests.agenda_lines, tables, days),
        partial(digests.journal_lines, tables, days),
        partial(busy_users, sources),
    )
    return days.dates(), agenda_lines + journal_lines, skewed_users


def report_headings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's date headings and subject lines."""
    tables = Tables(spark, data_dir)
    return digests.report_headings(today(tables, as_of), tables.users).drop(
        "name", "email"
    )


def render_sections(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Render the eight HTML sections of each user's two digests, with placeholders when empty."""
    user_days, lines, skewed_users = _section_lines(Tables(spark, data_dir), as_of)
    aggregated = sections.aggregate_sections(user_days, lines, _SECTIONS, skewed_users)
    return sections.render_sections(aggregated, _SECTIONS).drop("local_date")


def render_section_pages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, page_bytes: int = 1024
) -> DataFrame:
    """Paginate each user's eight sections at about `page_bytes` per page, keeping every line."""
    user_days, lines, skewed_users = _section_lines(Tables(spark, data_dir), as_of)
    return pages.paginate_sections(
        user_days, lines, _SECTIONS, skewed_users, page_bytes
    ).drop("local_date")


def daily_agenda(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build each user's morning agenda from the raw weather, calendar and task responses."""
    messages = outbox.daily_agenda(spark, as_of, data_dir, new_folder(spark, "outbox"))
    return _with_parts(messages, digests.AGENDA_PARTS)


def daily_journal(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build each user's evening journal from the raw calendar, task and time-tracking responses."""
    messages = outbox.daily_journal(spark, as_of, data_dir, new_folder(spark, "outbox"))
    return _with_parts(messages, digests.JOURNAL_PARTS)


def write_outbox(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish both digests from the stored tables and return the run's outbox contents."""
    return _with_line_total(
        outbox.publish(spark, as_of, data_dir, new_folder(spark, "outbox"))
    )


def publish_outbox(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] = (defaults.PREVIOUS_AS_OF, AS_OF, AS_OF),
) -> DataFrame:
    """Publish each run and return the outbox. Defaults to two days plus a rerun of the second."""
    outbox_dir = new_folder(spark, "outbox")
    for as_of in runs:
        outbox.publish(spark, as_of, data_dir, outbox_dir)
    return _with_line_total(outbox.Outbox(spark, outbox_dir).messages.read())


def publish_with_settings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    rules: DigestRules = _TEAM_RULES,
) -> DataFrame:
    """Publish both digests with custom `rules` and return them with the configurable sections.

    By default the work label is Focus, day bounds are half-open, and all-day events in the journal
    start at 08:00 UTC.
    """
    messages = outbox.publish(
        spark, as_of, data_dir, new_folder(spark, "outbox"), rules=rules
    )
    section_cols = _parts(
        ["today_events", "tomorrow_events", "work_tasks", "other_tasks", "day_events"]
    )
    return messages.select(
        "kind",
        "user_id",
        "report_date",
        "subject",
        "recipient",
        _line_total(),
        *section_cols,
        "html",
    )


def export_mail_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export a run's digests as complete emails, withholding those with no recipient address."""
    outbox_dir = new_folder(spark, "outbox")
    outbox.publish_fetched(spark, as_of, data_dir, outbox_dir)
    exported = mail.export(spark, as_of, outbox_dir, new_folder(spark, "mail"))
    return exported.select(
        "user_id", "kind", "recipient", "subject", "status", "message"
    )


def agenda_at_local_morning(
    spark: SparkSession,
    data_dir: str,
    day: date = AS_OF.date(),
    local_run_time: time = defaults.LOCAL_MORNING,
) -> DataFrame:
    """Build each user's agenda as of their local morning, with line counts and the first entry."""

    def get_line_count(section: str) -> Column:
        return col("line_counts")[section].alias(f"n_{section}")

    section_names = (
        "today_events",
        "tomorrow_events",
        "work_tasks",
        "other_tasks",
        "tomorrow_tasks",
    )
    messages = outbox.schedule_agendas(
        spark, day, local_run_time, data_dir, new_folder(spark, "schedule")
    )
    return messages.select(
        "user_id",
        "as_of_utc",
        "subject",
        *map(get_line_count, section_names),
        clock_12(local_time(col("first_entry.start_utc"), col("tz"))).alias(
            "first_time"
        ),
        col("first_entry.summary").alias("first_summary"),
        "html",
    )


def journal_backfill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = defaults.FIRST_ARCHIVED_DAY,
    end_date: date = defaults.LAST_ARCHIVED_DAY,
) -> DataFrame:
    """Backfill the journal archive for all users over a date range."""
    return archive.backfill(
        spark, start_date, end_date, data_dir, new_folder(spark, "archive")
    )


def reissue_late_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild journals invalidated by late-arriving records and return their updated metrics."""
    return archive.reissue(spark, data_dir, new_folder(spark, "archive"))


def search_journals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Index journals up to `as_of` and return each user's top ten lines per sample search."""
    index_dir = new_folder(spark, "index")
    search.index_journals(spark, as_of, data_dir, index_dir)
    return search.search_journals(spark, _SEARCHES, index_dir)
