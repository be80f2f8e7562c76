"""Build the two digest emails: the agenda (upcoming items) and the journal (past activity).

Each has one row per user and day, with the email headers, the rendered `html`, a map of named
`parts` and per-section `line_counts`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, date_add, date_format, lit, when

from dawnpost.functions.columns import union_by_name
from dawnpost.functions.display import escape, text, concat_or_null
from dawnpost.operators import sections
from dawnpost.operators.activity import activity_minutes, activity_totals
from dawnpost.operators.completions import completed_tasks
from dawnpost.operators.days import USER_DAY, Days
from dawnpost.operators.sections import (
    AGENDA_SECTIONS,
    JOURNAL_SECTIONS,
    MAX_ROW_BYTES,
    Section,
)
from dawnpost.operators.tasks import WORK_LABEL, due_tasks, with_projects
from dawnpost.operators.timeline import (
    Bounds,
    agenda_entries,
    journal_entries,
    stored_events_near,
)
from dawnpost.operators.weather import weather_report_html
from dawnpost.session import run_concurrently
from dawnpost.skew import busy_users
from dawnpost.sources.tables import Tables

AGENDA_TITLE = "Daily Agenda"
JOURNAL_TITLE = "Daily Completions"

# Plain-text fallbacks for email clients that do not render HTML.
AGENDA_PLAIN_TEXT = "Daily Agenda"
JOURNAL_PLAIN_TEXT = "htmlFailed"

# The named parts of each message, in display order.
AGENDA_PARTS = (
    "weather",
    "today_heading",
    "today_events",
    "work_tasks",
    "moon",
    "tomorrow_heading",
    "tomorrow_events",
    "tomorrow_tasks",
    "other_tasks",
)
JOURNAL_PARTS = ("day_events", "completed_tasks", "time_spent")

# Each section is stored twice per row: once in `parts` and once in `html`.
_MAX_MESSAGE_BYTES = MAX_ROW_BYTES // 2

_STYLE = (
    "body{font-family:sans-serif;max-width:44em;margin:auto}"
    ".table{width:100%;border-collapse:collapse}.table td{padding:.3em .6em}"
    ".table-striped tr:nth-child(odd){background:#eef1f4}"
)


@dataclass(frozen=True)
class DigestRules:
    """Team-level digest configuration.

    Tasks with `work_label` appear in the work list. `day_limits` controls whether an event at
    midnight belongs to the day. If `all_day_offset_hours` is set, the journal places all-day events
    at that UTC hour on their date instead of at midnight in their calendar's time zone.
    """

    work_label: str = WORK_LABEL
    day_limits: Bounds = Bounds.OPEN
    all_day_offset_hours: int | None = None


def _subject(digest_name: str) -> Column:
    return text(
        col("name"), f"'s {digest_name} for ", date_format("local_date", "EEE MMM-dd")
    )


def report_headings(days: Days, users: DataFrame) -> DataFrame:
    """Return `name`, `email`, the date headings and the subject lines per user and covered day."""
    today = col("local_date")
    headings = {
        "today_heading": text("Today, ", date_format(today, "MM.dd.EEE:")),
        "tomorrow_heading": text(
            "Tomorrow,", date_format(date_add(today, 1), "MM.dd.EEE:")
        ),
        "agenda_subject": _subject("Daily Agenda"),
        "journal_subject": _subject("Daily Journal Items"),
    }
    return days.dates(users.select("user_id", "name", "email")).withColumns(headings)


def agenda_lines(
    tables: Tables, days: Days, rules: DigestRules = DigestRules()
) -> list[DataFrame]:
    """Build the lines for the agenda's five sections."""
    entries = agenda_entries(tables, days, rules.day_limits)
    tasks = due_tasks(tables.tasks, tables.task_labels, days, rules.work_label)
    tasks_with_projects = with_projects(tasks, days.for_join(tables.projects))
    return [
        sections.event_lines(entries, text(col("section"), "_events")),
        sections.task_lines(tasks_with_projects, text(col("section"), "_tasks")),
    ]


def journal_lines(
    tables: Tables,
    days: Days,
    rules: DigestRules = DigestRules(),
    time_reports: DataFrame | None = None,
) -> list[DataFrame]:
    """Build the lines for the journal's three sections.

    Time spent comes from the time service's ranked `time_reports` if given, and is otherwise
    aggregated from the activity log.
    """
    if time_reports is None:
        time_lines = sections.time_lines(
            activity_minutes(activity_totals(tables.activity_log, days))
        )
    else:
        reports = days.for_join(
            time_reports.withColumnRenamed("report_date", "local_date")
        )
        reports_in_range = reports.dropna(subset="seconds").join(
            days.dates(), USER_DAY, "left_semi"
        )
        time_lines = sections.time_lines(
            activity_minutes(reports_in_range), order=["pos"]
        )
    entries = journal_entries(
        tables, days, rules.day_limits, rules.all_day_offset_hours
    )
    return [
        sections.event_lines(entries, lit("day_events")),
        sections.completion_lines(
            completed_tasks(tables.completions, tables.projects, days)
        ),
        time_lines,
    ]


def agenda_sources(tables: Tables, days: Days) -> DataFrame:
    """Return the `user_id` of each source record that may produce an agenda line."""
    return union_by_name(stored_events_near(tables, days), tables.tasks).select(
        "user_id"
    )


def journal_sources(
    tables: Tables, days: Days, time_reports: DataFrame | None = None
) -> DataFrame:
    """Return the `user_id` of each source record that may produce a journal line."""
    return union_by_name(
        stored_events_near(tables, days),
        days.near(tables.completions, "completed_utc"),
        (
            days.near(tables.activity_log, "ts_utc")
            if time_reports is None
            else time_reports
        ),
    ).select("user_id")


def _with_heading(level: int, heading: Column | str, content: Column) -> Column:
    """Prepend an HTML heading to `content`, or return null if `content` is null."""
    return concat_or_null(f"<h{level}>", heading, f"</h{level}>\n", content, "\n")


def _html_document(title: str, *blocks: Column) -> Column:
    return text(
        f'<!DOCTYPE html>\n<html><head><meta charset="utf-8"><title>{title}</title>'
        f"<style>{_STYLE}</style></head>\n<body>\n<h1>{title}</h1>\n",
        *blocks,
        "</body></html>\n",
    )


def _to_map_column(values: dict[str, Column]) -> Column:
    return create_map(*chain(*((lit(name), value) for name, value in values.items())))


def _message_columns(
    subject_col: str, plain_text: str, part_names: Sequence[str], html: Column
) -> list[Column]:
    return [
        col("user_id"),
        col("local_date").alias("report_date"),
        col(subject_col).alias("subject"),
        col("email").alias("sender"),
        col("email").alias("recipient"),
        lit(plain_text).alias("text"),
        col("line_counts"),
        _to_map_column({name: col(name) for name in part_names}).alias("parts"),
        html.alias("html"),
    ]


def _render_sections(
    build_recipients: Callable[[], DataFrame],
    build_lines: Callable[[], Sequence[DataFrame]],
    section_specs: Sequence[Section],
    sources: DataFrame,
    **summary_cols: Column,
) -> DataFrame:
    """Return the recipient rows with each section's HTML, `line_counts` and `summary_cols`."""
    steps = partial(busy_users, sources), build_lines, build_recipients
    skewed_users, lines, recipients = run_concurrently(sources.sparkSession, *steps)
    aggregated = sections.aggregate_sections(
        recipients, lines, section_specs, skewed_users, _MAX_MESSAGE_BYTES
    )
    counts = _to_map_column(
        {section.name: sections.line_count(section.name) for section in section_specs}
    )
    html_cols = {
        section.name: sections.section_html(section) for section in section_specs
    }
    return aggregated.withColumns({"line_counts": counts, **summary_cols, **html_cols})


def agendas(
    tables: Tables, days: Days, rules: DigestRules = DigestRules()
) -> DataFrame:
    """Build each covered user's agenda: weather, then events and due tasks for today and tomorrow.

    The result also includes `first_entry`, the first remaining entry for today.
    """

    def build_recipients() -> DataFrame:
        weather = days.for_join(weather_report_html(tables.forecasts, days))
        return report_headings(days, tables.users).join(weather, "user_id", "left")

    rendered = _render_sections(
        build_recipients,
        partial(agenda_lines, tables, days, rules),
        AGENDA_SECTIONS,
        agenda_sources(tables, days),
        first_entry=col("today_events.first"),
    )
    html = _html_document(
        AGENDA_TITLE,
        text("<p>Good morning", concat_or_null(", ", escape(col("name"))), "!</p>\n"),
        _with_heading(
            2,
            text("Weather ", col("glyph")),
            concat_or_null("<ul>", col("weather"), "</ul>"),
        ),
        _with_heading(2, col("today_heading"), col("today_events")),
        _with_heading(3, "For work", col("work_tasks")),
        concat_or_null("<p>", col("moon"), "</p>\n"),
        _with_heading(2, col("tomorrow_heading"), col("tomorrow_events")),
        _with_heading(3, "Due tomorrow", col("tomorrow_tasks")),
        _with_heading(2, "Also due today", col("other_tasks")),
    )
    return rendered.select(
        *_message_columns("agenda_subject", AGENDA_PLAIN_TEXT, AGENDA_PARTS, html),
        "first_entry",
    )


def journals(
    tables: Tables,
    days: Days,
    rules: DigestRules = DigestRules(),
    time_reports: DataFrame | None = None,
) -> DataFrame:
    """Build the journal for each covered user and day: events, completed tasks and time spent.

    The result also includes `shown_seconds`, the total of the listed time (null on overflow).
    """
    time_spent = col("time_spent")
    rendered = _render_sections(
        partial(report_headings, days, tables.users),
        partial(journal_lines, tables, days, rules, time_reports),
        JOURNAL_SECTIONS,
        journal_sources(tables, days, time_reports),
        shown_seconds=when(time_spent.isNotNull(), time_spent["seconds"]).otherwise(0),
    )
    html = _html_document(
        JOURNAL_TITLE,
        _with_heading(2, "Events", col("day_events")),
        _with_heading(2, "Completed tasks", col("completed_tasks")),
        _with_heading(2, "Minutes spent", col("time_spent")),
    )
    return rendered.select(
        *_message_columns("journal_subject", JOURNAL_PLAIN_TEXT, JOURNAL_PARTS, html),
        "shown_seconds",
    )
