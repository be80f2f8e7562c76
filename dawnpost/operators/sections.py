"""Aggregate each user's ordered rows into the HTML tables of a digest.

A section is a single string of arbitrary length. A skewed user's lines are range-partitioned, then
sorted and concatenated in parallel, so a single task only has to merge a few fragments.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    assert_true,
    col,
    collect_list,
    format_string,
    get,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    try_add,
    when,
    zeroifnull,
)

from dawnpost.functions.columns import union_by_name, sum_or_null
from dawnpost.functions.display import escape, minutes, text
from dawnpost.operators.activity import activity_order
from dawnpost.operators.completions import completion_order
from dawnpost.operators.days import USER_DAY
from dawnpost.operators.tasks import task_order
from dawnpost.operators.timeline import time_label, timeline_order
from dawnpost.skew import Order, in_ranges, split_by_groups

# Spark's maximum row size, minus headroom for the other columns.
MAX_ROW_BYTES = 2**31 - 2**24

# The markup around a section's lines.
TABLE_START = '<table class="table table-striped">'
TABLE_END = "</table>"


@dataclass(frozen=True)
class Section:
    """A two-column digest table, defined by its name, line type and empty-state message."""

    name: str
    line: str
    when_empty: str


# The sections of each digest in display order, with their empty-state messages.
AGENDA_SECTIONS = (
    Section("today_events", "event_line", "No Events"),
    Section("work_tasks", "task_line", "No Tasks for Work Today"),
    Section("tomorrow_events", "event_line", "No Events"),
    Section("tomorrow_tasks", "task_line", "No Tasks Tomorrow"),
    Section("other_tasks", "task_line", "No Tasks elsewhere Today"),
)
JOURNAL_SECTIONS = (
    Section("day_events", "event_line", "No Events"),
    Section("completed_tasks", "completion_line", "No Tasks Completed Today"),
    Section("time_spent", "time_line", TABLE_START + TABLE_END),
)


def _build_lines(
    df: DataFrame,
    section: Column,
    line_type: str,
    sort_keys: Order,
    left_cell: Column,
    right_cell: Column,
) -> DataFrame:
    """Build each line as a sortable struct of `sort_keys` followed by the rendered `html`."""
    html = text(
        "<tr><td>", escape(left_cell), "</td><td>", escape(right_cell), "</td></tr>"
    )
    line = struct(*sort_keys, html.alias("html"))
    return df.select(*USER_DAY, section.alias("section"), line.alias(line_type))


def event_lines(entries: DataFrame, section: Column) -> DataFrame:
    """Build lines showing each event's local time and summary."""
    return _build_lines(
        entries, section, "event_line", timeline_order(), time_label(), col("summary")
    )


def task_lines(tasks: DataFrame, section: Column) -> DataFrame:
    """Build lines showing each open task and its project."""
    cells = col("content"), col("project_name")
    return _build_lines(tasks, section, "task_line", task_order(), *cells)


def completion_lines(completions: DataFrame) -> DataFrame:
    """Build lines showing each completed task and its project."""
    cells = col("content"), col("project_name")
    section = lit("completed_tasks")
    return _build_lines(
        completions, section, "completion_line", completion_order(), *cells
    )


def time_lines(totals: DataFrame, order: Order | None = None) -> DataFrame:
    """Build lines showing each activity and its minutes, longest first unless `order` is given."""
    sort_keys = [*(order or activity_order()), "seconds"]
    cells = col("activity"), minutes(col("seconds")).cast("string")
    return _build_lines(totals, lit("time_spent"), "time_line", sort_keys, *cells)


def aggregate_sections(
    user_days: DataFrame,
    lines: Sequence[DataFrame],
    sections: Sequence[Section],
    skewed_users: DataFrame | None,
    max_bytes: int = MAX_ROW_BYTES,
) -> DataFrame:
    """Add a struct per section to `user_days`: `n_rows`, `html`, the `first` line and `seconds`.

    If a user in `skewed_users` has more than `max_bytes` of HTML for one day, it cannot fit in a
    row, and the job fails with an error that includes the user id.
    """
    regular_lines, skewed_lines = split_by_groups(union_by_name(*lines), skewed_users)
    aggregated = _build_fragments(regular_lines, USER_DAY, sections)
    if skewed_lines is not None:
        line_types = dict.fromkeys(section.line for section in sections)
        partitioned = in_ranges(skewed_lines, [*USER_DAY, "section"], list(line_types))
        fragments = _build_fragments(partitioned, [*USER_DAY, "_range"], sections)
        grouped = _filter_by_byte_limit(fragments, sections, max_bytes).groupBy(
            *USER_DAY
        )
        aggregated = aggregated.unionByName(
            grouped.agg(*map(_merge_fragments, sections))
        )
    return user_days.join(aggregated, USER_DAY, "left")


def _build_fragments(
    lines: DataFrame, group_keys: list[str], sections: Sequence[Section]
) -> DataFrame:
    def collect_sorted_lines(section: Section) -> Column:
        section_line = when(col("section") == section.name, col(section.line))
        return sort_array(collect_list(section_line)).alias(section.name)

    def build_fragment(section: Section) -> Column:
        section_lines = col(section.name)
        seconds = lit(0).cast("long")
        if section.line == "time_line":
            seconds = aggregate(section_lines["seconds"], seconds, try_add)
        return struct(
            size(section_lines).cast("long").alias("n_rows"),
            text(section_lines["html"]).alias("html"),
            get(section_lines, 0).alias("first"),
            seconds.alias("seconds"),
        ).alias(section.name)

    collected = lines.groupBy(*group_keys).agg(*map(collect_sorted_lines, sections))
    return collected.select(*group_keys, *map(build_fragment, sections))


def _filter_by_byte_limit(
    fragments: DataFrame, sections: Sequence[Section], max_bytes: int
) -> DataFrame:
    fragment_bytes = sum(
        octet_length(f"{section.name}.html").cast("long") for section in sections
    )
    total_bytes = F.sum(fragment_bytes).over(Window.partitionBy(*USER_DAY))
    error_message = format_string(
        "the digest of user %d for %s has %d bytes, more than a row can hold",
        "user_id",
        col("local_date").cast("string"),
        "bytes",
    )
    within_limit = assert_true(col("bytes") <= max_bytes, error_message).isNull()
    return fragments.withColumn("bytes", total_bytes).where(within_limit)


def _merge_fragments(section: Section) -> Column:
    fragment = col(section.name)
    sorted_fragments = sort_array(
        collect_list(struct("_range", fragment["html"].alias("html")))
    )
    return struct(
        F.sum(fragment["n_rows"]).alias("n_rows"),
        text(sorted_fragments["html"]).alias("html"),
        F.min(fragment["first"]).alias("first"),
        sum_or_null(fragment["seconds"]).alias("seconds"),
    ).alias(section.name)


def line_count(section_name: str) -> Column:
    """Return the number of lines in an aggregated section."""
    return zeroifnull(col(section_name)["n_rows"])


def section_html(section: Section) -> Column:
    """Render an aggregated section as a table, or as its empty-state message if it has no lines."""
    table = text(TABLE_START, col(section.name)["html"], TABLE_END)
    return when(line_count(section.name) > 0, table).otherwise(section.when_empty)


def render_sections(aggregated: DataFrame, sections: Sequence[Section]) -> DataFrame:
    """Return one row per aggregated section, with its `n_rows` and `html`."""
    rendered = [
        struct(
            lit(section.name).alias("section"),
            line_count(section.name).alias("n_rows"),
            section_html(section).alias("html"),
        )
        for section in sections
    ]
    return aggregated.select(*USER_DAY, inline(array(*rendered)))
