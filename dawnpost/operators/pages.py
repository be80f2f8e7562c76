"""Paginate digest sections for clients that cannot display a long table at once.

No step collects a whole section: a line's page number is derived from two running sums, which are
computed in parallel over ranges for skewed users.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from dawnpost.functions.columns import union_by_name
from dawnpost.functions.display import text
from dawnpost.operators.days import USER_DAY
from dawnpost.operators.sections import TABLE_END, TABLE_START, Section
from dawnpost.skew import GroupWindow, split_by_groups, walk_apart

_SECTION_KEY = [*USER_DAY, "section"]


def paginate_sections(
    user_days: DataFrame,
    lines: Sequence[DataFrame],
    sections: Sequence[Section],
    skewed_users: DataFrame | None,
    page_bytes: int,
) -> DataFrame:
    """Return one row per section and `page` (1 to `n_pages`), with `n_rows` and an `html` table.

    Lines share a page if they start in the same `page_bytes`-sized byte range of their section.
    Lines are never split, so a page's last line can exceed the limit. An empty section gets a
    single page containing its empty-state message.
    """
    if page_bytes < 1:
        raise ValueError(f"a page must hold at least one byte, not {page_bytes}")
    section_names = lit([section.name for section in sections])
    empty_messages = map_from_arrays(
        section_names, lit([section.when_empty for section in sections])
    )
    line_cols = list(dict.fromkeys(section.line for section in sections))

    # Add a placeholder row to every section so that empty sections still get a page.
    placeholders = user_days.select(*USER_DAY, explode(section_names).alias("section"))
    regular, skewed = split_by_groups(union_by_name(placeholders, *lines), skewed_users)
    pages = walk_apart(
        regular,
        skewed,
        _SECTION_KEY,
        line_cols,
        partial(_paginate, page_bytes=page_bytes),
    )

    n_rows = size("lines").cast("long")
    table_html = text(TABLE_START, col("lines.html"), TABLE_END)
    html = when(n_rows > 0, table_html).otherwise(empty_messages[col("section")])
    return pages.select(
        *_SECTION_KEY, "page", "n_pages", n_rows.alias("n_rows"), html.alias("html")
    )


def _paginate(lines: DataFrame, walk: GroupWindow, page_bytes: int) -> DataFrame:
    html = coalesce(*(col(line_col)["html"] for line_col in walk.order))
    line_bytes = zeroifnull(octet_length(html)).cast("long")
    with_offsets = walk.before(lines, offset=(F.sum, line_bytes))

    fills_page = zeroifnull("offset") % page_bytes + line_bytes >= page_bytes
    with_page_numbers = walk.before(
        with_offsets, filled=(F.sum, fills_page.cast("long"))
    ).select(
        *_SECTION_KEY,
        (zeroifnull("filled") + 1).alias("page"),
        when(html.isNotNull(), struct("offset", html.alias("html"))).alias("line"),
    )
    sorted_lines = sort_array(collect_list("line"))
    pages = with_page_numbers.groupBy(*_SECTION_KEY, "page").agg(
        sorted_lines.alias("lines")
    )
    return walk.overall(pages, n_pages=(F.max, col("page")))
