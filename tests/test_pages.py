"""Test section pagination."""

from datetime import date

import pytest

from dawnpost.operators.sections import TABLE_END, TABLE_START
from dawnpost.plans.definitions import build_definition_sql
from dawnpost.plans.digests.queries import render_section_pages
from tests.support import (
    ONE_USER,
    assert_results_equal,
    connect_duckdb,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)


def test_lines_are_paginated_by_starting_byte_offset(spark, tmp_path):
    # With 27 bytes of markup each, the lines start at offsets 0, 50, 100, 199, 526 and 553.
    cells = ["a" * 23, "é" * 9 + "&", "b" * 72, "c" * 300, None, "d"]
    due_tasks = [
        (1, n, None, cell, n, date(2024, 3, 1)) for n, cell in enumerate(cells)
    ]
    data_dir = write_tables(tmp_path, tasks=due_tasks, **ONE_USER)
    pages = collect_sorted_rows(
        render_section_pages(spark, data_dir, page_bytes=100).drop("user_id")
    )

    def render_table(*page_cells):
        lines = "".join(f"<tr><td>{cell}</td><td></td></tr>" for cell in page_cells)
        return TABLE_START + lines + TABLE_END

    assert [page[1:] for page in pages if page[0] == "other_tasks"] == [
        (1, 3, 2, render_table("a" * 23, "é" * 9 + "&amp;")),
        (2, 3, 2, render_table("b" * 72, "c" * 300)),
        (3, 3, 2, render_table("", "d")),
    ]
    assert ("tomorrow_tasks", 1, 1, 0, "No Tasks Tomorrow") in pages
    assert ("time_spent", 1, 1, 0, render_table()) in pages
    assert len(pages) == 3 + 7


def test_skewed_user_pages_are_numbered_across_range_partitions(
    spark, awkward_dir, tiny_tasks
):
    pages = render_section_pages(spark, awkward_dir, page_bytes=90)
    assert "ExistingRDD" in get_query_plan(pages)
    reference_sql = build_definition_sql("render_section_pages").replace(
        "// 1024", "// 90"
    )
    expected = connect_duckdb(awkward_dir).sql(reference_sql)
    assert len(expected.filter("page > 3")) > 0
    assert_results_equal(pages, expected)


def test_rejects_zero_page_size(spark, empty_dir):
    with pytest.raises(ValueError, match="at least one byte"):
        render_section_pages(spark, empty_dir, page_bytes=0)
