"""Test feed response validation and parsing. All payloads, including corrupt ones, are synthetic."""

import json
from datetime import date, datetime, timedelta

from dawnpost.sources import feeds
from dawnpost.sources.snapshots import latest_good_snapshot, get_rejection_reason
from tests.support import create_input_df, collect_sorted_rows


def create_snapshots_df(spark, feed, *fetches):
    """Build one user's snapshots, oldest first. Each fetch is a payload or a dict of columns."""
    rows = [
        {
            "snapshot_id": n,
            "feed": feed,
            "user_id": 1,
            "calendar_id": "a",
            "report_date": date(2024, 3, 10),
            "fetched_at": datetime(2024, 3, 10) + timedelta(minutes=n),
            "ok": True,
            **(fetch if isinstance(fetch, dict) else {"payload": fetch}),
        }
        for n, fetch in enumerate(fetches)
    ]
    return create_input_df(spark, "feed_snapshots", rows)


def test_payload_must_be_single_json_value_of_expected_type(spark):
    payloads_by_reason = {
        None: ["{}", ' \n{"items": 5} ', '{"a": 1, "a": 2}', '{"a": "\\ud83c\\udf89"}'],
        "no_payload": [None],
        "wrong_shape": ["[]", "null", "12", '"{}"'],
        "malformed_json": [
            "",
            " ",
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 1,}',
            '{"a": 01}',
            '{"a": "line\nbreak"}',
            '{"a": [1}',
            "[" * 5000,
            '{},"end of payload"] junk',
        ],
    }
    cases = [
        (reason, payload)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    snapshots_df = create_snapshots_df(
        spark, "calendars", *(payload for _, payload in cases)
    )
    assert (
        snapshots_df.sort("snapshot_id")
        .select(get_rejection_reason(), "payload")
        .collect()
        == cases
    )


def test_returns_first_matching_rejection_reason(spark):
    snapshots_df = create_snapshots_df(
        spark,
        "events",
        {"ok": False, "feed": "Events"},
        {"feed": "Events", "user_id": None},
        {"calendar_id": None},
    )
    reasons = [
        row[0]
        for row in snapshots_df.sort("snapshot_id")
        .select(get_rejection_reason())
        .collect()
    ]
    assert reasons == ["fetch_failed", "unknown_feed", "missing_key"]


def test_failed_fetch_falls_back_to_latest_valid_snapshot(spark):
    failed_fetch = {"ok": False, "payload": "[]"}
    snapshots_df = create_snapshots_df(
        spark, "labels", "[1]", "[2]", failed_fetch, {**failed_fetch, "user_id": 2}
    )
    assert collect_sorted_rows(
        latest_good_snapshot(snapshots_df), "payload", "is_fallback"
    ) == [("[2]", True)]


def test_empty_page_supersedes_older_pages(spark):
    snapshots_df = create_snapshots_df(
        spark, "events", '{"items": [{"id": "e"}]}', '{"timeZone": "UTC"}'
    )
    assert feeds.scan_calendar_events(snapshots_df).collect() == []


def test_type_mismatch_does_not_affect_other_values(spark):
    records = [
        "not a record",
        {"id": 1, "order": "first", "content": "kept", "label_ids": [4, "x", 5]},
        {"id": {"id": 9}, "content": "no readable id"},
        {
            "id": 2,
            "order": 1.5,
            "project_id": 2**70,
            "label_ids": 7,
            "content": "kept too",
        },
        {"id": 1, "content": "listed again"},
    ]
    tasks_df = feeds.scan_tasks(
        create_snapshots_df(spark, "tasks", json.dumps(records))
    )
    assert collect_sorted_rows(
        tasks_df, "task_id", "project_id", "task_order", "content", "label_ids"
    ) == [
        (1, None, None, "kept", [4, None, 5]),
        (2, None, None, "kept too", None),
    ]


def test_string_field_rejects_nested_values_but_keeps_json_like_text(spark):
    contents = [{"a": [1]}, [], '{"a":[1]}', '[x] "y" \\', " ", "", 12.0, True]
    records = [{"id": n, "content": content} for n, content in enumerate(contents)]
    tasks_df = feeds.scan_tasks(
        create_snapshots_df(spark, "tasks", json.dumps([*records, '{"id": 99}']) + " ")
    )
    expected = [None, None, *contents[2:6], "12.0", "true"]
    assert collect_sorted_rows(tasks_df, "task_id", "content") == list(
        enumerate(expected)
    )


def test_malformed_row_does_not_affect_parsing_of_other_rows(spark):
    payload = {
        "row_headers": ["Activity", "Time Spent (seconds)"],
        "rows": [["a", 12.0], 5],
    }
    report_df = feeds.scan_activity_report(
        create_snapshots_df(spark, "activity", json.dumps(payload))
    )
    assert collect_sorted_rows(report_df, "pos", "activity", "seconds") == [
        (1, "a", None),
        (2, None, None),
    ]


def test_deduplicates_completions_across_overlapping_pages(spark):
    pages = (
        json.dumps({"items": [{"id": 1, "content": "old", "task_id": 5}]}),
        json.dumps(
            {"items": [{"id": 1, "content": "new"}, {"id": 1, "content": "again"}]}
        ),
    )
    completions_df = feeds.scan_completions(
        create_snapshots_df(spark, "completions", *pages)
    )
    actual = collect_sorted_rows(completions_df, "content", "task_id", "received_utc")
    assert actual == [("new", None, datetime(2024, 3, 10))]


def test_report_columns_are_resolved_by_header(spark):
    headers = ["Time Spent (seconds)", "Rank", "Activity"]
    rows = [[15, 1, "edit"], ["-45", 2, None], [12.0, 3, 42], [2**63, 4, "long"]]
    expected = [(1, "edit", 15, 0.2), (2, None, -45, -0.8), (3, "42", None, None)]
    for step in (1, -1):
        payload = {
            "row_headers": headers[::step],
            "rows": [row[::step] for row in rows],
        }
        report_df = feeds.scan_activity_report(
            create_snapshots_df(spark, "activity", json.dumps(payload))
        )
        actual = collect_sorted_rows(report_df, "pos", "activity", "seconds", "minutes")
        assert actual == [*expected, (4, "long", None, None)]
