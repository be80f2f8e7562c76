"""Test rendered messages. Reference SQL defines their parts; the markup is checked here."""

import html
import re
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all

from dawnpost.operators import digests
from dawnpost.operators.days import today
from dawnpost.operators.digests import AGENDA_PARTS, JOURNAL_PARTS, agendas, journals
from dawnpost.plans.defaults import AS_OF, PREVIOUS_AS_OF
from dawnpost.plans.definitions import build_definition_sql
from dawnpost.plans.digests import queries
from dawnpost.sources.tables import Tables
from tests.support import (
    ONE_USER,
    assert_results_equal,
    assert_same_rows,
    connect_duckdb,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)


def assert_contains_in_order(document, parts):
    position = 0
    for part in filter(None, parts):
        position = document.index(part, position) + len(part)


def fetch_reference_rows(data_dir, name, as_of):
    sql = build_definition_sql(
        name, {"run_time": f"SELECT TIMESTAMP '{as_of}' AS as_of"}
    )
    result = connect_duckdb(data_dir).sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def test_agenda_from_raw_responses(spark, data_dir):
    messages = queries.daily_agenda(spark, data_dir)
    connection = connect_duckdb(data_dir)
    assert_results_equal(
        messages.drop("html"),
        connection.sql(build_definition_sql("fetched_agenda_parts")),
    )
    user_names = dict(connection.sql("SELECT user_id, name FROM users").fetchall())
    for message in messages.collect():
        escaped_name = html.escape(user_names[message.user_id] or "", quote=False)
        parts = [message[name] for name in AGENDA_PARTS]
        assert_contains_in_order(
            message.html, ["<title>Daily Agenda</title>", escaped_name, *parts]
        )


def test_journal_from_raw_responses(spark, data_dir):
    messages = queries.daily_journal(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(
        build_definition_sql("fetched_journal_parts")
    )
    assert_results_equal(messages.drop("html"), expected)
    for message in messages.collect():
        parts = [f"</h2>\n{message[name]}" for name in JOURNAL_PARTS]
        assert_contains_in_order(
            message.html, ["<title>Daily Completions</title>", *parts]
        )


def test_outbox_keeps_both_runs_and_rerun_adds_no_duplicates(spark, awkward_dir):
    published = queries.publish_outbox(spark, awkward_dir).collect()
    outbox = {(row.run_id, row.kind, row.user_id): row for row in published}
    assert len(outbox) == len(published)

    columns = ["report_date", "subject", "sender", "recipient", "text"]
    for run_id, as_of in {
        "20240309T133000Z": PREVIOUS_AS_OF,
        "20240310T123000Z": AS_OF,
    }.items():
        for kind, part_names in {
            "agenda": AGENDA_PARTS,
            "journal": JOURNAL_PARTS,
        }.items():
            for expected in fetch_reference_rows(awkward_dir, f"{kind}_parts", as_of):
                message = outbox.pop((run_id, kind, expected["user_id"]))
                assert [message[name] for name in columns] == [
                    expected[name] for name in columns
                ]
                assert_contains_in_order(
                    message.html, [expected[name] for name in part_names]
                )
                assert message.n_lines == message.html.count("<tr>")
    assert not outbox


def test_publish_applies_custom_settings(spark, data_dir):
    overrides = {
        "agenda_timeline": "-- uses: agenda_timeline_half_open\nFROM agenda_timeline_half_open",
        "journal_events": "-- uses: fixed_hour_journal_events\nFROM fixed_hour_journal_events",
    }
    published = queries.publish_with_settings(spark, data_dir).collect()
    outbox = {(row.kind, row.user_id): row for row in published}
    assert len(outbox) == len(published)

    columns = published[0].asDict().keys() - {"kind", "n_lines", "html"}
    for kind, part_names in {"agenda": AGENDA_PARTS, "journal": JOURNAL_PARTS}.items():
        sql = build_definition_sql(f"{kind}_parts", overrides).replace(
            "= 'Work'", "= 'Focus'"
        )
        result = connect_duckdb(data_dir).sql(sql)
        for expected in (dict(zip(result.columns, row)) for row in result.fetchall()):
            message = outbox.pop((kind, expected["user_id"]))
            assert [message[name] for name in columns] == [
                expected.get(name) for name in columns
            ]
            assert_contains_in_order(
                message.html, [expected[name] for name in part_names]
            )
            assert message.n_lines == message.html.count("<tr>")
    assert not outbox


def test_agenda_is_built_as_of_each_users_local_morning(spark, awkward_dir):
    scheduled = queries.agenda_at_local_morning(spark, awkward_dir).collect()
    messages = {message.user_id: message for message in scheduled}
    zones = {
        row["user_id"]: row["tz"]
        for row in fetch_reference_rows(awkward_dir, "day_bounds", AS_OF)
    }
    assert sorted(message.user_id for message in scheduled) == sorted(zones)

    for user_id, zone in zones.items():
        message = messages[user_id]
        morning_utc = datetime(2024, 3, 10, 5, 30, tzinfo=ZoneInfo(zone)).astimezone(
            UTC
        )
        assert message.as_of_utc == morning_utc.replace(tzinfo=None)
        reference_rows = fetch_reference_rows(
            awkward_dir, "agenda_parts", message.as_of_utc
        )
        [expected] = [row for row in reference_rows if row["user_id"] == user_id]
        assert message.subject == expected["subject"]
        assert_contains_in_order(
            message.html, [expected[name] for name in AGENDA_PARTS]
        )
        assert message.n_today_events == expected["today_events"].count("<tr>")
        assert message.n_other_tasks == expected["other_tasks"].count("<tr>")
        first_event = re.search(
            "<td>(.*?)</td><td>(.*?)</td>", expected["today_events"], re.DOTALL
        )
        actual = (
            message.first_time,
            html.escape(message.first_summary or "", quote=False),
        )
        assert actual == (first_event.groups() if first_event else (None, ""))


def test_backfill_produces_one_journal_per_user_per_day(spark, awkward_dir):
    backfill_df = queries.journal_backfill(spark, awkward_dir)
    expected_metrics = connect_duckdb(awkward_dir).sql(
        f"FROM ({build_definition_sql('journal_figures')}) "
        "WHERE report_date BETWEEN '2024-02-12' AND '2024-03-12'"
    )
    non_empty_df = backfill_df.where("n_events + n_completed + n_activities > 0")
    assert_results_equal(non_empty_df.drop("subject", "html"), expected_metrics)

    journals_by_key = {
        (row.user_id, row.report_date): row for row in backfill_df.collect()
    }
    reference_rows = fetch_reference_rows(awkward_dir, "journal_parts", AS_OF)
    assert len(journals_by_key) == backfill_df.count() == 30 * len(reference_rows)
    assert min(day for _, day in journals_by_key) == date(2024, 2, 12)
    for expected in reference_rows:
        journal = journals_by_key[expected["user_id"], expected["report_date"]]
        assert journal.subject == expected["subject"]
        assert_contains_in_order(
            journal.html, [expected[name] for name in JOURNAL_PARTS]
        )


@pytest.mark.parametrize("build", [agendas, journals])
def test_messages_are_identical_with_range_partitioning(
    spark, awkward_dir, request, build
):
    tables = Tables(spark, awkward_dir)
    expected = build(tables, today(tables, AS_OF)).sort("user_id").collect()
    request.getfixturevalue("tiny_tasks")
    assert build(tables, today(tables, AS_OF)).sort("user_id").collect() == expected


def test_140_mb_section_is_range_sorted_into_single_row(spark, tmp_path, tiny_tasks):
    tasks = [
        (1, n, None, f"{n:04}" + "x" * 40_000, -n, date(2024, 3, 1))
        for n in range(3_500)
    ]
    rendered = queries.render_sections(
        spark, write_tables(tmp_path, tasks=tasks, **ONE_USER)
    )
    assert "rangepartitioning" in get_query_plan(rendered)
    task_ids = regexp_extract_all("html", lit(r"<td>(\d+)"))
    result = rendered.where("section = 'other_tasks'").select(
        "n_rows", F.length("html"), task_ids
    )
    [(n_rows, length, order)] = result.collect()
    assert (n_rows, order) == (3_500, [f"{n:04}" for n in reversed(range(3_500))])
    assert length > 140_000_000


def test_oversized_message_error_identifies_user(
    spark, tmp_path, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(digests, "_MAX_MESSAGE_BYTES", 200)
    tasks = [(1, n, None, "task", n, date(2024, 3, 1)) for n in range(20)]
    tables = Tables(spark, write_tables(tmp_path, tasks=tasks, **ONE_USER))
    with pytest.raises(
        PySparkException, match="the digest of user 1 for 2024-03-10 has 620 bytes"
    ):
        agendas(tables, today(tables, AS_OF)).collect()


def test_bad_data_does_not_affect_other_users_messages(
    spark, awkward_dir, awkward_rows, tmp_path
):
    # Replace user 1's responses with synthetic payloads containing extreme values.
    max_long = 2**63 - 1
    extreme_payloads = {
        "activity": f'{{"row_headers":["Time Spent (seconds)"],"rows":[[{max_long}],[{max_long}]]}}',
        "events": '{"timeZone":"Mars/Base","items":[{"id":"e","start":{"date":"9999-12-31"}}]}',
        "tasks": f'[{{"id":{max_long},"order":{-max_long},"due_date":"0001-01-01"}}]',
        "completions": '{"items":[{"id":1,"completed_date":"0001-01-01T00:00:00+23:59"}]}',
    }
    snapshots = [
        (
            {**row, "payload": extreme_payloads.get(row["feed"], row["payload"])}
            if row.get("user_id") == 1
            else row
        )
        for row in awkward_rows["feed_snapshots"]
    ]
    corrupt_dir = write_tables(
        tmp_path, **{**awkward_rows, "feed_snapshots": snapshots}
    )
    before, after = (
        queries.export_mail_messages(spark, d) for d in (awkward_dir, corrupt_dir)
    )
    assert_same_rows(
        after.where("user_id != 1").collect(), before.where("user_id != 1").collect()
    )
    assert collect_sorted_rows(after.where("user_id = 1"), "kind") == [
        ("agenda",),
        ("journal",),
    ]
