"""Property-based tests for invariants that must hold for any input."""

import html
import json
from datetime import UTC, datetime, timedelta, timezone
from email.header import decode_header
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from dawnpost.functions import display, instants
from dawnpost.functions.mail import encoded_header
from dawnpost.functions.payloads import decode, is_json
from dawnpost.operators import events, tasks
from dawnpost.operators.days import today
from dawnpost.plans.defaults import AS_OF
from dawnpost.sources.tables import Tables
from tests.support import evaluate_column_function, collect_sorted_rows

# Each example runs a Spark job, so use few examples and batch many values into each.
few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)

moments = st.datetimes(datetime(1990, 1, 1), datetime(2024, 12, 31))
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=4,
)


def batches(strategy):
    return st.lists(strategy, min_size=20, max_size=40)


@few_examples
@given(batches(st.tuples(moments, st.integers(-1439, 1439))))
def test_timestamps_round_trip_with_any_utc_offset(spark, cases):
    iso_strings = [
        ts.replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(minutes=offset)))
        .isoformat()
        for ts, offset in cases
    ]
    assert evaluate_column_function(
        spark, instants.parse_instant, "string", iso_strings
    ) == [ts for ts, _ in cases]


@few_examples
@given(
    batches(
        st.tuples(
            moments, st.sampled_from(["America/Havana", "Asia/Tehran", "NZ-CHAT"])
        )
    )
)
def test_local_time_formatting_matches_python(spark, cases):
    def format_local_time(case):
        return display.clock_12(instants.local_time(case["moment"], case["zone"]))

    expected = [
        f"{ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)):%I:%M %p}"
        for ts, zone in cases
    ]
    assert (
        evaluate_column_function(
            spark, format_local_time, "struct<moment:timestamp_ntz,zone:string>", cases
        )
        == expected
    )


@few_examples
@given(
    batches(st.tuples(json_values, st.integers(0, 30), st.sampled_from(' ,:"\\[]{}0')))
)
def test_json_validation_matches_python(spark, cases):
    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    # Insert one character at an arbitrary position. This often, but not always, breaks the JSON.
    texts = [
        json.dumps(value)[:pos] + char + json.dumps(value)[pos:]
        for value, pos, char in cases
    ]
    assert evaluate_column_function(spark, is_json, "string", texts) == list(
        map(is_valid_json, texts)
    )


@few_examples
@given(batches(st.text(min_size=1) | st.text("<&>;amp \r\n", min_size=1)))
def test_html_escaping_and_header_encoding_handle_any_text(spark, texts):
    escaped = evaluate_column_function(spark, display.escape, "string", texts)
    assert escaped == [html.escape(text, quote=False) for text in texts]

    for text, header in zip(
        texts, evaluate_column_function(spark, encoded_header, "string", texts)
    ):
        [(decoded, charset)] = decode_header(header)
        assert decoded.decode(charset) == text.replace("\r", " ").replace("\n", " ")


def test_event_deduplication_is_idempotent(spark, awkward_dir):
    deduped_df = events.distinct_events(Tables(spark, awkward_dir))
    assert collect_sorted_rows(
        events.dedupe_events(deduped_df.repartition(5)).drop("n_copies")
    ) == collect_sorted_rows(deduped_df)


def test_due_task_label_filters_are_complementary(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    days = today(tables, AS_OF)
    due_df = (
        days.attach(tables.tasks, "local_date")
        .where("due_date <= local_date")
        .distinct()
    )
    for label in ("work", "No such label"):
        with_label_df = tasks.tasks_due_with_label(
            tables.tasks, tables.task_labels, days, label
        )
        without_label_df = tasks.tasks_due_without_label(
            tables.tasks, tables.task_labels, days, label
        )
        assert collect_sorted_rows(
            with_label_df.union(without_label_df), *tasks.TASK_KEY
        ) == collect_sorted_rows(due_df, *tasks.TASK_KEY)
        assert with_label_df.isEmpty() == (label != "work")


@few_examples
@given(
    batches(
        st.dictionaries(st.sampled_from("abcde"), json_values | st.floats(-1e9, 1e9))
    )
)
def test_type_mismatch_does_not_affect_other_records(spark, records):
    schema = (
        "array<struct<a:string,b:bigint,c:double,d:array<bigint>,e:struct<a:string>>>"
    )
    payloads = [
        json.dumps([record, *siblings]) for siblings in ([], [5]) for record in records
    ]
    df = spark.createDataFrame(enumerate(payloads), "n long, payload string")
    first_records = [
        repr(row.body[0]) for row in decode(df, schema).sort("n").collect()
    ]
    assert first_records[: len(records)] == first_records[len(records) :]
