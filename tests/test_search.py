"""Test the journal inverted index and full-text search."""

import re
from datetime import date, datetime
from math import log
from unittest.mock import patch

import pytest

from dawnpost.jobs.search import JournalIndex, index_journals, search_journals
from dawnpost.operators.days import Days, located_users
from dawnpost.operators.search import journal_texts
from dawnpost.plans.defaults import AS_OF
from dawnpost.sources.tables import Tables
from tests.support import (
    ONE_USER,
    assert_same_rows,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)

FRIDAY, SATURDAY, SUNDAY = (date(2024, 3, day) for day in (8, 9, 10))


def ticks(*dated_texts):
    return [
        (
            1,
            completion_id,
            None,
            None,
            text,
            datetime(2024, 3, day, completion_id),
            AS_OF,
        )
        for completion_id, (day, text) in enumerate(dated_texts)
    ]


@pytest.fixture(scope="module")
def index_folder(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("search")
    completions = ticks(
        (8, "Tax, TAX & more tax"),
        (8, "?!"),
        (8, "Pay tax"),
        (9, "tax pay"),
        (11, "tax"),
    )
    log_rows = [(1, AS_OF, "Café", 60, AS_OF), (1, AS_OF, "tax", 6, AS_OF)]
    data_dir = write_tables(
        base_dir / "data", completions=completions, activity_log=log_rows, **ONE_USER
    )
    daily_counts_df = index_journals(spark, AS_OF, data_dir, str(base_dir / "index"))
    assert collect_sorted_rows(daily_counts_df) == [
        (FRIDAY, 2),
        (SATURDAY, 1),
        (SUNDAY, 1),
    ]
    return str(base_dir / "index")


def test_bm25_scores_and_tie_breaking_match_manual_calculation(spark, index_folder):
    def compute_bm25(doc_freq, term_freq, doc_length):
        # The corpus has four lines containing tokens, and nine tokens in total.
        idf = log(1 + (4.5 - doc_freq) / (doc_freq + 0.5))
        return idf * 2.2 * term_freq / (term_freq + 0.3 + 0.4 * doc_length)

    queries = ["tax", "tax", "PAY café pay", "CAFÉ", "--"]
    results_df = search_journals(spark, queries, index_folder, hits=2)
    expected = [
        (
            "tax",
            1,
            FRIDAY,
            "completed_tasks",
            1,
            "Tax, TAX & more tax",
            compute_bm25(3, 3, 4),
        ),
        ("tax", 2, SATURDAY, "completed_tasks", 1, "tax pay", compute_bm25(3, 1, 2)),
        ("PAY café pay", 1, SUNDAY, "time_spent", 1, "Café", compute_bm25(1, 1, 1)),
        (
            "PAY café pay",
            2,
            SATURDAY,
            "completed_tasks",
            1,
            "tax pay",
            compute_bm25(2, 1, 2),
        ),
    ]
    assert_same_rows(results_df.drop("user_id").collect(), expected)
    assert search_journals(spark, [], index_folder).collect() == []


def test_search_pushes_down_word_and_user_filters(spark, index_folder):
    results_df = search_journals(spark, ["pay tax"], index_folder, user_id=2)
    assert (
        "EqualTo(user_id,2), In(word, [pay,tax])" in get_query_plan(results_df)
        and results_df.collect() == []
    )


def test_reindexing_overwrites_only_requested_dates(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    completions = ticks((8, "old"), (9, "old"), (10, "old"))
    old_data_dir = write_tables(tmp_path / "a", completions=completions, **ONE_USER)
    new_data_dir = write_tables(
        tmp_path / "b", completions=ticks((8, "new"), (9, "new")), **ONE_USER
    )
    index_journals(spark, AS_OF, old_data_dir, index_dir)
    table = JournalIndex(spark, index_dir).table
    friday_dirs = table.folders([(FRIDAY,)])

    index_journals(spark, AS_OF, new_data_dir, index_dir, first=SATURDAY, last=SUNDAY)
    results_df = search_journals(spark, ["old new"], index_dir)
    assert collect_sorted_rows(results_df, "report_date", "text") == [
        (FRIDAY, "old"),
        (SATURDAY, "new"),
    ]
    assert table.folders([(FRIDAY,)]) == friday_dirs


def test_postings_are_counted_and_written_without_being_shuffled(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [
            (1, FRIDAY, "day_events", n, text)
            for n, text in enumerate(["b A c a b a", "z", None])
        ],
        "user_id long, report_date date, section string, pos long, text string",
    )
    index = JournalIndex(spark, str(tmp_path / "index"))
    with patch.object(index.table, "replace", wraps=index.table.replace) as replace_spy:
        index.replace_days(texts_df, FRIDAY, FRIDAY)
    postings = collect_sorted_rows(index.read("postings"), "word", "count", "length")
    assert postings == [("a", 3, 6), ("b", 2, 6), ("c", 1, 6), ("z", 1, 1)]
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_query_plan(replace_spy.call_args.args[0])
    )
    assert shuffle_inputs and "word" not in "".join(shuffle_inputs)


def test_journal_records_are_shuffled_once_without_skew(spark, tmp_path):
    # The record tables must be larger than the user tables, or Spark would broadcast them instead.
    record_ids = range(20_000)
    records = {
        "calendar_events": [
            {"user_id": 1, "calendar_id": "c", "event_id": str(n)} for n in record_ids
        ],
        "completions": [
            (1, n, None, None, f"task {n}", AS_OF, AS_OF) for n in record_ids
        ],
        "activity_log": [(1, AS_OF, f"site {n}", 60, AS_OF) for n in record_ids],
    }
    tables = Tables(spark, write_tables(tmp_path, **records, **ONE_USER))
    days = Days.between(located_users(tables), FRIDAY, SUNDAY).staged()
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_query_plan(journal_texts(tables, days))
    )
    for column in ("summary#", "content#", "activity#"):
        assert sum(column in columns for columns in shuffle_inputs) == 1
