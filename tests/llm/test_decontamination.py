import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dawnpost.llm import decontamination
from dawnpost.llm.arrays import sizes_to_offsets
from dawnpost.llm.automaton import NO_MATCH, AhoCorasickAutomaton
from dawnpost.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    generate_text,
    with_edge_case_rows,
    words,
)
from tests.llm.plain import reference_find_contamination
from tests.support import get_query_plan

QUESTION = words(25, "question")
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:16])),
    *[(2, "Où est-ce?")] * 2,
    (3, "?!"),
    (4, None),
    (None, "an item without id"),
    (5, " ".join(words(60_000, "long")[-12:])),
]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), min_size=1),
    st.lists(st.integers(NO_MATCH, 2), min_size=60, max_size=140),
)
def test_automaton_finds_all_patterns_ending_at_each_position(patterns, text):
    sizes = np.array(list(map(len, patterns)))
    automaton, pattern_ids = AhoCorasickAutomaton.of(
        np.array([*sum(patterns, []), 2]), sizes_to_offsets(sizes)[:-1], sizes
    )
    for end, match_id in enumerate(automaton.scan(np.array(text)), 1):
        actual = set()
        while match_id != NO_MATCH:
            actual.add(match_id)
            match_id = automaton.shorter[match_id]
        assert actual == {
            pattern_id
            for pattern_id, pattern in zip(pattern_ids, patterns)
            if text[:end][-len(pattern) :] == pattern
        }


@pytest.mark.parametrize("limit", [10**6, 100], ids=["one automaton", "several"])
def test_reports_matches_with_original_text_offsets(spark, limit):
    texts = [
        "🎉 né: " + ",\n ".join(QUESTION[3:18]).upper() + "!",
        " ".join(QUESTION[:9]),
        "x" + " ".join(QUESTION[:10]),
        " ".join([*QUESTION[:10], "between", *QUESTION[15:], "où", "EST_ce"]),
        "oÙ est ce",
        "où est ce où est ce",
        "An item, without ID.",
    ]
    rows = with_edge_case_rows(texts)
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    docs_df = create_documents_df(spark, rows, "n_hit", "passages")
    result_df = find_contamination(docs_df, benchmark_df, bytes_per_automaton=limit)
    expected = reference_find_contamination(rows, BENCHMARK_ITEMS)
    assert_adds_columns(
        result_df, ["n_words", "n_hit", "item_ids", "passages"], expected
    )


def test_10mb_benchmark_uses_one_automaton_and_one_scan(spark, tmp_path, monkeypatch):
    original_share = decontamination.share
    automata = []

    def share_spy(*args):
        automata.append(original_share(*args))
        return automata[-1]

    monkeypatch.setattr(decontamination, "share", share_spy)
    vocabulary = np.array([word * 5 for word in words(5_000, "vocabulary")], object)
    sampled_words = np.random.default_rng(0).choice(vocabulary, (11_000, 40))
    items = list(enumerate(map(" ".join, sampled_words)))
    assert sum(len(text) for _, text in items) > 10_000_000
    rows = [
        (n, f"{generate_text(n % 9, n)} {items[n * 70][1][: n * 7]} {n}")
        for n in range(150)
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents"))

    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_contamination(
        spark.read.parquet(str(tmp_path / "documents")), benchmark_df
    )
    expected = reference_find_contamination(rows, items)
    assert_adds_columns(
        result_df, ["n_words", "n_hit", "item_ids", "passages"], expected
    )
    plan = get_query_plan(result_df)
    assert len(automata) == plan.count(") Scan parquet") == 1 and "Exchange" not in plan


def test_matches_question_and_answer_fields_separately(spark):
    benchmark_df = spark.createDataFrame(
        [("q", "who came", "the cat")], ["item_id", "ask", "answer"]
    )
    docs_df = create_documents_df(spark, [(1, "see the cat"), (2, "came the")])
    result_df = find_contamination(docs_df, benchmark_df, fields=["ask", "answer"])
    assert_adds_columns(result_df, ["item_ids"], [(1, ["q"]), (2, [])])


def test_empty_tables(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(20, 1)), (2, None)], "n_hit"
    )
    empty_benchmark_df = spark.createDataFrame([], "item_id long, text string")
    assert sorted(drop_contaminated(docs_df, empty_benchmark_df).collect()) == sorted(
        docs_df.collect()
    )
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, empty_benchmark_df.schema)
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
