import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dawnpost.llm import repeats
from dawnpost.llm.repeats import remove_repeated_substrings
from dawnpost.llm.suffix_array import permuted_common_prefixes, suffix_array
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    generate_text,
    with_edge_case_rows,
    words,
)
from tests.llm.plain import reference_remove_repeats

COLUMNS = ["n_bytes", "n_removed", "removed", "remainder"]

repeated_runs = st.tuples(st.lists(st.integers(1, 4), max_size=5), st.integers(1, 6))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(repeated_runs, max_size=6))
def test_suffix_array_and_lcp_match_brute_force(runs):
    text = [symbol for run, times in runs for symbol in run * times] + [0]
    suffixes = suffix_array(np.array(text))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    predecessors, lcp = permuted_common_prefixes(np.array(text), suffixes)
    for start, prev_start in enumerate(predecessors[:-1]):
        assert lcp[start] == len(
            os.path.commonprefix([text[start:], text[prev_start:]])
        )


def test_removes_only_repeats_of_at_least_window_length(spark):
    shared_text = generate_text(80, "shared")
    unique_text = generate_text(80, "once")
    texts = [
        f"A{shared_text[:200]}A",
        f"{generate_text(30, 1)}B{shared_text[:200]}B",
        f"C{shared_text[210:409]}C",
        f"D{shared_text[210:409]}D",
        # The first two concatenate to the third, but matches must not span documents.
        unique_text[:150],
        unique_text[150:300],
        unique_text[:300],
        f"{generate_text(50, 2)}|{generate_text(9, 3)}|{generate_text(50, 2)}",
        "z" * 200,
        "y" * 201,
        "né " * 30_000,
        # The repeat ends inside a multi-byte character.
        f"{generate_text(50, 4)}é",
        f"{generate_text(50, 4)}è",
        generate_text(20_000, "long")[65_000:66_000],
    ]
    rows = with_edge_case_rows(texts, long_words=20_000)
    result = remove_repeated_substrings(
        create_documents_df(spark, rows, "removed", "bytes")
    )
    assert_adds_columns(result, COLUMNS, reference_remove_repeats(rows, 200))


def test_skewed_anchor_is_split_without_missing_repeats(spark, monkeypatch):
    anchor_sizes = []
    original_shared_passages = repeats._shared_passages

    def spy_shared_passages(texts, window, anchor_size):
        anchor_sizes.append(anchor_size)
        return original_shared_passages(texts, window, anchor_size)

    monkeypatch.setattr(repeats, "_shared_passages", spy_shared_passages)
    rng = random.Random(2)
    noise = ["".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(600)]
    rows = [(n, f"{noise[n]}a common line{noise[-n]}") for n in range(300)]
    result = remove_repeated_substrings(
        create_documents_df(spark, rows), window=20, shard_bytes=300
    )
    assert_adds_columns(result, COLUMNS, reference_remove_repeats(rows, 20))
    assert len(anchor_sizes) > 2


def test_join_output_scales_linearly_with_exact_and_near_duplicates(spark, monkeypatch):
    span_counts = {}
    original_repeated_spans = repeats._repeated_spans

    def spy_repeated_spans(*args):
        spans = original_repeated_spans(*args)
        span_counts[len(rows)] = spans.count()
        return spans

    monkeypatch.setattr(repeats, "_repeated_spans", spy_repeated_spans)
    original = words(80, "copied")
    for copies in (100, 400):
        edited = (
            [*original[: n % 80], str(n), *original[n % 80 + 1 :]]
            for n in range(copies)
        )
        rows = list(enumerate(map(" ".join, [*[original] * copies, *edited])))
        result = remove_repeated_substrings(
            create_documents_df(spark, rows), shard_bytes=10_000
        )
        assert_adds_columns(result, COLUMNS, reference_remove_repeats(rows, 200))
    assert span_counts[800] < 4.4 * span_counts[200]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []
