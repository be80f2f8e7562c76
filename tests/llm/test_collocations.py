import random

import pytest
from pyspark.sql.functions import col, lit

from dawnpost.llm.collocations import (
    top_collocations,
    find_collocations,
    min_score_split,
)
from tests.llm.corpus import with_edge_case_rows
from tests.llm.plain import reference_score_collocations
from tests.support import assert_same_rows, settings

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def create_labelled_df(spark, rows):
    """Create a (lang, text) DataFrame with extra columns that collide with intermediate ones."""
    conflicting_columns = dict.fromkeys(
        ["row", "block", "word", "count", "a", "phrase"], lit("theirs")
    )
    return spark.createDataFrame(rows, "lang string, text string").withColumns(
        conflicting_columns
    )


def test_matches_hand_computed_example(spark):
    rows = [("en", "New York City. In NEW york, in\tnew york city!")] * 2
    rows += [("en", "new; york city"), ("en", "ha ha ha, ho ho ho")]
    rows += [(None, "É é É é"), ("und", "é")]
    result_df = find_collocations(create_labelled_df(spark, rows), min_count=2)
    expected = [
        ("en", 1, "in new york", 4, 4, 7, 29, 571_428),
        ("en", 2, "new york city", 4, 7, 5, 29, 457_142),
        ("en", 3, "ha ha", 2, 3, 3, 29, 444_444),
        ("und", 1, "É é", 2, 2, 3, 5, 666_666),
    ]
    assert_same_rows(top_collocations(result_df, 3).collect(), expected)


@pytest.mark.parametrize("max_words, nested_percent", [(2, 50), (4, 30)])
def test_counts_all_phrases_across_batches(spark, max_words, nested_percent):
    rng = random.Random(max_words)
    parts = ["the"] * 8 + [
        "of the",
        "A",
        "É",
        "é",
        "🎉",
        "x\xa0y",
        "b c d e",
        "w" * 300,
        "\x00",
    ]
    separators = [" "] * 20 + [*"\t.,;:!?\n\v\f\r", "  ", ". "]
    texts = [
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(size))[:-1]
        for size in [*range(100), 20_000]
    ]
    rows = [
        (rng.choice(["en", "", None, "und"]), text)
        for _, text in with_edge_case_rows(texts)
    ]
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = find_collocations(
            create_labelled_df(spark, rows), max_words, 3, nested_percent
        ).collect()
    assert_same_rows(
        actual, reference_score_collocations(rows, max_words, 3, nested_percent)
    )
    assert {len(row.phrase.split(" ")) for row in actual} == set(
        range(2, max_words + 1)
    )


def test_handles_batches_without_words_or_frequent_phrases(spark):
    texts = [
        None,
        "rare words only",
        "to be",
        " . ",
        "be. to",
        "to be",
        "be to",
        "to " * 5000,
    ]
    rows = [("en", text) for text in texts]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        actual = find_collocations(
            create_labelled_df(spark, rows), min_count=2
        ).collect()
    assert_same_rows(actual, reference_score_collocations(rows, 3, 2, 50))
    assert {row.phrase: row.a for row in actual} == {"to be": 2, "to to to": 4998}


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15 + 1
    rows = [
        (large_count, [large_count, large_count + 1], [large_count, large_count]),
        (10, [10**7, 10**8], [10**4, 10**5]),
    ]
    counts_df = spark.createDataFrame(
        rows, "a long, lefts array<bigint>, rights array<bigint>"
    )
    splits_df = counts_df.select(
        min_score_split(*map(col, counts_df.columns)).alias("cut")
    )
    actual = splits_df.select("cut.score", "cut.l", "cut.r").collect()
    assert actual == [(999_999, large_count + 1, large_count), (0, 10**7, 10**4)]


@pytest.mark.parametrize(
    "rows", [[], [("en", None), (None, " . ")]], ids=["no rows", "no words"]
)
def test_empty_input_returns_no_collocations(spark, rows):
    assert (
        top_collocations(
            find_collocations(create_labelled_df(spark, rows)), 5
        ).collect()
        == []
    )
