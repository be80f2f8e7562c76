import random
from collections import Counter

import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from dawnpost.llm.spelling import group_spellings, extract_words
from tests.llm.corpus import create_documents_df, with_edge_case_rows, words
from tests.llm.plain import reference_find_spelling_variants
from tests.support import assert_same_rows


def occurrences(spark, counts):
    """Return one row per word occurrence, with extra columns that collide with internal names."""
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    exploded_df = counts_df.withColumn(
        "rank", explode(array_repeat(lit("theirs"), col("n")))
    )
    return exploded_df.withColumns({"form": lit("theirs"), "prefix": lit("theirs")})


def test_groups_match_hand_computed_example(spark):
    counts = {
        "address": 200,
        "adddress": 20,
        "adddresss": 2,
        "addrest": 21,
        "addresa": 200,
    }
    counts |= {"adress": 500, "addrass": 1, "unrelated": 2, None: 9, "": 9}
    expected = [
        ("address", None, "address", 200, 3, None),
        ("addresa", None, "addresa", 200, 2, None),
        ("addrest", None, "addrest", 21, 2, None),
        ("adddress", "address", "address", 20, 2, 200),
        ("adddresss", "adddress", "address", 2, 1, 20),
        ("unrelated", None, "unrelated", 2, 0, None),
    ]
    assert_same_rows(group_spellings(occurrences(spark, counts)).collect(), expected)


def test_dense_variants_and_long_words_match_brute_force(spark):
    rng = random.Random(1)
    spellings = [
        "".join(rng.choices("ab$é￮🎉", k=rng.randint(1, 5))) for _ in range(900)
    ]
    # Cover both sides of the length threshold at which rotations are sorted by hash digest.
    for size in (62, 63, 64, 65, 20_000):
        stem = "".join(words(size, "stem"))[:size]
        spellings += [
            stem,
            f"é{stem}",
            f"{stem}z",
            stem[:9] + "é" + stem[10:],
            "a" * size,
        ]
    counts = {word: rng.choice([1, 1, 2, 2, 4, 8, 16, 32, 64]) for word in spellings}
    result = group_spellings(
        occurrences(spark, counts), min_length=1, min_count=1, dominance=2
    )
    rows = result.collect()
    assert_same_rows(rows, reference_find_spelling_variants(counts, dominance=2))
    assert any(row.form not in (None, row.root) for row in rows)


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = with_edge_case_rows(["ÉCOLE-Mañana 2×Ÿes abĀcd"], long_words=20_000)
    expected = Counter([(0, "École"), (0, "mañana"), (-(2**63), "Ünï")])
    for doc_id, text in rows[1:]:
        expected.update(
            (doc_id, w) for w in (text or "").split() if w.isascii() and len(w) > 2
        )
    result = extract_words(create_documents_df(spark, rows, "word"), min_length=3)
    assert_same_rows(result.collect(), expected.elements())


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spellings(extract_words(create_documents_df(spark, []))).collect() == []
    )


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="more frequent"):
        group_spellings(occurrences(spark, {"word": 1}), dominance=1)
