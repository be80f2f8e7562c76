import random
import struct
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from dawnpost.llm.fingerprints import (
    add_fingerprints,
    fingerprint_to_hex,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    generate_text,
    with_edge_case_rows,
    words,
)
from tests.llm.plain import reference_xxhash64
from tests.support import get_query_plan


def compute_similarities(spark, pairs, **kwargs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(indexed_pairs, "n int, a string, b string")
    fingerprints_df = pairs_df.select(
        "n", *(fingerprint(col(name), **kwargs).alias(name) for name in "ab")
    )
    similarities_df = fingerprints_df.select(
        "n", fingerprint_similarity(col("a"), col("b"))
    )
    return [value for _, value in sorted(similarities_df.collect())]


def compute_collision_probability(first, second):
    """Return the fraction of occurrence-indexed 2-mer pairs found in the same order in both texts."""

    def get_kmer_positions(text):
        counts, positions = Counter(), {}
        for position, kmer in enumerate(zip([None, *text], text)):
            counts[kmer] += 1
            positions[kmer, counts[kmer]] = position
        return positions

    def sort_by_position(pair, positions):
        return [kmer for kmer, _ in sorted(pair, key=positions.get)]

    a = get_kmer_positions(first)
    b = get_kmer_positions(second)
    matches = sum(
        sort_by_position(p, a) == sort_by_position(p, b)
        for p in combinations(a.keys() & b.keys(), 2)
    )
    return matches / len(list(combinations(a.keys() | b.keys(), 2)))


@pytest.mark.parametrize(
    "change",
    [
        lambda text: text[:100] + words(100, text[:9]),
        lambda text: text[100:] + text[:100],
        lambda text: text + text,
        lambda text: text[:90] + text[95:],
    ],
    ids=["half replaced", "halves swapped", "said twice", "a few words dropped"],
)
def test_similarity_estimates_ordered_pair_collision_probability(spark, change):
    texts = [random.Random(n).choices(words(40, n), k=200) for n in range(12)]
    actual = compute_similarities(
        spark, [(" ".join(t), " ".join(change(t))) for t in texts], slots=256
    )
    expected = [compute_collision_probability(text, change(text)) for text in texts]
    assert sum(actual) / 12 == pytest.approx(sum(expected) / 12, abs=0.035)


def by_throwing_one_by_one(text):
    """Yield the reference 64-slot fingerprint of a lowercase text made of short words."""
    tokens = text.encode().split()
    counts = Counter()
    slot_candidates = defaultdict(list)
    kmers = [
        reference_xxhash64(*tokens[: n + 1][:-3:-1]) >> 30 << 30
        for n in range(len(tokens))
    ]
    for position, kmer in enumerate(kmers):
        for round_index in range(-(-512 // len(kmers))):
            hash_value = reference_xxhash64(
                kmer, struct.pack("<i", counts[kmer]), round_index << 49
            )
            slot_candidates[hash_value >> 58].append(
                (round_index, hash_value % 2**49 >> 30, position)
            )
        counts[kmer] += 1
    for slot, candidates in sorted(slot_candidates.items()):
        positions = sorted(position for *_, position in sorted(candidates)[:2])
        yield (slot << 26) + (
            reference_xxhash64(*(kmers[position] for position in positions)) % 2**58
            >> 32
        )


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        " ".join(random.Random(n).choices(words(9, n), k=n))
        for n in (1, 2, 7, 100, 512, 900)
    ]
    result = add_fingerprints(create_documents_df(spark, list(enumerate(texts))))
    assert_adds_columns(
        result,
        ["fingerprint"],
        enumerate(map(list, map(by_throwing_one_by_one, texts))),
    )


def test_single_character_edit_in_unspaced_text_keeps_similarity_high(spark):
    text, other = ("".join(words(1200, seed, "abcdé🎉"))[:5000] for seed in (1, 2))
    edited, unrelated = compute_similarities(
        spark, [(text, f"{text[:2500]}!{text[2501:]}"), (text, other)]
    )
    assert edited > 0.9 and unrelated == 0


def test_similarity_of_equal_unrelated_and_empty_texts(spark):
    text = generate_text(80, 1)
    pairs = {
        (text, text.upper().replace(" ", "\n ")): 1,
        (text, generate_text(80, 2)): 0,
        ("word", "word"): 1,
        ("word", "other"): 0,
        ("漢字かな", "漢 字 か な"): 1,
        (None, " "): 1,
        ("", text): 0,
    }
    assert compute_similarities(spark, pairs) == list(pairs.values())


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(30_000, 1)
    [similarity] = compute_similarities(
        spark, [(prefix, f"{prefix} {generate_text(30_000, 2)}")], slots=256
    )
    assert similarity == pytest.approx(0.25, abs=0.08)


def test_fingerprints_every_row_without_python_udfs(spark):
    rows = with_edge_case_rows(["x", "y" * 200_000])
    result = add_fingerprints(create_documents_df(spark, rows, "fingerprint"))
    hex_digits = fingerprint_to_hex(col("fingerprint"))
    expected = [(doc_id, bool((text or "").strip())) for doc_id, text in rows]
    assert_adds_columns(result, [hex_digits.rlike("^([0-9a-f]{8}){62,64}$")], expected)
    assert "Python" not in get_query_plan(result)


def test_empty_input(spark):
    assert add_fingerprints(create_documents_df(spark, [])).collect() == []
