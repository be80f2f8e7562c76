import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from dawnpost.llm import quality
from dawnpost.llm.quality import drop_low_quality, fit_quality, score_quality
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    generate_text,
    with_edge_case_rows,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def made_up_text(number):
    """Generate prose for even numbers and one of three kinds of low-quality text for odd ones."""
    tokens = words(20 + number % 90, number)
    low_quality_texts = (
        "!! ".join(tokens).upper(),
        "### ".join(tokens),
        f"{tokens[0]} " * len(tokens),
    )
    return low_quality_texts[number % 3] if number % 2 else " ".join(tokens)


@pytest.fixture(scope="module")
def rows():
    return with_edge_case_rows(map(made_up_text, range(400)))


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [(n, 1 - n % 2) for n in range(200)] * 2 + [
        (None, 1),
        (9001, None),
        (1, 7),
        (777, 0),
    ]
    return fit_quality(
        create_documents_df(spark, rows, "quality"),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_drops_held_out_low_quality_texts_and_keeps_prose(spark, rows, model):
    docs_df = create_documents_df(spark, rows[200:400], "score")
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(200, 400, 2)
    )


def reference_bucket_frequencies(text):
    """Return each hash bucket's relative frequency over words and character 2- to 4-grams."""
    word_matches = list(re.finditer(r"[^ \t-\r]+", text))
    buckets = [
        xxhash.xxh3_64_intdigest(word[0].encode()) >> 46 for word in word_matches
    ]
    repeated_positions = set()
    for n, (first, second) in enumerate(pairwise(word_matches), 1):
        if first[0] == second[0]:
            buckets[n] = 1
            repeated_positions.update(range(first.start(), second.start()))
    for end in range(len(text)):
        for size in (2, 3, 4):
            state = 0
            for character in text[max(0, end + 1 - size) : end + 1]:
                state = ((state ^ state >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            buckets.append(1 if end in repeated_positions else state >> 14)
    return {bucket: count / len(buckets) for bucket, count in Counter(buckets).items()}


def reference_forward_pass(frequencies, embeddings, weights, bias):
    mean = sum(
        (frequency * embeddings[bucket] for bucket, frequency in frequencies.items()),
        np.zeros(8),
    )
    exp_logits = np.exp(weights @ mean + bias)
    return mean, exp_logits / exp_logits.sum()


def test_training_matches_reference_sgd():
    examples = [("good plain words", 1), ("BUY BUY NOW!!", 0), ("né words", 1), ("", 0)]
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 8**-0.5, (2, 8))
    bias = np.zeros(2)
    embeddings = defaultdict(lambda: np.zeros(8))
    squared_grad_sums = defaultdict(lambda: 1e-4)
    for step, index in enumerate(
        index for _ in range(20) for index in rng.permutation(4)
    ):
        (text, label), lr_scale = examples[index], 1 - step / 80
        mean, probs = reference_forward_pass(
            frequencies := reference_bucket_frequencies(text), embeddings, weights, bias
        )
        error = probs - np.eye(2)[label]
        for bucket, frequency in frequencies.items():
            gradient = frequency * error @ weights
            squared_grad_sums[bucket] += gradient @ gradient
            embeddings[bucket] -= (
                lr_scale * 20 * gradient / np.sqrt(squared_grad_sums[bucket])
            )
        weights = weights - lr_scale * 0.01 * np.outer(error, mean)
        bias = bias - lr_scale * 0.01 * error

    model = quality.train(examples)
    expected = np.concatenate([*embeddings.values(), *weights, bias])
    actual = np.concatenate(
        [*model.embeddings[list(embeddings)], *model.weights, model.bias]
    )
    assert actual == pytest.approx(expected, abs=0.01)


def test_scores_match_reference_forward_pass(spark, rows, model):
    def compute_reference_score(text):
        return reference_forward_pass(
            reference_bucket_frequencies(text or ""), *vars(model).values()
        )[1][1]

    scored_df = score_quality(create_documents_df(spark, rows, "score"), model)
    assert_adds_columns(scored_df, [], [row[:1] for row in rows])
    assert all(
        row.score == pytest.approx(compute_reference_score(row.text), abs=1e-4)
        for row in scored_df.collect()
    )


def test_long_text_is_not_truncated(spark, model):
    docs_df = create_documents_df(
        spark, [(1, generate_text(3_000, 1) + "### ".join(words(40_000, 2)))]
    )
    assert score_quality(docs_df, model).first().score < 0.1


def test_training_sample_respects_row_and_size_limits(spark, rows, monkeypatch):
    monkeypatch.setattr(quality, "train", list)
    labels_df = spark.range(10_000).select(
        col("id").alias("doc_id"), lit(1).alias("quality")
    )
    docs_df = create_documents_df(spark, rows)
    assert len(fit_quality(docs_df, labels_df, sample_rows=30)) == 30
    assert (
        4_000
        < sum(len(text) for text, _ in fit_quality(docs_df, labels_df, 999, 5_000))
        <= 5_000
    )


def test_without_labels_or_documents(spark, rows):
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    docs_df = create_documents_df(spark, rows[:3])
    empty_docs_df = create_documents_df(spark, [])
    model = fit_quality(empty_docs_df, empty_labels_df)
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5] * 3
    assert score_quality(empty_docs_df, model).collect() == []
