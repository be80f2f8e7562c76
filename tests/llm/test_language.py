import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from dawnpost.llm.arrays import TextArray
from dawnpost.llm.language import fit_languages, identify_languages
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    with_edge_case_rows,
)
from tests.llm.plain import reference_fit_kneser_ney
from tests.support import get_query_plan

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {"ka": "ka to mi ne su", "ak": "ak ot im en us", "ру": "ра по ни ло же"}


def generate_sentence(language, seed, count=25):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = (rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(count))
    return " ".join(map("".join, words))


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (language, generate_sentence(language, n))
        for language in SYLLABLES
        for n in range(200)
    ]
    rows += [(None, "unlabelled words"), ("ka", None), ("xx", "12 34"), rows[0]]
    return fit_languages(spark.createDataFrame(rows, "lang string, text string"))


def test_identifies_language_of_held_out_texts(spark, models):
    labels = [language for language in SYLLABLES for _ in range(40)]
    texts = [
        generate_sentence(language, 1000 + n, 4 + n).upper()
        for n, language in enumerate(labels)
    ]
    result = identify_languages(
        create_documents_df(spark, list(enumerate(texts)), "language"), models
    )
    assert_adds_columns(result, ["nearest_language"], enumerate(labels))
    rejected_count, min_confidence = result.select(
        count_if("rejected"), F.min("confidence")
    ).first()
    assert rejected_count <= 4 and 0.9 < min_confidence <= 1


def test_unknown_languages_are_rejected_and_texts_without_letters_undetermined(
    spark, models
):
    rows = with_edge_case_rows(
        ["12 + 34 = 46!", "\N{COMBINING ACUTE ACCENT}", "the quick brown fox"]
    )
    has_letters = [any(map(str.isalpha, text or "")) for _, text in rows]
    columns = ["language", col("nearest_language") != "und", col("confidence") > 0]
    expected = [
        (doc_id, "und", flag, flag) for (doc_id, _), flag in zip(rows, has_letters)
    ]
    assert_adds_columns(
        identify_languages(create_documents_df(spark, rows), models), columns, expected
    )


def test_long_text_is_not_truncated(models):
    text = f"{generate_sentence('ka', 1, 10_000)} {generate_sentence('ak', 2, 40_000)}"
    assert list(models.identify(TextArray.of([text]))[0]) == ["ak"]


def assert_matches_reference_entropies(models, training_rows, texts):
    expected = [
        list(entropies.values())
        for entropies in map(reference_fit_kneser_ney(training_rows), texts)
    ]
    assert models.cross_entropies(TextArray.of(texts))[0] == pytest.approx(
        np.array(expected), 1e-5
    )


def test_cross_entropy_matches_reference_and_ties_break_alphabetically(spark):
    training_rows = [(name, generate_sentence("ka", 1, 60)) for name in "ba"]
    text = f"{generate_sentence('ka', 2, 5)} xak"
    identical_models = fit_languages(
        spark.createDataFrame(training_rows, ["lang", "text"])
    )
    assert_matches_reference_entropies(identical_models, training_rows, [text])
    names, _, confidences, _ = identical_models.identify(TextArray.of([text]))
    assert (names[0], confidences[0]) == ("a", pytest.approx(0.5))


def test_rare_ngram_counts_are_preserved_in_large_training_set(spark):
    training_rows = [("ka", "kato mine " * 50_000)] * 5 + [("ka", "quiz")]
    fitted_models = fit_languages(
        spark.createDataFrame(training_rows, ["lang", "text"])
    )
    assert_matches_reference_entropies(
        fitted_models, training_rows, ["quiz", "kato mine", "katz"]
    )


def test_thresholds_are_calibrated_on_all_labelled_texts(spark):
    rows = [
        (name, generate_sentence(name, n, 2 + n % 7))
        for name in ("ak", "ka")
        for n in range(1500)
    ]
    rows += [("ру", generate_sentence("ру", n)) for n in range(10)] + [rows[0]] * 300
    fitted_models = fit_languages(
        spark.createDataFrame(rows, ["lang", "text"]), false_rejections=0.02
    )

    entropies = {}
    for fold in range(5):
        held_out = {row for row in rows if zlib.crc32(row[1].encode()) % 5 == fold}
        compute_entropies = reference_fit_kneser_ney(
            [row for row in rows if row not in held_out]
        )
        entropies |= {
            (name, text): compute_entropies(text)[name] for name, text in held_out
        }
    medians = {
        language: np.median(
            [entropy for (name, _), entropy in entropies.items() if name == language]
        )
        for language in sorted(SYLLABLES)
    }
    excess_entropies = [
        (entropy - medians[name]) / np.sqrt(1 + 100 / (len(text) + 1))
        for (name, text), entropy in entropies.items()
    ]
    assert list(fitted_models.judge.usual) == pytest.approx(
        list(medians.values()), abs=0.001
    )
    tolerance = np.quantile(excess_entropies, 0.98, method="higher")
    assert fitted_models.judge.tolerance == pytest.approx(tolerance, abs=0.002)


def test_sharded_models_match_unsharded_without_shuffle(spark, tmp_path):
    rows = [
        (language, generate_sentence(language, n))
        for language in SYLLABLES
        for n in range(100)
    ]
    # Hangul sets the highest bit of an encoded n-gram, which is the sign bit in Spark.
    rows += [("ko", "한국어 문장 하나"), ("xx", "12 34"), ("ka", None)]
    labelled_df = spark.createDataFrame(rows, "lang string, text string")
    texts = [
        *(generate_sentence(language, 999) for language in SYLLABLES),
        "한국어 하나",
    ]
    create_documents_df(spark, with_edge_case_rows(texts), "language").write.parquet(
        str(tmp_path / "docs")
    )
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    columns = ["language", "nearest_language", "rejected"]
    columns += [F.round("cross_entropy", 9), F.round("confidence", 9)]
    expected = identify_languages(docs_df, fit_languages(labelled_df)).select(
        "doc_id", *columns
    )

    sharded_models = fit_languages(labelled_df, shard_grams=40)
    assert_matches_reference_entropies(sharded_models, rows, texts)
    result = identify_languages(docs_df, sharded_models)
    assert_adds_columns(result, columns, expected.collect())
    assert len(sharded_models.files) > 10 and "Exchange" not in get_query_plan(result)
    assert (
        identify_languages(create_documents_df(spark, []), sharded_models).collect()
        == []
    )


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [], "lang")
    untrained_models = fit_languages(empty_df)
    assert identify_languages(empty_df, untrained_models).collect() == []
    result = identify_languages(
        create_documents_df(spark, [(1, "words")]), untrained_models
    )
    assert_adds_columns(result, ["nearest_language", "confidence"], [(1, "und", 0.0)])
