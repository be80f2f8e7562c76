"""Test the built-in corpus queries against the sample tables."""

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from dawnpost.llm import queries
from dawnpost.llm.known_licenses import known_licenses
from tests.llm.plain import (
    count_best_fit_decreasing_bins,
    reference_find_near_duplicates,
    reference_find_contamination,
    reference_remove_repeats,
    reference_find_pii,
    reference_fit_kneser_ney,
    validate_packed_sequences,
)
from tests.support import assert_results_equal, assert_same_rows


def read(corpus_dir, table, *columns):
    values = pq.read_table(f"{corpus_dir}/{table}.parquet").to_pydict()
    return list(zip(*map(values.get, columns)))


def digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read(sample_dir, "documents", "doc_id", "text")


def test_packed_sequences(spark, sample_dir, rows, library_ids):
    token_ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4") for doc_id, text in rows
    }
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = [piece.length for piece in pieces]
    assert sum(lengths) == sum(map(len, token_ids.values()))
    assert (
        len(validate_packed_sequences(pieces, 2048))
        <= count_best_fit_decreasing_bins(lengths, 2048) + 2
    )


def test_token_counts(spark, sample_dir, rows, library_ids):
    counts = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in rows
    ]
    expected = [(*row, row[2] > 1024) for row in counts]
    assert_same_rows(queries.token_counts(spark, sample_dir).collect(), expected)


def test_repeated_strings(spark, sample_dir, rows):
    expected = [
        (*counts, len(runs), sha256(remainder).hexdigest())
        for *counts, runs, remainder in reference_remove_repeats(rows, 200)
    ]
    assert_same_rows(queries.repeated_strings(spark, sample_dir).collect(), expected)


def test_near_duplicate_documents(spark, sample_dir, rows):
    actual = queries.near_duplicate_documents(spark, sample_dir).collect()
    assert_same_rows(actual, reference_find_near_duplicates(rows, 4))


def test_quality_scores(spark, sample_dir):
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.96


def test_personal_data(spark, sample_dir, rows):
    actual_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in rows:
        spans, row = reference_find_pii(text), actual_by_id[doc_id]
        kinds = [span[0] for span in spans]
        serialized_spans = ["%s:%d:%d" % span for span in spans]
        assert row[1:6] == (
            *map(kinds.count, ["email", "ip", "card", "phone"]),
            digest(serialized_spans),
        )
        extra_spans = row.spans.removeprefix(",".join(serialized_spans))
        assert extra_spans.count(":") == 2 * sum(
            map(text.count, ["password=", "token = ", "AKIA"])
        )


def test_benchmark_overlap(spark, sample_dir, rows):
    items = read(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, n_words, n_hit, len(ids), digest(ids), n_hit > 0)
        for doc_id, n_words, n_hit, ids, _ in reference_find_contamination(rows, items)
    ]
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir).collect(), expected)


def test_document_languages(spark, sample_dir, rows):
    labels = dict(read(sample_dir, "documents", "doc_id", "lang"))
    actual = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.99
    )

    texts = dict(rows)
    training_rows = [
        (labels[row.doc_id], texts[row.doc_id]) for row in actual if not row.held_out
    ]
    compute_entropies = reference_fit_kneser_ney(training_rows)
    for row in (row for row in actual if row.held_out):
        language, entropy = min(
            compute_entropies(texts[row.doc_id]).items(), key=lambda item: item[1]
        )
        assert (row.lang_pred, row.cross_entropy) == (
            language,
            pytest.approx(entropy, rel=1e-5),
        )


def test_document_licenses(spark, sample_dir, rows):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower())).replace("licence", "license")

    license_by_text = {
        normalize(text): license for license, text in known_licenses(spark).collect()
    }
    expected = []
    for doc_id, text in rows:
        parts = map(normalize, [text, *re.split(r"\n\W*\n", text), *text.split("\n")])
        matches = sorted(
            {license_by_text[part] for part in parts if part in license_by_text}
        )
        expected.append(
            (
                doc_id,
                license_by_text.get(normalize(text)),
                len(matches),
                ",".join(matches),
            )
        )
    assert_same_rows(queries.document_licenses(spark, sample_dir).collect(), expected)
    ids_with_notice = [
        doc_id for doc_id, text in rows if "icense" in text or "rights reserved" in text
    ]
    assert [doc_id for doc_id, _, count, _ in expected if count] == ids_with_notice


def test_phrase_collocations(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = connection.sql(queries.PHRASE_COLLOCATIONS_SQL)
    assert_results_equal(queries.phrase_collocations(spark, sample_dir), expected)


def test_document_shards(spark, sample_dir, rows):
    actual = queries.document_shards(spark, sample_dir).collect()
    expected_metadata = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for n, text in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected_metadata)
    expected_assignments = [(n % 8, n // 8, None) for n in range(len(rows))]
    assert_same_rows([row[4:] for row in actual], expected_assignments)
