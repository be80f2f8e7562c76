import random
from collections import Counter

import numpy as np
import pytest

from dawnpost.llm import packing
from dawnpost.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    min_additional_sequences,
)
from dawnpost.llm.pieces import tokenize_into_pieces
from tests.llm.corpus import create_documents_df, generate_text, with_edge_case_rows
from tests.llm.plain import count_best_fit_decreasing_bins, validate_packed_sequences
from tests.support import collect_sorted_rows


def pack(spark, lengths, capacity):
    pieces_df = spark.createDataFrame(enumerate(lengths), "id long, length long")
    packed_rows = pack_best_fit(pieces_df, capacity).collect()
    assert sorted((piece.id, piece.length) for piece in packed_rows) == list(
        enumerate(lengths)
    )
    return validate_packed_sequences(packed_rows, capacity)


def test_packed_pieces_preserve_document_tokens(spark, library_ids):
    # Including the end-of-document token, the first two texts fill exactly one and two pieces.
    texts = [
        " a" * 63,
        " a" * 127,
        " a" * 64,
        *(generate_text(n, n) for n in range(1, 40)),
    ]
    rows = with_edge_case_rows(texts, long_words=20_000)
    packed_df = pack_best_fit(
        tokenize_into_pieces(create_documents_df(spark, rows, "length", "ids"), 64), 64
    )

    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 0], "<u4")
        for piece_index, end in enumerate(range(len(token_ids), 0, -64)[::-1]):
            start = max(0, end - 64)
            expected[
                doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()
            ] += 1
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == expected

    sequences = validate_packed_sequences(pieces, 64)
    expected_ids = {
        seq_id: b"".join(piece.ids for piece in sequence)
        for seq_id, sequence in sequences.items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected_ids
    )


def test_best_fit_uses_tightest_gap_and_falls_back_on_conflict(spark):
    sequences = pack(spark, [16, 14, 13, 11, 6, 6, 4], capacity=20)
    piece_ids = sorted(
        [piece.id for piece in sequence] for sequence in sequences.values()
    )
    assert piece_ids == [[0, 6], [1, 4], [2, 5], [3]]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: int(rng.lognormvariate(6.3, 1)) % 2048 + 1,
        lambda rng: rng.choice([1, 1, 1, 2, 9]),
        lambda rng: rng.choice([700, rng.randint(300, 1200)]),
    ],
    ids=["documents", "tiny", "one length in half of the rows"],
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, monkeypatch, draw):
    monkeypatch.setattr(packing, "_ROWS_PER_RANGE", 700)
    rng = random.Random(1)
    lengths = [draw(rng) for _ in range(3000)]
    assert len(pack(spark, lengths, 2048)) <= 1.004 * count_best_fit_decreasing_bins(
        lengths, 2048
    )


def test_lower_bound_accounts_for_piece_count_and_total_capacity():
    def count_by_size(*sizes):
        return np.bincount(np.array(sizes, int), minlength=11)

    assert min_additional_sequences(count_by_size(*[4] * 10), count_by_size()) == 5
    assert (
        min_additional_sequences(count_by_size(6, 6, 1), count_by_size(5, 5, 5, 7)) == 1
    )
    assert min_additional_sequences(count_by_size(2, 2), count_by_size(4)) == 0


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    rows = [(length, "theirs", "theirs") for length in (None, 0, 5, 11)]
    pieces_df = spark.createDataFrame(rows, "length int, _item string, offset string")
    assert collect_sorted_rows(
        pack_best_fit(pieces_df, 10), "length", "_item", "sequence_id", "offset"
    ) == [
        (None, "theirs", None, None),
        (0, "theirs", None, None),
        (5, "theirs", 0, 0),
        (11, "theirs", None, None),
    ]


def test_empty_input(spark):
    assert (
        pack_best_fit(tokenize_into_pieces(create_documents_df(spark, []))).collect()
        == []
    )
