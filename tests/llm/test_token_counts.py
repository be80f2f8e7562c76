import os
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dawnpost.llm.arrays import TextArray
from dawnpost.llm.pieces import CachingEncoder
from dawnpost.llm.token_counts import BpeTokenCounter, count_tokens
from dawnpost.llm.vocabulary import WordCache, Vocabulary
from tests.llm.corpus import (
    create_documents_df,
    assert_adds_columns,
    with_edge_case_rows,
)

FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    "'t",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "7",
    "!",
    "é",
    "the",
]
SPECIAL_TOKEN_FRAGMENTS = ["<|endoftext|>", "<|endof", "text|>"]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS + SPECIAL_TOKEN_FRAGMENTS) | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def counter(vocabulary):
    return BpeTokenCounter(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return CachingEncoder(vocabulary)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(edge_case_texts, min_size=1, max_size=6))
def test_counts_and_ids_match_reference_tokenizer(counter, encoder, library_ids, texts):
    expected = list(map(library_ids, texts))
    assert counter.count_texts(TextArray.of(texts)).tolist() == list(map(len, expected))
    ids, offsets = encoder.encode(TextArray.of(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_tokens_do_not_span_text_boundaries(counter, library_ids):
    texts = ["a <|endof", "text|> it", "'", "s we'l", "l  ", "x"]
    assert counter.count_texts(TextArray.of(texts)).tolist() == [
        len(library_ids(t)) for t in texts
    ]


def test_counts_bytes_and_tokens_for_every_row(spark, library_ids):
    rows = with_edge_case_rows(
        ["It's 2 o'clock.<|endoftext|>", "ab" * 40_000, " " * 5_000]
    )
    expected = [
        (n, len((text or "").encode()), len(library_ids(text))) for n, text in rows
    ]
    result = count_tokens(create_documents_df(spark, rows, "n_tokens"))
    assert_adds_columns(result, ["n_bytes", "n_tokens"], expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, [])).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(WordCache, "MAX_WORDS", 8)
    cache = WordCache(len)
    assert [cache[b"x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 8
