"""Tokenize documents and split them into pieces that fit a training sequence."""

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer
from tokenizers.models import Model

from dawnpost.llm.arrays import TextArray, sizes_to_offsets, expand_ranges
from dawnpost.llm.frames import make_text_udf, sanitized_text
from dawnpost.llm.vocabulary import WordCache, Vocabulary

_ID_BYTES = 4
_SCHEMA = "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"


class CachingEncoder:
    """Encoder that matches the `tokenizers` library's IDs, calling it only on word cache misses."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets into them."""
        words, offsets = self.vocabulary.words(texts)
        unique_words, inverse_indices = words.distinct()
        encoded_words = pa.array(
            list(map(self._memo.__getitem__, unique_words)), pa.large_binary()
        )
        packed_ids = TextArray.of(encoded_words.take(inverse_indices))
        return packed_ids.data.view("<u4"), packed_ids.offsets[offsets] // _ID_BYTES

    def _encode_word(self, word: bytes) -> bytes:
        if word in self.vocabulary.special:
            return struct.pack("<I", self.vocabulary.special[word])
        tokens = self._model.tokenize(
            word.decode("latin-1").translate(self.vocabulary.alphabet)
        )
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_word)

    @cached_property
    def _model(self) -> Model:
        return Tokenizer.from_str(self.vocabulary.source).model


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one row per piece with only `doc_id`, zero-based `piece`, `start`, `length` and `ids`.

    Each document is tokenized in full and terminated with `end_id`, so null or empty text yields
    one single-token piece. Only documents longer than `capacity` are split, and only the first
    piece may be shorter than `capacity`. `start` is the piece's token offset in the document; `ids`
    holds little-endian 32-bit integers.

    Every row is treated as a document, including duplicates and rows with a null `doc_id`. Empty
    input gives empty output.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(CachingEncoder(Vocabulary(tokenizer_file)))

    def encode_and_split(texts: TextArray) -> list[pa.Array]:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        num_full, remainder = np.divmod(np.diff(offsets), capacity)
        piece_idx = expand_ranges(np.zeros_like(num_full), num_full + 1)
        first_length = np.repeat(remainder + 1, num_full + 1)
        length = np.where(piece_idx == 0, first_length, capacity)
        start = first_length + piece_idx * capacity - length
        packed_ids = TextArray(
            ids.view(np.uint8), sizes_to_offsets(length) * _ID_BYTES
        ).to_arrow()
        pieces = pa.StructArray.from_arrays(
            [piece_idx, start, length, packed_ids], ["piece", "start", "length", "ids"]
        )
        return [pa.ListArray.from_arrays(sizes_to_offsets(num_full + 1), pieces)]

    encoded = make_text_udf(spark, _SCHEMA, encode_and_split, slice_bytes=1 << 20)(
        sanitized_text()
    )
    return docs.select("doc_id", encoded.alias("cut")).select(
        "doc_id", inline("cut.pieces")
    )
