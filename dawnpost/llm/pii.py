"""Detect and mask personally identifiable information (PII).

Regular expressions detect fixed-format PII. A semi-Markov CRF adds entities that can only be
recognised from token shape and context, such as names, street addresses and passwords. It scores
every token of every text.
"""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from dawnpost.llm import pii_examples, pii_features
from dawnpost.llm.arrays import TextArray, merge_spans, sliding_reduce
from dawnpost.llm.frames import attach, make_text_udf, sanitized_text
from dawnpost.llm.masking import mask_spans
from dawnpost.llm.pii_features import (
    KNOWN_SPAN_MARKER,
    LENGTH_FEATURE,
    MAX_ENTITY_TOKENS,
    TOKEN_PATTERN,
    Lexicon,
    SegmentFeatureExtractor,
)
from dawnpost.llm.pii_patterns import Span, pattern_spans
from dawnpost.llm.span_crf import OUTSIDE, Segment, SemiMarkovCRF

# Spark config key for the directory of a saved model, used when no model is passed explicitly.
MODEL_CONF_KEY = "spark.dawnpost.piiModel"

_SPANS_SCHEMA = "pii array<struct<kind: string, start: bigint, end: bigint>>"
_SLICE_BYTES = 1 << 21
# Long texts are processed in chunks, with enough overlap for a whole entity and its context.
_CHUNK_TOKENS = 32
_MARGIN_TOKENS = MAX_ENTITY_TOKENS + 3
_BATCH_CHUNKS = 128
_BATCH_EXAMPLES = 32
# Tolerance well above the floating-point error in a segmentation's score.
_ROUNDING = 0.05


@dataclass(frozen=True)
class PiiModel:
    """PII detector backed by a CRF whose labels, starting at 1, correspond to `kinds`."""

    kinds: Sequence[str]
    lexicon: Lexicon
    field: SemiMarkovCRF

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        kinds: Sequence[str],
        word_classes: Mapping[str, str] | None = None,
        epochs: int = 1,
    ) -> Self:
        """Train on short texts with labelled spans. A span must be at most nine whole tokens.

        `word_classes` maps capitalised words to `given` or `family` (names), `town` or `noun`, and
        defaults to the built-in word lists. Small training sets get extra epochs.
        """
        labelled = [
            tokenized
            for example in examples
            if (tokenized := _to_token_segments(*example, kinds))[0]
        ]
        classes = (
            pii_examples.load_word_classes() if word_classes is None else word_classes
        )
        lexicon = Lexicon.of(
            (token for tokens, _ in labelled for token in tokens), classes
        )
        batches = list(
            batched(
                sorted(labelled, key=lambda example: len(example[0])), _BATCH_EXAMPLES
            )
        )
        rng, epochs = random.Random(0), max(epochs, 100 // max(1, len(batches)))
        shuffled_batches = (
            zip(*batch)
            for _ in range(epochs)
            for batch in rng.sample(batches, len(batches))
        )
        steps = (
            (lexicon.candidates(tokens), segments)
            for tokens, segments in shuffled_batches
        )
        num_buckets = 1 << pii_features.BUCKET_BITS
        return cls(
            kinds, lexicon, SemiMarkovCRF.fit(steps, num_buckets, len(kinds) + 1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        row = spark.read.parquet(path).first()
        arrays = (
            np.frombuffer(buffer, np.float32)
            for buffer in (row.weights, row.transitions)
        )
        crf = SemiMarkovCRF(
            *(array.reshape(-1, len(row.kinds) + 1) for array in arrays)
        )
        lexicon = Lexicon(dict(zip(row.words, row.classes)), frozenset(row.known))
        return cls(row.kinds, lexicon, crf)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row."""
        row = {
            "kinds": list(self.kinds),
            "words": list(self.lexicon.classes),
            "classes": list(self.lexicon.classes.values()),
            "known": sorted(self.lexicon.known),
        }
        columns = {
            name: pa.array([values], pa.list_(pa.string()))
            for name, values in row.items()
        }
        columns |= {
            name: [np.float32(array).tobytes()]
            for name, array in vars(self.field).items()
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's regex spans, then its model spans, both ordered by kind and start."""
        regex_spans = list(map(pattern_spans, texts))
        masked_texts = list(map(_mask_known_spans, texts, regex_spans))
        chunks = (
            (text_idx, *chunk)
            for text_idx, start_mask in enumerate(self._possible_starts(masked_texts))
            for chunk in _iter_token_chunks(masked_texts[text_idx], start_mask)
        )
        model_spans: list[list[Span]] = [[] for _ in texts]
        for batch in batched(chunks, _BATCH_CHUNKS):
            words = [[token[0] for token in tokens] for _, tokens, _ in batch]
            decoded = self.field.decode(self.lexicon.candidates(words))
            for (text_idx, tokens, start_range), segments in zip(batch, decoded):
                spans = model_spans[text_idx]
                for label, start, end in segments:
                    span = Span(
                        self.kinds[label - 1],
                        tokens[start].start(),
                        tokens[end - 1].end(),
                    )
                    if start in start_range and (
                        not spans or spans[-1].end <= span.start
                    ):
                        spans.append(span)
        return [
            matched + sorted(predicted, key=lambda span: self.kinds.index(span.kind))
            for matched, predicted in zip(regex_spans, model_spans)
        ]

    def _possible_starts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return a mask per text of tokens that could start an entity in an optimal segmentation.

        A position is pruned if every entity starting there scores lower than labelling its tokens
        `OUTSIDE`, regardless of token lengths and neighbouring labels. The shape term of this upper
        bound is computed once per distinct context, and the lexical term once per token.
        """
        tokens, text_slices = [], []
        for text_tokens in map(TOKEN_PATTERN.findall, texts):
            text_slices.append(slice(len(tokens), len(tokens) + len(text_tokens)))
            tokens += text_tokens
            tokens += pii_features.SEPARATOR
        if not tokens:
            return []
        extractor = SegmentFeatureExtractor(tokens, self.lexicon)
        batches, context_ids = extractor.situations()

        transitions = self.field.transitions
        entry_gains = (transitions - transitions[:, [OUTSIDE]]).max(axis=0)
        exit_gains = (transitions - transitions[OUTSIDE]).max(axis=1, initial=0)
        outside_scores = (
            transitions[OUTSIDE, OUTSIDE]
            * np.arange(MAX_ENTITY_TOKENS, dtype=transitions.dtype)[:, None]
        )
        shape_bounds = []
        for batch in batches:
            length_gains = self._length_leeway.take(
                batch.features[LENGTH_FEATURE], axis=0
            )
            scores = (self.field.scores(batch) + length_gains)[:, 0] + (
                entry_gains + exit_gains - outside_scores
            )
            shape_bounds.append(reduce(np.maximum, scores.swapaxes(0, 1)))
        gains, end_scores = extractor.spelling_scores(self.field.weights)
        gains += sliding_reduce(end_scores, MAX_ENTITY_TOKENS, np.maximum)
        gains += np.concatenate(shape_bounds).take(context_ids, axis=0)
        start_mask = reduce(np.maximum, gains.T[1:]) > -_ROUNDING
        return [start_mask[text_slice] for text_slice in text_slices]

    @cached_property
    def _length_leeway(self) -> np.ndarray:
        """Maximum score gain from changing the length feature, per bucket and label."""
        buckets = pii_features.length_buckets()
        weights = self.field.weights[buckets]
        max_gains = np.zeros_like(self.field.weights)
        np.maximum.at(max_gains, buckets, weights.max(axis=1, keepdims=True) - weights)
        return max_gains


@cache
def default_model() -> PiiModel:
    """Return the default model, trained on synthetic sentences. Training takes a few seconds."""
    return PiiModel.fit(
        pii_examples.generate_synthetic_examples(20_000), pii_examples.KINDS
    )


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add a `pii` column of detected spans, each with `kind` and code point `start` and `end`.

    Regex spans come first and are always kept, even when different kinds overlap; model spans never
    overlap another span. If `model` is omitted, it is loaded from the directory set in
    `spark.dawnpost.piiModel`, or the default model is used if that is unset. Each text is scanned
    in full, in linear time and without a shuffle.

    Null or empty text has no spans. Duplicate rows are preserved, and empty input gives empty
    output. An existing `pii` column is overwritten; all others pass through.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model)

    def detect_spans(texts: TextArray) -> tuple[list]:
        return (broadcast_model.value.find([text.decode() for text in texts]),)

    detect_udf = make_text_udf(
        docs.sparkSession, _SPANS_SCHEMA, detect_spans, _SLICE_BYTES
    )
    return attach(docs, detect_udf(sanitized_text()))


def mask_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Like `find_pii`, but also add or overwrite `masked_text`, replacing each span with `[KIND]`.

    Text without spans, including null text, is copied to `masked_text` unchanged.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model)

    def detect_and_mask(texts: TextArray) -> tuple[list, list]:
        decoded_texts = [text.decode() for text in texts]
        all_spans = broadcast_model.value.find(decoded_texts)
        return all_spans, [
            mask_spans(text, spans) if spans else None
            for text, spans in zip(decoded_texts, all_spans)
        ]

    mask_udf = make_text_udf(
        docs.sparkSession,
        f"{_SPANS_SCHEMA}, masked_text string",
        detect_and_mask,
        _SLICE_BYTES,
    )
    masked_df = attach(docs, mask_udf(sanitized_text()))
    return masked_df.withColumn("masked_text", coalesce("masked_text", "text"))


def _broadcast_model(spark: SparkSession, model: PiiModel | None) -> Broadcast:
    if model is None:
        model_path = spark.conf.get(MODEL_CONF_KEY, None)
        model = PiiModel.load(spark, model_path) if model_path else default_model()
    return spark.sparkContext.broadcast(model)


def _mask_known_spans(text: str, spans: Sequence[Span]) -> str:
    parts, prev_end = [], 0
    for start, end in merge_spans([(span.start, span.end) for span in spans]):
        parts += [text[prev_end:start], KNOWN_SPAN_MARKER * (end - start)]
        prev_end = end
    return "".join(parts) + text[prev_end:]


def _iter_token_chunks(
    text: str, start_mask: np.ndarray
) -> Iterator[tuple[list[re.Match], range]]:
    """Yield token chunks containing a candidate start, each with its range of valid starts."""
    if not start_mask.any():
        return
    tokens, left_margin, offset = [], 0, 0
    for token in TOKEN_PATTERN.finditer(text):
        tokens.append(token)
        if len(tokens) == left_margin + _CHUNK_TOKENS + _MARGIN_TOKENS:
            if start_mask[offset : offset + _CHUNK_TOKENS].any():
                yield tokens, range(left_margin, left_margin + _CHUNK_TOKENS)
            tokens = tokens[-2 * _MARGIN_TOKENS :]
            left_margin = _MARGIN_TOKENS
            offset = offset + _CHUNK_TOKENS
    if start_mask[offset:].any():
        yield tokens, range(left_margin, len(tokens))


def _to_token_segments(
    text: str, spans: Sequence[Span], kinds: Sequence[str]
) -> tuple[list[str], list[Segment]]:
    """Convert an example to tokens and segments, dropping spans the model cannot predict."""
    text = _mask_known_spans(text, pattern_spans(text))
    tokens = list(TOKEN_PATTERN.finditer(text))
    start_indices = {token.start(): i for i, token in enumerate(tokens)}
    end_indices = {token.end(): i + 1 for i, token in enumerate(tokens)}
    segments = [
        Segment(kinds.index(kind) + 1, start_indices[start], end_indices[end])
        for kind, start, end in spans
        if start in start_indices
        and end in end_indices
        and {KNOWN_SPAN_MARKER, "\n"}.isdisjoint(text[start:end])
    ]
    valid_segments = [
        segment
        for segment in segments
        if segment.end - segment.first <= MAX_ENTITY_TOKENS
    ]
    return [token[0] for token in tokens], valid_segments
