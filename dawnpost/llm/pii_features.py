"""Tokenization and segment-level feature extraction for PII detection."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dawnpost.llm.arrays import chain, mix64
from dawnpost.llm.span_crf import Candidates

BUCKET_BITS = 18
MAX_ENTITY_TOKENS = 9
# Placeholder for text already identified as PII. Entities never contain it or a line break.
KNOWN_SPAN_MARKER = "\ue000"

# Cue words that introduce PII or appear within it, grouped by role.
ROLES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "professor",
        "herr",
        "frau",
        "mme",
        "sra",
    ),
    "name": ("name", "signed"),
    "dear": ("dear",),
    "farewell": (
        "regards",
        "sincerely",
        "faithfully",
        "truly",
        "wishes",
        "respectfully",
        "warmly",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "api_key",
        "apikey",
        "bearer",
    ),
    "phone": ("phone", "tel", "telephone", "call", "fax", "mobile", "cell"),
    "identity": ("ssn", "passport", "iban", "account"),
    "birth": ("born", "birth", "birthday", "dob"),
    "street": (
        *(
            "street",
            "avenue",
            "road",
            "lane",
            "drive",
            "boulevard",
            "court",
            "place",
            "way",
        ),
        *(
            "terrace",
            "square",
            "close",
            "crescent",
            "gardens",
            "st",
            "ave",
            "rd",
            "blvd",
        ),
    ),
    "month": (
        *("january", "february", "march", "april", "may", "june", "july", "august"),
        *("september", "october", "november", "december"),
    ),
    "domain": ("com", "org", "net", "edu", "gov", "io"),
    "at": ("at", "(at)", "[at]"),
    "dot": ("dot", "(dot)", "[dot]"),
    "is": ("is",),
    "on": ("on",),
    "number": ("number",),
}
# Classes that a lexicon can assign to a capitalised word.
WORD_CLASSES = ("town", "noun", "family", "given")
# Access key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-")
# Suffixes of config keys that hold a secret.
_SECRET_ENDINGS = ("_password", "_secret", "_token", "_key")

TOKEN_PATTERN = re.compile(
    r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b|\(\d++\)|[(\[](?i:at|dot)[)\]]"
    rf"|\w++(?:(?!'s\b)[-./@+!#$%&*']\w++)*+|{KNOWN_SPAN_MARKER}+|\n|\S"
)

_ROLE_BY_WORD = {word: role for role, words in ROLES.items() for word in words}
_RUN_PATTERN = re.compile(r"\d+|[^\W\d_]+")
_CONTEXT_TOKENS = 3
_DIGIT, _UPPER, _LOWER, _SIGN, _BARRIER = (1 << bit for bit in range(5))
_FLAGGED_SHAPES = ("<at>", "<dot>", "<street>", "<given>", "<family>", "<noun>")
_SHAPE_FLAGS = {name: 2 * _BARRIER << bit for bit, name in enumerate(_FLAGGED_SHAPES)}
_CHARACTER_FLAGS = _BARRIER - 1
# Index and maximum value of the only feature that depends on token lengths.
LENGTH_FEATURE = 4
_LENGTH_FEATURE_CAP = 8
_BATCH_CONTEXTS = 2048
# Padding between concatenated texts, so features do not leak across text boundaries.
SEPARATOR = ("\n",) * _CONTEXT_TOKENS

# A token's traits are four shape attributes followed by its word, prefix and suffix hashes.
_WORD, _PREFIX, _SUFFIX = range(4, 7)
# Lexical features, as (trait, offset from the segment's first or last token).
_START_FEATURES = ((_WORD, -2), (_WORD, -1), (_WORD, 0), (_PREFIX, 0))
_END_FEATURES = ((_WORD, -1), (_WORD, 0), (_SUFFIX, 0), (_WORD, 1))


def shape(token: str) -> str:
    """Return the token's role if it has one, else its pattern of digits, letters and symbols."""
    if role := _ROLE_BY_WORD.get(token.lower()):
        return f"<{role}>"
    if token.lower().endswith(_SECRET_ENDINGS):
        return "<secret>"
    if token.startswith(KNOWN_SPAN_MARKER):
        return "<known>"
    if token.startswith(KEY_PREFIXES) and len(token) >= 20:
        return "<key>"
    runs = _RUN_PATTERN.findall(token)
    if "::" in token or token.count(":") == 7:
        return "<colons>" if any(map(str.isdigit, runs)) else "<scope>"
    if len(runs) > 2 and len({run.isdigit() for run in runs}) == 2:
        return "<long mixed>" if len(token) >= 8 else "<mixed>"
    return _RUN_PATTERN.sub(_run_shape, token)[:16]


def _run_shape(run: re.Match) -> str:
    word = run[0]
    if word.isdigit():
        return "9" * min(len(word), 11)
    return (
        ("XX" if len(word) > 1 else "I")
        if word.isupper()
        else "X" if word[0].isupper() else "x"
    )


def _affixes(token: str) -> tuple[str, ...]:
    if len(token) > 4 and token[0].isupper() and token[-1].islower():
        return f"{token[:3]}-", f"-{token[-3:]}"
    return "", ""


@lru_cache(maxsize=1 << 16)
def _shape_features(token: str, word_class: str | None) -> tuple[int, int, int]:
    """Return the token's shape hash, content flags and digit count."""
    token_shape = f"<{word_class}>" if word_class else shape(token)
    num_digits = sum(map(str.isdigit, token))
    flags = (
        _SHAPE_FLAGS.get(token_shape, 0)
        | _DIGIT * (num_digits > 0)
        | _UPPER * token[0].isupper()
        | _LOWER * token[0].islower()
        | _SIGN * (not token.isalnum())
        | _BARRIER * (token[0] in (KNOWN_SPAN_MARKER, "\n"))
    )
    return zlib.crc32(token_shape.encode()), flags, num_digits


def _representative_token(token: str) -> str:
    """Return a canonical token with the same shape; ordinary words map to "x" or "Xx"."""
    if token.isalpha() and token.lower() not in _ROLE_BY_WORD:
        if token[0].islower():
            return "x"
        if token[0].isupper() and token[1:].islower():
            return "Xx"
    return token


@dataclass(frozen=True)
class Lexicon:
    """Word `classes` for capitalised words, and a `known` vocabulary of frequent words and affixes.

    Out-of-vocabulary terms get no dedicated feature, as it would collide with an unrelated weight.
    """

    classes: Mapping[str, str]
    known: frozenset[str]

    @classmethod
    def of(
        cls, tokens: Iterable[str], classes: Mapping[str, str], min_count: int = 5
    ) -> Self:
        """Build from words seen at least `min_count` times and affixes shared by as many words."""
        token_counts = Counter(tokens)
        term_counts = Counter(
            affix for token in token_counts for affix in _affixes(token) if affix
        )
        for token, count in token_counts.items():
            if not any(map(str.isdigit, token)):
                term_counts[token.lower()] += count
        return cls(
            dict(classes),
            frozenset(term for term, n in term_counts.items() if n >= min_count),
        )

    def traits(self, token: str) -> tuple[int, ...]:
        terms = (token.lower(), *_affixes(token))
        hashes = (0, 0, 0)
        if not self.known.isdisjoint(terms):
            hashes = [
                zlib.crc32(term.encode()) if term in self.known else 0 for term in terms
            ]
        return (
            *_shape_features(_representative_token(token), self.classes.get(token)),
            len(token),
            *hashes,
        )

    def candidates(self, sequences: Sequence[Sequence[str]]) -> Candidates:
        """Build all candidate segments, padding the sequences to equal length with line breaks."""
        max_length = max(map(len, sequences))
        padding = self.traits("\n")
        padded_length = max_length + MAX_ENTITY_TOKENS + 2 * _CONTEXT_TOKENS
        traits = np.full(
            (len(sequences), padded_length, len(padding)), padding, np.uint64
        )
        for row, tokens in zip(traits, sequences):
            row[_CONTEXT_TOKENS : _CONTEXT_TOKENS + len(tokens)] = list(
                map(self.traits, tokens)
            )
        return _build_candidates(traits, max_length)


class SegmentFeatureExtractor:
    """Vectorised feature extraction for all segments of a long token sequence."""

    def __init__(self, tokens: Sequence[str], lexicon: Lexicon):
        padded = [*SEPARATOR, *tokens, *["\n"] * (MAX_ENTITY_TOKENS + _CONTEXT_TOKENS)]
        id_by_traits: dict[tuple, int] = {}
        id_by_token = {
            t: id_by_traits.setdefault(lexicon.traits(t), len(id_by_traits))
            for t in set(padded)
        }
        self._numbered = np.fromiter(map(id_by_token.get, padded), np.intp, len(padded))
        self._traits = np.array(list(id_by_traits), np.uint64)
        self._size = len(tokens)

    def situations(self) -> tuple[Iterator[Candidates], np.ndarray]:
        """Deduplicate token contexts by segment features, ignoring length and lexical features.

        Returns batches of the candidate segments that start in each distinct context, without
        lexical features, and the context ID of every token.
        """
        hashes = mix64(reduce(chain, self._traits.T[:3]))[self._numbered]
        shifted_hashes = (
            hashes[i : i + self._size]
            for i in range(_CONTEXT_TOKENS + MAX_ENTITY_TOKENS + 1)
        )
        unique_contexts, context_ids = np.unique(
            reduce(chain, shifted_hashes), return_inverse=True
        )
        positions = np.empty(len(unique_contexts), np.intp)
        positions[context_ids] = np.arange(self._size)
        windows = sliding_window_view(
            self._numbered, 1 + MAX_ENTITY_TOKENS + 2 * _CONTEXT_TOKENS
        )
        batches = np.split(
            positions, range(_BATCH_CONTEXTS, len(positions), _BATCH_CONTEXTS)
        )
        shapes = self._traits[:, :_WORD].copy()
        return (
            _build_candidates(shapes.take(windows[batch], axis=0), 1)
            for batch in batches
        ), context_ids

    def spelling_scores(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-label lexical scores for segments starting at, and ending at, each token."""

        def sum_weights(
            features: Sequence[tuple[int, int]], num_positions: int
        ) -> np.ndarray:
            scores = np.zeros((num_positions, weights.shape[1]), weights.dtype)
            for trait, offset in features:
                feature_weights = weights[
                    _lexical_bucket(features, trait, offset, self._traits[:, trait])
                ]
                scores += feature_weights.take(
                    self._numbered[_CONTEXT_TOKENS + offset :][:num_positions], axis=0
                )
            return scores

        return sum_weights(_START_FEATURES, self._size), sum_weights(
            _END_FEATURES, self._size + MAX_ENTITY_TOKENS - 1
        )


def length_buckets() -> np.ndarray:
    """Return the `LENGTH_FEATURE` buckets; each row covers segments that differ only in length."""
    char_flags = np.arange(_CHARACTER_FLAGS + 1, dtype=np.uint64)[:, None]
    return _feature_bucket(
        LENGTH_FEATURE,
        (char_flags, np.arange(_LENGTH_FEATURE_CAP + 1, dtype=np.uint64)),
    )


def _feature_bucket(feature_id: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    return mix64(reduce(chain, parts, np.uint64([feature_id + 1]))) >> 64 - BUCKET_BITS


def _lexical_bucket(
    feature_group: Sequence, trait: int, offset: int, hashes: np.ndarray
) -> np.ndarray:
    return _feature_bucket(
        100 * trait + 10 * (feature_group is _END_FEATURES) + offset, (hashes,)
    )


def _build_candidates(traits: np.ndarray, num_starts: int) -> Candidates:
    windows = sliding_window_view(np.moveaxis(traits, 2, 0), MAX_ENTITY_TOKENS, axis=2)

    def shift_windows(shift: int) -> np.ndarray:
        return windows[
            :, :, _CONTEXT_TOKENS + shift : _CONTEXT_TOKENS + shift + num_starts
        ]

    last_shape, flags, digit_counts, lengths = shift_windows(0)[:_WORD]
    first_shape = last_shape[..., :1]
    next_shape = shift_windows(1)[0]
    prev_shapes = [
        shift_windows(-distance)[0][..., :1]
        for distance in range(1, _CONTEXT_TOKENS + 1)
    ]
    end_offsets = np.arange(MAX_ENTITY_TOKENS, dtype=np.uint64)
    segment_flags = np.bitwise_or.accumulate(flags, axis=2)
    char_flags = segment_flags & _CHARACTER_FLAGS
    shape_pattern = last_shape.copy()
    for i in range(1, MAX_ENTITY_TOKENS):
        shape_pattern[..., i] = chain(shape_pattern[..., i - 1], last_shape[..., i])

    features = [
        (end_offsets,),
        (shape_pattern,),
        (segment_flags, end_offsets),
        (char_flags, np.minimum(digit_counts.cumsum(axis=2), 25)),
        (char_flags, np.minimum(lengths.cumsum(axis=2) // 4, _LENGTH_FEATURE_CAP)),
        (segment_flags,),
        (first_shape,),
        (last_shape,),
        (first_shape, last_shape, char_flags),
        (last_shape, next_shape),
        (next_shape, char_flags),
        (prev_shapes[0], first_shape),
        (prev_shapes[0], char_flags, end_offsets),
        (prev_shapes[1], prev_shapes[0], char_flags, end_offsets),
        (prev_shapes[1], prev_shapes[0]),
        (prev_shapes[2], prev_shapes[1], prev_shapes[0]),
    ]
    buckets = [
        _feature_bucket(feature_id, parts) for feature_id, parts in enumerate(features)
    ]
    if len(windows) > _WORD:
        for feature_group, width in (
            (_START_FEATURES, 1),
            (_END_FEATURES, MAX_ENTITY_TOKENS),
        ):
            for trait, offset in feature_group:
                hashes = shift_windows(offset)[trait][..., :width]
                buckets.append(_lexical_bucket(feature_group, trait, offset, hashes))
    stacked = np.stack(np.broadcast_arrays(*buckets), dtype=np.uint32, casting="unsafe")
    return Candidates(stacked, allowed=segment_flags & _BARRIER == 0)
