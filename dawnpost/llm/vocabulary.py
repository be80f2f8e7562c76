"""Byte-level BPE vocabulary loading and pre-tokenization."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from dawnpost.llm.arrays import TextArray

DEFAULT_FILE = "byte_bpe_50k.json"

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# English contraction suffixes that byte-level pre-tokenization treats as separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


class WordCache(dict):
    """A size-bounded cache that memoizes a function for short words."""

    MAX_WORDS = 340_000
    MAX_WORD_BYTES = 40

    def __init__(self, function: Callable[[bytes], object]):
        self.function = function

    def __missing__(self, word: bytes) -> object:
        result = self.function(word)
        if len(word) <= self.MAX_WORD_BYTES:
            if len(self) >= self.MAX_WORDS:
                # Evict the newest entries, which tend to be the rarest words.
                for _ in range(self.MAX_WORDS // 4):
                    self.popitem()
            self[word] = result
        return result


class Vocabulary:
    """The contents of a `tokenizers` JSON file, read once so executors need no access to it."""

    def __init__(self, file: str | None = None):
        """Load `file`, defaulting to the 50k vocabulary in TOKENIZER_DIR."""
        path = Path(file) if file else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self.source = path.read_text(encoding="utf-8")
        spec = json.loads(self.source)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        if (
            spec["normalizer"]
            or spec["model"]["type"] != "BPE"
            or spec["model"].get("ignore_merges")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

    @cached_property
    def alphabet(self) -> list[str]:
        """The byte-to-character map: printable bytes map to themselves, others to U+0100 onward."""
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        fallbacks = iter(range(256, 512))
        return [
            chr(byte if byte in printable else next(fallbacks)) for byte in range(256)
        ]

    def words(self, texts: TextArray) -> tuple[TextArray, np.ndarray]:
        """Pre-tokenize like the byte-level regex, returning the words and each text's word offsets.

        A word is a run of letters, digits, other symbols or whitespace. The last whitespace
        character before a run is split off, and joins that run if it is a space. Each special token
        is a single word.
        """
        raw = texts.data.tobytes()
        code_points, byte_offsets = texts.code_points()
        special_spans = [
            match.span()
            for start, end in pairwise(texts.offsets.tolist())
            for match in self._special_pattern.finditer(raw, start, end)
        ]
        boundaries = np.searchsorted(
            byte_offsets, np.append(texts.offsets, np.array(special_spans, np.int64))
        )

        categories = self._kinds(code_points)
        is_space = categories == _SPACE
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[boundaries] = True
        is_leading_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        is_word_start = is_boundary[:-1]
        is_word_start[1:] |= (categories[1:] != categories[:-1]) & (
            code_points[:-1] != 32
        )
        is_word_start[:-1] |= is_leading_space

        split_mask = np.zeros(len(raw) + 1, bool)
        split_mask[byte_offsets[is_word_start]] = split_mask[-1] = True
        byte_boundaries = set(texts.offsets.tolist()).union(*special_spans)
        for match in _CONTRACTION.finditer(raw):
            start, end = match.span()
            if split_mask[start] and byte_boundaries.isdisjoint(range(start + 1, end)):
                split_mask[start + 1], split_mask[end] = False, True
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        offsets = np.flatnonzero(split_mask)
        return TextArray(texts.data, offsets), np.searchsorted(offsets, texts.offsets)

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, _UNKNOWN, np.uint8)

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        # Classify unseen characters with `tokenizers`, whose Unicode tables differ from Python's.
        categories = self._known_kinds.take(code_points)
        if categories.all():
            return categories
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
        for code_point in np.unique(code_points[categories == _UNKNOWN]).tolist():
            matches = (
                category
                for probe, category in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._known_kinds[code_point] = next(matches, _SPACE)
        return self._known_kinds.take(code_points)
