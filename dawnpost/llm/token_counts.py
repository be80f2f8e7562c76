"""Count BPE tokens using a heap and a linked list, without materializing token ids."""

import json
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame

from dawnpost.llm.arrays import TextArray, segment_sum
from dawnpost.llm.frames import attach, make_text_udf, sanitized_text
from dawnpost.llm.vocabulary import WordCache, Vocabulary

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class BpeTokenCounter:
    """Counts tokens per text. Each worker reuses one instance and its cache across tasks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def count_texts(self, texts: TextArray) -> np.ndarray:
        words, offsets = self.vocabulary.words(texts)
        distinct, inverse_indices = words.distinct()
        counts = np.fromiter(
            map(self._memo.__getitem__, distinct), np.int64, len(distinct)
        )
        return segment_sum(counts[inverse_indices], offsets)

    def count_word(self, word: bytes) -> int:
        """Count a word's tokens, merging the lowest-ranked pair first and the leftmost on ties."""
        if word in self.vocabulary.special:
            return 1
        ranks, merged_symbols = self._merges
        size, sentinel = len(word), len(ranks) - 1
        # The trailing sentinel never merges, and at index -1 it also guards the left boundary.
        symbols = [*word, sentinel]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            rank << _POSITION_BITS | pos
            for pos in range(size - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            rank, left = entry >> _POSITION_BITS, entry & _POSITION_MASK
            right = next_pos[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            n_merges += 1
            merged = symbols[left] = merged_symbols[rank]
            symbols[right] = sentinel
            previous = prev_pos[left]
            following = next_pos[right]
            next_pos[left], prev_pos[following] = following, left
            if (rank := ranks[symbols[previous]].get(merged)) is not None:
                heappush(heap, rank << _POSITION_BITS | previous)
            if (rank := ranks[merged].get(symbols[following])) is not None:
                heappush(heap, rank << _POSITION_BITS | left)
        return size - n_merges

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self.count_word)

    @cached_property
    def _merges(self) -> tuple[list[dict[int, int]], list[int]]:
        """Merge ranks indexed by left and right symbol, and the merged symbol for each rank."""
        merge_rules = json.loads(self.vocabulary.source)["model"]["merges"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair for pair in merge_rules
        ]
        symbols = {char: byte for byte, char in enumerate(self.vocabulary.alphabet)}
        merged_symbols = [
            symbols.setdefault(left + right, len(symbols)) for left, right in pairs
        ]
        ranks: list[dict[int, int]] = [{} for _ in range(len(symbols) + 1)]
        for rank, (left, right) in enumerate(pairs):
            if left in symbols and right in symbols:
                ranks[symbols[left]][symbols[right]] = rank
        return ranks, merged_symbols


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each text, in one pass without a shuffle.

    Counts match the `tokenizers` library with no special tokens added; a special token within the
    text counts as one. Null or empty texts have no tokens. A word of n bytes costs O(n log n), so
    long texts need no truncation. Duplicate rows are kept, and empty input gives empty output.
    Existing columns with the same names are overwritten, and all others pass through.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(BpeTokenCounter(Vocabulary(tokenizer_file)))

    def compute_counts(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        return np.diff(texts.offsets), counter.value.count_texts(texts)

    counts_udf = make_text_udf(
        spark, "n_bytes long, n_tokens long", compute_counts, slice_bytes=1 << 20
    )
    return attach(docs, counts_udf(sanitized_text()))
