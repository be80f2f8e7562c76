"""Shingle sets, MinHash signatures, and exact Jaccard comparison within a tile of sets."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from dawnpost.llm.arrays import (
    TextArray,
    chain,
    changes,
    mix64,
    sizes_to_offsets,
    sliding_reduce,
    expand_ranges,
)

# Maximum number of membership matrix cells held in memory at once.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Sorted sets of 64-bit shingle hashes, stored as one flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextArray, shingle_words: int) -> Self:
        """Build word shingle sets from ASCII-lowercased texts.

        A text with fewer than `shingle_words` words has one shingle, or none if it has no words.
        """
        lowercased = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
        words, byte_offsets = TextArray(lowercased, texts.offsets).word_hashes()
        offsets = np.searchsorted(byte_offsets, texts.offsets)
        counts = np.diff(offsets)
        padding = np.where(counts > 0, np.maximum(shingle_words - counts, 0), 0)
        words = np.insert(words, np.repeat(offsets[1:], padding), 0)
        sizes = np.maximum(counts + padding - shingle_words + 1, 0)
        starts = expand_ranges(sizes_to_offsets(counts + padding)[:-1], sizes)
        hashes = mix64(sliding_reduce(words, shingle_words, chain)[starts])
        offsets = sizes_to_offsets(sizes)

        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.append(changes(hashes), True)
        is_first[offsets] = True
        unique_idx = np.flatnonzero(is_first[:-1])
        return cls(hashes[unique_idx], np.searchsorted(unique_idx, offsets))

    @classmethod
    def unpack(cls, packed: TextArray) -> Self:
        return cls(np.frombuffer(packed.data.tobytes(), np.uint64), packed.offsets // 8)

    def pack(self) -> TextArray:
        return TextArray(self.hashes.view(np.uint8), self.offsets * 8)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return one MinHash signature per set, with a 16-bit value for each permutation."""
        multipliers = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        values = self.hashes.astype(np.uint32)
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        min_hashes = np.array(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers]
        )
        signatures = np.zeros((len(non_empty), n_permutations), np.uint16)
        signatures[non_empty] = min_hashes.T * np.uint32(0x9E3779B1) >> 16
        return signatures

    def similar(
        self, left: np.ndarray, right: np.ndarray, min_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (`left`, `right`) pairs with Jaccard similarity of at least `min_percent`."""
        sizes = self.sizes
        sort_idx = np.argsort(self.hashes)
        is_first = changes(self.hashes[sort_idx])
        is_shared = ~(is_first & np.roll(is_first, -1))
        set_idx = np.repeat(np.arange(len(sizes)), sizes)[sort_idx[is_shared]]
        col_idx = np.cumsum(is_first[is_shared]) - 1

        intersection = np.zeros((len(left), len(right)), np.int64)
        n_cols = np.count_nonzero(is_first[is_shared])
        chunk_size = max(1, _MATRIX_CELLS // len(sizes))
        for start in range(0, n_cols, chunk_size):
            chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_size]))
            membership = np.zeros(
                (len(sizes), min(chunk_size, n_cols - start)), np.float32
            )
            membership[set_idx[chunk], col_idx[chunk] - start] = 1
            intersection += (membership[left] @ membership[right].T).astype(np.int64)
        union = sizes[left, None] + sizes[right] - intersection
        left_idx, right_idx = np.nonzero(100 * intersection >= min_percent * union)
        return left[left_idx], right[right_idx]


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity, linking each node to its component's minimum."""
    nodes, edges = np.unique(np.append(src, dst), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]
