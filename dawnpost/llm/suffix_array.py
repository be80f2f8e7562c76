"""Build a shard's suffix array (SA-IS) and permuted longest common prefix (PLCP) array.

See Nong, Zhang and Chan (2009) for SA-IS, and Kärkkäinen, Manzini and Puglisi (2009) for
PLCP. A text is an array of symbols terminated by a unique 0 sentinel.
"""

import numpy as np

from dawnpost.llm.arrays import changes, sizes_to_offsets, expand_ranges

_EMPTY = -1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    text = text.astype(np.intp)
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text)
    suffixes = _Suffixes(text)
    lms_positions = np.flatnonzero(suffixes.is_leftmost)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    _, s_type = suffixes.induce(lms_positions)
    lms_ranks = _rank_substrings(
        text, lms_positions, s_type[suffixes.is_leftmost[s_type]]
    )
    l_type, s_type = suffixes.induce(lms_positions[suffix_array(lms_ranks)])

    # Among suffixes with the same first symbol, L-type sorts before S-type.
    l_counts = np.bincount(text[l_type], minlength=len(counts))
    bucket_sizes = np.column_stack([l_counts, counts - l_counts]).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(counts)), bucket_sizes)
    order = np.empty(len(text), np.intp)
    order[is_l_slot], order[~is_l_slot] = l_type, s_type
    return order


def permuted_common_prefixes(
    text: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their LCP length, in text order.

    Symbols must fit in 16 bits.
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    # If both suffixes are preceded by the same symbol, the LCP is the previous value minus one.
    irreducible = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])

    padded = np.append(text, [0, 0, 0]).astype("<u2")
    four_grams = np.ndarray(len(text), "<u8", padded, strides=2)
    ends = np.zeros(len(text), np.intp)
    starts = irreducible
    pos = irreducible
    prev_pos = predecessors[irreducible]
    while len(starts):
        difference = four_grams[pos] ^ four_grams[prev_pos]
        ends[starts] = pos + np.bitwise_count(~difference & difference - 1) // 16
        matches = np.flatnonzero(difference == 0)
        starts = starts[matches]
        pos = pos[matches] + 4
        prev_pos = prev_pos[matches] + 4
    return predecessors, np.maximum.accumulate(ends) - np.arange(len(text))


class _Suffixes:
    """A text's suffixes, classified as S-type (smaller than the next suffix) or L-type (larger)."""

    def __init__(self, text: np.ndarray):
        starts = np.flatnonzero(changes(text))
        symbols = text[starts]
        sizes = np.diff(starts, append=len(text))
        ends = starts + sizes
        is_s_run = np.append(symbols[:-1] < symbols[1:], True)
        self.is_leftmost = np.zeros(len(text), bool)
        self.is_leftmost[starts[1:][is_s_run[1:] & ~is_s_run[:-1]]] = True

        # Each symbol has one bucket per remaining run length, plus one for seeds.
        remaining_repeats = np.repeat(ends - 1, sizes) - np.arange(len(text))
        buckets = np.full(text.max() + 1, 2)
        np.maximum.at(buckets, symbols[sizes > 1], sizes[sizes > 1] + 1)
        is_s_type = np.repeat(is_s_run, sizes)
        asc_offsets = sizes_to_offsets(buckets)[:-1]
        desc_offsets = sizes_to_offsets(buckets[::-1])[-2::-1]
        self._larger = _InducedSortPass(
            text,
            asc_offsets,
            buckets,
            remaining_repeats,
            ~is_s_type,
            ends,
            sizes * ~is_s_run,
        )
        self._smaller = _InducedSortPass(
            text,
            desc_offsets,
            buckets,
            remaining_repeats,
            is_s_type,
            ends,
            sizes * is_s_run,
        )

    def induce(self, lms_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the L-type and S-type suffixes, each in the order induced by `lms_positions`."""
        l_type = self._larger.run(lms_positions)
        return l_type, self._smaller.run(l_type[::-1])[::-1]


class _InducedSortPass:
    """One induced-sorting pass over the buckets, for suffixes of a single type.

    Each scanned suffix inserts the preceding one into the next free slot of its bucket. Slots
    before the first empty one are final, so they are processed as a batch. Runs of equal symbols
    are inserted in one step, bucketed by remaining run length, so they do not slow the pass.
    """

    def __init__(
        self,
        text: np.ndarray,
        first_bucket: np.ndarray,
        buckets: np.ndarray,
        remaining_repeats: np.ndarray,
        is_target_type: np.ndarray,
        run_ends: np.ndarray,
        target_run_sizes: np.ndarray,
    ):
        self.wanted = is_target_type
        bucket_offset = np.where(is_target_type, remaining_repeats, (buckets - 1)[text])
        self.bucket = (first_bucket[text] + bucket_offset).astype(np.int32)
        self.sizes = np.bincount(self.bucket[is_target_type], minlength=buckets.sum())
        self.sends = np.zeros(len(text) + 1, np.int32)
        self.sends[run_ends] = target_run_sizes

    def run(self, seeds: np.ndarray) -> np.ndarray:
        seeds = seeds[self.sends[seeds] > 0]
        heads = sizes_to_offsets(
            self.sizes + np.bincount(self.bucket[seeds], minlength=len(self.sizes))
        )
        slots = np.full(heads[-1], _EMPTY)
        indices = np.arange(len(slots))

        def insert_suffixes(suffixes: np.ndarray) -> None:
            batch_indices = indices[: len(suffixes)]
            keys = self.bucket.take(suffixes).astype(np.int64) << 32 | batch_indices
            keys.sort()
            buckets = keys >> 32
            positions = (
                heads.take(buckets)
                + batch_indices
                - np.maximum.accumulate(changes(buckets) * batch_indices)
            )
            slots[positions] = suffixes.take(keys & 0xFFFFFFFF)
            np.add.at(heads, buckets, 1)

        # The last suffix has no successor to induce it, so insert it explicitly.
        insert_suffixes(
            np.append(seeds, len(self.wanted) - 1) if self.wanted[-1] else seeds
        )
        cursor, lookahead = 0, 64
        while cursor < len(slots):
            block = slots[cursor : cursor + lookahead]
            if block[min_index := block.argmin()] == _EMPTY:
                block = block[:min_index]
            cursor = cursor + len(block)
            lookahead = 4 * len(block) + 1024
            sizes = self.sends.take(block)
            ends = sizes.cumsum()
            insert_suffixes((block - ends).repeat(sizes) + indices[: ends[-1]])
        return slots[self.wanted[slots]]


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, sorted_starts: np.ndarray
) -> np.ndarray:
    """Return the rank of each substring between consecutive `starts` (inclusive), in text order."""
    substring_ids = np.empty(len(text), np.int32)
    substring_ids[starts] = np.arange(len(starts))
    substring_ids = substring_ids[sorted_starts]
    sizes = np.diff(starts, append=len(text) - 1)[substring_ids] + 1

    is_new_rank = changes(sizes)
    same_length = np.flatnonzero(~is_new_rank)
    pos = expand_ranges(sorted_starts[same_length], sizes[same_length])
    prev_pos = pos + np.repeat(
        sorted_starts[same_length - 1] - sorted_starts[same_length], sizes[same_length]
    )
    mismatches = np.flatnonzero(text.take(pos) != text.take(prev_pos))
    is_new_rank[
        same_length[np.searchsorted(np.cumsum(sizes[same_length]), mismatches, "right")]
    ] = True

    ranks = np.empty(len(starts), np.intp)
    ranks[substring_ids] = np.cumsum(is_new_rank) - 1
    return ranks
