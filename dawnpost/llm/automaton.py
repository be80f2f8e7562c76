"""An Aho-Corasick automaton over integer word IDs, stored in flat arrays.

States are numbered in breadth-first order, with the root at 0. Their incoming edges, encoded as
parent * alphabet_size + symbol, are therefore sorted, so a transition lookup is a binary search.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Sentinel for a word that appears in no pattern, or for the absence of a matching pattern.
NO_MATCH = -1

_ROOT = 0
_LANE_SYMBOLS = 64


@dataclass(frozen=True)
class AhoCorasickAutomaton:
    """A vectorized multi-pattern matcher.

    Attributes:
        edges: Encoded incoming edge of each state.
        failures: Failure link of each state.
        longest: ID of the longest pattern ending at each state.
        openings: Root transition for each symbol, with a final entry for `NO_MATCH`.
        lengths: Length of each pattern.
        shorter: For each pattern, the ID of the longest pattern that is a proper suffix of it.
    """

    edges: np.ndarray
    failures: np.ndarray
    longest: np.ndarray
    openings: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Build an automaton from slices of `symbols`, and return it with each slice's pattern ID.

        Identical slices share an ID.
        """
        root_transitions = np.zeros(symbols.max(initial=NO_MATCH) + 2, np.int32)
        edges = np.empty(lengths.sum() + 1, np.int64)
        level_offsets = [1]
        edges[_ROOT], states = NO_MATCH, np.zeros(len(starts), np.int64)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edge_keys = (
                states[active] * len(root_transitions) + symbols[starts[active] + depth]
            )
            unique_keys, inverse = np.unique(edge_keys, return_inverse=True)
            states[active] = level_offsets[-1] + inverse
            level_offsets.append(level_offsets[-1] + len(unique_keys))
            edges[level_offsets[-2] : level_offsets[-1]] = unique_keys

        final_states, first_indices, pattern_ids = np.unique(
            states, return_index=True, return_inverse=True
        )
        failures = np.zeros(level_offsets[-1], np.int32)
        longest = np.full(level_offsets[-1], NO_MATCH, np.int32)
        longest[final_states] = np.arange(len(final_states))
        pattern_lengths = lengths[first_indices].astype(np.int32)
        output_links = np.empty(len(final_states), np.int32)
        automaton = cls(
            edges[: level_offsets[-1]],
            failures,
            longest,
            root_transitions,
            pattern_lengths,
            output_links,
        )
        for depth, level in enumerate(map(slice, level_offsets, level_offsets[1:])):
            parents, edge_symbols = np.divmod(edges[level], len(root_transitions))
            if depth == 0:
                root_transitions[edge_symbols] = np.arange(level.start, level.stop)
            else:
                failures[level] = automaton._step(failures[parents], edge_symbols)
            np.maximum(longest[level], longest[failures[level]], out=longest[level])
        output_links[:] = longest[failures[final_states]]
        return automaton, pattern_ids

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the ID of the longest pattern ending at each position, or `NO_MATCH`.

        A state depends on at most as many symbols as the longest pattern, so the input is split
        into lanes that overlap enough to provide that context. All lanes advance in lockstep.
        """
        overlap = self.lengths[-1] - 1 if len(self.lengths) else 0
        end_padding = _LANE_SYMBOLS - len(symbols) % _LANE_SYMBOLS
        padded = np.pad(symbols, (overlap, end_padding), constant_values=NO_MATCH)
        lanes = sliding_window_view(padded, overlap + _LANE_SYMBOLS)[::_LANE_SYMBOLS]
        states = [np.zeros(len(lanes), np.int32)]
        for column in lanes.T:
            states.append(self._step(states[-1], column))
        return self.longest[
            np.column_stack(states[overlap + 1 :]).ravel()[: len(symbols)]
        ]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol, following failure links when no edge matches."""
        next_states = self.openings[symbols]
        active = np.flatnonzero((states != _ROOT) & (symbols != NO_MATCH))
        states = states[active]
        while len(active):
            edge_keys = states.astype(np.int64) * len(self.openings) + symbols[active]
            child = np.searchsorted(self.edges, edge_keys)
            found = self.edges.take(child, mode="clip") == edge_keys
            next_states[active[found]] = child[found]
            states = self.failures[states]
            needs_retry = ~found & (states != _ROOT)
            active = active[needs_retry]
            states = states[needs_retry]
        return next_states
